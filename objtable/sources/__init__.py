"""Table readers with declared schemas, the folder-tree reader and shared views."""

from objtable.sources.tables import (
    current_objects,
    distinct_events,
    distinct_listings,
    distinct_requests,
    is_current,
    read_current_objects,
    read_events,
    read_requests,
    read_table,
    table_path,
)

__all__ = [
    "current_objects", "distinct_events", "distinct_listings", "distinct_requests",
    "is_current", "read_current_objects", "read_events", "read_requests", "read_table",
    "table_path",
]
