"""Column-level helpers: name and prefix rules, UTC time truncation."""

from objtable.functions.paths import (
    after_prefix,
    check_disjoint,
    check_prefix,
    extension,
    folder_prefixes,
    immediate_child,
    overlapping,
    rebase,
    rebase_col,
    top_folder,
    under,
)
from objtable.functions.timefn import (
    instant,
    plus_days,
    utc_date,
    utc_trunc,
    whole_days_between,
)

__all__ = [
    "after_prefix", "check_disjoint", "check_prefix", "extension", "folder_prefixes",
    "immediate_child", "overlapping", "rebase", "rebase_col", "top_folder", "under",
    "instant", "plus_days", "utc_date", "utc_trunc", "whole_days_between",
]
