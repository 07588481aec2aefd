"""Readers for the store's tables and the normalised views the jobs share.

``root`` is the folder that holds one ``<table>.parquet`` per table. The
views encode the cleaning rules every job applies the same way:

* :func:`current_objects` - listing rows counted once, not soft-deleted and
  not an older version;
* :func:`distinct_requests` - access-log lines counted once per request id;
* :func:`distinct_events` - change-feed events counted once per event id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.sources.schemas import SCHEMAS

LISTING_IDENTITY = ["container_id", "name", "version_id"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def is_current() -> Column:
    """Not soft-deleted and not an older version (a null version flag counts as current)."""
    return (~F.col("deleted")) & F.coalesce(F.col("is_current_version"), F.lit(True))


def distinct_listings(listings: DataFrame) -> DataFrame:
    """Listing rows counted once: rows equal on (container_id, name, version_id) are copies."""
    return listings.dropDuplicates(LISTING_IDENTITY)


def current_objects(listings: DataFrame) -> DataFrame:
    """Current objects of an inventory.

    Repeated listing pages repeat whole rows, so the filter runs before the
    de-duplication: it reaches the Parquet scan and shrinks the shuffle.
    """
    return distinct_listings(listings.where(is_current()))


def read_current_objects(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    listings = read_table(spark, root, "listings")
    if columns:
        keep = list(dict.fromkeys([*LISTING_IDENTITY, "deleted", "is_current_version", *columns]))
        listings = listings.select(*keep)
    return current_objects(listings)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Access-log lines counted once: lines equal on request_id are copies."""
    return requests.dropDuplicates(["request_id"])


def read_requests(spark: SparkSession, root: str, *columns: str, where: Column | None = None) -> DataFrame:
    """Log lines counted once, of those that ``where`` keeps.

    Copies of a line are equal, so the filter runs before they are removed: it reaches the
    Parquet scan and only matching lines are shuffled.
    """
    requests = read_table(spark, root, "requests")
    if where is not None:
        requests = requests.where(where)
    if columns:
        requests = requests.select(*dict.fromkeys(["request_id", *columns]))
    return distinct_requests(requests)


def distinct_events(events: DataFrame, first_delivery: bool = False) -> DataFrame:
    """Change-feed events counted once per event_id.

    Redeliveries repeat the event with the same or a later ``ingested_at``.
    With ``first_delivery`` the copy with the earliest ``ingested_at`` is kept
    (one aggregate: the smallest struct led by ``ingested_at``); otherwise any
    copy will do and a plain de-duplication is enough.
    """
    if not first_delivery:
        return events.dropDuplicates(["event_id"])
    others = [c for c in events.columns if c not in ("event_id", "ingested_at")]
    first = events.groupBy("event_id").agg(
        F.min(F.struct("ingested_at", *others)).alias("_first")
    )
    return first.select("event_id", *[F.col(f"_first.{c}").alias(c) for c in ["ingested_at", *others]]).select(*events.columns)


def read_events(spark: SparkSession, root: str, *columns: str,
                first_delivery: bool = False, where: Column | None = None) -> DataFrame:
    """Feed events counted once, of those that ``where`` keeps.

    The filter runs before redeliveries are removed, so it may only use what all deliveries
    of an event share: its type, event time, container and name.
    """
    events = read_table(spark, root, "change_events")
    if where is not None:
        events = events.where(where)
    if columns:
        keep = ["event_id", *(["ingested_at"] if first_delivery else []), *columns]
        events = events.select(*dict.fromkeys(keep))
    return distinct_events(events, first_delivery)
