"""Streaming jobs over the change feed: ingest, hourly counts, inventory merge, replication.

The feed is read as a file stream in arrival order (oldest file first).
Each job's micro-batches write partial results to their own folders (see
:mod:`objtable.streaming.batches`); the final table combines them, so the
result does not depend on how the stream was split into batches or how
often the query was stopped and restarted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from objtable.functions.paths import check_disjoint, check_prefix, rebase, top_folder
from objtable.functions.timefn import utc_date, utc_trunc
from objtable.operators.feed import CREATED, DELETED, latest_facts, merge_facts
from objtable.session import scratch_path
from objtable.sources import read_current_objects, read_events
from objtable.sources.schemas import CHANGE_EVENTS
from objtable.sources.sinks import materialize
from objtable.streaming.batches import (
    read_batches,
    read_stream,
    run_to_end,
    with_batch_id,
    write_batch,
    write_new_rows,
)

KEYS = ["container_id", "name"]
FEED_GLOB = "change_events*.parquet"
EVENT_COLUMNS = ["event_id", "event_type", "event_time", "ingested_at", "container_id", "name",
                 "version_id", "sequencer", "size", "content_md5", "access_tier",
                 "copy_source_container_id", "copy_source_name"]
LATE_LIMIT_US = 48 * 3_600_000_000


def _work_dir(spark: SparkSession, label: str, work_dir: str | None) -> str:
    return (work_dir or scratch_path(spark, label)).rstrip("/")


def _facts_schema(spark: SparkSession) -> StructType:
    return latest_facts(spark.createDataFrame([], CHANGE_EVENTS), KEYS).schema


# --- ingest ---------------------------------------------------------------------------


def ingest_change_feed(spark: SparkSession, source_dir: str, work_dir: str,
                       glob: str = FEED_GLOB, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each event of the feed exactly once to an events table, surviving restarts.

    Per batch: rows missing a required field go to ``quarantine``; the rest
    keep their earliest delivery per event id and are anti-joined with the
    events already written - only in the event days this batch touches, as
    the table is partitioned by event day - before the batch is appended.
    Returns the events table.
    """
    events_out, quarantine_out = f"{work_dir}/events", f"{work_dir}/quarantine"
    required = (F.col("event_id").isNotNull() & F.col("event_time").isNotNull()
                & F.col("container_id").isNotNull() & F.col("name").isNotNull())
    others = [c for c in EVENT_COLUMNS if c not in ("event_id", "ingested_at")]
    out_schema = with_batch_id(spark.createDataFrame([], CHANGE_EVENTS).select(
        *EVENT_COLUMNS, utc_date("event_time").alias("event_date")).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(~required), quarantine_out, batch_id)
        first = batch.where(required).groupBy("event_id").agg(
            F.min(F.struct("ingested_at", *others)).alias("f")) \
            .select("event_id", *[F.col(f"f.{c}").alias(c) for c in ["ingested_at", *others]]) \
            .select(*EVENT_COLUMNS, utc_date("event_time").alias("event_date"))
        write_new_rows(first, events_out, batch_id, "event_id", "event_date")
        batch.unpersist()

    stream = read_stream(spark, source_dir, "change_events", glob, max_files_per_trigger)
    run_to_end(stream, handle, f"{work_dir}/_checkpoint")
    return read_batches(spark, events_out, out_schema).select(*EVENT_COLUMNS)


def change_feed_ingest(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Ingest the change feed under ``root`` into an events table (one row per event id)."""
    return ingest_change_feed(spark, root, _work_dir(spark, "feed_ingest", work_dir))


CHANGE_FEED_INGEST_SQL = """
SELECT DISTINCT ON (event_id) event_id, event_type, event_time, ingested_at, container_id, name, version_id,
  sequencer, size, content_md5, access_tier, copy_source_container_id, copy_source_name
FROM change_events
WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND container_id IS NOT NULL AND name IS NOT NULL
ORDER BY event_id, ingested_at
"""


# --- hourly counts --------------------------------------------------------------------


def hourly_counts_stream(spark: SparkSession, source_dir: str, work_dir: str, glob: str = FEED_GLOB,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Events per container and event-time hour; events over 48 hours late are dropped.

    An event's own delay decides, not a watermark, so the counts don't depend
    on how the feed is split into batches, even if an event is dated after its
    arrival. Redeliveries are told by the events that earlier batches wrote.
    """
    counts_out = f"{work_dir}/counts"
    t = F.col("event_type")
    stream = read_stream(spark, source_dir, "change_events", glob, max_files_per_trigger) \
        .where(F.unix_micros("ingested_at") - F.unix_micros("event_time") <= F.lit(LATE_LIMIT_US)) \
        .select("event_id", "event_type", "event_time", "container_id", utc_date("event_time").alias("day"))

    def counts(df: DataFrame) -> DataFrame:
        return df.groupBy("container_id", utc_trunc("event_time", "hour").alias("window_start")).agg(
            F.count(F.when(t == CREATED, 1)).alias("n_created"),
            F.count(F.when(t == DELETED, 1)).alias("n_deleted"),
            F.count(F.when(~t.isin(CREATED, DELETED), 1)).alias("n_other"),
            F.count(F.lit(1)).alias("n_events"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = write_new_rows(batch.dropDuplicates(["event_id"]), f"{work_dir}/events", batch_id, "event_id", "day")
        write_batch(counts(fresh), counts_out, batch_id)

    run_to_end(stream, handle, f"{work_dir}/_checkpoint")
    schema = with_batch_id(counts(spark.createDataFrame([], CHANGE_EVENTS)).schema)
    return read_batches(spark, counts_out, schema).groupBy("container_id", "window_start").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["n_created", "n_deleted", "n_other", "n_events"]])


def feed_hourly_counts_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Streaming hourly event counts of the change feed under ``root``."""
    return hourly_counts_stream(spark, root, _work_dir(spark, "feed_hourly", work_dir))


FEED_HOURLY_COUNTS_STREAM_SQL = """
WITH e AS (
  SELECT DISTINCT ON (event_id) * FROM change_events
  WHERE epoch_us(ingested_at) - epoch_us(event_time) <= 172800000000
)
SELECT container_id, date_trunc('hour', event_time) AS window_start,
  COUNT(*) FILTER (WHERE event_type = 'BlobCreated') AS n_created,
  COUNT(*) FILTER (WHERE event_type = 'BlobDeleted') AS n_deleted,
  COUNT(*) FILTER (WHERE event_type NOT IN ('BlobCreated', 'BlobDeleted')) AS n_other,
  COUNT(*) AS n_events
FROM e GROUP BY 1, 2
"""


# --- inventory merge ------------------------------------------------------------------


def start_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Current objects keyed by (container_id, name); of repeated names the latest modified wins."""
    objects = read_current_objects(spark, root, "size", "content_md5", "access_tier", "last_modified")
    best = objects.groupBy(*KEYS).agg(F.max(F.struct(
        "last_modified", "version_id", "size", "content_md5", "access_tier")).alias("s"))
    return best.select(*KEYS, *[F.col(f"s.{c}").alias(c) for c in
                                ["size", "content_md5", "access_tier", "last_modified"]])


def _start_snapshot(spark: SparkSession, root: str, path: str) -> DataFrame:
    """The starting inventory of a merge, written once and reused by every restart.

    Each attempt has its own folder and is listed in ``finished`` once complete, so a
    restart never takes up what a stopped attempt left behind.
    """
    finished = read_batches(spark, f"{path}/finished", StructType([StructField("folder", StringType())])).first()
    if finished:
        return spark.read.parquet(finished["folder"])
    folder = f"{path}/{uuid.uuid4().hex}"
    start = materialize(spark, start_inventory(spark, root), "merge_start", folder)
    spark.range(1).select(F.lit(folder).alias("folder")).write.mode("append").parquet(f"{path}/finished")
    return start


def apply_facts(start: DataFrame, facts: DataFrame) -> DataFrame:
    """The inventory after applying per-key feed facts to the starting objects."""
    s = start.select(*KEYS, F.col("size").alias("s_size"), F.col("content_md5").alias("s_md5"),
                     F.col("access_tier").alias("s_tier"), F.col("last_modified").alias("s_lm"),
                     F.lit(True).alias("_start"))
    j = s.join(facts, KEYS, "full_outer")
    has_cd = F.col("cd").isNotNull()
    exists = F.when(has_cd, F.col("cd.created")).otherwise(F.col("_start").isNotNull())
    tc_applies = F.col("tc").isNotNull() & (~has_cd | (F.col("tc.seq") > F.col("cd.seq")))
    pu_applies = F.col("pu").isNotNull() & (~has_cd | (F.col("pu.seq") > F.col("cd.seq")))
    return j.where(exists).select(
        *KEYS,
        F.when(has_cd, F.col("cd.size")).otherwise(F.col("s_size")).alias("size"),
        F.when(has_cd, F.col("cd.content_md5")).otherwise(F.col("s_md5")).alias("content_md5"),
        F.when(tc_applies, F.col("tc.access_tier")).when(has_cd, F.col("cd.access_tier"))
        .otherwise(F.col("s_tier")).alias("access_tier"),
        F.when(pu_applies, F.col("pu.event_time")).when(has_cd, F.col("cd.event_time"))
        .otherwise(F.col("s_lm")).alias("last_modified"))


def merge_feed_into_inventory(spark: SparkSession, root: str, source_dir: str, work_dir: str,
                              glob: str = FEED_GLOB, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the inventory current by merging the change feed as upserts and deletes.

    An event applies to a key with no starting object or when it happened
    after the starting object's ``last_modified``. Each batch reduces its
    applicable events to per-key latest facts; facts merge with ``max``,
    which is order-free and idempotent, so replays and restarts cannot apply
    an event twice. The merged inventory is written as a new table.
    """
    facts_out = f"{work_dir}/facts"
    start = _start_snapshot(spark, root, f"{work_dir}/start")
    start_lm = start.select(*KEYS, F.col("last_modified").alias("_start_lm"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        applicable = batch.join(start_lm, KEYS, "left") \
            .where(F.col("_start_lm").isNull() | (F.col("event_time") > F.col("_start_lm")))
        write_batch(latest_facts(applicable, KEYS), facts_out, batch_id)

    stream = read_stream(spark, source_dir, "change_events", glob, max_files_per_trigger)
    run_to_end(stream, handle, f"{work_dir}/_checkpoint")
    facts = merge_facts(read_batches(spark, facts_out, with_batch_id(_facts_schema(spark)))
                        .drop("batch_id"), KEYS)
    return materialize(spark, apply_facts(start, facts), "merged_inventory",
                       f"{work_dir}/inventory/run-{uuid.uuid4().hex}", sort_by=KEYS)


def inventory_feed_merge(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The inventory under ``root`` merged with its change feed."""
    return merge_feed_into_inventory(spark, root, root, _work_dir(spark, "feed_merge", work_dir))


INVENTORY_FEED_MERGE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM change_events ORDER BY event_id, ingested_at),
cur AS (
  SELECT DISTINCT ON (container_id, name, version_id) *
  FROM listings WHERE NOT deleted AND COALESCE(is_current_version, TRUE)
), st AS (
  SELECT DISTINCT ON (container_id, name) * FROM cur
  ORDER BY container_id, name, last_modified DESC, version_id DESC NULLS LAST, size DESC NULLS LAST,
           content_md5 DESC NULLS LAST, access_tier DESC NULLS LAST
), ap AS (
  SELECT e.* FROM e LEFT JOIN st USING (container_id, name)
  WHERE st.name IS NULL OR e.event_time > st.last_modified
), cd AS (
  SELECT DISTINCT ON (container_id, name) * FROM ap WHERE event_type IN ('BlobCreated', 'BlobDeleted')
  ORDER BY container_id, name, sequencer DESC
), tc AS (
  SELECT DISTINCT ON (container_id, name) * FROM ap WHERE event_type = 'BlobTierChanged'
  ORDER BY container_id, name, sequencer DESC
), pu AS (
  SELECT DISTINCT ON (container_id, name) * FROM ap WHERE event_type = 'BlobPropertiesUpdated'
  ORDER BY container_id, name, sequencer DESC
), k AS (SELECT container_id, name FROM st UNION SELECT container_id, name FROM ap)
SELECT k.container_id, k.name,
  CASE WHEN cd.name IS NOT NULL THEN cd.size ELSE st.size END AS size,
  CASE WHEN cd.name IS NOT NULL THEN cd.content_md5 ELSE st.content_md5 END AS content_md5,
  CASE WHEN tc.name IS NOT NULL AND (cd.name IS NULL OR tc.sequencer > cd.sequencer) THEN tc.access_tier
       WHEN cd.name IS NOT NULL THEN cd.access_tier ELSE st.access_tier END AS access_tier,
  CASE WHEN pu.name IS NOT NULL AND (cd.name IS NULL OR pu.sequencer > cd.sequencer) THEN pu.event_time
       WHEN cd.name IS NOT NULL THEN cd.event_time ELSE st.last_modified END AS last_modified
FROM k LEFT JOIN st USING (container_id, name) LEFT JOIN cd USING (container_id, name)
  LEFT JOIN tc USING (container_id, name) LEFT JOIN pu USING (container_id, name)
WHERE CASE WHEN cd.name IS NOT NULL THEN cd.event_type = 'BlobCreated' ELSE st.name IS NOT NULL END
"""


# --- replication ----------------------------------------------------------------------


def busiest_feed_folder(spark: SparkSession, root: str) -> tuple[int, str]:
    """The container with most feed events and its top-level folder with most events."""
    events = read_events(spark, root, "container_id", "name")
    top = events.groupBy("container_id").count() \
        .orderBy(F.col("count").desc(), "container_id").first()
    folder = events.where(F.col("container_id") == top["container_id"]) \
        .select(top_folder("name").alias("f")).where(F.col("f").isNotNull()) \
        .groupBy("f").count().orderBy(F.col("count").desc(), "f").first()
    return top["container_id"], folder["f"]


def replicate_from_feed(spark: SparkSession, source_dir: str, work_dir: str, src_container: int,
                        src_prefix: str, dst_container: int, dst_prefix: str, glob: str = FEED_GLOB,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the feed of one folder into a destination folder; the destination ends as its mirror.

    Within one container the two folders must not overlap: the copies would enter the source's feed.

    Creates and deletes count by sequencer, not arrival, so late events take
    effect in the right order. Returns the destination inventory
    ``name, size, content_md5, source_name``, written as a new table.
    """
    check_prefix(src_prefix, what="source prefix")
    check_prefix(dst_prefix, what="destination prefix")
    check_disjoint(src_prefix, dst_prefix, same_namespace=src_container == dst_container)
    facts_out = f"{work_dir}/facts"
    stream = read_stream(spark, source_dir, "change_events", glob, max_files_per_trigger) \
        .where((F.col("container_id") == src_container) & F.col("name").startswith(src_prefix)
               & F.col("event_type").isin(CREATED, DELETED))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_facts(batch, KEYS).select(*KEYS, "cd"), facts_out, batch_id)

    run_to_end(stream, handle, f"{work_dir}/_checkpoint")
    schema = with_batch_id(StructType([f for f in _facts_schema(spark).fields if f.name in (*KEYS, "cd")]))
    state = read_batches(spark, facts_out, schema).groupBy(*KEYS).agg(F.max("cd").alias("cd"))
    mirror = state.where(F.col("cd.created")).select(
        rebase("name", src_prefix, dst_prefix).alias("name"), F.col("cd.size").alias("size"),
        F.col("cd.content_md5").alias("content_md5"), F.col("name").alias("source_name"))
    return materialize(spark, mirror, "replica", f"{work_dir}/replica/run-{uuid.uuid4().hex}",
                       sort_by=["name"])


def feed_driven_replication(spark: SparkSession, root: str, src_container: int | None = None,
                            src_prefix: str | None = None, dst_container: int | None = None,
                            dst_prefix: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Replicate a folder by replaying its change feed (by default the feed's busiest folder
    into the sibling folder ``<folder>-replica/`` of the same container)."""
    if src_container is None or src_prefix is None:
        src_container, src_prefix = busiest_feed_folder(spark, root)
    if dst_prefix is None:
        dst_prefix = src_prefix.rstrip("/") + "-replica/"
    return replicate_from_feed(spark, root, _work_dir(spark, "replication", work_dir), src_container,
                               src_prefix, src_container if dst_container is None else dst_container, dst_prefix)


FEED_DRIVEN_REPLICATION_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM change_events ORDER BY event_id, ingested_at),
pc AS (SELECT container_id FROM e GROUP BY 1 ORDER BY COUNT(*) DESC, container_id LIMIT 1),
pp AS (
  SELECT split_part(name, '/', 1) || '/' AS p FROM e
  WHERE container_id = (SELECT container_id FROM pc) AND strpos(name, '/') > 0
  GROUP BY 1 ORDER BY COUNT(*) DESC, p LIMIT 1
), st AS (
  SELECT DISTINCT ON (name) * FROM e
  WHERE container_id = (SELECT container_id FROM pc) AND starts_with(name, (SELECT p FROM pp))
    AND event_type IN ('BlobCreated', 'BlobDeleted')
  ORDER BY name, sequencer DESC
)
SELECT rtrim((SELECT p FROM pp), '/') || '-replica/' || substr(name, length((SELECT p FROM pp)) + 1) AS name,
  size, content_md5, name AS source_name
FROM st WHERE event_type = 'BlobCreated'
"""
