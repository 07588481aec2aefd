"""Change-feed jobs: growth, lateness, tier audits, time travel, drift and copy lineage.

Redeliveries share an ``event_id`` and count once
(:func:`objtable.sources.read_events`). Object state is folded from the
feed with :mod:`objtable.operators.feed`: one aggregate per object key, no
sort of the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from objtable.functions.timefn import instant, utc_date
from objtable.operators.feed import (
    CREATED,
    DELETED,
    TIER_CHANGED,
    copy_parents,
    fold_state,
    follow_chains,
    latest_facts,
)
from objtable.sources import read_current_objects, read_events, read_table

KEYS = ["container_id", "name"]
DEFAULT_AS_OF = "2026-03-01T00:00:00Z"

EVENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM change_events)
"""


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def daily_storage_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per container and UTC day: objects created and deleted, bytes written, running net count.

    The running sum is a window over one row per (container, day).
    """
    events = read_events(spark, root, "event_type", "event_time", "container_id", "size")
    t = F.col("event_type")
    daily = events.groupBy("container_id", utc_date("event_time").alias("day")).agg(
        _count_if(t == CREATED).alias("n_created"),
        F.coalesce(F.sum(F.when(t == CREATED, F.col("size"))), F.lit(0)).cast("long").alias("bytes_created"),
        _count_if(t == DELETED).alias("n_deleted"),
    ).withColumn("net_objects", F.col("n_created") - F.col("n_deleted"))
    w = Window.partitionBy("container_id").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_net", F.sum("net_objects").over(w).cast("long"))


DAILY_STORAGE_GROWTH_SQL = EVENTS_SQL + """
, d AS (
  SELECT container_id, CAST(timezone('UTC', event_time) AS DATE) AS day,
    COUNT(*) FILTER (WHERE event_type = 'BlobCreated') AS n_created,
    CAST(COALESCE(SUM(size) FILTER (WHERE event_type = 'BlobCreated'), 0) AS BIGINT) AS bytes_created,
    COUNT(*) FILTER (WHERE event_type = 'BlobDeleted') AS n_deleted
  FROM e GROUP BY 1, 2
)
SELECT *, n_created - n_deleted AS net_objects,
  CAST(SUM(n_created - n_deleted) OVER (PARTITION BY container_id ORDER BY day) AS BIGINT) AS cumulative_net
FROM d
"""


def feed_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per container and UTC day of the event: events more than an hour late and the worst delay."""
    events = read_events(spark, root, "event_time", "container_id", first_delivery=True)
    delay = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    return events.groupBy("container_id", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        _count_if(delay > F.lit(3_600_000_000)).alias("n_late"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"))


FEED_LATE_ARRIVALS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM change_events ORDER BY event_id, ingested_at)
SELECT container_id, CAST(timezone('UTC', event_time) AS DATE) AS day, COUNT(*) AS n_events,
  COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_time) > 3600000000) AS n_late,
  CAST(floor(MAX(epoch_us(ingested_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM e GROUP BY 1, 2
"""


def tier_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per container and target tier: tier changes, objects changed, and objects changed repeatedly."""
    events = read_events(spark, root, "event_type", "container_id", "name", "access_tier",
                         first_delivery=True, where=F.col("event_type") == TIER_CHANGED) \
        .where(F.col("access_tier").isNotNull())
    per_target = events.groupBy("container_id", "access_tier", "name").agg(F.count(F.lit(1)).alias("n"))
    per_name = per_target.groupBy("container_id", "name").agg(F.sum("n").alias("total"))
    return per_target.join(per_name, KEYS).groupBy("container_id", "access_tier").agg(
        F.sum("n").cast("long").alias("n_changes"), F.count(F.lit(1)).alias("n_objects"),
        _count_if(F.col("total") > 1).alias("n_repeat_objects"))


TIER_CHANGE_AUDIT_SQL = EVENTS_SQL + """
, t AS (SELECT * FROM e WHERE event_type = 'BlobTierChanged' AND access_tier IS NOT NULL)
, n AS (SELECT container_id, name, COUNT(*) AS total FROM t GROUP BY 1, 2)
SELECT t.container_id, t.access_tier, COUNT(*) AS n_changes, COUNT(DISTINCT t.name) AS n_objects,
  COUNT(DISTINCT t.name) FILTER (WHERE n.total > 1) AS n_repeat_objects
FROM t JOIN n USING (container_id, name) GROUP BY 1, 2
"""


def feed_state_as_of(spark: SparkSession, root: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    """The objects that existed at instant ``at`` according to the feed, and their state then.

    Event time decides, not arrival, so late events count.
    """
    events = read_events(spark, root, "event_type", "event_time", "container_id", "name", "sequencer",
                         "size", "content_md5", "access_tier", first_delivery=True,
                         where=F.col("event_time") <= instant(at))
    state = fold_state(latest_facts(events, KEYS), KEYS)
    return state.select(*KEYS, "size", "content_md5", "access_tier", "created_at")


FEED_STATE_AS_OF_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM change_events WHERE event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
, cd AS (
  SELECT DISTINCT ON (container_id, name) * FROM e WHERE event_type IN ('BlobCreated', 'BlobDeleted')
  ORDER BY container_id, name, sequencer DESC
), tc AS (
  SELECT DISTINCT ON (container_id, name) container_id, name, sequencer, access_tier FROM e
  WHERE event_type = 'BlobTierChanged' ORDER BY container_id, name, sequencer DESC
)
SELECT cd.container_id, cd.name, cd.size, cd.content_md5,
  CASE WHEN tc.sequencer > cd.sequencer THEN tc.access_tier ELSE cd.access_tier END AS access_tier,
  cd.event_time AS created_at
FROM cd LEFT JOIN tc USING (container_id, name) WHERE cd.event_type = 'BlobCreated'
"""


def listing_feed_drift(spark: SparkSession, root: str) -> DataFrame:
    """Objects on which the inventory and the feed folded up to listing time disagree.

    Each container's listing time is a small per-container table, joined to
    the events before the fold so each container is folded only up to it.
    """
    listed = read_table(spark, root, "listings").groupBy("container_id") \
        .agg(F.max("listed_at").alias("listed_at"))
    events = read_events(spark, root, "event_type", "event_time", "container_id", "name", "sequencer",
                         "size", "content_md5", "access_tier", first_delivery=True,
                         where=F.col("event_type").isin(CREATED, DELETED)) \
        .join(listed, "container_id").where(F.col("event_time") <= F.col("listed_at"))
    facts = latest_facts(events, KEYS).select(
        *KEYS, F.col("cd.created").alias("in_feed"), F.col("cd.size").alias("feed_size"),
        F.col("cd.content_md5").alias("feed_md5"))
    objects = read_current_objects(spark, root, "size", "content_md5").select(
        *KEYS, F.lit(True).alias("in_listing"), F.col("size").alias("list_size"),
        F.col("content_md5").alias("list_md5"))
    joined = facts.join(objects, KEYS, "left")
    listed_ = F.coalesce(F.col("in_listing"), F.lit(False))
    kind = (
        F.when(F.col("in_feed") & ~listed_, "missing_in_listing")
        .when(~F.col("in_feed") & listed_, "deleted_in_feed")
        .when(F.col("in_feed") & listed_ & (F.col("feed_size") != F.col("list_size")), "size_differs")
        .when(F.col("in_feed") & listed_ & F.col("feed_md5").isNotNull() & F.col("list_md5").isNotNull()
              & (F.col("feed_md5") != F.col("list_md5")), "md5_differs")
    )
    return joined.select(*KEYS, kind.alias("kind")).where(F.col("kind").isNotNull())


LISTING_FEED_DRIFT_SQL = EVENTS_SQL + """
, la AS (SELECT container_id, MAX(listed_at) AS listed_at FROM listings GROUP BY 1)
, st AS (
  SELECT DISTINCT ON (container_id, name) e.* FROM e JOIN la USING (container_id)
  WHERE e.event_time <= la.listed_at AND e.event_type IN ('BlobCreated', 'BlobDeleted')
  ORDER BY container_id, name, sequencer DESC
), cur AS (
  SELECT DISTINCT ON (container_id, name, version_id) *
  FROM listings WHERE NOT deleted AND COALESCE(is_current_version, TRUE)
), j AS (
  SELECT st.container_id, st.name, st.event_type = 'BlobCreated' AS fe, st.size AS fs, st.content_md5 AS fm,
         cur.name IS NOT NULL AS le, cur.size AS ls, cur.content_md5 AS lm
  FROM st LEFT JOIN cur ON cur.container_id = st.container_id AND cur.name = st.name
), k AS (
  SELECT container_id, name, CASE
    WHEN fe AND NOT le THEN 'missing_in_listing'
    WHEN NOT fe AND le THEN 'deleted_in_feed'
    WHEN fe AND le AND fs <> ls THEN 'size_differs'
    WHEN fe AND le AND fm IS NOT NULL AND lm IS NOT NULL AND fm <> lm THEN 'md5_differs' END AS kind
  FROM j
)
SELECT * FROM k WHERE kind IS NOT NULL
"""


def copy_lineage(spark: SparkSession, root: str) -> DataFrame:
    """For every object created by a server-side copy, the original source and the hops to it."""
    events = read_events(spark, root, "event_type", "container_id", "name", "sequencer",
                         "copy_source_container_id", "copy_source_name")
    return follow_chains(copy_parents(events))


COPY_LINEAGE_SQL = EVENTS_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, lc AS (
  SELECT DISTINCT ON (container_id, name) container_id, name, copy_source_container_id AS pc, copy_source_name AS pn
  FROM e WHERE event_type = 'BlobCreated' ORDER BY container_id, name, sequencer DESC
), p AS (SELECT * FROM lc WHERE pn IS NOT NULL)
, walk AS (
  SELECT container_id AS sc, name AS sn, pc AS cc, pn AS cn, 1 AS hops,
         [{'c': container_id, 'n': name}, {'c': pc, 'n': pn}] AS seen, FALSE AS stop
  FROM p
  UNION ALL
  SELECT w.sc, w.sn,
    CASE WHEN p.pn IS NOT NULL AND NOT list_contains(w.seen, {'c': p.pc, 'n': p.pn}) THEN p.pc ELSE w.cc END,
    CASE WHEN p.pn IS NOT NULL AND NOT list_contains(w.seen, {'c': p.pc, 'n': p.pn}) THEN p.pn ELSE w.cn END,
    CASE WHEN p.pn IS NOT NULL AND NOT list_contains(w.seen, {'c': p.pc, 'n': p.pn}) THEN w.hops + 1 ELSE w.hops END,
    list_append(w.seen, {'c': p.pc, 'n': p.pn}),
    NOT (p.pn IS NOT NULL AND NOT list_contains(w.seen, {'c': p.pc, 'n': p.pn}))
  FROM walk w LEFT JOIN p ON p.container_id = w.cc AND p.name = w.cn
  WHERE NOT w.stop
)
SELECT sc AS container_id, sn AS name, cc AS root_container_id, cn AS root_name, CAST(hops AS INTEGER) AS hops
FROM walk WHERE stop
"""
