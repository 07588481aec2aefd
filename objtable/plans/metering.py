"""Metering stored bytes over time, for billing.

The feed says when an object appeared, changed tier and went. Its state after an event follows
from the latest create or delete and the latest tier change so far. These are kept per object
and day first, so that an object with very many events is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from objtable.functions.timefn import instant, utc_date
from objtable.operators.feed import CREATED, DELETED, TIER_CHANGED
from objtable.sources import read_events, read_table

KEYS = ["container_id", "name"]
WINDOW = ("2026-01-01T00:00:00Z", "2026-04-01T00:00:00Z")


def _listed_starts(spark: SparkSession, root: str, created: DataFrame) -> DataFrame:
    """When objects that the feed never saw created were last modified, as events; each has when it was deleted."""
    listed = read_table(spark, root, "listings").where(F.coalesce("is_current_version", F.lit(True)) & F.col("last_modified").isNotNull())
    latest = listed.groupBy(*KEYS).agg(F.max(F.struct("last_modified", "version_id", "size", "access_tier", "deleted_at")).alias("row"))
    return latest.join(created, KEYS, "left_anti").select(*KEYS, F.lit(CREATED).alias("event_type"), F.col("row.last_modified").alias("event_time"), F.lit("").alias("sequencer"),
                                                          F.col("row.size").alias("size"), F.col("row.access_tier").alias("access_tier"), F.col("row.deleted_at").alias("ends"))


def object_states(events: DataFrame) -> DataFrame:
    """The stretches of time in which objects exist unchanged, from create, delete and tier events.

    Returns container_id, name, size, access_tier, since and until (null: still so). Events
    follow their sequencer; tier changes of absent objects have no effect.
    """
    latest = F.when(F.col("event_type").isin(CREATED, DELETED), F.struct("sequencer", (F.col("event_type") == CREATED).alias("exists"), "size", "access_tier")).alias("life")
    tier = F.when(F.col("event_type") == TIER_CHANGED, F.struct("sequencer", "access_tier")).alias("tier")
    facts = events.select(*KEYS, utc_date("event_time").alias("day"), "event_time", "sequencer", latest, tier)
    days = facts.groupBy(*KEYS, "day").agg(F.max("life").alias("life"), F.max("tier").alias("tier"), F.min(F.struct("sequencer", "event_time")).alias("first"))
    by_day = Window.partitionBy(*KEYS).orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*KEYS, "day", F.max("life").over(earlier).alias("life_before"), F.max("tier").over(earlier).alias("tier_before"), F.lead("first.event_time").over(by_day).alias("next_day"))
    inside = Window.partitionBy(*KEYS, "day").orderBy("sequencer")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    states = facts.withColumn("until", F.lead("event_time").over(inside)).withColumn("life", F.max("life").over(so_far)).withColumn("tier", F.max("tier").over(so_far)).join(days, [*KEYS, "day"])
    states = states.select(*KEYS, F.coalesce("life", "life_before").alias("life"), F.coalesce("tier", "tier_before").alias("tier"), F.col("event_time").alias("since"), F.coalesce("until", "next_day").alias("until"))
    return states.where("life.exists").select(*KEYS, "life.size", F.when(F.col("tier.sequencer") > F.col("life.sequencer"), F.col("tier.access_tier")).otherwise(F.col("life.access_tier")).alias("access_tier"), "since", "until")


def storage_byte_hours(spark: SparkSession, root: str, since: str = WINDOW[0], until: str = WINDOW[1]) -> DataFrame:
    """Per account, month and access tier: size times hours over all objects, and how many objects there were.

    Objects that the feed never saw created count from their listing: from when they were last
    modified until they were deleted. Hours are cut at month borders and at the window's ends.
    """
    events = read_events(spark, root, "event_type", "event_time", *KEYS, "sequencer", "size", "access_tier", first_delivery=True,
                         where=F.col("event_type").isin(CREATED, DELETED, TIER_CHANGED)).drop("event_id", "ingested_at")
    listed = _listed_starts(spark, root, events.where(F.col("event_type") == CREATED).select(*KEYS).distinct())
    counted = events.join(listed.select(*KEYS, F.col("event_time").alias("starts")), KEYS, "left").where("starts is null or event_time >= starts").drop("starts")
    states = object_states(counted.unionByName(listed.drop("ends"))).join(listed.where("ends is not null").select(*KEYS, "ends"), KEYS, "left")

    def micros(c: Column | str) -> Column:
        return F.unix_micros(c)

    start, end = F.greatest("since", instant(since)), F.least("until", "ends", instant(until))
    spans = states.select(*KEYS, F.coalesce("size", F.lit(0)).alias("size"), "access_tier", start.alias("since"), end.alias("until")).where("since < until")
    month = F.explode(F.sequence(F.trunc(utc_date("since"), "month"), F.trunc(utc_date("until"), "month"), F.expr("interval 1 month"))).alias("month")
    spans = spans.select("*", month)

    def border(date: Column) -> Column:
        return F.unix_date(date).cast("long") * 86_400_000_000

    spent = F.least(micros("until"), border(F.add_months("month", 1))) - F.greatest(micros("since"), border(F.col("month")))
    per_object = spans.withColumn("spent", spent).where("spent > 0").groupBy(*KEYS, "month", "access_tier").agg(F.sum(F.col("size") * (F.col("spent") / 3.6e9)).alias("byte_hours"))
    owners = read_table(spark, root, "containers").select("container_id", "account_id").where("account_id is not null").dropDuplicates(["container_id"])
    return per_object.join(owners, "container_id").groupBy("account_id", "month", "access_tier").agg(F.sum("byte_hours").alias("byte_hours"), F.count("*").alias("n_objects"))


STORAGE_BYTE_HOURS_SQL = """
WITH f AS (SELECT DISTINCT ON (event_id) * FROM change_events ORDER BY event_id, ingested_at)
, e AS (SELECT container_id, name, event_type, event_time, sequencer, size, access_tier FROM f WHERE event_type IN ('BlobCreated', 'BlobDeleted', 'BlobTierChanged'))
, l AS (
  SELECT DISTINCT ON (container_id, name) container_id, name, last_modified, size, access_tier, deleted_at FROM listings
  WHERE COALESCE(is_current_version, TRUE) AND last_modified IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM e WHERE e.container_id = listings.container_id AND e.name = listings.name AND event_type = 'BlobCreated')
  ORDER BY container_id, name, last_modified DESC, version_id DESC NULLS LAST
), a AS (
  SELECT e.*, CAST(NULL AS TIMESTAMPTZ) AS ends FROM e LEFT JOIN l USING (container_id, name) WHERE l.name IS NULL
  UNION ALL SELECT e.*, l.deleted_at FROM e JOIN l USING (container_id, name) WHERE e.event_time >= l.last_modified
  UNION ALL SELECT container_id, name, 'BlobCreated', last_modified, '', size, access_tier, deleted_at FROM l
), g AS (
  SELECT *, COUNT(*) FILTER (event_type <> 'BlobTierChanged') OVER w AS life, LEAD(event_time) OVER (PARTITION BY container_id, name ORDER BY sequencer) AS until
  FROM a WINDOW w AS (PARTITION BY container_id, name ORDER BY sequencer)
), s AS (
  SELECT container_id, name, event_time, until, ends, FIRST_VALUE(event_type) OVER w AS began, FIRST_VALUE(size) OVER w AS size, access_tier
  FROM g WHERE life > 0 WINDOW w AS (PARTITION BY container_id, name, life ORDER BY sequencer)
), t AS (
  SELECT container_id, name, COALESCE(size, 0) AS size, access_tier, GREATEST(event_time, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS since,
    LEAST(COALESCE(until, TIMESTAMPTZ '2026-04-01 00:00:00+00'), COALESCE(ends, TIMESTAMPTZ '2026-04-01 00:00:00+00'), TIMESTAMPTZ '2026-04-01 00:00:00+00') AS until
  FROM s WHERE began = 'BlobCreated'
), m AS (
  SELECT t.*, b.month, epoch_us(LEAST(until, b.month + INTERVAL 1 MONTH)) - epoch_us(GREATEST(since, b.month)) AS spent
  FROM t CROSS JOIN (SELECT UNNEST([TIMESTAMPTZ '2026-01-01 00:00:00+00', TIMESTAMPTZ '2026-02-01 00:00:00+00', TIMESTAMPTZ '2026-03-01 00:00:00+00']) AS month) b
)
SELECT account_id, CAST(month AS DATE) AS month, access_tier, SUM(size * (spent / 3.6e9)) AS byte_hours, COUNT(DISTINCT (container_id, name)) AS n_objects
FROM m JOIN containers USING (container_id) WHERE spent > 0 AND account_id IS NOT NULL GROUP BY 1, 2, 3
"""
