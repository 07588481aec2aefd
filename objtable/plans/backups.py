"""Daily incremental backups from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from objtable.functions.timefn import utc_date
from objtable.operators.feed import CREATED, DELETED
from objtable.sources import read_events
from objtable.sources.sinks import materialize

KEYS = ["container_id", "name"]
COLUMNS = ["day", *KEYS, "action", "size", "content_md5", "stored_day"]


def changed_days(events: DataFrame) -> DataFrame:
    """Per object the days that end in another state than the day before, with the new state.

    Late events may carry a small sequencer, so a day's end state is the greatest one so far, not
    that of the day's last event. The windows order an object's active days, not its events.
    """
    state = F.struct("sequencer", (F.col("event_type") == CREATED).alias("exists"), "size", "content_md5")
    days = events.groupBy(*KEYS, utc_date("event_time").alias("day")).agg(F.max(state).alias("latest"))
    by_day = Window.partitionBy(*KEYS).orderBy("day")
    ends = days.withColumn("now", F.max("latest").over(by_day.rowsBetween(Window.unboundedPreceding, 0))).withColumn("before", F.lag("now").over(by_day))
    existed, same_event = F.coalesce("before.exists", F.lit(False)), F.col("before.sequencer") == F.col("now.sequencer")
    same_content = (F.col("before.size") == F.col("now.size")) & (F.col("before.content_md5") == F.col("now.content_md5"))
    equal = F.when(existed & F.col("now.exists"), F.coalesce(same_event | same_content, F.lit(False))).otherwise(existed == F.col("now.exists"))
    return ends.where(~equal).select("day", *KEYS, "now.exists", *[F.when(F.col("now.exists"), F.col(f"now.{c}")).alias(c) for c in ("size", "content_md5")])


def restored(backups: DataFrame, day: str | Column) -> DataFrame:
    """The objects that existed at the end of a day, from the backup sets up to it."""
    latest = backups.where(F.col("day") <= day).groupBy(*KEYS).agg(F.max(F.struct("day", "action", "size", "content_md5", "stored_day")).alias("last"))
    return latest.where("last.action != 'drop'").select(*KEYS, "last.size", "last.content_md5", "last.stored_day")


def incremental_backups(spark: SparkSession, root: str, restore_day: str = "2026-03-01", output_path: str | None = None, restored_path: str | None = None) -> DataFrame:
    """What each day's backup set stores, links to content stored before, or drops.

    Content counts as stored before if an earlier row has the same known size and digest; its
    first row stores it. Sets are written one folder a day, and the objects as of the end of
    ``restore_day`` are restored from them to a table of their own.
    """
    events = read_events(spark, root, "event_type", "event_time", *KEYS, "sequencer", "size", "content_md5", first_delivery=True, where=F.col("event_type").isin(CREATED, DELETED))
    changes = materialize(spark, changed_days(events), "changed-days")
    firsts = changes.where("exists and size is not null and content_md5 is not null").groupBy("size", "content_md5").agg(F.min(F.struct("day", *KEYS)).alias("first"))
    linked = F.col("first") != F.struct("day", *KEYS)
    action = F.when(~F.col("exists"), "drop").when(linked, "link").otherwise("store")
    stored_day = F.when(F.col("exists"), F.coalesce("first.day", "day"))
    sets = changes.join(firsts, ["size", "content_md5"], "left").select("day", *KEYS, action.alias("action"), "size", "content_md5", stored_day.alias("stored_day"))
    backups = materialize(spark, sets.hint("rebalance", "day"), "backups", output_path, partition_by=["day"], sort_by=["day", *KEYS]).select(COLUMNS)
    materialize(spark, restored(backups, F.lit(restore_day).cast("date")), "restored", restored_path, sort_by=KEYS)
    return backups


INCREMENTAL_BACKUPS_SQL = """
WITH f AS (SELECT DISTINCT ON (event_id) * FROM change_events ORDER BY event_id, ingested_at)
, e AS (SELECT *, CAST(event_time AS DATE) AS day FROM f WHERE event_type IN ('BlobCreated', 'BlobDeleted'))
, k AS (SELECT DISTINCT container_id, name, day FROM e)
, s AS (
  SELECT k.container_id, k.name, k.day, ARG_MAX({'seq': e.sequencer, 'made': e.event_type = 'BlobCreated', 'size': e.size, 'md5': e.content_md5}, e.sequencer) AS s
  FROM k JOIN e ON e.container_id = k.container_id AND e.name = k.name AND e.day <= k.day GROUP BY ALL
), p AS (SELECT *, LAG(s) OVER (PARTITION BY container_id, name ORDER BY day) AS b FROM s)
, c AS (
  SELECT day, container_id, name, s.made AS made, CASE WHEN s.made THEN s.size END AS size, CASE WHEN s.made THEN s.md5 END AS content_md5 FROM p
  WHERE CASE WHEN s.made AND COALESCE(b.made, FALSE) THEN NOT (s.seq = b.seq OR COALESCE(s.size = b.size AND s.md5 = b.md5, FALSE)) ELSE s.made <> COALESCE(b.made, FALSE) END
), r AS (
  SELECT *, ROW_NUMBER() OVER w AS i, FIRST_VALUE(day) OVER w AS first_day FROM c WINDOW w AS (PARTITION BY made, size, content_md5 ORDER BY day, container_id, name)
), a AS (SELECT *, CASE WHEN NOT made THEN 'drop' WHEN i > 1 AND size IS NOT NULL AND content_md5 IS NOT NULL THEN 'link' ELSE 'store' END AS action FROM r)
SELECT day, container_id, name, action, size, content_md5, CASE action WHEN 'link' THEN first_day WHEN 'store' THEN day END AS stored_day FROM a
"""
