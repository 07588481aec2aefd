"""Planning a restore: what it takes to bring every container back to an earlier instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.functions.timefn import instant
from objtable.operators.feed import CREATED, DELETED
from objtable.sources import read_events, read_table
from objtable.sources.sinks import materialize

KEYS = ["container_id", "name"]
DEFAULT_INSTANT = "2026-03-01T00:00:00Z"


def saved_copies(spark: SparkSession, root: str, at: str) -> DataFrame:
    """Per name the listed version, deleted or not, that was modified last by ``at``: what a restore can read."""
    listed = read_table(spark, root, "listings").where(F.col("last_modified") <= instant(at))
    latest = listed.groupBy(*KEYS).agg(F.max(F.struct("last_modified", "version_id", "size", "content_md5")).alias("saved"))
    return latest.select(*KEYS, "saved")


def changed_names(spark: SparkSession, root: str, at: str) -> DataFrame:
    """Names with events after ``at``: their first event, the last one by then (``then``) and the last one (``now``)."""
    events = read_events(spark, root, "event_type", "event_time", *KEYS, "sequencer", "content_md5", first_delivery=True, where=F.col("event_type").isin(CREATED, DELETED))
    event = F.struct("sequencer", (F.col("event_type") == CREATED).alias("exists"), "content_md5")
    late = F.col("event_time") > instant(at)
    return events.groupBy(*KEYS).agg(F.min(event).alias("first"), F.max(F.when(~late, event)).alias("then"), F.max(event).alias("now"), F.max(late).alias("changed")).where("changed").drop("changed")


def point_in_time_restore(spark: SparkSession, root: str, at: str = DEFAULT_INSTANT, output_path: str | None = None, lost_path: str | None = None) -> DataFrame:
    """The action that brings each name changed since ``at`` back to its state then.

    ``remove``: it exists only now. ``restore``: it existed and is gone or has other content;
    version_id and size name the saved copy to restore. ``lost``: the same, but no saved copy
    has that content. Contents whose digest is unknown count as changed, and a saved copy
    without one as fit. The plan is written as a table, lost objects also as one of their own.
    """
    named = changed_names(spark, root, at).join(saved_copies(spark, root, at), KEYS, "left")
    saved, then, now = F.col("saved"), F.col("then"), F.col("now")
    existed = F.when(then.isNotNull(), then["exists"]).otherwise(saved.isNotNull() | ~F.col("first.exists"))
    digest = F.when(then.isNotNull(), then["content_md5"]).otherwise(saved["content_md5"])
    same = F.coalesce(digest == now["content_md5"], F.lit(False))
    readable = saved.isNotNull() & F.coalesce(saved["content_md5"] == digest, F.lit(True))
    action = (F.when(~existed & now["exists"], "remove").when(existed & ~(now["exists"] & same), F.when(readable, "restore").otherwise("lost")))
    plan = named.select(*KEYS, action.alias("action"), "saved").where("action is not null").select(
        *KEYS, "action", *[F.when(F.col("action") == "restore", saved[c]).alias(c) for c in ("version_id", "size")])
    plan = materialize(spark, plan, "restore-plan", output_path, sort_by=KEYS)
    materialize(spark, plan.where("action = 'lost'").select(KEYS), "lost-objects", lost_path, sort_by=KEYS)
    return plan


POINT_IN_TIME_RESTORE_SQL = """
WITH f AS (SELECT DISTINCT ON (event_id) * FROM change_events ORDER BY event_id, ingested_at)
, e AS (SELECT *, event_type = 'BlobCreated' AS made, event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00' AS early FROM f WHERE event_type IN ('BlobCreated', 'BlobDeleted'))
, k AS (
  SELECT container_id, name, ARG_MIN(made, sequencer) AS first_made, COUNT(*) FILTER (early) AS n_early, ARG_MAX(made, sequencer) FILTER (early) AS made_then,
    ARG_MAX({'d': content_md5}, sequencer) FILTER (early) AS then_digest, ARG_MAX(made, sequencer) AS made_now, ARG_MAX({'d': content_md5}, sequencer) AS now_digest
  FROM e GROUP BY 1, 2 HAVING COUNT(*) FILTER (NOT early) > 0
), s AS (
  SELECT DISTINCT ON (container_id, name) container_id, name, version_id, size, content_md5, TRUE AS saved FROM listings
  WHERE last_modified <= TIMESTAMPTZ '2026-03-01 00:00:00+00' ORDER BY container_id, name, last_modified DESC, version_id DESC NULLS LAST
), j AS (
  SELECT k.*, s.version_id, s.size, s.content_md5 AS copy_digest, COALESCE(s.saved, FALSE) AS saved,
    CASE WHEN n_early > 0 THEN made_then ELSE COALESCE(s.saved, FALSE) OR NOT first_made END AS existed,
    CASE WHEN n_early > 0 THEN then_digest.d ELSE s.content_md5 END AS digest
  FROM k LEFT JOIN s USING (container_id, name)
), a AS (
  SELECT *, CASE WHEN NOT existed AND made_now THEN 'remove'
    WHEN existed AND (NOT made_now OR digest IS NULL OR now_digest.d IS NULL OR digest <> now_digest.d)
      THEN CASE WHEN saved AND (copy_digest IS NULL OR digest IS NULL OR copy_digest = digest) THEN 'restore' ELSE 'lost' END END AS action FROM j
)
SELECT container_id, name, action, CASE WHEN action = 'restore' THEN version_id END AS version_id, CASE WHEN action = 'restore' THEN size END AS size
FROM a WHERE action IS NOT NULL
"""
