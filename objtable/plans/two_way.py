"""Reconciling two copies of the containers that both changed since they were last in step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.functions.timefn import instant
from objtable.sources import read_table
from objtable.sources.sinks import materialize

KEYS = ["container_id", "name"]
DEFAULT_INSTANT = "2026-03-01T00:00:00Z"
STATE = ["last_modified", "version_id", "deleted", "size", "content_md5"]


def _has(side: str) -> Column:
    return F.coalesce(~F.col(f"{side}.deleted"), F.lit(False))


def _equal(a: str, b: str) -> Column:
    """Both lack the object, are the same version, or have the same known digest."""
    same = F.col(f"{a}.version_id").eqNullSafe(F.col(f"{b}.version_id")) | F.coalesce(F.col(f"{a}.content_md5") == F.col(f"{b}.content_md5"), F.lit(False))
    return F.when(_has(a) & _has(b), same).otherwise(_has(a) == _has(b))


def reconcile(sides: DataFrame) -> DataFrame:
    """Adds the ``action`` that brings ``left`` and ``right`` in step, given the state both ``start``-ed from; null if they are.

    A change made on one side only is carried to the other. Where both sides changed, nothing is
    overwritten: that is a conflict. All three are structs of ``STATE``, null where there is no version.
    """
    from_left = F.when(_has("left"), "copy_right").otherwise("delete_right")
    from_right = F.when(_has("right"), "copy_left").otherwise("delete_left")
    action = F.when(_equal("right", "start"), from_left).when(_equal("left", "start"), from_right).otherwise("conflict")
    return sides.withColumn("action", F.when(~_equal("left", "right"), action))


def two_way_sync(spark: SparkSession, root: str, at: str = DEFAULT_INSTANT, left_path: str | None = None, right_path: str | None = None,
                 conflicts_path: str | None = None) -> DataFrame:
    """What carries each side's changes since ``at`` over to the other, and the conflicts.

    The inventory has one list of versions, so each later version is assigned to the side that
    its etag's last digit names. Both sides' inventories afterwards and the conflicts, with both
    versions, are written as tables.
    """
    state, late = F.struct(*STATE), F.col("last_modified") > instant(at)
    on_left = F.substring("etag", -1, 1).isin(*"01234567")
    latest = read_table(spark, root, "listings").groupBy(*KEYS).agg(
        F.max(F.when(~late, state)).alias("start"), F.max(F.when(late & on_left, state)).alias("left"), F.max(F.when(late & ~on_left, state)).alias("right"))
    sides = latest.select(*KEYS, "start", F.coalesce("left", "start").alias("left"), F.coalesce("right", "start").alias("right"))
    plan = materialize(spark, reconcile(sides), "two-way-plan", sort_by=KEYS)
    action = F.coalesce("action", F.lit(""))
    for side, other, path in (("left", "right", left_path), ("right", "left", right_path)):
        after = F.when(action == f"copy_{side}", F.col(other)).when(action != f"delete_{side}", F.col(side))
        kept = plan.select(*KEYS, after.alias("after")).where(_has("after")).select(*KEYS, "after.version_id", "after.last_modified", "after.size", "after.content_md5")
        materialize(spark, kept, f"{side}-inventory", path, sort_by=KEYS)
    materialize(spark, plan.where("action = 'conflict'").select(*KEYS, "left", "right"), "conflicts", conflicts_path, sort_by=KEYS)
    copied = F.when(action == "copy_right", F.col("left")).when(action == "copy_left", F.col("right"))
    return plan.where("action is not null").select(*KEYS, "action", copied["size"].alias("size"), copied["content_md5"].alias("content_md5"))


TWO_WAY_SYNC_SQL = """
WITH l AS (
  SELECT *, CASE WHEN last_modified <= TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 's' WHEN right(etag, 1) BETWEEN '0' AND '7' THEN 'l' ELSE 'r' END AS side FROM listings
), v AS (SELECT DISTINCT ON (container_id, name, side) * FROM l ORDER BY container_id, name, side, last_modified DESC, version_id DESC NULLS LAST)
, n AS (SELECT DISTINCT container_id, name FROM v)
, w AS (
  SELECT n.*, CASE WHEN NOT s.deleted THEN {'v': s.version_id, 'size': s.size, 'md5': s.content_md5} END AS s,
    CASE WHEN NOT COALESCE(l.deleted, s.deleted) THEN CASE WHEN l.name IS NULL THEN {'v': s.version_id, 'size': s.size, 'md5': s.content_md5} ELSE {'v': l.version_id, 'size': l.size, 'md5': l.content_md5} END END AS l,
    CASE WHEN NOT COALESCE(r.deleted, s.deleted) THEN CASE WHEN r.name IS NULL THEN {'v': s.version_id, 'size': s.size, 'md5': s.content_md5} ELSE {'v': r.version_id, 'size': r.size, 'md5': r.content_md5} END END AS r
  FROM n LEFT JOIN v AS s ON s.container_id = n.container_id AND s.name = n.name AND s.side = 's'
    LEFT JOIN v AS l ON l.container_id = n.container_id AND l.name = n.name AND l.side = 'l' LEFT JOIN v AS r ON r.container_id = n.container_id AND r.name = n.name AND r.side = 'r'
), q AS (
  SELECT *, (l IS NULL AND r IS NULL) OR (l IS NOT NULL AND r IS NOT NULL AND (l.v IS NOT DISTINCT FROM r.v OR COALESCE(l.md5 = r.md5, FALSE))) AS lr,
    (l IS NULL AND s IS NULL) OR (l IS NOT NULL AND s IS NOT NULL AND (l.v IS NOT DISTINCT FROM s.v OR COALESCE(l.md5 = s.md5, FALSE))) AS ls,
    (r IS NULL AND s IS NULL) OR (r IS NOT NULL AND s IS NOT NULL AND (r.v IS NOT DISTINCT FROM s.v OR COALESCE(r.md5 = s.md5, FALSE))) AS rs FROM w
), a AS (
  SELECT *, CASE WHEN rs THEN CASE WHEN l IS NULL THEN 'delete_right' ELSE 'copy_right' END
    WHEN ls THEN CASE WHEN r IS NULL THEN 'delete_left' ELSE 'copy_left' END ELSE 'conflict' END AS action FROM q WHERE NOT lr
)
SELECT container_id, name, action, CASE action WHEN 'copy_right' THEN l.size WHEN 'copy_left' THEN r.size END AS size,
  CASE action WHEN 'copy_right' THEN l.md5 WHEN 'copy_left' THEN r.md5 END AS content_md5 FROM a
"""
