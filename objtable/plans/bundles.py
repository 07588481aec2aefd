"""Packing small objects into large bundles, with an index that finds each one again.

Objects stand in one global order, by container, name and version. Where an object begins is
the running total of all bytes before it. Tasks sort neighbouring ranges and total them; the
totals of whole ranges, a row each, then shift every object into place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from objtable.plans.payloads import _LATEST_SQL, IDENTITY, latest_payloads
from objtable.sources.sinks import materialize


def with_starts(spark: SparkSession, objects: DataFrame) -> DataFrame:
    """``objects`` (identity, content) with length and start, the bytes of all objects before."""
    ranges = materialize(spark, objects.repartitionByRange(*IDENTITY).sortWithinPartitions(*IDENTITY).select(
        *IDENTITY, "content", F.octet_length("content").cast("long").alias("length"), F.spark_partition_id().alias("range")), "sorted-objects")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.groupBy("range").agg(F.sum("length").alias("total")).select("range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shift"))
    inside = Window.partitionBy("range").orderBy(*IDENTITY).rowsBetween(Window.unboundedPreceding, -1)
    return ranges.withColumn("start", F.coalesce(F.sum("length").over(inside), F.lit(0))).join(shifts, "range").withColumn(
        "start", F.col("start") + F.col("shift")).drop("range", "shift")


def unreadable_objects(index: DataFrame, bundles: DataFrame) -> DataFrame:
    """Rows of ``index`` (bundle, offset, length, digest) whose bytes in ``bundles`` (bundle, content) aren't the object's."""
    entries = index.groupBy("bundle").agg(F.collect_list(F.struct(*IDENTITY, "offset", "length", "digest")).alias("entries"))
    cut = entries.join(bundles.select("bundle", "content"), "bundle", "left").select("bundle", "content", F.explode("entries").alias("entry")).select("bundle", "entry.*", F.expr(
        "substring(content, cast(entry.offset + 1 as int), cast(entry.length as int))").alias("found"))
    return cut.where(~F.sha2("found", 256).eqNullSafe(F.col("digest"))).drop("found")


def small_object_bundles(spark: SparkSession, root: str, bundle_bytes: int = 1 << 20, bundles_path: str | None = None, index_path: str | None = None) -> DataFrame:
    """Write the latest payload of every object into bundles of about ``bundle_bytes``, and return the index.

    An object belongs to the bundle in which it begins, so a bundle may be longer by a part of
    its last object. The index names an object's bundle, offset and length, and the bundle's
    SHA-256. Every object is read back from the written bundles; a difference raises ``RuntimeError``.
    Both paths must not exist yet; left out, new folders in the cluster's shared one are used.
    """
    placed = with_starts(spark, latest_payloads(spark, root)).withColumn("bundle", F.floor(F.col("start") / bundle_bytes))
    grouped = placed.groupBy("bundle").agg(F.min("start").alias("first"), F.array_sort(F.collect_list(F.struct("start", "length", *IDENTITY, "content"))).alias("objects"))
    whole = F.unhex(F.array_join(F.transform("objects", lambda o: F.hex(o["content"])), ""))
    entries = F.transform("objects", lambda o: F.struct(*[o[c].alias(c) for c in IDENTITY], (o["start"] - F.col("first")).alias("offset"), o["length"].alias("length"), F.sha2(o["content"], 256).alias("digest")))
    written = materialize(spark, grouped.select("bundle", whole.alias("content"), entries.alias("entries")), "bundles", bundles_path)
    index = written.select("bundle", F.sha2("content", 256).alias("bundle_sha256"), F.explode("entries").alias("entry")).select("bundle", "bundle_sha256", "entry.*")
    index = materialize(spark, index.select(*IDENTITY, "bundle", "offset", "length", "bundle_sha256", "digest"), "bundle-index", index_path, sort_by=IDENTITY)
    bad = unreadable_objects(index, written).count()
    if bad:
        raise RuntimeError(f"{bad} objects can't be read back from their bundles")
    return index.drop("digest")


SMALL_OBJECT_BUNDLES_SQL = _LATEST_SQL + """
, s AS (
  SELECT *, CAST(octet_length(content) AS BIGINT) AS length, COALESCE(SUM(octet_length(content)) OVER (
    ORDER BY container_id, encode(name), encode(version_id) NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM p
), b AS (SELECT *, CAST(start // 1048576 AS BIGINT) AS bundle FROM s)
, h AS (SELECT bundle, MIN(start) AS first, sha256(unhex(string_agg(hex(content), '' ORDER BY start, length))) AS bundle_sha256 FROM b GROUP BY 1)
SELECT container_id, name, version_id, bundle, CAST(start - first AS BIGINT) AS "offset", length, bundle_sha256
FROM b JOIN h USING (bundle)
"""
