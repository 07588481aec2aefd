"""Arranging bulk commands in waves whose commands can run side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.functions.paths import folder_prefixes
from objtable.plans.transfers import MOVING, VALIDATION_SQL, valid_requests
from objtable.session import scratch_path
from objtable.sources.sinks import materialize, write_new_table


def touched_regions(commands: DataFrame) -> DataFrame:
    """What each command reads or changes: a folder (``is_name`` false) or one name of a container."""
    moving, changes_source = F.col("verb").isin(*MOVING), F.col("verb").isin("mv", "rm")
    place = [F.struct("submitted_at", "request_id").alias("place")]
    targets = commands.where(moving).select(*place, F.col("dst_container_id").alias("container_id"), F.col("dst_prefix").alias("path"), F.lit(False).alias("is_name"), F.lit(True).alias("changes"))
    sources = commands.where("src_prefix is not null").select(*place, F.col("src_container_id").alias("container_id"), F.col("src_prefix").alias("path"), F.lit(False).alias("is_name"), changes_source.alias("changes"))
    names = commands.where("src_prefix is null").select(*place, F.col("src_container_id").alias("container_id"), F.explode("keys").alias("path"), F.lit(True).alias("is_name"), F.lit(True).alias("changes"))
    return targets.unionByName(sources).unionByName(names.where("path is not null"))


def clashes(regions: DataFrame) -> DataFrame:
    """Pairs (``later``, ``earlier``) of commands of which one changes what the other reads or changes.

    Two regions overlap if one holds the other, so every region is joined, by equality, with
    those at its own path and at the folders above it.
    """
    here, folder = F.struct("path", "is_name"), F.lit(False).alias("is_name")
    above = F.transform(folder_prefixes("path"), lambda path: F.struct(path.alias("path"), folder))
    inner = regions.select("container_id", F.explode(F.array_union(F.array(here), above)).alias("region"), F.col("place").alias("a"), F.col("changes").alias("a_changes"))
    outer = regions.select("container_id", here.alias("region"), F.col("place").alias("b"), F.col("changes").alias("b_changes"))
    pairs = inner.join(outer, ["container_id", "region"]).where((F.col("a") != F.col("b")) & (F.col("a_changes") | F.col("b_changes")))
    return pairs.select(F.greatest("a", "b")["request_id"].alias("later"), F.least("a", "b")["request_id"].alias("earlier")).distinct()


def transfer_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Per command that would change the store: how many earlier ones it clashes with, and its wave.

    A command's wave is one after the latest wave it clashes with, so the commands of a wave can
    run in any order or at once, and the waves in turn do what all commands in order do. Waves
    are found one after another: whatever clashes with a command of one wave comes after it. That takes
    as many short steps as running the schedule will.
    """
    commands = materialize(spark, valid_requests(spark, root).where(F.col("verb").isin("cp", "mv", "rm", "sync") & ~F.col("dry_run")), "scheduled")
    links = materialize(spark, clashes(touched_regions(commands)), "clashes")
    folder, wave = scratch_path(spark, "waves"), 1
    reached = commands.select("request_id")
    while wave == 1 or not reached.isEmpty():
        reached = spark.read.schema(reached.schema).parquet(write_new_table(reached, f"{folder}/wave={wave}"))
        reached = links.join(reached, links["earlier"] == reached["request_id"], "left_semi").select(F.col("later").alias("request_id")).distinct()
        wave += 1
    waves = spark.read.schema("request_id long, wave long").parquet(folder).groupBy("request_id").agg(F.max("wave").alias("wave"))
    counts = links.groupBy(F.col("later").alias("request_id")).agg(F.count("*").alias("n"))
    return commands.select("request_id", "verb").join(counts, "request_id", "left").join(waves, "request_id").select(
        "request_id", "verb", F.coalesce("n", F.lit(0)).alias("n_clashes"), "wave")


TRANSFER_SCHEDULE_SQL = VALIDATION_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, v AS (SELECT *, ROW_NUMBER() OVER (ORDER BY submitted_at, request_id) AS i FROM c WHERE reason IS NULL AND v <> 'ls' AND NOT dry_run)
, g AS (
  SELECT i, dst_container_id AS container_id, dst_prefix AS path, FALSE AS is_name, TRUE AS changes FROM v WHERE v IN ('cp', 'mv', 'sync')
  UNION ALL SELECT i, src_container_id, src_prefix, FALSE, v IN ('mv', 'rm') FROM v WHERE src_prefix IS NOT NULL
  UNION ALL SELECT i, src_container_id, path, TRUE, TRUE FROM (SELECT i, src_container_id, UNNEST(keys) AS path FROM v WHERE src_prefix IS NULL) WHERE path IS NOT NULL
), l AS (
  SELECT DISTINCT a.i AS later, b.i AS earlier FROM g AS a JOIN g AS b ON a.container_id = b.container_id AND a.i > b.i AND (a.changes OR b.changes)
    AND ((NOT a.is_name AND starts_with(b.path, a.path)) OR (NOT b.is_name AND starts_with(a.path, b.path)) OR (a.is_name AND b.is_name AND a.path = b.path))
), w AS (SELECT i, 1 AS wave FROM v UNION SELECT l.later, w.wave + 1 FROM w JOIN l ON l.earlier = w.i)
SELECT v.request_id, v.v AS verb, (SELECT COUNT(*) FROM l WHERE l.later = v.i) AS n_clashes, (SELECT MAX(wave) FROM w WHERE w.i = v.i) AS wave FROM v
"""
