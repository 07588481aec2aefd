"""Jobs over the tree of folders: what changed since an instant, and where reads concentrate."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_CEILING, Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.functions.paths import folder_prefixes
from objtable.functions.timefn import instant
from objtable.plans.access_log import is_named_read
from objtable.sources import read_requests, read_table
from objtable.sources.sinks import materialize
from objtable.sources.tables import is_current

KEYS = ["container_id", "name"]
DEFAULT_INSTANT = "2026-03-01T00:00:00Z"
_MAX_LEN = 2**31 - 1


def all_folders(name: str = "name") -> Column:
    """The folders that hold a name, the whole container ('') first."""
    return F.concat(F.array(F.lit("")), folder_prefixes(name))


def parent_of_folder(folder: str) -> Column:
    """The folder right above one that ends in '/'; null for the whole container."""
    path = F.col(folder).substr(F.lit(1), F.length(folder) - 1)
    above = path.substr(F.lit(1), F.length(path) - F.length(F.substring_index(path, "/", -1)))
    return F.when(F.col(folder) != "", above)


def contents_then_and_now(listings: DataFrame, at: str) -> DataFrame:
    """Per name what identifies its content at ``at`` (``then``) and in the listing (``now``); null where absent.

    That is the MD5 digest or, where the store claims none, the listed version itself, so
    unknown contents equal only themselves.
    """
    early = F.col("last_modified") <= instant(at)
    version = F.struct("last_modified", "version_id", "deleted_at", "content_md5")
    latest = listings.where(early | is_current()).groupBy(*KEYS).agg(
        F.max(F.when(early, version)).alias("old"), F.max(F.when(is_current(), version)).alias("new"))

    def content(side: str) -> Column:
        unknown = F.concat(F.lit("unlisted/"), F.col("container_id"), F.lit("/"), F.coalesce(f"{side}.version_id", F.lit("")), F.lit("/"), "name")
        return F.coalesce(f"{side}.content_md5", unknown)

    gone = F.coalesce(F.col("old.deleted_at") <= instant(at), F.lit(False))
    return latest.select(*KEYS, F.when(F.col("old").isNotNull() & ~gone, content("old")).alias("then"), F.when(F.col("new").isNotNull(), content("new")).alias("now"))


def folder_digests(contents: DataFrame, *sides: str) -> DataFrame:
    """Per folder and side the number of objects held (``n_*``) and a digest of them (``digest_*``, null if none).

    Folders that hold the same names, counted from the folder, with the same contents have equal
    digests. A digest is the exclusive or of 128-bit hashes, one per object, so tasks combine
    their parts before the shuffle and no folder has to be sorted or gathered.
    """
    inside = F.col("name").substr(F.length("folder") + 1, F.lit(_MAX_LEN))

    def digest(side: str) -> Column:
        halves = [F.bit_xor(F.when(F.col(side).isNotNull(), F.xxhash64(F.lit(half), inside, F.lit("\0"), side))) for half in (1, 2)]
        return F.concat(*[F.lpad(F.hex(half), 16, "0") for half in halves])

    held = contents.where(F.coalesce(*sides).isNotNull()).withColumn("folder", F.explode(all_folders()))
    return held.groupBy("container_id", "folder").agg(*[F.count(side).alias(f"n_{side}") for side in sides], *[digest(side).alias(f"digest_{side}") for side in sides])


def folder_digest_diff(spark: SparkSession, root: str, at: str = DEFAULT_INSTANT, digests_path: str | None = None) -> DataFrame:
    """Folders whose objects differ from those at ``at``, with the objects held then and now.

    Folders are compared by digest. Inside a folder that is new or gone everything is, so
    nothing below it is reported. The digests of all folders are written as a table, with
    which a later comparison can start.
    """
    contents = contents_then_and_now(read_table(spark, root, "listings"), at)
    digests = materialize(spark, folder_digests(contents, "then", "now"), "folder-digests", digests_path, sort_by=["container_id", "folder"])
    change = F.when(F.col("n_then") == 0, "added").when(F.col("n_now") == 0, "removed").otherwise("changed")
    differing = digests.where(~F.col("digest_then").eqNullSafe(F.col("digest_now"))).select(
        "container_id", "folder", change.alias("change"), "n_then", "n_now", parent_of_folder("folder").alias("parent"))
    whole = differing.where("change != 'changed'").select("container_id", F.col("folder").alias("parent"))
    return differing.join(whole, ["container_id", "parent"], "left_anti").drop("parent")


FOLDER_DIGEST_DIFF_SQL = """
WITH a AS (
  SELECT DISTINCT ON (container_id, name) container_id, name, version_id, content_md5, deleted_at FROM listings
  WHERE last_modified <= TIMESTAMPTZ '2026-03-01 00:00:00+00' ORDER BY container_id, name, last_modified DESC, version_id DESC NULLS LAST
), b AS (
  SELECT DISTINCT ON (container_id, name) container_id, name, version_id, content_md5, TRUE AS here FROM listings
  WHERE NOT deleted AND is_current_version IS DISTINCT FROM FALSE ORDER BY container_id, name, last_modified DESC, version_id DESC NULLS LAST
), o AS (
  SELECT container_id, name, a.here IS NOT NULL AS was, b.here IS NOT NULL AS is_now,
    a.here AND b.here AND (a.version_id IS NOT DISTINCT FROM b.version_id OR COALESCE(a.content_md5 = b.content_md5, FALSE)) AS same
  FROM (SELECT *, TRUE AS here FROM a WHERE deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2026-03-01 00:00:00+00') a FULL JOIN b USING (container_id, name)
), p AS (SELECT *, string_split(name, '/') AS parts FROM o)
, d AS (SELECT *, UNNEST(range(0, len(parts))) AS depth FROM p)
, f AS (
  SELECT container_id, CASE WHEN depth = 0 THEN '' ELSE array_to_string(parts[1:depth], '/') || '/' END AS folder,
    CASE WHEN depth = 1 THEN '' WHEN depth > 1 THEN array_to_string(parts[1:depth - 1], '/') || '/' END AS parent,
    COUNT(*) FILTER (was) AS n_then, COUNT(*) FILTER (is_now) AS n_now, BOOL_AND(COALESCE(same, FALSE)) AS same
  FROM d GROUP BY 1, 2, 3
)
SELECT container_id, folder, CASE WHEN n_then = 0 THEN 'added' WHEN n_now = 0 THEN 'removed' ELSE 'changed' END AS change, n_then, n_now
FROM f WHERE NOT same AND NOT EXISTS (SELECT 1 FROM f AS g WHERE g.container_id = f.container_id AND g.folder = f.parent AND (g.n_then = 0 OR g.n_now = 0))
"""


# --- heavy folders --------------------------------------------------------------------


def heavy_parts(paths: pd.DataFrame, least: int) -> pd.DataFrame:
    """Of one container's paths, all with at least ``least`` reads, those that keep as many without their heavy parts."""
    claimed = defaultdict(int)  # per folder, the reads that heavy parts below it account for
    own_reads = []
    paths = paths.assign(depth=paths["path"].str.count("/")).sort_values(["depth", "is_folder"], ascending=[False, True])
    for path, is_folder, total in zip(paths["path"], paths["is_folder"], paths["total_reads"]):
        below = claimed[path] if is_folder else 0
        own_reads.append(total - below)
        if path or not is_folder:
            name = path[:-1] if is_folder else path
            claimed[name[:name.rfind("/") + 1]] += total if total - below >= least else below
    paths = paths.assign(own_reads=own_reads)
    return paths.loc[paths["own_reads"] >= least, ["container_id", "path", "is_folder", "own_reads", "total_reads"]]


def hierarchical_heavy_folders(spark: SparkSession, root: str, share: float = 0.001, reads_path: str | None = None) -> DataFrame:
    """Objects and folders that draw at least ``share`` of all reads beyond what their heavy parts draw.

    Only paths with that many reads in all can qualify. At one depth there are at most
    1 / ``share`` of them, however large the log is, so a container's fit into one task.
    """
    reads = materialize(spark, read_requests(spark, root, *KEYS, where=is_named_read()).groupBy(*KEYS).agg(F.count("*").alias("n_reads")), "object-reads", reads_path)
    total = reads.agg(F.sum("n_reads")).first()[0] or 0
    least = int((Decimal(str(share)) * total).to_integral_value(ROUND_CEILING))
    objects = reads.select("container_id", F.col("name").alias("path"), F.lit(False).alias("is_folder"), F.col("n_reads").alias("total_reads"))
    folders = reads.select("container_id", F.explode(all_folders()).alias("path"), "n_reads").groupBy("container_id", "path").agg(F.sum("n_reads").alias("total_reads"))
    busy = objects.unionByName(folders.withColumn("is_folder", F.lit(True))).where(F.col("total_reads") >= least)
    return busy.groupBy("container_id").applyInPandas(
        lambda paths: heavy_parts(paths, least), "container_id long, path string, is_folder boolean, own_reads long, total_reads long")
