"""Inventory jobs: usage, layout, duplicates, versions, lifecycle and load checks.

All read the listings table through :func:`objtable.sources.current_objects`
(repeated listing pages counted once; soft-deleted rows and older versions
left out) unless a job says otherwise. Aggregates group on small keys with
map-side combining, so a container holding a third of all rows still sends
one partial row per task to the shuffle. Dimension tables (accounts,
containers, lifecycle rules) are joined plainly; the planner broadcasts them
only after measuring them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from objtable.functions.paths import extension, folder_prefixes, top_folder
from objtable.functions.timefn import instant, plus_days, whole_days_between
from objtable.sources import (
    distinct_listings,
    read_current_objects,
    read_table,
)
from objtable.sources.sinks import materialize
from objtable.sources.tables import LISTING_IDENTITY

DEFAULT_INSTANT = "2026-04-01T00:00:00Z"

# DuckDB: current objects, one row per listing identity.
CURRENT_SQL = """
WITH cur AS (
  SELECT DISTINCT ON (container_id, name, version_id) *
  FROM listings WHERE NOT deleted AND COALESCE(is_current_version, TRUE)
)
"""


def _sum0(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


# --- usage ----------------------------------------------------------------------------


def usage_by_container(spark: SparkSession, root: str) -> DataFrame:
    """Per container: current, older-version and soft-deleted objects and bytes."""
    rows = distinct_listings(read_table(spark, root, "listings").select(
        *LISTING_IDENTITY, "is_current_version", "deleted", "size"))
    current = (~F.col("deleted")) & F.coalesce(F.col("is_current_version"), F.lit(True))
    noncurrent = (~F.col("deleted")) & (F.col("is_current_version") == F.lit(False))
    deleted = F.col("deleted")
    return rows.groupBy("container_id").agg(
        _count_if(current).alias("n_current"),
        _sum0(F.when(current, F.col("size"))).alias("current_bytes"),
        _count_if(noncurrent).alias("n_noncurrent"),
        _sum0(F.when(noncurrent, F.col("size"))).alias("noncurrent_bytes"),
        _count_if(deleted).alias("n_soft_deleted"),
        _sum0(F.when(deleted, F.col("size"))).alias("soft_deleted_bytes"),
    )


USAGE_BY_CONTAINER_SQL = """
WITH d AS (SELECT DISTINCT ON (container_id, name, version_id) * FROM listings)
SELECT container_id,
  COUNT(*) FILTER (WHERE NOT deleted AND COALESCE(is_current_version, TRUE)) AS n_current,
  CAST(COALESCE(SUM(size) FILTER (WHERE NOT deleted AND COALESCE(is_current_version, TRUE)), 0) AS BIGINT),
  COUNT(*) FILTER (WHERE NOT deleted AND is_current_version = FALSE),
  CAST(COALESCE(SUM(size) FILTER (WHERE NOT deleted AND is_current_version = FALSE), 0) AS BIGINT),
  COUNT(*) FILTER (WHERE deleted),
  CAST(COALESCE(SUM(size) FILTER (WHERE deleted), 0) AS BIGINT)
FROM d GROUP BY container_id
"""


def usage_by_account_tier(spark: SparkSession, root: str) -> DataFrame:
    """Per account and access tier (null is its own tier): current objects and bytes."""
    objects = read_current_objects(spark, root, "size", "access_tier")
    containers = read_table(spark, root, "containers").select("container_id", "account_id")
    per_container = objects.groupBy("container_id", "access_tier").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("b"))
    return (
        per_container.join(containers, "container_id")
        .groupBy("account_id", "access_tier")
        .agg(F.sum("n").cast("long").alias("n_objects"), _sum0("b").alias("total_bytes"))
    )


USAGE_BY_ACCOUNT_TIER_SQL = CURRENT_SQL + """
SELECT c.account_id, cur.access_tier, COUNT(*) AS n_objects, CAST(SUM(size) AS BIGINT) AS total_bytes
FROM cur JOIN containers c USING (container_id)
GROUP BY 1, 2
"""


def prefix_tree_usage(spark: SparkSession, root: str) -> DataFrame:
    """Recursive objects and bytes for every folder prefix at every depth.

    Each object is exploded into its folder prefixes (as many rows as its
    name has '/'), then counted per (container, prefix) with map-side
    combining.
    """
    objects = read_current_objects(spark, root, "size")
    exploded = objects.select(
        "container_id", F.explode(folder_prefixes("name")).alias("prefix"), "size")
    return exploded.groupBy("container_id", "prefix").agg(
        F.count(F.lit(1)).alias("n_objects"), _sum0("size").alias("total_bytes")
    ).select(
        "container_id", "prefix",
        (F.length("prefix") - F.length(F.regexp_replace("prefix", "/", ""))).cast("int").alias("depth"),
        "n_objects", "total_bytes",
    )


PREFIX_TREE_USAGE_SQL = CURRENT_SQL + """
, parts AS (
  SELECT container_id, size, string_split(name, '/') AS segs FROM cur
), pre AS (
  SELECT container_id, size, array_to_string(segs[1:i], '/') || '/' AS prefix, i AS depth
  FROM parts, range(1, len(segs)) r(i)
)
SELECT container_id, prefix, CAST(depth AS INTEGER) AS depth, COUNT(*) AS n_objects,
       CAST(SUM(size) AS BIGINT) AS total_bytes
FROM pre GROUP BY 1, 2, 3
"""


def top_folders_by_bytes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` largest top-level folders of each container by current bytes.

    The rank window runs over one row per folder, not per object.
    """
    objects = read_current_objects(spark, root, "size")
    folders = objects.select("container_id", top_folder("name").alias("folder"), "size") \
        .where(F.col("folder").isNotNull()) \
        .groupBy("container_id", "folder") \
        .agg(F.count(F.lit(1)).alias("n_objects"), _sum0("size").alias("total_bytes"))
    w = Window.partitionBy("container_id").orderBy(F.col("total_bytes").desc(), F.col("folder"))
    return folders.withColumn("rank", F.row_number().over(w).cast("int")) \
        .where(F.col("rank") <= k) \
        .select("container_id", "folder", "rank", "n_objects", "total_bytes")


TOP_FOLDERS_BY_BYTES_SQL = CURRENT_SQL + """
, f AS (
  SELECT container_id, split_part(name, '/', 1) || '/' AS folder, COUNT(*) AS n_objects,
         CAST(SUM(size) AS BIGINT) AS total_bytes
  FROM cur WHERE strpos(name, '/') > 0 GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY container_id ORDER BY total_bytes DESC, folder) AS INTEGER) AS rank FROM f
)
SELECT container_id, folder, rank, n_objects, total_bytes FROM r WHERE rank <= 10
"""


def size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Current object sizes in power-of-two buckets per blob type (-1 for empty)."""
    objects = read_current_objects(spark, root, "size", "blob_type")
    # bin() writes the size in binary without leading zeros: its length - 1 is floor(log2).
    bucket = F.when(F.col("size") >= 1, F.length(F.bin(F.col("size"))) - 1).otherwise(F.lit(-1))
    return objects.groupBy("blob_type", bucket.cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_objects"), _sum0("size").alias("total_bytes"),
        F.min("size").alias("min_size"), F.max("size").alias("max_size"))


SIZE_HISTOGRAM_SQL = CURRENT_SQL + """
SELECT blob_type, CAST(CASE WHEN size >= 1 THEN floor(log2(size)) ELSE -1 END AS INTEGER) AS bucket,
       COUNT(*) AS n_objects, CAST(SUM(size) AS BIGINT) AS total_bytes, MIN(size) AS min_size, MAX(size) AS max_size
FROM cur GROUP BY 1, 2
"""


def object_age_profile(spark: SparkSession, root: str, at: str = DEFAULT_INSTANT) -> DataFrame:
    """Per container: current objects and bytes by age band since last modification."""
    objects = read_current_objects(spark, root, "size", "last_modified")
    age = F.greatest(whole_days_between("last_modified", instant(at)), F.lit(0))
    band = (F.when(age < 30, "0-29").when(age < 90, "30-89").when(age < 180, "90-179")
            .when(age < 365, "180-364").otherwise("365+"))
    return objects.groupBy("container_id", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_objects"), _sum0("size").alias("total_bytes"))


OBJECT_AGE_PROFILE_SQL = CURRENT_SQL + """
, a AS (
  SELECT container_id, size,
    GREATEST(CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(last_modified)) / 86400000000.0) AS BIGINT), 0) AS age
  FROM cur
)
SELECT container_id,
  CASE WHEN age < 30 THEN '0-29' WHEN age < 90 THEN '30-89' WHEN age < 180 THEN '90-179'
       WHEN age < 365 THEN '180-364' ELSE '365+' END AS band,
  COUNT(*) AS n_objects, CAST(SUM(size) AS BIGINT) AS total_bytes
FROM a GROUP BY 1, 2
"""


def missing_digest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per container: current objects without a content digest, which sync cannot compare."""
    objects = read_current_objects(spark, root, "size", "content_md5")
    missing = F.col("content_md5").isNull()
    return objects.groupBy("container_id").agg(
        F.count(F.lit(1)).alias("n_objects"),
        _count_if(missing).alias("n_missing_md5"),
        _sum0(F.when(missing, F.col("size"))).alias("missing_bytes"),
    ).withColumn("missing_share", F.col("n_missing_md5") / F.col("n_objects"))


MISSING_DIGEST_REPORT_SQL = CURRENT_SQL + """
SELECT container_id, COUNT(*) AS n_objects, COUNT(*) FILTER (WHERE content_md5 IS NULL) AS n_missing_md5,
  CAST(COALESCE(SUM(size) FILTER (WHERE content_md5 IS NULL), 0) AS BIGINT) AS missing_bytes,
  (COUNT(*) FILTER (WHERE content_md5 IS NULL)) / COUNT(*)::DOUBLE AS missing_share
FROM cur GROUP BY 1
"""


# --- duplicates -----------------------------------------------------------------------


def _dedup_candidates(spark, root):
    objects = read_current_objects(spark, root, "size", "content_md5")
    return objects.where(F.col("content_md5").isNotNull() & (F.col("size") > 0)) \
        .withColumn("md5", F.lower("content_md5"))


def duplicate_content_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of current objects with identical content (digest and size)."""
    objects = _dedup_candidates(spark, root)
    per_container = objects.groupBy("md5", "size", "container_id").agg(F.count(F.lit(1)).alias("n"))
    return per_container.groupBy("md5", "size").agg(
        F.sum("n").cast("long").alias("n_objects"),
        F.count(F.lit(1)).alias("n_containers"),
    ).where(F.col("n_objects") >= 2).select(
        F.col("md5").alias("content_md5"), "size", "n_objects", "n_containers",
        (F.col("size") * (F.col("n_objects") - 1)).alias("wasted_bytes"))


DUPLICATE_CONTENT_GROUPS_SQL = CURRENT_SQL + """
SELECT lower(content_md5) AS content_md5, size, COUNT(*) AS n_objects,
       COUNT(DISTINCT container_id) AS n_containers, size * (COUNT(*) - 1) AS wasted_bytes
FROM cur WHERE content_md5 IS NOT NULL AND size > 0
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""


def duplicate_bytes_by_container(spark: SparkSession, root: str) -> DataFrame:
    """Per container: redundant copies of identical content and the bytes they hold.

    In each group the member with the smallest (container_id, name) is the
    original. Counting per (group, container) first means a group shared by
    a third of all objects is combined on the map side; the original's
    container is the group's smallest container, which loses one redundant.
    """
    objects = _dedup_candidates(spark, root)
    per_container = objects.groupBy("md5", "size", "container_id").agg(F.count(F.lit(1)).alias("n"))
    first = per_container.groupBy("md5", "size").agg(F.min("container_id").alias("first_container"))
    redundant = per_container.join(first, ["md5", "size"]).select(
        "container_id", "size",
        (F.col("n") - F.when(F.col("container_id") == F.col("first_container"), 1).otherwise(0))
        .alias("r"))
    return redundant.groupBy("container_id").agg(
        F.sum("r").cast("long").alias("n_redundant"),
        _sum0(F.col("r") * F.col("size")).alias("redundant_bytes"),
    ).where(F.col("n_redundant") > 0)


DUPLICATE_BYTES_BY_CONTAINER_SQL = CURRENT_SQL + """
, c AS (
  SELECT container_id, name, size, lower(content_md5) AS md5,
         row_number() OVER (PARTITION BY lower(content_md5), size ORDER BY container_id, name) AS rn
  FROM cur WHERE content_md5 IS NOT NULL AND size > 0
)
SELECT container_id, COUNT(*) AS n_redundant, CAST(SUM(size) AS BIGINT) AS redundant_bytes
FROM c WHERE rn > 1 GROUP BY 1
"""


# --- versions -------------------------------------------------------------------------


def noncurrent_version_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per versioned container: older versions kept, their bytes and the oldest one."""
    rows = distinct_listings(read_table(spark, root, "listings")
                             .where((F.col("is_current_version") == F.lit(False)) & ~F.col("deleted"))
                             .select(*LISTING_IDENTITY, "size", "last_modified"))
    per_name = rows.groupBy("container_id", "name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("b"), F.min("last_modified").alias("m"))
    return per_name.groupBy("container_id").agg(
        F.sum("n").cast("long").alias("n_versions"), _sum0("b").alias("version_bytes"),
        F.min("m").alias("oldest_modified"), F.count(F.lit(1)).alias("n_objects"))


NONCURRENT_VERSION_USAGE_SQL = """
WITH d AS (SELECT DISTINCT ON (container_id, name, version_id) * FROM listings
           WHERE is_current_version = FALSE AND NOT deleted)
SELECT container_id, COUNT(*) AS n_versions, CAST(SUM(size) AS BIGINT) AS version_bytes,
       MIN(last_modified) AS oldest_modified, COUNT(DISTINCT name) AS n_objects
FROM d GROUP BY 1
"""


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Per versioned object: versions, first and last write, bytes and current size."""
    rows = distinct_listings(read_table(spark, root, "listings")
                             .where(F.col("version_id").isNotNull())
                             .select(*LISTING_IDENTITY, "size", "last_modified", "deleted",
                                     "is_current_version"))
    live = (F.col("is_current_version") == F.lit(True)) & ~F.col("deleted")
    return rows.groupBy("container_id", "name").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("last_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
        _sum0("size").alias("total_bytes"),
        F.max(F.when(live, F.col("size"))).alias("current_size"),
    )


VERSION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (container_id, name, version_id) * FROM listings WHERE version_id IS NOT NULL)
SELECT container_id, name, COUNT(DISTINCT version_id) AS n_versions, MIN(last_modified) AS first_modified,
       MAX(last_modified) AS last_modified, CAST(SUM(size) AS BIGINT) AS total_bytes,
       MAX(size) FILTER (WHERE is_current_version = TRUE AND NOT deleted) AS current_size
FROM d GROUP BY 1, 2
"""


# --- naming hazards -------------------------------------------------------------------


def case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Current names of a container that differ only in letter case.

    Characters are folded one by one: a capital sigma is the same letter at a word's end.
    """
    objects = read_current_objects(spark, root)
    names = objects.select("container_id", F.lower(F.translate("name", "Σ", "σ")).alias("folded_name"), "name").distinct()
    return names.groupBy("container_id", "folded_name").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.array_sort(F.collect_list("name")).alias("names"),
    ).where(F.col("n_names") >= 2)


CASE_COLLISIONS_SQL = CURRENT_SQL + """
SELECT container_id, lower(name) AS folded_name, COUNT(DISTINCT name) AS n_names,
       list_sort(list(DISTINCT name)) AS names
FROM cur GROUP BY 1, 2 HAVING COUNT(DISTINCT name) >= 2
"""


def _below_counts(objects: DataFrame, exclude_self: bool) -> DataFrame:
    """Objects per (container, folder prefix), from each name's exploded folder prefixes."""
    exploded = objects.select("container_id", "name", F.explode(folder_prefixes("name")).alias("prefix"))
    if exclude_self:
        exploded = exploded.where(F.col("prefix") != F.col("name"))
    return exploded.groupBy("container_id", "prefix").agg(F.count(F.lit(1)).alias("n"))


def file_folder_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Current names that are both an object and a folder of other objects.

    An equi-join of each object ``N`` with the count of objects having folder
    prefix ``N + '/'``; no pairwise comparison of names.
    """
    objects = read_current_objects(spark, root)
    below = _below_counts(objects, exclude_self=False)
    candidates = objects.where(~F.col("name").endswith("/")).select(
        "container_id", "name", F.concat("name", F.lit("/")).alias("prefix"))
    return candidates.join(below, ["container_id", "prefix"]).select(
        "container_id", "name", F.col("n").alias("n_below"))


FILE_FOLDER_CONFLICTS_SQL = CURRENT_SQL + """
SELECT a.container_id, a.name, COUNT(*) AS n_below
FROM cur a JOIN cur b ON a.container_id = b.container_id AND starts_with(b.name, a.name || '/')
WHERE NOT ends_with(a.name, '/')
GROUP BY a.container_id, a.name, a.version_id
"""


def folder_markers(spark: SparkSession, root: str) -> DataFrame:
    """Zero-byte folder markers and whether any object still lies under each."""
    objects = read_current_objects(spark, root, "size")
    markers = objects.where(F.col("name").endswith("/") & (F.col("size") == 0)) \
        .select("container_id", "name", F.col("name").alias("prefix"))
    below = _below_counts(objects, exclude_self=True)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return markers.join(below, ["container_id", "prefix"], "left").select(
        "container_id", "name", n.alias("n_children"), (n == 0).alias("is_empty"))


FOLDER_MARKERS_SQL = CURRENT_SQL + """
SELECT m.container_id, m.name, COUNT(o.name) AS n_children, COUNT(o.name) = 0 AS is_empty
FROM cur m LEFT JOIN cur o ON o.container_id = m.container_id AND starts_with(o.name, m.name) AND o.name <> m.name
WHERE ends_with(m.name, '/') AND m.size = 0
GROUP BY m.container_id, m.name, m.version_id
"""


def content_type_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per file extension: declared content types and whether they disagree."""
    objects = read_current_objects(spark, root, "content_type")
    typed = objects.select(extension("name").alias("extension"),
                           F.lower(F.btrim("content_type", F.lit(" \t\n\r\x0b\f"))).alias("ctype"))
    per_type = typed.groupBy("extension", "ctype").agg(F.count(F.lit(1)).alias("n"))
    return per_type.groupBy("extension").agg(
        F.sum("n").cast("long").alias("n_objects"),
        F.coalesce(F.sum(F.when(F.col("ctype").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_untyped"),
        F.array_sort(F.collect_list("ctype")).alias("types"),
    ).withColumn("inconsistent", F.size("types") > 1)


CONTENT_TYPE_CONSISTENCY_SQL = CURRENT_SQL + """
, e AS (
  SELECT CASE WHEN strpos(string_split(name, '/')[-1], '.') > 0
              THEN lower(string_split(string_split(name, '/')[-1], '.')[-1]) ELSE '' END AS extension,
         lower(trim(content_type)) AS ctype
  FROM cur
)
SELECT extension, COUNT(*) AS n_objects, COUNT(*) FILTER (WHERE ctype IS NULL) AS n_untyped,
       COALESCE(list_sort(list(DISTINCT ctype) FILTER (WHERE ctype IS NOT NULL)), []) AS types,
       COUNT(DISTINCT ctype) > 1 AS inconsistent
FROM e GROUP BY 1
"""


def metadata_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """User metadata keys on current objects, with spellings merged by case."""
    objects = read_current_objects(spark, root, "metadata")
    entries = objects.select("container_id", "name", "version_id",
                             F.explode("metadata").alias("e")) \
        .where(F.col("e.key").isNotNull()) \
        .select("container_id", "name", F.lower("e.key").alias("key_lower"),
                F.col("e.key").alias("spelling"), F.col("e.value").isNull().alias("null_value"))
    per_object = entries.groupBy("key_lower", "container_id", "name").agg(
        F.count(F.lit(1)).alias("n"), _count_if(F.col("null_value")).alias("nn"))
    spellings = entries.select("key_lower", "spelling").distinct().groupBy("key_lower") \
        .agg(F.array_sort(F.collect_list("spelling")).alias("spellings"))
    stats = per_object.groupBy("key_lower").agg(
        F.sum("n").cast("long").alias("n_entries"), F.count(F.lit(1)).alias("n_objects"),
        F.sum("nn").cast("long").alias("n_null_values"))
    return stats.join(spellings, "key_lower")


METADATA_KEY_PROFILE_SQL = CURRENT_SQL + """
, e AS (
  SELECT container_id, name, unnest(metadata) AS m FROM cur WHERE metadata IS NOT NULL
)
SELECT lower(m.key) AS key_lower, COUNT(*) AS n_entries,
       COUNT(DISTINCT (container_id, name)) AS n_objects,
       COUNT(*) FILTER (WHERE m.value IS NULL) AS n_null_values,
       list_sort(list(DISTINCT m.key)) AS spellings
FROM e WHERE m.key IS NOT NULL GROUP BY 1
"""


# --- containers and lifecycle ---------------------------------------------------------


def deleted_container_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects still listed under deleted containers, and when each container may be purged."""
    objects = read_current_objects(spark, root, "size")
    containers = read_table(spark, root, "containers").where(F.col("deleted_at").isNotNull())
    held = objects.groupBy("container_id").agg(
        F.count(F.lit(1)).alias("n_objects"), _sum0("size").alias("total_bytes"))
    purge = F.when(F.col("soft_delete_days").isNull(), F.col("deleted_at")).otherwise(
        plus_days("deleted_at", F.col("soft_delete_days")))
    return containers.join(held, "container_id").select(
        "container_id", "account_id", "n_objects", "total_bytes", "deleted_at",
        purge.alias("purge_after"))


DELETED_CONTAINER_OBJECTS_SQL = CURRENT_SQL + """
SELECT c.container_id, c.account_id, COUNT(*) AS n_objects, CAST(SUM(cur.size) AS BIGINT) AS total_bytes,
       c.deleted_at, c.deleted_at + to_days(COALESCE(c.soft_delete_days, 0)) AS purge_after
FROM containers c JOIN cur USING (container_id)
WHERE c.deleted_at IS NOT NULL
GROUP BY c.container_id, c.account_id, c.deleted_at, c.soft_delete_days
"""


def lifecycle_actions_due(spark: SparkSession, root: str, at: str = DEFAULT_INSTANT) -> DataFrame:
    """The tiering or deletion action due for each current block object at ``at``.

    Objects join the enabled rules of their container on ``container_id``
    (rules are a small, fixed table), the prefix test filters the pairs, and
    the strongest action per object wins, smallest rule id among equals.
    """
    objects = read_current_objects(spark, root, "size", "blob_type", "access_tier", "last_modified") \
        .where(F.col("blob_type") == "BlockBlob")
    rules = read_table(spark, root, "lifecycle_rules").where(F.col("enabled")) \
        .select("rule_id", "container_id", F.col("prefix").alias("rule_prefix"),
                "cool_after_days", "archive_after_days", "delete_after_days")
    age = whole_days_between("last_modified", instant(at))
    tier = F.col("access_tier")
    due_delete = F.col("delete_after_days").isNotNull() & (age >= F.col("delete_after_days"))
    due_archive = (F.col("archive_after_days").isNotNull() & (age >= F.col("archive_after_days"))
                   & ~F.coalesce(tier == "Archive", F.lit(False)))
    due_cool = (F.col("cool_after_days").isNotNull() & (age >= F.col("cool_after_days"))
                & ~F.coalesce(tier.isin("Cool", "Cold", "Archive"), F.lit(False)))
    strength = F.when(due_delete, 3).when(due_archive, 2).when(due_cool, 1)
    matched = objects.join(rules, "container_id") \
        .where(F.col("name").startswith(F.col("rule_prefix"))) \
        .withColumn("strength", strength).where(F.col("strength").isNotNull())
    best = matched.groupBy(*LISTING_IDENTITY, "size").agg(
        F.max(F.struct(F.col("strength"), (-F.col("rule_id")).alias("neg_rule"))).alias("b"))
    action = F.when(F.col("b.strength") == 3, "delete").when(F.col("b.strength") == 2, "archive") \
        .otherwise("cool")
    return best.select("container_id", "name", action.alias("action"),
                       (-F.col("b.neg_rule")).alias("rule_id"), "size")


LIFECYCLE_ACTIONS_DUE_SQL = CURRENT_SQL + """
, o AS (
  SELECT *, CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(last_modified)) / 86400000000.0) AS BIGINT) AS age
  FROM cur WHERE blob_type = 'BlockBlob'
), m AS (
  SELECT o.container_id, o.name, o.version_id, o.size, r.rule_id,
    CASE WHEN r.delete_after_days IS NOT NULL AND age >= r.delete_after_days THEN 3
         WHEN r.archive_after_days IS NOT NULL AND age >= r.archive_after_days AND access_tier IS DISTINCT FROM 'Archive' THEN 2
         WHEN r.cool_after_days IS NOT NULL AND age >= r.cool_after_days AND COALESCE(access_tier NOT IN ('Cool', 'Cold', 'Archive'), TRUE) THEN 1
    END AS strength
  FROM o JOIN lifecycle_rules r ON r.container_id = o.container_id AND r.enabled AND starts_with(o.name, r.prefix)
), b AS (
  SELECT *, row_number() OVER (PARTITION BY container_id, name, version_id ORDER BY strength DESC, rule_id) AS rn
  FROM m WHERE strength IS NOT NULL
)
SELECT container_id, name, CASE strength WHEN 3 THEN 'delete' WHEN 2 THEN 'archive' ELSE 'cool' END AS action,
       rule_id, size
FROM b WHERE rn = 1
"""


def lifecycle_rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per lifecycle rule: current objects and bytes its prefix covers."""
    objects = read_current_objects(spark, root, "size")
    rules = read_table(spark, root, "lifecycle_rules")
    covered = objects.join(rules.select("rule_id", "container_id", F.col("prefix").alias("rule_prefix")),
                           "container_id") \
        .where(F.col("name").startswith(F.col("rule_prefix"))) \
        .groupBy("rule_id").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("b"))
    has_action = (F.col("cool_after_days").isNotNull() | F.col("archive_after_days").isNotNull()
                  | F.col("delete_after_days").isNotNull())
    return rules.join(covered, "rule_id", "left").select(
        "rule_id", "enabled", F.coalesce("n", F.lit(0)).cast("long").alias("n_objects"),
        F.coalesce("b", F.lit(0)).cast("long").alias("total_bytes"), has_action.alias("has_action"))


LIFECYCLE_RULE_COVERAGE_SQL = CURRENT_SQL + """
SELECT r.rule_id, r.enabled, COUNT(cur.name) AS n_objects, CAST(COALESCE(SUM(cur.size), 0) AS BIGINT) AS total_bytes,
       (r.cool_after_days IS NOT NULL OR r.archive_after_days IS NOT NULL OR r.delete_after_days IS NOT NULL) AS has_action
FROM lifecycle_rules r LEFT JOIN cur ON cur.container_id = r.container_id AND starts_with(cur.name, r.prefix)
GROUP BY r.rule_id, r.enabled, r.cool_after_days, r.archive_after_days, r.delete_after_days
"""


def soft_delete_purge_due(spark: SparkSession, root: str, at: str = DEFAULT_INSTANT) -> DataFrame:
    """Per container: soft-deleted objects whose retention has run out by ``at``."""
    rows = distinct_listings(read_table(spark, root, "listings").where(F.col("deleted"))
                             .select(*LISTING_IDENTITY, "size", "deleted_at"))
    containers = read_table(spark, root, "containers").select("container_id", "soft_delete_days")
    days = F.col("soft_delete_days")
    due = days.isNull() | (plus_days("deleted_at", days) <= instant(at))
    return rows.join(containers, "container_id", "left").where(due).groupBy("container_id").agg(
        F.count(F.lit(1)).alias("n_due"), _sum0("size").alias("due_bytes"),
        F.min("deleted_at").alias("oldest_deleted"))


SOFT_DELETE_PURGE_DUE_SQL = """
WITH d AS (SELECT DISTINCT ON (container_id, name, version_id) * FROM listings WHERE deleted)
SELECT d.container_id, COUNT(*) AS n_due, CAST(SUM(size) AS BIGINT) AS due_bytes, MIN(d.deleted_at) AS oldest_deleted
FROM d LEFT JOIN containers c USING (container_id)
WHERE c.soft_delete_days IS NULL OR d.deleted_at + to_days(c.soft_delete_days) <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY 1
"""


# --- approximate summaries ------------------------------------------------------------


def size_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of current object size per container.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most ``1 / accuracy`` of the group size; counts and sums
    are exact.
    """
    objects = read_current_objects(spark, root, "size")
    q = F.percentile_approx("size", [0.25, 0.5, 0.75, 0.99], accuracy)
    return objects.groupBy("container_id").agg(
        F.count(F.lit(1)).alias("n_objects"), _sum0("size").alias("total_bytes"), q.alias("q")
    ).select("container_id", "n_objects", "total_bytes",
             *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q99"])])


def distinct_digests_approx(spark: SparkSession, root: str, lg_nominal_entries: int = 14) -> DataFrame:
    """Approximate distinct contents (case-folded MD5 digests) per storage account.

    A theta sketch per account: exact while the account has at most
    2**lg_nominal_entries distinct digests, about 0.8% relative standard
    error beyond. Sketches merge on the map side, so the shuffle carries one
    sketch per account per task.
    """
    objects = read_current_objects(spark, root, "content_md5").where(F.col("content_md5").isNotNull())
    containers = read_table(spark, root, "containers").select("container_id", "account_id")
    per_container = objects.groupBy("container_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.theta_sketch_agg(F.lower("content_md5"), lg_nominal_entries).alias("s"))
    return per_container.join(containers, "container_id").groupBy("account_id").agg(
        F.sum("n").cast("long").alias("n_objects"),
        F.theta_sketch_estimate(F.theta_union_agg("s", lg_nominal_entries)).cast("long").alias("approx_distinct"))


# --- loading --------------------------------------------------------------------------

_WHITESPACE_END = "[ \\t\\n\\r\\f\\u000B]$"
_CONTROL = "[\\u0000-\\u001F\\u007F]"


def name_problem() -> F.Column:
    """The first failed name check, null when the name is valid."""
    name = F.col("name")
    return (
        F.when(name == "", "empty")
        .when(F.length(name) > 1024, "too_long")
        .when(name.startswith("/"), "leading_slash")
        .when(name.rlike(_WHITESPACE_END), "trailing_space")
        .when(F.instr(name, "//") > 0, "double_slash")
        .when(name.rlike(_CONTROL), "control_char")
    )


INVENTORY_COLUMNS = ["container_id", "name", "version_id", "is_current_version", "size",
                     "content_md5", "access_tier", "last_modified", "deleted"]


def inventory_load(spark: SparkSession, root: str, inventory_path: str | None = None,
                   quarantine_path: str | None = None) -> DataFrame:
    """Load raw listings: count repeats once, validate names, split valid and quarantined rows.

    Valid rows go to the inventory table and invalid ones, with their
    reason, to the quarantine table, each written to a new location. The
    returned frame is every row with ``valid`` and ``reason``, read back
    from the two tables.
    """
    rows = distinct_listings(read_table(spark, root, "listings").select(*INVENTORY_COLUMNS))
    checked = rows.withColumn("reason", name_problem()) \
        .withColumn("valid", F.col("reason").isNull())
    checked = checked.select(*INVENTORY_COLUMNS, "valid", "reason")
    good = materialize(spark, checked.where(F.col("valid")), "inventory", inventory_path,
                       sort_by=["container_id", "name"])
    bad = materialize(spark, checked.where(~F.col("valid")), "inventory_quarantine", quarantine_path)
    return good.unionByName(bad)


INVENTORY_LOAD_SQL = """
WITH d AS (SELECT DISTINCT ON (container_id, name, version_id) * FROM listings),
c AS (
  SELECT container_id, name, version_id, is_current_version, size, content_md5, access_tier, last_modified, deleted,
    CASE WHEN name = '' THEN 'empty'
         WHEN length(name) > 1024 THEN 'too_long'
         WHEN starts_with(name, '/') THEN 'leading_slash'
         WHEN regexp_matches(name, '[ \\t\\n\\r\\f\\x0B]$') THEN 'trailing_space'
         WHEN strpos(name, '//') > 0 THEN 'double_slash'
         WHEN regexp_matches(name, '[\\x00-\\x1F\\x7F]') THEN 'control_char' END AS reason
  FROM d
)
SELECT container_id, name, version_id, is_current_version, size, content_md5, access_tier, last_modified, deleted,
       reason IS NULL AS valid, reason
FROM c
"""
