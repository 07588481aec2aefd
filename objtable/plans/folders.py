"""Folder jobs on the inventory: list, copy, move, remove and sync container folders.

Each job applies one of the object operators to the current objects of
the inventory (``objtable.operators`` with the inventory layout: objects
keyed by ``(container_id, name)``, compared by ``content_md5``). Jobs that
change the inventory write the result as a new table and read it back.

Parameters left as ``None`` are taken from the data so that the jobs run
on any inventory: the *busiest folder* is the top-level folder holding the
most current objects in the container holding the most current objects
(``rm_prefix`` removes that folder's busiest child folder instead),
and the destination is the other container holding the most objects under
that same folder name (ties go to the smaller id or name). Without such a
container the destination is a sibling folder ``<folder>-copy/`` of the
same container.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.functions.paths import check_prefix, immediate_child, top_folder
from objtable.operators import INVENTORY, Folder, conflicts, cp, ls, mv, rm, sync, sync_plan
from objtable.sources import read_current_objects, read_table
from objtable.sources.sinks import materialize

OBJECT_COLUMNS = ["container_id", "name", "size", "content_md5"]


@dataclass(frozen=True)
class FolderPair:
    src: Folder
    dst: Folder


def _objects(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    return read_current_objects(spark, root, "size", "content_md5", *extra)


def busiest_folder(spark: SparkSession, root: str) -> Folder:
    """The top-level folder with most current objects in the busiest container."""
    cur = read_current_objects(spark, root)
    top = cur.groupBy("container_id").count() \
        .orderBy(F.col("count").desc(), F.col("container_id")).first()
    if top is None:
        return Folder("", None)
    container = top["container_id"]
    folder = cur.where(F.col("container_id") == container) \
        .select(top_folder("name").alias("folder")).where(F.col("folder").isNotNull()) \
        .groupBy("folder").count().orderBy(F.col("count").desc(), F.col("folder")).first()
    return Folder(folder["folder"] if folder else "", container)


def busiest_subfolder(spark: SparkSession, root: str) -> Folder:
    """The child folder with most current objects inside the busiest folder (else the folder)."""
    top = busiest_folder(spark, root)
    if top.container is None:
        return top
    cur = read_current_objects(spark, root).where(
        (F.col("container_id") == top.container) & F.col("name").startswith(top.prefix))
    child, is_prefix = immediate_child("name", top.prefix)
    best = cur.select(child.alias("f"), is_prefix.alias("p")).where(F.col("p")) \
        .groupBy("f").count().orderBy(F.col("count").desc(), F.col("f")).first()
    return Folder(best["f"], top.container) if best else top


def default_pair(spark: SparkSession, root: str) -> FolderPair:
    """Busiest folder as the source; the same folder elsewhere, or a sibling, as destination."""
    src = busiest_folder(spark, root)
    cur = read_current_objects(spark, root)
    other = cur.where((F.col("container_id") != src.container) & F.col("name").startswith(src.prefix)) \
        .groupBy("container_id").count() \
        .orderBy(F.col("count").desc(), F.col("container_id")).first()
    if other is not None:
        return FolderPair(src, Folder(src.prefix, other["container_id"]))
    return FolderPair(src, Folder(src.prefix.rstrip("/") + "-copy/", src.container))


def _pair(spark, root, src_container, src_prefix, dst_container, dst_prefix) -> FolderPair:
    if None in (src_container, src_prefix, dst_container, dst_prefix):
        d = default_pair(spark, root)
        return FolderPair(
            Folder(d.src.prefix if src_prefix is None else src_prefix,
                   d.src.container if src_container is None else src_container),
            Folder(d.dst.prefix if dst_prefix is None else dst_prefix,
                   d.dst.container if dst_container is None else dst_container))
    return FolderPair(Folder(src_prefix, src_container), Folder(dst_prefix, dst_container))


def _two_containers(objects: DataFrame, pair: FolderPair) -> DataFrame:
    return objects.where(F.col("container_id").isin(pair.src.container, pair.dst.container))


# --- listing --------------------------------------------------------------------------


def ls_children(spark: SparkSession, root: str, container: int | None = None,
                prefix: str | None = None) -> DataFrame:
    """One-level listing of a folder: each child object or subfolder with count and bytes."""
    if prefix is not None:
        check_prefix(prefix, allow_empty=True)
    if container is None or prefix is None:
        f = busiest_folder(spark, root)
        container = f.container if container is None else container
        prefix = f.prefix if prefix is None else prefix
    return ls(_objects(spark, root), prefix, recursive=False, layout=INVENTORY, container=container)


def ls_recursive(spark: SparkSession, root: str, container: int | None = None,
                 prefix: str | None = None) -> DataFrame:
    """Every current object under a folder, with size, digest, time and tier."""
    if prefix is not None:
        check_prefix(prefix, allow_empty=True)
    if container is None or prefix is None:
        f = busiest_folder(spark, root)
        container = f.container if container is None else container
        prefix = f.prefix if prefix is None else prefix
    objects = _objects(spark, root, "last_modified", "access_tier")
    return ls(objects, prefix, recursive=True, layout=INVENTORY, container=container,
              columns=["name", "size", "content_md5", "last_modified", "access_tier"])


# --- copy and move --------------------------------------------------------------------


def cp_prefix(spark: SparkSession, root: str, src_container: int | None = None,
              src_prefix: str | None = None, dst_container: int | None = None,
              dst_prefix: str | None = None, on_conflict: str = "skip",
              output_path: str | None = None) -> DataFrame:
    """Copy a folder to another folder or container; write the two containers afterwards."""
    pair = _pair(spark, root, src_container, src_prefix, dst_container, dst_prefix)
    objects = _two_containers(_objects(spark, root), pair).select(*OBJECT_COLUMNS)
    result = cp(objects, pair.src, pair.dst, on_conflict, INVENTORY, origin="copied_from")
    return materialize(spark, result, "cp_prefix", output_path, sort_by=["container_id", "name"])


def cp_conflicts(spark: SparkSession, root: str, src_container: int | None = None,
                 src_prefix: str | None = None, dst_container: int | None = None,
                 dst_prefix: str | None = None) -> DataFrame:
    """Destination names a copy would hit; any row means a copy under 'error' is refused."""
    pair = _pair(spark, root, src_container, src_prefix, dst_container, dst_prefix)
    objects = _two_containers(_objects(spark, root), pair).select(*OBJECT_COLUMNS)
    hits = conflicts(objects, pair.src, pair.dst, INVENTORY)
    same = (F.col("content_md5").isNotNull() & F.col("_dest_digest").isNotNull()
            & (F.col("content_md5") == F.col("_dest_digest")))
    return hits.select(F.col("name").alias("dest_name"), F.col("_source_key").alias("source_name"),
                       F.col("size").alias("source_size"), F.col("_dest_size").alias("dest_size"),
                       same.alias("same_content"))


def mv_prefix(spark: SparkSession, root: str, src_container: int | None = None,
              src_prefix: str | None = None, dst_container: int | None = None,
              dst_prefix: str | None = None, on_conflict: str = "overwrite",
              output_path: str | None = None) -> DataFrame:
    """Move a folder to another folder or container; write the two containers afterwards."""
    pair = _pair(spark, root, src_container, src_prefix, dst_container, dst_prefix)
    objects = _two_containers(_objects(spark, root), pair).select(*OBJECT_COLUMNS)
    result = mv(objects, pair.src, pair.dst, on_conflict, INVENTORY, origin="moved_from")
    return materialize(spark, result, "mv_prefix", output_path, sort_by=["container_id", "name"])


# --- removal --------------------------------------------------------------------------


def rm_prefix(spark: SparkSession, root: str, container: int | None = None,
              prefix: str | None = None, output_path: str | None = None) -> DataFrame:
    """Remove a folder of one container; write what remains of the container.

    By default the busiest child folder of the busiest folder is removed.
    """
    if prefix is not None:
        check_prefix(prefix)
    if container is None or prefix is None:
        f = busiest_subfolder(spark, root)
        container = f.container if container is None else container
        prefix = f.prefix if prefix is None else prefix
    objects = _objects(spark, root).where(F.col("container_id") == container)
    result = rm(objects, prefix=prefix, layout=INVENTORY, container=container)
    return materialize(spark, result.select("name", "size", "content_md5"), "rm_prefix", output_path,
                       sort_by=["name"])


def rm_request_keys(spark: SparkSession, root: str) -> tuple[int | None, DataFrame]:
    """Container and key list of the first rm request (by id) that carries keys."""
    requests = read_table(spark, root, "transfer_requests")
    first = requests.where((F.lower(F.btrim("verb", F.lit(" \t\n\r\x0b\f"))) == "rm") & F.col("keys").isNotNull()) \
        .orderBy("request_id").select("request_id", "src_container_id").first()
    if first is None:
        return None, spark.createDataFrame([], "key string")
    keys = requests.where(F.col("request_id") == first["request_id"]) \
        .select(F.explode("keys").alias("key"))
    return first["src_container_id"], keys


def rm_keys(spark: SparkSession, root: str, container: int | None = None,
            keys: DataFrame | None = None, output_path: str | None = None) -> DataFrame:
    """Remove the objects named in a key list from one container; write what remains.

    By default the keys of the first rm request carrying keys, on its
    source container; without one, an empty list on the busiest container.
    """
    if keys is None:
        req_container, keys = rm_request_keys(spark, root)
        if container is None:
            container = req_container
    if container is None:
        container = busiest_folder(spark, root).container
    objects = _objects(spark, root).where(F.col("container_id") == container)
    result = rm(objects, keys=keys, layout=INVENTORY, container=container)
    return materialize(spark, result.select("name", "size", "content_md5"), "rm_keys", output_path,
                       sort_by=["name"])


# --- sync -----------------------------------------------------------------------------


def sync_plan_job(spark: SparkSession, root: str, src_container: int | None = None,
                  src_prefix: str | None = None, dst_container: int | None = None,
                  dst_prefix: str | None = None, delete: bool = True) -> DataFrame:
    """Dry run of a one-way sync: the action each destination name would get."""
    pair = _pair(spark, root, src_container, src_prefix, dst_container, dst_prefix)
    objects = _two_containers(_objects(spark, root), pair).select(*OBJECT_COLUMNS)
    plan = sync_plan(objects, pair.src, pair.dst, delete, INVENTORY)
    return plan.select("name", "action", F.col("source_key").alias("source_name"))


def _sync_apply(spark, root, pair, delete, output_path, label):
    objects = _two_containers(_objects(spark, root), pair).select(*OBJECT_COLUMNS)
    result = sync(objects, pair.src, pair.dst, delete=delete, layout=INVENTORY, origin="synced_from")
    dest = result.where(F.col("container_id") == pair.dst.container) \
        .select("name", "size", "content_md5", "synced_from")
    return materialize(spark, dest, label, output_path, sort_by=["name"])


def sync_apply(spark: SparkSession, root: str, src_container: int | None = None,
               src_prefix: str | None = None, dst_container: int | None = None,
               dst_prefix: str | None = None, output_path: str | None = None) -> DataFrame:
    """Apply a one-way sync without deletion; write the destination container afterwards."""
    pair = _pair(spark, root, src_container, src_prefix, dst_container, dst_prefix)
    return _sync_apply(spark, root, pair, False, output_path, "sync_apply")


def sync_mirror(spark: SparkSession, root: str, src_container: int | None = None,
                src_prefix: str | None = None, dst_container: int | None = None,
                dst_prefix: str | None = None, output_path: str | None = None) -> DataFrame:
    """Make the destination folder an exact mirror of the source; refused when the source is empty."""
    pair = _pair(spark, root, src_container, src_prefix, dst_container, dst_prefix)
    return _sync_apply(spark, root, pair, True, output_path, "sync_mirror")


# DuckDB: the default parameters, as derived above, over current objects ``cur``.
DEFAULT_PARAMS_SQL = """
, pc AS (
  SELECT container_id FROM cur GROUP BY 1 ORDER BY COUNT(*) DESC, container_id LIMIT 1
), pp AS (
  SELECT split_part(name, '/', 1) || '/' AS prefix FROM cur
  WHERE container_id = (SELECT container_id FROM pc) AND strpos(name, '/') > 0
  GROUP BY 1 ORDER BY COUNT(*) DESC, prefix LIMIT 1
), pt AS (
  SELECT container_id FROM cur
  WHERE container_id <> (SELECT container_id FROM pc) AND starts_with(name, (SELECT prefix FROM pp))
  GROUP BY 1 ORDER BY COUNT(*) DESC, container_id LIMIT 1
), params AS (
  SELECT (SELECT container_id FROM pc) AS s, (SELECT prefix FROM pp) AS p,
         COALESCE((SELECT container_id FROM pt), (SELECT container_id FROM pc)) AS t,
         CASE WHEN (SELECT container_id FROM pt) IS NULL
              THEN rtrim((SELECT prefix FROM pp), '/') || '-copy/' ELSE (SELECT prefix FROM pp) END AS q
), src AS (
  SELECT cur.*, (SELECT q FROM params) || substr(name, length((SELECT p FROM params)) + 1) AS mapped
  FROM cur WHERE container_id = (SELECT s FROM params) AND starts_with(name, (SELECT p FROM params))
), dst AS (
  SELECT cur.* FROM cur WHERE container_id = (SELECT t FROM params) AND starts_with(name, (SELECT q FROM params))
)
"""

_CUR = """
WITH cur AS (
  SELECT DISTINCT ON (container_id, name, version_id) *
  FROM listings WHERE NOT deleted AND COALESCE(is_current_version, TRUE)
)
"""

LS_CHILDREN_SQL = _CUR + DEFAULT_PARAMS_SQL + """
, r AS (
  SELECT name AS full_name, size, substr(name, length((SELECT p FROM params)) + 1) AS rest FROM cur
  WHERE container_id = (SELECT s FROM params) AND starts_with(name, (SELECT p FROM params))
)
SELECT CASE WHEN strpos(rest, '/') > 0 THEN (SELECT p FROM params) || split_part(rest, '/', 1) || '/' ELSE full_name END AS name,
       strpos(rest, '/') > 0 AS is_prefix, COUNT(*) AS n_objects, CAST(SUM(size) AS BIGINT) AS total_bytes
FROM r GROUP BY 1, 2
"""

LS_RECURSIVE_SQL = _CUR + DEFAULT_PARAMS_SQL + """
SELECT name, size, content_md5, last_modified, access_tier FROM cur
WHERE container_id = (SELECT s FROM params) AND starts_with(name, (SELECT p FROM params))
"""

CP_PREFIX_SQL = _CUR + DEFAULT_PARAMS_SQL + """
SELECT container_id, name, size, content_md5, NULL::VARCHAR AS copied_from FROM cur
WHERE container_id IN ((SELECT s FROM params), (SELECT t FROM params))
UNION ALL
SELECT (SELECT t FROM params), mapped, size, content_md5, name FROM src
WHERE mapped NOT IN (SELECT name FROM dst)
"""

CP_CONFLICTS_SQL = _CUR + DEFAULT_PARAMS_SQL + """
SELECT src.mapped AS dest_name, src.name AS source_name, src.size AS source_size, dst.size AS dest_size,
       COALESCE(src.content_md5 = dst.content_md5, FALSE) AS same_content
FROM src JOIN dst ON dst.name = src.mapped
"""

MV_PREFIX_SQL = _CUR + DEFAULT_PARAMS_SQL + """
SELECT container_id, name, size, content_md5, NULL::VARCHAR AS moved_from FROM cur
WHERE container_id IN ((SELECT s FROM params), (SELECT t FROM params))
  AND NOT (container_id = (SELECT s FROM params) AND starts_with(name, (SELECT p FROM params)))
  AND NOT (container_id = (SELECT t FROM params) AND name IN (SELECT mapped FROM src))
UNION ALL
SELECT (SELECT t FROM params), mapped, size, content_md5, name FROM src
"""

RM_PREFIX_SQL = _CUR + DEFAULT_PARAMS_SQL + """
, sub AS (
  SELECT (SELECT p FROM params) || split_part(substr(name, length((SELECT p FROM params)) + 1), '/', 1) || '/' AS f
  FROM cur WHERE container_id = (SELECT s FROM params) AND starts_with(name, (SELECT p FROM params))
    AND strpos(substr(name, length((SELECT p FROM params)) + 1), '/') > 0
  GROUP BY 1 ORDER BY COUNT(*) DESC, f LIMIT 1
), target AS (SELECT COALESCE((SELECT f FROM sub), (SELECT p FROM params)) AS f)
SELECT name, size, content_md5 FROM cur
WHERE container_id = (SELECT s FROM params) AND NOT starts_with(name, (SELECT f FROM target))
"""

RM_KEYS_SQL = _CUR + """
, req AS (
  SELECT request_id, src_container_id, keys FROM transfer_requests
  WHERE lower(trim(verb)) = 'rm' AND keys IS NOT NULL ORDER BY request_id LIMIT 1
), k AS (SELECT unnest(keys) AS key FROM req)
, c AS (
  SELECT COALESCE((SELECT src_container_id FROM req),
                  (SELECT container_id FROM cur GROUP BY 1 ORDER BY COUNT(*) DESC, container_id LIMIT 1)) AS c
)
SELECT name, size, content_md5 FROM cur
WHERE container_id = (SELECT c FROM c) AND name NOT IN (SELECT key FROM k WHERE key IS NOT NULL)
"""

SYNC_PLAN_JOB_SQL = _CUR + DEFAULT_PARAMS_SQL + """
SELECT COALESCE(src.mapped, dst.name) AS name,
  CASE WHEN dst.name IS NULL THEN 'create'
       WHEN src.mapped IS NULL THEN 'delete'
       WHEN src.content_md5 = dst.content_md5 THEN 'unchanged'
       ELSE 'update' END AS action,
  src.name AS source_name
FROM src FULL OUTER JOIN dst ON src.mapped = dst.name
"""

SYNC_APPLY_SQL = _CUR + DEFAULT_PARAMS_SQL + """
SELECT name, size, content_md5, NULL::VARCHAR AS synced_from FROM cur
WHERE container_id = (SELECT t FROM params) AND NOT starts_with(name, (SELECT q FROM params))
UNION ALL
SELECT COALESCE(src.mapped, dst.name),
  CASE WHEN src.mapped IS NOT NULL AND (dst.name IS NULL OR NOT COALESCE(src.content_md5 = dst.content_md5, FALSE)) THEN src.size ELSE dst.size END,
  CASE WHEN src.mapped IS NOT NULL AND (dst.name IS NULL OR NOT COALESCE(src.content_md5 = dst.content_md5, FALSE)) THEN src.content_md5 ELSE dst.content_md5 END,
  CASE WHEN src.mapped IS NOT NULL AND (dst.name IS NULL OR NOT COALESCE(src.content_md5 = dst.content_md5, FALSE)) THEN src.name END
FROM src FULL OUTER JOIN dst ON src.mapped = dst.name
"""

SYNC_MIRROR_SQL = _CUR + DEFAULT_PARAMS_SQL + """
SELECT name, size, content_md5, NULL::VARCHAR AS synced_from FROM cur
WHERE container_id = (SELECT t FROM params) AND NOT starts_with(name, (SELECT q FROM params))
UNION ALL
SELECT src.mapped,
  CASE WHEN COALESCE(src.content_md5 = dst.content_md5, FALSE) THEN dst.size ELSE src.size END,
  CASE WHEN COALESCE(src.content_md5 = dst.content_md5, FALSE) THEN dst.content_md5 ELSE src.content_md5 END,
  CASE WHEN COALESCE(src.content_md5 = dst.content_md5, FALSE) THEN NULL ELSE src.name END
FROM src LEFT JOIN dst ON src.mapped = dst.name
"""
