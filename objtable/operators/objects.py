"""The five object operators: ``ls``, ``cp``, ``mv``, ``rm`` and ``sync``.

They work on an *object table*: a DataFrame with one row per object, a key
column, a size and a content digest, and optionally a container column when
one table holds several containers (an inventory). Extra columns travel with
their row. Each operator returns a new DataFrame and never changes stored
data.

Scale notes
-----------
* Every selection is a literal prefix test on the stored key column, so it
  is pushed into the Parquet scan (``PushedFilters: StringStartsWith``).
* Only rows under the source or destination folder ever enter a join; the
  rest of the table passes through a union untouched.
* Conflict checks and sync plans join on key (and digest) only, so payload
  columns are shuffled at most once.
* Nothing is broadcast by hand: a key set can be as large as the table, and
  adaptive execution broadcasts a side only after measuring it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objtable.functions.paths import (
    check_prefix,
    immediate_child,
    overlapping,
    rebase,
    under,
)


@dataclass(frozen=True)
class Layout:
    """Which columns of an object table hold the key, size, digest and container."""

    key: str = "key"
    size: str = "size"
    digest: str = "digest"
    container: str | None = None

    def identity(self) -> list[str]:
        return [self.container, self.key] if self.container else [self.key]


STORE = Layout()
INVENTORY = Layout(key="name", size="size", digest="content_md5", container="container_id")


@dataclass(frozen=True)
class Folder:
    """A folder: a prefix, inside one container when the layout has containers."""

    prefix: str
    container: int | None = None


def _folder(f: Folder | str) -> Folder:
    return f if isinstance(f, Folder) else Folder(f)


def _region(folder: Folder, layout: Layout) -> Column:
    cond = under(layout.key, folder.prefix)
    if layout.container:
        if folder.container is None:
            raise ValueError("a container must be given for a table with containers")
        cond = (F.col(layout.container) == F.lit(folder.container)) & cond
    return cond


def _same_namespace(a: Folder, b: Folder, layout: Layout) -> bool:
    return not layout.container or a.container == b.container


def _check_pair(src: Folder, dst: Folder, layout: Layout) -> None:
    check_prefix(src.prefix, what="source prefix")
    check_prefix(dst.prefix, what="destination prefix")
    if _same_namespace(src, dst, layout) and overlapping(src.prefix, dst.prefix):
        raise ValueError(f"source {src.prefix!r} and destination {dst.prefix!r} overlap")


def _with_origin(objects: DataFrame, origin: str | None) -> DataFrame:
    if origin and origin not in objects.columns:
        return objects.withColumn(origin, F.lit(None).cast("string"))
    return objects


def rebased(objects: DataFrame, src: Folder | str, dst: Folder | str, layout: Layout = STORE,
            origin: str | None = None) -> DataFrame:
    """The rows under ``src`` re-keyed under ``dst`` (and moved to its container)."""
    src, dst = _folder(src), _folder(dst)
    objects = _with_origin(objects, origin)
    cols = []
    for name in objects.columns:
        if name == layout.key:
            cols.append(rebase(layout.key, src.prefix, dst.prefix).alias(name))
        elif layout.container and name == layout.container:
            cols.append(F.lit(dst.container).cast("long").alias(name))
        elif name == origin:
            cols.append(F.col(layout.key).alias(name))
        else:
            cols.append(F.col(name))
    return objects.where(_region(src, layout)).select(*cols)


def check_unique(objects: DataFrame, layout: Layout = STORE, payload: str | None = None) -> DataFrame:
    """Raise ``ValueError`` on a null, empty or repeated key, or a null payload.

    Spark does not enforce keys, and a repeated key would multiply rows in
    the sync join, so tables are checked once when they are built. One
    aggregate job; it returns the table unchanged.
    """
    keys = layout.identity()
    bad_key = F.col(layout.key).isNull() | (F.col(layout.key) == "")
    checks = [F.sum(bad_key.cast("long")).alias("bad_keys")]
    if payload and payload in objects.columns:
        checks.append(F.sum(F.col(payload).isNull().cast("long")).alias("null_payloads"))
    stats = objects.agg(*checks).first()
    if stats["bad_keys"]:
        raise ValueError(f"{stats['bad_keys']} objects have a null or empty key")
    if payload and payload in objects.columns and stats["null_payloads"]:
        raise ValueError(f"{stats['null_payloads']} objects have a null payload")
    repeated = objects.groupBy(*keys).count().where(F.col("count") > 1)
    if not repeated.isEmpty():
        raise ValueError("object keys are not unique")
    return objects


def build_objects(df: DataFrame, key: str = "key", content: str = "content", check: bool = True,
                  keep: list[str] | None = None) -> DataFrame:
    """An object table from any frame with a key and a binary (or text) payload column.

    ``size`` is the byte length and ``digest`` the lower-case hex SHA-256 of
    the payload (text is encoded as UTF-8 first); ``keep`` names extra
    columns to carry along. With ``check`` the keys are verified unique and
    non-empty and the payloads non-null.
    """
    body = F.col(content)
    if dict(df.dtypes)[content] == "string":
        body = F.encode(body, "UTF-8")
    out = df.select(F.col(key).alias("key"), F.octet_length(body).cast("long").alias("size"),
                    F.sha2(body, 256).alias("digest"), body.alias("content"), *(keep or []))
    return check_unique(out, payload="content") if check else out


# --- ls -------------------------------------------------------------------------------


def ls(objects: DataFrame, prefix: str = "", recursive: bool = False, layout: Layout = STORE,
       container: int | None = None, columns: list[str] | None = None) -> DataFrame:
    """List the objects under ``prefix``.

    ``recursive=True`` returns every object under the prefix (key, size,
    digest, or ``columns``). ``recursive=False`` returns one row per
    immediate child: ``name, is_prefix, n_objects, total_bytes``; an object
    ``a`` and a folder ``a/`` are separate rows. The count and sum combine on
    the map side, so a huge folder costs one small partial row per task.
    """
    check_prefix(prefix, allow_empty=True)
    rows = objects.where(_region(Folder(prefix, container), layout))
    if recursive:
        return rows.select(*(columns or [layout.key, layout.size, layout.digest]))
    child, is_prefix = immediate_child(layout.key, prefix)
    return (
        rows.select(child.alias("name"), is_prefix.alias("is_prefix"), F.col(layout.size))
        .groupBy("name", "is_prefix")
        .agg(F.count(F.lit(1)).alias("n_objects"),
             F.coalesce(F.sum(layout.size), F.lit(0)).cast("long").alias("total_bytes"))
    )


# --- rm -------------------------------------------------------------------------------


def rm(objects: DataFrame, prefix: str | None = None, keys: DataFrame | None = None,
       layout: Layout = STORE, container: int | None = None) -> DataFrame:
    """Drop the rows under ``prefix``, or those whose key is in ``keys``.

    Exactly one selector. ``keys`` has a ``key`` column; null, repeated and
    unknown keys have no effect (an anti join never matches a null). With a
    container layout only rows of ``container`` are affected.
    """
    if (prefix is None) == (keys is None):
        raise ValueError("rm takes exactly one of prefix and keys")
    if prefix is not None:
        check_prefix(prefix)
        return objects.where(~_region(Folder(prefix, container), layout))
    key_col = "key" if "key" in keys.columns else keys.columns[0]
    wanted = keys.select(F.col(key_col).alias("_rm_key")).where(F.col("_rm_key").isNotNull())
    cond = F.col(layout.key) == F.col("_rm_key")
    if layout.container:
        if container is None:
            raise ValueError("a container must be given for a table with containers")
        inside = objects.where(F.col(layout.container) == F.lit(container))
        outside = objects.where(~(F.col(layout.container) == F.lit(container))
                                | F.col(layout.container).isNull())
        return outside.unionByName(inside.join(wanted, cond, "left_anti"))
    return objects.join(wanted, cond, "left_anti")


# --- cp / mv --------------------------------------------------------------------------


def conflicts(objects: DataFrame, src: Folder | str, dst: Folder | str,
              layout: Layout = STORE) -> DataFrame:
    """Copies whose rebased key already exists at the destination.

    Columns: dest key, source key, source size and digest, destination size
    and digest. Joins key columns only.
    """
    src, dst = _folder(src), _folder(dst)
    _check_pair(src, dst, layout)
    ident = layout.identity()
    copies = rebased(objects.select(*ident, layout.size, layout.digest), src, dst, layout,
                     origin="_source_key")
    existing = objects.where(_region(dst, layout)).select(
        *ident, F.col(layout.size).alias("_dest_size"), F.col(layout.digest).alias("_dest_digest"))
    return copies.join(existing, ident, "inner")


def _guard_conflicts(objects, src, dst, layout):
    ident = layout.identity()
    copies = rebased(objects.select(*ident), src, dst, layout)
    existing = objects.where(_region(dst, layout)).select(*ident)
    if not copies.join(existing, ident, "left_semi").isEmpty():
        raise ValueError("destination keys already exist and on_conflict is 'error'")


def cp(objects: DataFrame, src: Folder | str, dst: Folder | str, on_conflict: str = "error",
       layout: Layout = STORE, origin: str | None = None, checked: bool = False) -> DataFrame:
    """The table plus the ``src`` rows re-keyed under ``dst``.

    A conflict is a copied key that already exists, whatever its digest.
    ``error`` raises ``ValueError`` if there is one (key-only semi join, run
    at call time); ``skip`` keeps the existing row; ``overwrite`` replaces
    it. ``origin`` names a column that receives the source key on copied rows.
    ``checked`` says the caller has already verified there is no conflict
    (for example for many commands in one job), so the guard job is skipped.
    """
    src, dst = _folder(src), _folder(dst)
    _check_pair(src, dst, layout)
    if on_conflict not in ("error", "skip", "overwrite"):
        raise ValueError(f"unknown on_conflict {on_conflict!r}")
    objects = _with_origin(objects, origin)
    ident = layout.identity()
    copies = rebased(objects, src, dst, layout, origin)
    if on_conflict == "error":
        if not checked:
            _guard_conflicts(objects, src, dst, layout)
        return objects.unionByName(copies)
    region = _region(dst, layout)
    outside, existing = objects.where(~region), objects.where(region)
    if on_conflict == "skip":
        fresh = copies.join(existing.select(*ident), ident, "left_anti")
        return outside.unionByName(existing).unionByName(fresh)
    kept = existing.join(copies.select(*ident), ident, "left_anti")
    return outside.unionByName(kept).unionByName(copies)


def mv(objects: DataFrame, src: Folder | str, dst: Folder | str, on_conflict: str = "error",
       layout: Layout = STORE, origin: str | None = None, checked: bool = False) -> DataFrame:
    """Re-key the ``src`` rows under ``dst``: a copy, then the source rows are dropped.

    Only ``error`` and ``overwrite``: skipping a copy and then dropping its
    source would lose data. Moving to an unused folder and back restores the
    table.
    """
    src, dst = _folder(src), _folder(dst)
    if on_conflict == "skip":
        raise ValueError("mv does not accept on_conflict='skip'; it would lose data")
    if on_conflict not in ("error", "overwrite"):
        raise ValueError(f"unknown on_conflict {on_conflict!r}")
    _check_pair(src, dst, layout)
    objects = _with_origin(objects, origin)
    ident = layout.identity()
    copies = rebased(objects, src, dst, layout, origin)
    rest = objects.where(~_region(src, layout))
    if on_conflict == "error":
        if not checked:
            _guard_conflicts(objects, src, dst, layout)
        return rest.unionByName(copies)
    region = _region(dst, layout)
    kept = rest.where(region).join(copies.select(*ident), ident, "left_anti")
    return rest.where(~region).unionByName(kept).unionByName(copies)


# --- sync -----------------------------------------------------------------------------

ACTIONS = ("create", "update", "unchanged", "delete", "keep")


def _digests_equal(a: Column, b: Column) -> Column:
    """Digests are equal only when both are present and equal."""
    return a.isNotNull() & b.isNotNull() & (a == b)


def sync_plan(objects: DataFrame, src: Folder | str, dst: Folder | str, delete: bool = False,
              layout: Layout = STORE) -> DataFrame:
    """One action per destination key that is mapped from ``src`` or exists under ``dst``.

    Columns: (container,) key, action, source_key. Joins the two manifests
    (key and digest only) with one full outer join.
    """
    src, dst = _folder(src), _folder(dst)
    _check_pair(src, dst, layout)
    ident = layout.identity()
    s = rebased(objects.select(*ident, layout.digest), src, dst, layout, origin="_source_key") \
        .withColumnRenamed(layout.digest, "_s_digest").withColumn("_in_src", F.lit(True))
    d = objects.where(_region(dst, layout)).select(*ident, F.col(layout.digest).alias("_d_digest")) \
        .withColumn("_in_dst", F.lit(True))
    joined = s.join(d, ident, "full_outer")
    in_s, in_d = F.col("_in_src").isNotNull(), F.col("_in_dst").isNotNull()
    action = (
        F.when(in_s & ~in_d, "create")
        .when(in_s & in_d & _digests_equal(F.col("_s_digest"), F.col("_d_digest")), "unchanged")
        .when(in_s & in_d, "update")
        .otherwise("delete" if delete else "keep")
    )
    return joined.select(*ident, action.alias("action"), F.col("_source_key").alias("source_key"))


def sync(objects: DataFrame, src: Folder | str, dst: Folder | str, delete: bool = False,
         dry_run: bool = False, layout: Layout = STORE, origin: str | None = None,
         checked: bool = False) -> DataFrame:
    """Reconcile ``dst`` with ``src`` one way, comparing digests.

    ``dry_run`` returns :func:`sync_plan`. Otherwise the whole table with the
    plan applied: create and update write the re-keyed source row, unchanged
    and keep leave the destination row, delete drops it; rows outside
    ``dst`` are untouched. Applying ``delete=True`` with an empty source
    raises ``ValueError`` so a mistyped prefix cannot empty ``dst``
    (``checked`` skips that job when the caller has verified it).

    The apply is one full outer join of the source and destination rows. It
    carries the key, the digest and the columns that the caller goes on to use,
    so payloads are only shuffled if they are asked for.
    """
    src, dst = _folder(src), _folder(dst)
    if dry_run:
        return sync_plan(objects, src, dst, delete, layout)
    _check_pair(src, dst, layout)
    objects = _with_origin(objects, origin)
    if delete and not checked and objects.where(_region(src, layout)).isEmpty():
        raise ValueError(f"source {src.prefix!r} is empty; refusing to mirror and delete")
    ident = layout.identity()
    cols = [c for c in objects.columns if c not in ident]
    region = _region(dst, layout)

    def side(rows: DataFrame, mark: str) -> DataFrame:
        return rows.select(*ident, *[F.col(c).alias(f"{mark}{i}") for i, c in enumerate(cols)], F.lit(True).alias(mark))

    joined = side(rebased(objects, src, dst, layout, origin), "_s").join(side(objects.where(region), "_d"), ident, "full_outer")
    in_s, in_d = F.col("_s").isNotNull(), F.col("_d").isNotNull()
    digest = cols.index(layout.digest)
    copied = in_s & ~(in_d & _digests_equal(F.col(f"_s{digest}"), F.col(f"_d{digest}")))
    merged = joined.where(copied | (in_d & (in_s | F.lit(not delete)))).select(
        *ident, *[F.when(copied, F.col(f"_s{i}")).otherwise(F.col(f"_d{i}")).alias(c) for i, c in enumerate(cols)])
    return objects.where(~region).unionByName(merged)
