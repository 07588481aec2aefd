"""Payload jobs: the keyed object table, integrity checks and near-duplicate contents.

Payload rows carry the bytes fetched for small objects. Many objects share
identical bytes, so content-level work (hashing, shingling, similarity)
runs once per distinct digest and is joined back to the objects after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from objtable.sources import read_table
from objtable.sources.sinks import materialize
from objtable.sources.tables import LISTING_IDENTITY, distinct_listings

IDENTITY = LISTING_IDENTITY


def latest_payloads(spark: SparkSession, root: str, min_bytes: int | None = None,
                    measures: list[Column] | None = None) -> DataFrame:
    """Per (container_id, name, version_id) the latest fetch with content (null version is one value).

    Given ``measures`` of the content, these are taken first and the bytes are not shuffled.

    The window partitions by object identity, which holds a handful of
    fetches, never a large group.
    """
    payloads = read_table(spark, root, "payloads").where(F.col("content").isNotNull())
    if min_bytes is not None:
        payloads = payloads.where(F.octet_length("content") >= min_bytes)
    w = Window.partitionBy(*IDENTITY).orderBy(F.col("fetched_at").desc())
    return payloads.select(*IDENTITY, "fetched_at", *(measures or ["content"])).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def object_table(payloads: DataFrame) -> DataFrame:
    """Keyed object table: identity, byte size, SHA-256 digest (lower-case hex) and bytes."""
    return payloads.select(*IDENTITY, F.octet_length("content").cast("long").alias("size"),
                           F.sha2("content", 256).alias("digest"), "content")


def object_table_build(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Build the object table from each object's latest successful fetch; write it to a new table."""
    table = object_table(latest_payloads(spark, root))
    return materialize(spark, table, "object_table", output_path,
                       sort_by=["container_id", "name", "version_id"])


_LATEST_SQL = """
WITH p AS (
  SELECT DISTINCT ON (container_id, name, version_id) * FROM payloads WHERE content IS NOT NULL
  ORDER BY container_id, name, version_id, fetched_at DESC
)
"""

OBJECT_TABLE_BUILD_SQL = _LATEST_SQL + """
SELECT container_id, name, version_id, CAST(octet_length(content) AS BIGINT) AS size, sha256(content) AS digest, content
FROM p
"""


def payload_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Fetched bytes checked against the size and MD5 the listing claims."""
    fetched = latest_payloads(spark, root, measures=[
        F.octet_length("content").cast("long").alias("actual_size"), F.md5("content").alias("computed_md5")])
    listed = distinct_listings(read_table(spark, root, "listings").select(*IDENTITY, "size", "content_md5")) \
        .select(F.col("container_id").alias("l_c"), F.col("name").alias("l_n"),
                F.col("version_id").alias("l_v"), F.col("size").alias("listed_size"),
                F.col("content_md5").alias("listed_md5"), F.lit(True).alias("_listed"))
    cond = ((fetched.container_id == listed.l_c) & (fetched.name == listed.l_n)
            & fetched.version_id.eqNullSafe(listed.l_v))
    joined = fetched.join(listed, cond, "left")
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("listed_md5").isNull(), "missing_md5")
        .when(F.col("actual_size") != F.col("listed_size"), "size_mismatch")
        .when(F.lower("computed_md5") != F.lower("listed_md5"), "md5_mismatch")
        .otherwise("ok")
    )
    return joined.select(*IDENTITY, "actual_size", "computed_md5", "listed_size", "listed_md5",
                         status.alias("status"))


PAYLOAD_INTEGRITY_CHECK_SQL = _LATEST_SQL + """
, l AS (SELECT DISTINCT ON (container_id, name, version_id) container_id, name, version_id, size, content_md5 FROM listings)
SELECT p.container_id, p.name, p.version_id, CAST(octet_length(p.content) AS BIGINT) AS actual_size, md5(p.content) AS computed_md5,
  l.size AS listed_size, l.content_md5 AS listed_md5,
  CASE WHEN l.name IS NULL THEN 'unlisted'
       WHEN l.content_md5 IS NULL THEN 'missing_md5'
       WHEN octet_length(p.content) <> l.size THEN 'size_mismatch'
       WHEN lower(md5(p.content)) <> lower(l.content_md5) THEN 'md5_mismatch'
       ELSE 'ok' END AS status
FROM p LEFT JOIN l ON l.container_id = p.container_id AND l.name = p.name AND l.version_id IS NOT DISTINCT FROM p.version_id
"""


# --- near duplicates ------------------------------------------------------------------

_MASK = (1 << 64) - 1
_SLICE_BYTES = 1 << 20


def _multipliers(n: int, seed: int = 20260101) -> tuple:
    """Fixed odd multipliers and offsets for the MinHash functions (a splitmix64 stream)."""
    out, x = [], seed
    for _ in range(2 * n):
        x = (x + 0x9E3779B97F4A7C15) & _MASK
        z = x
        z = ((z ^ (z >> 30)) * 0xBF58476D1CE4E5B9) & _MASK
        z = ((z ^ (z >> 27)) * 0x94D049BB133111EB) & _MASK
        out.append(z ^ (z >> 31))
    return tuple(v | 1 for v in out[:n]), tuple(out[n:])


def shingle_and_sign(width: int, num_hashes: int):
    """Per-partition helper: exact shingle sets and MinHash signatures of binary contents.

    An 8-byte shingle is read as one 64-bit integer, so the sets are exact
    (no hashing collisions). Each value is mixed once (splitmix64
    finaliser) and the j-th MinHash is the smallest ``a_j * x + b_j``
    (mod 2**64) over the set. Vectorised with numpy over each content.
    Sets take eight times the bytes of their contents, so they leave in slices.
    """
    import numpy as np

    a, b = _multipliers(num_hashes)
    a = np.array(a, dtype=np.uint64)
    b = np.array(b, dtype=np.uint64)

    def shingles(buf: bytes) -> "np.ndarray":
        arr = np.frombuffer(buf, dtype=np.uint8)
        n = len(arr) - width + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        x = np.zeros(n, dtype=np.uint64)
        for k in range(width):
            x |= arr[k:k + n].astype(np.uint64) << np.uint64(8 * k)
        return np.unique(x)

    def mix(x):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))

    def run(batches):
        import pandas as pd

        with np.errstate(over="ignore"):
            for pdf in batches:
                part = pdf["content"].map(len).cumsum() // _SLICE_BYTES
                for _, rows in pdf.groupby(part, sort=False):
                    sh_col, sig_col = [], []
                    for buf in rows["content"]:
                        s = shingles(bytes(buf))
                        m = mix(s)
                        sig = np.array([(m * a[j] + b[j]).min() for j in range(num_hashes)], dtype=np.uint64)
                        sh_col.append(s.view(np.int64))
                        sig_col.append(sig.view(np.int64))
                    yield pd.DataFrame({"digest": rows["digest"].array, "sh": sh_col, "sig": sig_col})

    return run


def near_duplicate_payloads(spark: SparkSession, root: str, threshold: float = 0.8,
                            bands: int = 24, rows_per_band: int = 6, width: int = 8,
                            min_bytes: int = 64) -> DataFrame:
    """Pairs of fetched objects with different bytes whose shingle sets overlap by ``threshold``.

    1. Objects are reduced to distinct contents (by SHA-256): identical
       copies never form pairs and are shingled once.
    2. Each content gets an exact set of ``width``-byte shingles and a
       MinHash signature of ``bands * rows_per_band`` values (numpy inside
       each task, see :func:`shingle_and_sign`). Contents sharing any band
       are candidates: an equi-join on (band, band hash), so similar
       contents meet without comparing all pairs. With 24 bands of 6, a
       pair at similarity 0.8 becomes a candidate with probability above
       0.999, a pair at 0.5 with about 0.3 and one at 0.3 with under 0.02,
       which keeps families of loosely similar contents from producing
       quadratic candidate lists.
    3. Candidates whose signatures agree far less than ``threshold`` asks (by
       six standard errors, so one pair in a billion at the threshold is lost)
       go before any shingle set is moved. The rest are verified with the exact
       Jaccard similarity of their shingle sets and expanded back to object pairs.
    """
    values = bands * rows_per_band
    least_equal = values * threshold - 6 * (values * threshold * (1 - threshold)) ** 0.5
    objects = object_table(latest_payloads(spark, root, min_bytes))
    contents = objects.groupBy("digest").agg(F.first("content").alias("content"))
    signed = contents.mapInPandas(shingle_and_sign(width, bands * rows_per_band),
                                  "digest string, sh array<long>, sig array<long>")
    signed = materialize(spark, signed, "shingles")
    banded = signed.select("digest", F.posexplode(F.array(*[
        F.xxhash64(*[F.col("sig")[b * rows_per_band + r] for r in range(rows_per_band)])
        for b in range(bands)])).alias("band", "bucket"))
    left = banded.select(F.col("digest").alias("da"), "band", "bucket")
    right = banded.select(F.col("digest").alias("db"), "band", "bucket")
    candidates = left.join(right, ["band", "bucket"]).where(F.col("da") < F.col("db")) \
        .select("da", "db").distinct()
    equal = F.size(F.filter(F.zip_with("siga", "sigb", lambda x, y: x == y), lambda same: same))
    candidates = candidates.join(signed.select(F.col("digest").alias("da"), F.col("sig").alias("siga")), "da") \
        .join(signed.select(F.col("digest").alias("db"), F.col("sig").alias("sigb")), "db") \
        .where(equal >= least_equal).select("da", "db")
    sa = signed.select(F.col("digest").alias("da"), F.col("sh").alias("sha"))
    sb = signed.select(F.col("digest").alias("db"), F.col("sh").alias("shb"))
    scored = candidates.join(sa, "da").join(sb, "db").select(
        "da", "db", (F.size(F.array_intersect("sha", "shb"))
                     / F.size(F.array_union("sha", "shb"))).alias("similarity")) \
        .where(F.col("similarity") >= threshold)
    ids = objects.select("digest", *IDENTITY)
    oa = ids.select(F.col("digest").alias("da"), *[F.col(c).alias(f"x_{c}") for c in IDENTITY])
    ob = ids.select(F.col("digest").alias("db"), *[F.col(c).alias(f"y_{c}") for c in IDENTITY])
    pairs = scored.join(oa, "da").join(ob, "db")

    def order_key(p: str) -> F.Column:
        return F.struct(F.col(f"{p}_container_id"), F.col(f"{p}_name"),
                        F.col(f"{p}_version_id").isNotNull(), F.coalesce(F.col(f"{p}_version_id"), F.lit("")))

    x_first = order_key("x") < order_key("y")
    out = [F.when(x_first, F.col(f"x_{c}")).otherwise(F.col(f"y_{c}")).alias(f"a_{c}") for c in IDENTITY]
    out += [F.when(x_first, F.col(f"y_{c}")).otherwise(F.col(f"x_{c}")).alias(f"b_{c}") for c in IDENTITY]
    return pairs.select(*out, "similarity")


def orphan_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Fetched payloads whose object is no longer a current object of the inventory.

    Per (container_id, name, version_id) the latest successful fetch; kept
    when no current listing row has the same identity (null versions match
    null). These bytes can be dropped from any cache or staging copy.
    Columns: container_id, name, version_id, size, fetched_at, listed_state
    ('absent' when never listed, 'soft_deleted', 'noncurrent').
    """
    fetched = latest_payloads(spark, root, measures=[F.octet_length("content").cast("long").alias("size")])
    listed = distinct_listings(read_table(spark, root, "listings")
                               .select(*IDENTITY, "deleted", "is_current_version")) \
        .select(F.col("container_id").alias("l_c"), F.col("name").alias("l_n"), F.col("version_id").alias("l_v"),
                F.when(~F.col("deleted") & F.coalesce(F.col("is_current_version"), F.lit(True)), 2)
                .when(F.col("deleted"), 1).otherwise(0).alias("rank"))
    cond = ((fetched.container_id == listed.l_c) & (fetched.name == listed.l_n)
            & fetched.version_id.eqNullSafe(listed.l_v))
    best = fetched.join(listed, cond, "left").groupBy(*IDENTITY, "size", "fetched_at") \
        .agg(F.max("rank").alias("rank"))
    state = F.when(F.col("rank").isNull(), "absent").when(F.col("rank") == 1, "soft_deleted") \
        .otherwise("noncurrent")
    return best.where(F.col("rank").isNull() | (F.col("rank") < 2)) \
        .select(*IDENTITY, "size", "fetched_at", state.alias("listed_state"))


ORPHAN_PAYLOADS_SQL = _LATEST_SQL + """
, l AS (
  SELECT container_id, name, version_id,
    MAX(CASE WHEN NOT deleted AND COALESCE(is_current_version, TRUE) THEN 2 WHEN deleted THEN 1 ELSE 0 END) AS rank
  FROM listings GROUP BY container_id, name, version_id
)
SELECT p.container_id, p.name, p.version_id, CAST(octet_length(p.content) AS BIGINT) AS size, p.fetched_at,
  CASE WHEN l.rank IS NULL THEN 'absent' WHEN l.rank = 1 THEN 'soft_deleted' ELSE 'noncurrent' END AS listed_state
FROM p LEFT JOIN l ON l.container_id = p.container_id AND l.name = p.name AND l.version_id IS NOT DISTINCT FROM p.version_id
WHERE l.rank IS NULL OR l.rank < 2
"""
