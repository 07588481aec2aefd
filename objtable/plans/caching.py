"""How much read traffic a cache would absorb, from the access log.

A cache of the N objects read last serves a read if fewer than N other objects were read
since the object's previous read. All sizes follow from one pass over these reuse distances.

A distance looks back over an account's whole history, yet an account may have any share of
all reads. Reads are therefore cut into blocks in time order. All that a block needs to know
about the past is which objects were read last, as many as the largest cache holds. These
lists are joined in doubling steps, so a long history takes few of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from objtable.plans.access_log import REQUESTS_SQL, is_named_read
from objtable.sources import read_requests
from objtable.sources.sinks import materialize

CACHE_OBJECTS = (10, 100, 1_000, 10_000, 100_000)
BLOCK = ["account_id", "block"]


def larger_before(values: np.ndarray) -> np.ndarray:
    """For each of some distinct values, how many larger ones stand before it.

    Values are sorted bit by bit, from the highest. Where two part, the one with a zero has
    counted the ones that stood before it in its group.
    """
    values = np.argsort(np.argsort(values, kind="stable"), kind="stable")
    out, order = np.zeros(len(values), np.int64), np.arange(len(values))
    for bit in reversed(range(len(values).bit_length())):
        ordered = values[order]
        one = (ordered >> bit) & 1
        before = np.cumsum(one) - one
        group = np.concatenate(([0], np.flatnonzero(np.diff(ordered >> (bit + 1))) + 1, [len(ordered)]))
        sizes = np.diff(group)
        own = before - np.repeat(before[group[:-1]], sizes) if len(ordered) else before
        out[order] += np.where(one == 0, own, 0)
        order = order[np.argsort(ordered >> bit, kind="stable")]
    return out


def reuse_distances(objects: np.ndarray) -> np.ndarray:
    """For each read, how many other objects were read since the last read of the same; -1 without one."""
    order = np.argsort(objects, kind="stable")
    again = np.flatnonzero(objects[order][1:] == objects[order][:-1])
    previous = np.full(len(objects), -1)
    previous[order[again + 1]] = order[again]
    later = np.flatnonzero(previous >= 0)
    out = np.full(len(objects), -1)
    # Of the reads in between, those of objects read earlier in between are no further objects.
    out[later] = later - previous[later] - 1 - larger_before(previous[later])
    return out


def _counter(sizes: tuple[int, ...]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def count(reads: pd.DataFrame) -> pd.DataFrame:
        reads = reads.sort_values("at", kind="stable")
        distance = reuse_distances(pd.factorize(reads["object"])[0])
        own = reads["bytes"].notna().to_numpy()
        served = reads["bytes"].fillna(0).to_numpy(np.int64)
        hits = [own & (distance >= 0) & (distance < n) for n in sizes]
        return pd.DataFrame({"account_id": reads["account_id"].iloc[0], "cache_objects": sizes, "n_reads": int(own.sum()),
                             "n_hits": [int(h.sum()) for h in hits], "hit_bytes": [int(served[h].sum()) for h in hits]})

    return count


def _last_read(known: DataFrame, most: int) -> DataFrame:
    """The ``most`` objects read last before each block, each with its last read."""
    once = known.groupBy(*BLOCK, "object").agg(F.max("at").alias("at"))
    return once.withColumn("rank", F.row_number().over(Window.partitionBy(*BLOCK).orderBy(F.desc("at")))).where(F.col("rank") <= most).drop("rank")


def read_cache_sizing(spark: SparkSession, root: str, sizes: tuple[int, ...] = CACHE_OBJECTS) -> DataFrame:
    """Per account and cache size (in objects): reads, reads that the cache serves, and their bytes.

    The cache keeps the objects read last and starts empty. Reads at one time follow their request_id.
    """
    order = ["account_id", "request_time", "request_id"]
    reads = read_requests(spark, root, "account_id", "request_time", "container_id", "name", "response_bytes", where=is_named_read())
    reads = reads.select(*order, F.concat_ws("/", "container_id", "name").alias("object"), F.coalesce("response_bytes", F.lit(0)).alias("bytes"))
    cut = reads.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "account_id", F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("at"), "object", "bytes")
    cut = materialize(spark, cut, "reads")
    blocks = cut.groupBy("account_id").agg(F.min("block").alias("first"), F.max("block").alias("last"))
    longest = blocks.agg(F.max(F.col("last") - F.col("first"))).first()[0] or 0

    recent = _last_read(cut.select("account_id", (F.col("block") + 1).alias("block"), "object", "at"), max(sizes))
    step = 1
    while step < longest:
        recent = materialize(spark, recent, "recent-reads")
        recent = _last_read(recent.unionByName(recent.withColumn("block", F.col("block") + step)), max(sizes))
        step *= 2
    recent = recent.join(cut.select(*BLOCK).distinct(), BLOCK, "left_semi").withColumn("bytes", F.lit(None).cast("long"))
    counts = cut.unionByName(recent).groupBy(*BLOCK).applyInPandas(
        _counter(sizes), "account_id long, cache_objects long, n_reads long, n_hits long, hit_bytes long")
    return counts.groupBy("account_id", "cache_objects").agg(*[F.sum(c).alias(c) for c in ("n_reads", "n_hits", "hit_bytes")])


READ_CACHE_SIZING_SQL = REQUESTS_SQL + """
, g AS (
  SELECT account_id, container_id, name, COALESCE(response_bytes, 0) AS bytes,
    ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY request_time, request_id) AS i
  FROM r WHERE operation = 'GetBlob' AND status_code IN (200, 206, 304) AND container_id IS NOT NULL AND name IS NOT NULL
), p AS (SELECT *, LAG(i) OVER (PARTITION BY account_id, container_id, name ORDER BY i) AS prev FROM g)
, d AS (
  SELECT a.account_id, a.i, ANY_VALUE(a.bytes) AS bytes, COUNT(b.i) AS distance
  FROM p a LEFT JOIN p b ON b.account_id = a.account_id AND b.i > a.prev AND b.i < a.i AND COALESCE(b.prev, 0) <= a.prev
  WHERE a.prev IS NOT NULL GROUP BY 1, 2
), t AS (SELECT account_id, COUNT(*) AS n_reads FROM p GROUP BY 1)
SELECT t.account_id, CAST(n.n AS BIGINT) AS cache_objects, t.n_reads, COUNT(d.i) AS n_hits, CAST(COALESCE(SUM(d.bytes), 0) AS BIGINT) AS hit_bytes
FROM t CROSS JOIN (SELECT UNNEST([10, 100, 1000, 10000, 100000]) AS n) n
LEFT JOIN d ON d.account_id = t.account_id AND d.distance < n.n GROUP BY 1, 2, 3
"""
