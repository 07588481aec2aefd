"""Cache sizing: reuse distances and hits against a plain least-recently-used cache."""

import datetime as dt
from collections import OrderedDict

import numpy as np
import pytest
from pyspark.sql import functions as F

from objtable.plans.caching import larger_before, read_cache_sizing, reuse_distances
from objtable.sources.schemas import SCHEMAS


def plain_hits(reads, size):
    cache, hits = OrderedDict(), 0
    for key in reads:
        hits += key in cache
        cache[key] = None
        cache.move_to_end(key)
        if len(cache) > size:
            cache.popitem(last=False)
    return hits


@pytest.mark.parametrize("n", [0, 1, 2, 7, 300])
def test_larger_before(n):
    values = np.random.default_rng(n).permutation(3 * n)[:n]
    assert larger_before(values).tolist() == [int((values[:i] > v).sum()) for i, v in enumerate(values)]


@pytest.mark.parametrize("size", [1, 3, 10, 40])
def test_distances_give_cache_hits(size):
    reads = np.random.default_rng(size).zipf(1.3, 2000) % 60
    distance = reuse_distances(reads)
    assert int(((distance >= 0) & (distance < size)).sum()) == plain_hits(reads.tolist(), size)


def test_a_busy_account_in_many_blocks(spark, scratch):
    """Made-up log lines: one account with nearly all reads, cut into more blocks than the cache is deep."""
    rng = np.random.default_rng(3)
    names = (rng.zipf(1.4, 3000) % 80).tolist()
    start = dt.datetime(2026, 1, 1)
    rows = [(f"r{i:06}", start + dt.timedelta(seconds=i // 3), 1 if i % 50 else 2, 5, f"n{n}", 10) for i, n in enumerate(names)]
    made = spark.createDataFrame(rows + rows[:40], "request_id string, request_time timestamp, account_id long, container_id long, name string, response_bytes long")
    made = made.withColumn("operation", F.lit("GetBlob")).withColumn("status_code", F.lit(200))
    made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["requests"]]).write.parquet(f"{scratch}/requests.parquet")
    settings = {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = {(r.account_id, r.cache_objects): (r.n_reads, r.n_hits, r.hit_bytes) for r in read_cache_sizing(spark, scratch, (1, 8, 30)).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for account in (1, 2):
        own = [r[4] for r in rows if r[2] == account]
        for size in (1, 8, 30):
            hits = plain_hits(own, size)
            assert got[account, size] == (len(own), hits, 10 * hits)
