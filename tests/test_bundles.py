"""Bundles: offsets over many ranges, cutting objects back out, and finding damage."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from objtable.plans.bundles import small_object_bundles, unreadable_objects


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Made-up payloads: empty ones, equal names in several versions, a later fetch and a failed one."""
    root, at = str(tmp_path_factory.mktemp("payloads")), dt.datetime(2026, 1, 1)
    rows = [(i % 3, f"é{i // 6:03}" if i % 2 else f"Z{i // 6:03}", None if i % 4 else f"v{i}", at, bytes([i % 251]) * (i * 7 % 60)) for i in range(400)]
    rows = list({r[:3]: r for r in rows}.values())
    later = [(*rows[0][:3], at + dt.timedelta(days=1), b"new"), (*rows[1][:3], at + dt.timedelta(days=1), None)]
    spark.createDataFrame(rows + later, "container_id long, name string, version_id string, fetched_at timestamp, content binary").repartition(5).write.parquet(f"{root}/payloads.parquet")
    return root, {**{r[:3]: r[4] for r in rows}, rows[0][:3]: b"new"}


def test_objects_are_cut_back_out(spark, scratch, stored):
    root, want = stored
    index = small_object_bundles(spark, root, 500, f"{scratch}/bundles", f"{scratch}/index").collect()
    bundles = {r.bundle: bytes(r.content) for r in spark.read.parquet(f"{scratch}/bundles").collect()}
    assert {(r.container_id, r.name, r.version_id): bundles[r.bundle][r.offset:r.offset + r.length] for r in index} == want
    order = sorted(want, key=lambda k: (k[0], k[1].encode(), k[2] is not None, k[2] or ""))
    start = 0
    placed = {(r.container_id, r.name, r.version_id): r for r in index}
    for key in order:
        assert placed[key].bundle == start // 500
        start += len(want[key])
    assert b"".join(bundles[b] for b in sorted(bundles)) == b"".join(want[k] for k in order)


def test_damage_is_found(spark, scratch, stored):
    small_object_bundles(spark, stored[0], 500, f"{scratch}/bundles", f"{scratch}/index")
    index, bundles = spark.read.parquet(f"{scratch}/index"), spark.read.parquet(f"{scratch}/bundles")
    assert unreadable_objects(index, bundles).isEmpty()
    assert unreadable_objects(index, bundles.where("bundle <> 2")).count() == index.where("bundle = 2").count() > 0
    assert not unreadable_objects(index.withColumn("offset", F.col("offset") + 1), bundles).isEmpty()
