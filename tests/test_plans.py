"""Physical plans: filters and prefixes reach the Parquet scan, only needed columns are read."""

from __future__ import annotations

import re

from objtable.operators.objects import sync
from objtable.plans import access_log, folders
from objtable.plans.models import daily_reads
from objtable.streaming.batches import write_batch


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_folder_listing_pushes_container_and_prefix(spark, medium):
    plan = _plan(folders.ls_children(spark, medium, container=50076, prefix="shared/"))
    assert "StringStartsWith(name,shared/)" in plan
    assert "EqualTo(container_id,50076)" in plan
    schema = re.search(r"ReadSchema: (struct<[^\n]*)", plan).group(1)
    assert "metadata" not in schema and "etag" not in schema


def test_top_k_keeps_only_k_rows_per_task(spark, medium):
    plan = _plan(access_log.hot_objects_top_k(spark, medium))
    assert "TakeOrderedAndProject" in plan


def test_reads_are_aggregated_before_meeting_the_inventory(spark, medium):
    plan = access_log.last_access_from_log(spark, medium)._jdf.queryExecution().optimizedPlan().toString()
    # The request side reaches the join as an aggregate per (container_id, name).
    join_at = plan.index("Join LeftOuter")
    assert "Aggregate [container_id" in plan[join_at:]


def test_read_model_filters_the_log_in_the_scan(spark, small):
    plan = _plan(daily_reads(spark, small))
    assert "EqualTo(operation,GetBlob)" in plan and "IsNotNull(name)" in plan


def test_a_batch_writes_few_files_a_day(spark, scratch):
    rows = spark.range(0, 4000, 1, 16).selectExpr("id", "date_add(date'2026-01-01', cast(id % 40 as int)) as day")
    write_batch(rows, scratch, 0, ["day"])
    assert len(spark.read.parquet(f"{scratch}/batch_id=0").inputFiles()) == 40


def test_sync_joins_payloads_only_if_asked_for(spark, scratch):
    spark.createDataFrame([("a/x", 1, "d", b"1"), ("b/y", 1, "e", b"2")], "key string, size long, digest string, content binary").write.parquet(f"{scratch}/store")
    synced = sync(spark.read.parquet(f"{scratch}/store"), "a/", "b/")
    assert "content" in _plan(synced)
    assert "content" not in _plan(synced.select("key", "size", "digest"))
