"""Tables stored as folders of part files, and white space and letter case as rules define them."""

from pyspark.sql import functions as F

from objtable.plans.access_log import throttling_bursts
from objtable.plans.inventory import case_collisions
from objtable.streaming.access_log import request_minute_counts_stream
from objtable.streaming.feed import change_feed_ingest, feed_driven_replication


def test_streams_read_folders_of_part_files(spark, small, scratch):
    for table in ("change_events", "requests"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (change_feed_ingest, feed_driven_replication, request_minute_counts_stream):
        rows = job(spark, small).count()
        assert rows > 0
        assert job(spark, scratch).count() == rows


def test_log_filter_reaches_the_scan(spark, small):
    plan = throttling_bursts(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status_code,503)" in plan


def test_capital_sigma_folds_alike_everywhere(spark, small, scratch):
    row = spark.read.parquet(f"{small}/listings.parquet").where("not deleted and coalesce(is_current_version, true)").limit(1)
    row.withColumn("name", F.explode(F.array(F.lit("ΟΔΟΣ"), F.lit("οδοσ")))).write.parquet(f"{scratch}/listings.parquet")
    assert case_collisions(spark, scratch).first()["names"] == ["ΟΔΟΣ", "οδοσ"]
