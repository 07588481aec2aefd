"""Streaming per-minute request and error counts from the access log.

The log is read as a file stream. Each batch writes the lines it is first to
bring, by day, and compares its own only with those of the same days: copies
of a line are equal, so they fall on one day, and no state grows with the log.
Each batch's per-(account, minute) counts go to its own folder and the final
table sums them, so batch splits do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.functions.timefn import utc_date, utc_trunc
from objtable.session import scratch_path
from objtable.sources.schemas import REQUESTS
from objtable.streaming.batches import read_batches, read_stream, run_to_end, with_batch_id, write_batch, write_new_rows

LOG_GLOB = "requests*.parquet"


def _minute_counts(df: DataFrame) -> DataFrame:
    s = F.col("status_code")
    return df.groupBy("account_id", utc_trunc("request_time", "minute").alias("minute")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when((s >= 400) & (s <= 499), 1)).alias("n_4xx"),
        F.count(F.when((s >= 500) & (s <= 599), 1)).alias("n_5xx"),
        F.coalesce(F.sum("response_bytes"), F.lit(0)).cast("long").alias("bytes_out"))


def minute_counts_stream(spark: SparkSession, source_dir: str, work_dir: str, glob: str = LOG_GLOB,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per account and UTC minute: requests, 4xx, 5xx and bytes out, repeated lines counted once."""
    counts_out = f"{work_dir}/counts"
    stream = read_stream(spark, source_dir, "requests", glob, max_files_per_trigger).select(
        "request_id", "account_id", "request_time", "status_code", "response_bytes", utc_date("request_time").alias("day"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = write_new_rows(batch.dropDuplicates(["request_id"]), f"{work_dir}/lines", batch_id, "request_id", "day")
        write_batch(_minute_counts(fresh), counts_out, batch_id)

    run_to_end(stream, handle, f"{work_dir}/_checkpoint")
    schema = with_batch_id(_minute_counts(spark.createDataFrame([], REQUESTS)).schema)
    return read_batches(spark, counts_out, schema).groupBy("account_id", "minute").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["n_requests", "n_4xx", "n_5xx", "bytes_out"]])


def request_minute_counts_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Streaming per-minute counts of the access log under ``root``."""
    return minute_counts_stream(spark, root, (work_dir or scratch_path(spark, "minute_counts")).rstrip("/"))


REQUEST_MINUTE_COUNTS_STREAM_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests)
SELECT account_id, date_trunc('minute', request_time) AS minute, COUNT(*) AS n_requests,
  COUNT(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS n_4xx,
  COUNT(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS n_5xx,
  CAST(COALESCE(SUM(response_bytes), 0) AS BIGINT) AS bytes_out
FROM r GROUP BY 1, 2
"""
