"""Writing results: always to a new location, never over an input.

Plain Parquet has no transactions, so a job that wrote over its own input
could lose data if it failed half way. Every job writes a fresh path and
reads it back; the read-back also cuts the lineage of long plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from objtable.session import scratch_path


def write_new_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    sort_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``path``, which must not exist yet.

    ``sort_by`` orders rows inside each file so later prefix filters can skip
    row groups by their min/max statistics.
    """
    out = df
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, label: str, path: str | None = None,
                partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new table (``path`` or a fresh staging path) and read it back."""
    target = path or scratch_path(spark, label)
    write_new_table(df, target, partition_by, sort_by)
    return spark.read.schema(df.schema).parquet(target) if not partition_by else spark.read.parquet(target)
