"""Shared plumbing for the streaming jobs: file-stream sources and idempotent batch output.

Every job reads its table as a file stream with a declared schema and
writes each micro-batch's partial result under ``<output>/batch_id=<n>``,
overwriting that folder if the batch is replayed after a failure. Spark's
checkpoint records which batches committed, so a restarted query neither
skips nor repeats one; a replayed batch recomputes the same rows from the
same files and replaces its own folder. The final table is then an
aggregate over all batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from objtable.sources.schemas import SCHEMAS


def read_stream(spark: SparkSession, source_dir: str, table: str, glob: str | None = None,
                max_files_per_trigger: int | None = None, schema: StructType | None = None) -> DataFrame:
    """A file stream over ``source_dir`` with the table's declared schema.

    Files are taken oldest first; ``glob`` limits the stream to matching names
    (such as ``change_events*.parquet``), which may be files or folders of part files.
    """
    reader = spark.readStream.schema(schema or SCHEMAS[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{glob}" if glob else source_dir)


def batch_folder(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, output: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replayed attempt.

    Rows of a partition are brought together first, so that it gets few files however many
    tasks there are; adaptive execution splits a large partition.
    """
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(output, batch_id))


def with_batch_id(schema: StructType) -> StructType:
    """``schema`` plus the ``batch_id`` partition column of batch folders."""
    return StructType([f for f in schema.fields if f.name != "batch_id"]
                      + [StructField("batch_id", IntegerType(), True)])


def read_batches(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """All committed batch folders of an output, or an empty frame before the first one."""
    try:
        return spark.read.schema(schema).parquet(output)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def write_new_rows(rows: DataFrame, output: str, batch_id: int, key: str, day: str) -> DataFrame:
    """Write those of a batch's rows whose ``key`` no earlier batch has written, and return them.

    ``rows`` are distinct on ``key``. Copies of a row share its ``day``, by which the output
    is partitioned, so only the days that this batch touches are read again.
    """
    spark = rows.sparkSession
    rows = rows.persist()
    days = [r[0] for r in rows.select(day).distinct().collect()]
    touched = F.col(day).isin([d for d in days if d is not None])
    if None in days:
        touched = touched | F.col(day).isNull()
    seen = read_batches(spark, output, with_batch_id(rows.schema)) \
        .where((F.col("batch_id") < batch_id) & touched).select(F.col(key).alias("_seen"))
    write_batch(rows.join(seen, F.col(key).eqNullSafe(F.col("_seen")), "left_anti"), output, batch_id, [day])
    rows.unpersist()
    return spark.read.schema(rows.schema).parquet(batch_folder(output, batch_id))


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None) -> None:
    """Process everything available now, batch by batch, then stop."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
