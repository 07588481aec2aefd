"""Runs and sessions: consecutive periods and activity separated by silence.

``consecutive_runs`` groups consecutive integer periods (such as minute
numbers) per key with the row-number difference trick; its window runs
over one row per (key, period), never over raw events.

``sessions`` splits each key's events into sessions separated by more than
``gap`` seconds. A key may hold a large share of all events, so the work is
split in two levels:

1. events are cut into fixed time chunks and sessionized per
   (key, chunk) with a window; a busy key is thereby spread over as many
   tasks as it has chunks;
2. the chunk-local sessions (far fewer rows than events) are stitched per
   key: consecutive local sessions less than ``gap`` apart merge.

Measures are summed per local session first, so no event-level row is ever
joined back; distinct counts travel as one row per (local session, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_US = 1_000_000


def consecutive_runs(df: DataFrame, keys: list[str], period: str) -> DataFrame:
    """Add ``_run``: equal for consecutive values of integer column ``period`` within ``keys``."""
    w = Window.partitionBy(*keys).orderBy(period)
    return df.withColumn("_run", F.col(period) - F.row_number().over(w))


def sessions(events: DataFrame, key: str, ts: str, gap_seconds: int,
             sums: dict[str, str] | None = None, distinct: list[str] | None = None,
             distinct_name: str = "n_distinct", chunk_seconds: int = 3600) -> DataFrame:
    """One row per session: key, session_start, session_end, n_events, sums, distinct count.

    A gap of exactly ``gap_seconds`` continues a session. ``sums`` maps
    output names to columns to add up; ``distinct`` lists columns whose
    non-null combinations are counted once per session.
    """
    sums = sums or {}
    gap = F.lit(gap_seconds * _US)
    e = events.withColumn("_t", F.unix_micros(F.col(ts))) \
        .withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk_seconds * _US)))
    w = Window.partitionBy(key, "_chunk").orderBy("_t")
    starts = F.coalesce(F.col("_t") - F.lag("_t").over(w) > gap, F.lit(True))
    e = e.withColumn("_local", F.sum(starts.cast("long")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local_keys = [key, "_chunk", "_local"]
    local = e.groupBy(*local_keys).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_s_{name}") for name, c in sums.items()])
    w2 = Window.partitionBy(key).orderBy("_first", "_chunk", "_local")
    new_session = F.coalesce(F.col("_first") - F.lag("_last").over(w2) > gap, F.lit(True))
    local = local.withColumn("_start", F.max(F.when(new_session, F.col("_first"))).over(
        w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    result = local.groupBy(key, "_start").agg(
        F.max("_last").alias("_end"), F.sum("_n").cast("long").alias("n_events"),
        *[F.coalesce(F.sum(f"_s_{name}"), F.lit(0)).cast("long").alias(name) for name in sums])
    if distinct:
        present = F.lit(True)
        for c in distinct:
            present = present & F.col(c).isNotNull()
        values = e.where(present).select(*local_keys, *distinct).distinct()
        mapped = values.join(local.select(*local_keys, "_start"), local_keys) \
            .select(key, "_start", *distinct).distinct() \
            .groupBy(key, "_start").agg(F.count(F.lit(1)).alias(distinct_name))
        result = result.join(mapped, [key, "_start"], "left") \
            .withColumn(distinct_name, F.coalesce(F.col(distinct_name), F.lit(0)).cast("long"))
    return result.select(
        key, F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"), "n_events", *sums,
        *([distinct_name] if distinct else []))
