"""Heavy hitters with a mergeable frequency summary.

Each partition keeps a Misra-Gries summary of ``k`` counters (pandas inside
the task, Arrow batches in and out): counts are added batch by batch and,
when the summary grows past ``2k`` entries, every counter is lowered by the
(k+1)-th largest and the non-positive ones dropped. Each counter then
undercounts by at most n_i / (k + 1) for a partition of n_i rows, so the
summed estimate undercounts by at most N / (k + 1) overall. Only the
summaries are shuffled: at most ``k`` rows per partition, whatever the skew.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from objtable.sources.sinks import materialize


def frequent_items(df: DataFrame, keys: list[str], error: float = 0.00025) -> DataFrame:
    """Per-key lower-bound counts that undercount by at most ``error * N``, plus N.

    Returns ``keys..., est, total`` where ``total`` is the number of input
    rows N (the same on every row). Keys with zero estimate are absent.
    """
    k = max(1, math.ceil(1.0 / error))
    key_fields = [f for f in df.schema.fields if f.name in keys]
    out_schema = T.StructType([*[T.StructField(f.name, f.dataType, True) for f in key_fields],
                               T.StructField("_cnt", T.LongType(), True),
                               T.StructField("_rows", T.LongType(), True)])

    # Worker-side code is nested so it travels with the task and needs no package import.
    def _prune(counts, k):
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        return counts[counts > cut] - cut

    def summarize(batches):
        import pandas as pd

        counts = None
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            if len(pdf) == 0:
                continue
            c = pdf.groupby(keys, dropna=False, sort=False).size()
            counts = c if counts is None else counts.add(c, fill_value=0)
            if len(counts) > 2 * k:
                counts = _prune(counts, k)
        out = []
        if counts is not None and len(counts):
            counts = _prune(counts, k)
            frame = counts.rename("_cnt").reset_index()
            frame["_cnt"] = frame["_cnt"].astype("int64")
            frame["_rows"] = None
            out.append(frame[[*keys, "_cnt", "_rows"]])
        marker = pd.DataFrame({**{c: [None] for c in keys}, "_cnt": [None], "_rows": [rows]})
        out.append(marker)
        yield pd.concat(out, ignore_index=True) if len(out) > 1 else marker

    # Both the counts and their total read the summaries; stored, they cost one pass over the rows.
    summaries = materialize(df.sparkSession, df.select(*keys).mapInPandas(summarize, out_schema), "summaries")
    total = summaries.agg(F.sum("_rows").alias("total"))
    counted = summaries.where(F.col("_rows").isNull()).groupBy(*keys) \
        .agg(F.sum("_cnt").cast("long").alias("est"))
    # ``total`` is a global aggregate: exactly one row, so broadcasting it is safe.
    return counted.withColumn("_one", F.lit(1)).join(
        F.broadcast(total.withColumn("_one", F.lit(1))), "_one").drop("_one")
