"""Mixing of sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent: 1 keeps the
natural shares, 0 makes all sources equal. The exponent is found by bisection, as the
smallest that repeats no source more often than allowed, or the one whose weights have a
wanted entropy. The budget lets the most heavily thinned source appear once in full, so no
document is lost; the others repeat.

Weights become documents through passes over each source. Documents fall into 1,024 blocks
per source; every pass has its own order of blocks, and of documents in a block. The last
pass stops once the source's budget of tokens is spent. Sums over blocks say where each
block starts, so no task sees more than a block of even the largest source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from objtable.llm.words import Words, slices
from objtable.sources.sinks import materialize

_BLOCKS = 1024
_BATCH_BYTES = 1 << 20


def temperature_weights(tokens: np.ndarray, max_repeats: float = 2.0, entropy: float | None = None) -> tuple[float, np.ndarray]:
    """The exponent and the normalised weights for sources of the given sizes.

    With ``entropy`` (in nats) the exponent meets it as nearly as 0 to 1 allows. Otherwise
    it is the smallest that needs no more than ``max_repeats`` passes over any source.
    """
    shares = tokens / tokens.sum()

    def weights(power: float) -> np.ndarray:
        raw = np.where(shares > 0, shares, 1) ** power * (shares > 0)
        return raw / raw.sum()

    def too_flat(power: float) -> bool:
        w = weights(power)
        if entropy is not None:
            return float(-(w[w > 0] * np.log(w[w > 0])).sum()) > entropy
        passes = w[w > 0] / shares[w > 0]
        return float(passes.max() / passes.min()) > max_repeats

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low, weights(low)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high, weights(high)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", _BATCH_BYTES):
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "text_key", "source")), pa.array(np.diff(Words(batch.column("text")).first))],
                                         names=["doc_id", "text_key", "source", "n_tokens"])


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")


def mix_sources(spark: SparkSession, docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None) -> DataFrame:
    """The order in which a training run reads ``docs`` (doc_id, text, source).

    A row is one reading of a document: doc_id, text_key (a hash of the text), source, pass
    (from 0), start (tokens of the source before it) and weight (the source's share of the
    mix). Tokens are words here. Null sources count as one, named by an empty string. Texts
    without words are read in full passes only. Rows that repeat are read as often as they occur.
    """
    sizes = materialize(spark, keyed(docs).mapInArrow(_count_words, "doc_id long, text_key long, source string, n_tokens long")
                        .withColumn("block", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(_BLOCKS))), "document-sizes")
    blocks = materialize(spark, sizes.groupBy("source", "block").agg(F.sum("n_tokens").alias("size")), "block-sizes")
    totals = blocks.groupBy("source").agg(F.sum("size").alias("total")).orderBy("source").toPandas()
    tokens = totals["total"].to_numpy(float)
    weights = temperature_weights(tokens, max_repeats, entropy)[1] if tokens.sum() else np.zeros(len(tokens))
    filled = weights > 0
    passes = np.where(filled, weights / np.where(filled, tokens, 1), 1)
    passes = passes / passes[filled].min() if filled.any() else passes
    rows = [(s, int(t), float(w), int(np.floor(max(p, 1) + 1e-9)), int(round((max(p, 1) - np.floor(max(p, 1) + 1e-9)) * t)) if w else 0)
            for s, t, w, p in zip(totals["source"], tokens, weights, passes, strict=True)]
    plan = spark.createDataFrame(rows, "source string, total long, weight double, full long, rest long")

    planned = blocks.join(plan, "source").withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("rest") > 0, F.col("full")).otherwise(F.col("full") - 1))))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("source", "pass", "block"), "block").rowsBetween(Window.unboundedPreceding, 0)
    planned = planned.withColumn("before", F.sum("size").over(order) - F.col("size")).where("pass < full or before < rest")
    inside = Window.partitionBy("source", "block", "pass").orderBy(F.xxhash64("pass", "doc_id", "text_key"), "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    read = sizes.join(planned, ["source", "block"]).withColumn("place", F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens"))
    return read.where("pass < full or (place < rest and n_tokens > 0)").select(
        "doc_id", "text_key", "source", F.col("pass").cast("int").alias("pass"), (F.col("pass") * F.col("total") + F.col("place")).alias("start"), "weight")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mixed reading order of all stored documents, no source repeated more than twice."""
    return mix_sources(spark, spark.read.parquet(f"{root}/documents.parquet"))
