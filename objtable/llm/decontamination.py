"""Benchmark passages in documents: a prefix-filtered join of word windows.

A window is ten consecutive words of a benchmark item. Its tokens are its 3-word
shingles, ordered by how rare they are in the corpus. A document that holds the
window holds every token of it, so one token is a sufficient prefix, and the rarest
gives the fewest candidates. The place of that token in the window says where the
window would start in the document; candidates that would begin before the text or
end after it are dropped, and the others are compared word by word.

Two passes read the documents: one counts the benchmark's shingles in the whole
corpus, one looks up the rarest of each window. Each ships only shingles that pass
a filter of fixed size, so a benchmark of any size works the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.llm.filters import fixed_filter
from objtable.llm.words import ALPHANUMERIC, Words, grams, slices
from objtable.sources.sinks import materialize

WINDOW = 10
_SHINGLE = 3
_BATCH_BYTES = 1 << 20


def _item_windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each window and shingle in it."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            words = Words(batch.column("text"), ALPHANUMERIC, fold_case=True)
            hashes, out = words.hashes(), []
            for item, a, b in zip(batch.column("item_id").to_pylist(), words.first[:-1], words.first[1:], strict=True):
                for start in range(a, max(b - window, a) + 1 if b > a else a):
                    own = hashes[start:min(start + window, b)]
                    size = min(_SHINGLE, len(own))
                    for offset, token in enumerate(grams(own, size).view(np.int64).tolist()):
                        out.append({"item_id": item, "window": own.view(np.int64).tolist(), "size": size, "token": token, "offset": offset})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("item_id", pa.string()), ("window", pa.list_(pa.int64())), ("size", pa.int32()), ("token", pa.int64()), ("offset", pa.int32())]))

    return split


def _hits(hashes: np.ndarray, rows: np.ndarray, size: int, known: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the shingles of one size that pass the filter."""
    tokens = grams(hashes, size)
    at = np.flatnonzero(known(tokens))
    at = at[rows[at] == rows[at + size - 1]]
    return at, tokens[at]


def _token_counter(sizes: list[int], known: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            words = Words(batch.column("text"), ALPHANUMERIC, fold_case=True)
            hashes, rows = words.hashes(), words.rows()
            for size in sizes:
                tokens, n = np.unique(_hits(hashes, rows, size, known)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), size, np.int32)), pa.array(tokens.view(np.int64)), pa.array(n)], names=["size", "token", "n"])

    return count


def _candidates(sizes: list[int], window: int, known: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each document, and one for each shingle that may be a window's rarest, with the words around it."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_words", pa.int64()), ("size", pa.int32()),
                            ("token", pa.int64()), ("place", pa.int64()), ("before", pa.int32()), ("around", pa.list_(pa.int64()))])
        for batch in slices(batches, "text", _BATCH_BYTES):
            words = Words(batch.column("text"), ALPHANUMERIC, fold_case=True)
            hashes, rows, first = words.hashes(), words.rows(), words.first
            ids, keys = batch.column("doc_id"), batch.column("text_key")
            nothing = pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([ids, keys, pa.array(np.diff(first)), nothing.cast(pa.int32()), nothing, nothing,
                                              nothing.cast(pa.int32()), pa.nulls(batch.num_rows, pa.list_(pa.int64()))], schema=schema)
            for size in sizes:
                at, tokens = _hits(hashes, rows, size, known)
                for k in range(0, len(at), 4096):
                    here, row = at[k:k + 4096], rows[at[k:k + 4096]]
                    low, high = np.maximum(first[row], here - window + 1), np.minimum(first[row + 1], here + window)
                    n = high - low
                    flat = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
                    around = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n))).astype(np.int32)), pa.array(hashes[flat].view(np.int64)))
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(row)), keys.take(pa.array(row)), pa.array(np.diff(first)[row]), pa.array(np.full(len(here), size, np.int32)),
                         pa.array(tokens[k:k + 4096].view(np.int64)), pa.array(here - first[row]), pa.array((here - low).astype(np.int32)), around], schema=schema)

    return find


def benchmark_overlap(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of ``docs`` (doc_id, text) stand in a passage of ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower
    case. Every ``window`` consecutive words of an item are a passage; a shorter item is one
    passage, and an item without words has none. Returns for each row of ``docs``
    doc_id, text_key (a hash of the text), n_words, spans (start and length of each passage,
    in words) and item_ids (as strings, sorted). Null texts have no words; items without an
    id count as hits but aren't listed.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    windows = materialize(spark, benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        _item_windows(window), "item_id string, window array<long>, size int, token long, offset int"), "benchmark-windows")
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())

    counts = docs.select("text").mapInArrow(_token_counter(sizes, fixed_filter(windows, "token")), "size int, token long, n long").groupBy("size", "token").agg(F.sum("n").alias("n"))
    rarest = materialize(spark, windows.join(counts, ["size", "token"]).groupBy("item_id", "window").agg(
        F.min(F.struct("n", "token", "offset", "size")).alias("rarest")).select("item_id", "window", "rarest.token", "rarest.offset", "rarest.size"), "benchmark-prefixes")

    found = materialize(spark, docs.mapInArrow(
        _candidates(sizes, window, fixed_filter(rarest, "token")),
        "doc_id long, text_key long, n_words long, size int, token long, place long, before int, around array<long>"), "candidates")
    start, length = F.col("place") - F.col("offset"), F.size("window")
    hits = (found.where("token is not null").join(rarest, ["size", "token"])
            .where((start >= 0) & (start + length <= F.col("n_words")) & (F.col("before") >= F.col("offset")))
            .where(F.slice("around", F.col("before") - F.col("offset") + 1, length) == F.col("window"))
            .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct(start.alias("start"), length.alias("length"))).alias("spans"),
                                               F.array_sort(F.collect_set("item_id")).alias("item_ids"))
            .withColumnsRenamed({"doc_id": "_id", "text_key": "_key"}))
    every = found.where("token is null").select("doc_id", "text_key", "n_words")
    return every.join(hits, every.doc_id.eqNullSafe(F.col("_id")) & (every.text_key == F.col("_key")), "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("spans", F.array().cast(hits.schema["spans"].dataType)).alias("spans"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def decontamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every stored document stands in the stored benchmark, and in which items."""
    found = benchmark_overlap(spark, spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    n_hit = F.size(F.array_distinct(places)).cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
