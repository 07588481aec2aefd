"""Removal of long passages that repeat, within or across documents.

Equal windows of :data:`WINDOW` words are joined by their hashes, and neighbouring
matches form a factor: a stretch of a document copied from one earlier place.
No text is parsed greedily against a reference. Factors are duplicates.

The index of reference text is spread over the cluster. Each window of 20 words
is filed under its anchor, the smallest hash among the 5-word runs inside it.
Equal windows have equal anchors, so they meet in one task, and neighbouring
windows mostly share an anchor, so they travel as one row. There each window is
matched with its earliest equal. Windows that follow on in both places join to
one factor; where a factor ends, the windows across its border have been looked
up on their own, so no duplicate window is lost between two factors.

Windows that repeat inside one batch are settled before the shuffle, which
leaves one row per batch of a passage that half the corpus shares. The most
common 5-word runs of the corpus serve as anchors only of windows that hold
nothing else, so a line that stands in very many documents doesn't draw their
windows into one task. Which runs count as common changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.llm.filters import possible_partners
from objtable.llm.words import Words, first_of_equals, grams, mix, slices, sliding_min
from objtable.sources.sinks import materialize

WINDOW = 20
_ANCHOR_WORDS = 5
_BATCH_BYTES = 12 << 20
_MATCH_WINDOWS = 1 << 20
_COMMON_ANCHORS = 2048

_FILED = ("anchor long, doc_id long, text_key int, start int, n int, "
          "source_id long, source_start int, windows binary")
FACTORS = "doc_id long, text_key int, start int, n int, source_id long, source_start int"


def _id_order(ids: pa.Array, keys: pa.Array) -> np.ndarray:
    """Rows in ascending order of id, nulls first."""
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    return np.lexsort((keys.to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy(zero_copy_only=False), known))


def _runs(*steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs begin in which every array grows by one, and how long they are."""
    size = len(steps[0])
    if not size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    broken = np.zeros(size, bool)
    broken[0] = True
    for values in steps:
        broken[1:] |= np.diff(values) != 1
    begins = np.flatnonzero(broken)
    return begins, np.diff(np.append(begins, size))


def _anchors(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The smallest 5-word hash inside each window, common ones last."""
    values = grams(hashes, _ANCHOR_WORDS) >> np.uint64(1)
    if len(common):
        low = np.zeros(1 << 16, bool)
        low[common & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(low[values & np.uint64(0xFFFF)])
        values[maybe[np.isin(values[maybe], common)]] |= np.uint64(1 << 63)
    return sliding_min(values, WINDOW - _ANCHOR_WORDS + 1)


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors that stand out in their batch, with the number of rows they would file."""
    for batch in slices(batches, "text", _BATCH_BYTES):
        words = Words(batch.column("text"))
        if len(words.starts) < WINDOW:
            continue
        anchors = _anchors(words.hashes(), np.empty(0, np.uint64))
        changes = anchors[np.concatenate(([True], anchors[1:] != anchors[:-1]))]
        found, n = np.unique(changes, return_counts=True)
        often = n > max(4, len(changes) // (8 * _COMMON_ANCHORS))
        yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], names=["anchor", "n"])


def _common_anchors(docs: DataFrame) -> np.ndarray:
    top = (docs.select("text").mapInArrow(_count_anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "anchor").limit(_COMMON_ANCHORS).collect())
    return np.array([row.anchor for row in top], np.int64).view(np.uint64)


def _window_filer(common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def file_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int32()), ("start", pa.int32()),
                            ("n", pa.int32()), ("source_id", pa.int64()), ("source_start", pa.int32()), ("windows", pa.binary())])
        for batch in slices(batches, "text", _BATCH_BYTES):
            batch = batch.take(pa.array(_id_order(batch.column("doc_id"), batch.column("text_key"))))
            ids, keys = batch.column("doc_id"), batch.column("text_key")
            words = Words(batch.column("text"))
            hashes, rows = words.hashes(), words.rows()
            windows = grams(hashes, WINDOW)
            if not len(windows):
                continue
            anchors = _anchors(hashes, common)
            at = np.flatnonzero(rows[:len(windows)] == rows[WINDOW - 1:])
            windows, anchors, rows = windows[at], anchors[at], rows[at]
            starts = at - words.first[rows]
            first = first_of_equals(windows)
            # Whole repeats of a row are the same document, which has no earlier copy of itself.
            again = _repeated_rows(ids, keys)
            copied = (first != np.arange(len(first))) & ~again[rows]
            known = np.flatnonzero(copied)
            begins, n = _runs(at[known], at[first[known]])
            if len(begins):
                own, source = known[begins], first[known[begins]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(windows[own] + own.astype(np.uint64)).view(np.int64)), ids.take(pa.array(rows[own])), keys.take(pa.array(rows[own])),
                     pa.array(starts[own].astype(np.int32)), pa.array(n.astype(np.int32)), ids.take(pa.array(rows[source])),
                     pa.array(starts[source].astype(np.int32)), pa.nulls(len(own), pa.binary())], schema=schema)
            new = np.flatnonzero(~copied & ~again[rows])
            if not len(new):
                continue
            change = np.concatenate(([True], (np.diff(at[new]) != 1) | (np.diff(anchors[new].view(np.int64)) != 0)))
            begins = np.flatnonzero(change)
            borders = np.append(begins, len(new))
            own = new[begins]
            packed = pa.Array.from_buffers(pa.binary(), len(own), [
                None, pa.py_buffer((borders * 8).astype(np.int32)), pa.py_buffer(windows[new])])
            nothing = pa.nulls(len(own), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[own].view(np.int64)), ids.take(pa.array(rows[own])), keys.take(pa.array(rows[own])),
                 pa.array(starts[own].astype(np.int32)), pa.array(np.diff(borders).astype(np.int32)), nothing,
                 nothing.cast(pa.int32()), packed], schema=schema)

    return file_windows


def _repeated_rows(ids: pa.Array, keys: pa.Array) -> np.ndarray:
    """Rows that equal the row before, in sorted order."""
    i, k = ids.fill_null(-1).to_numpy(zero_copy_only=False), keys.to_numpy(zero_copy_only=False)
    null = ids.is_null().to_numpy(zero_copy_only=False)
    same = np.zeros(len(i), bool)
    same[1:] = (i[1:] == i[:-1]) & (k[1:] == k[:-1]) & (null[1:] == null[:-1])
    return same


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match windows with their earliest equal; rows come sorted by anchor, then place.

    Memory holds about a million windows, and of an anchor that has more, one of each distinct window.
    """
    names = ["doc_id", "text_key", "start", "n", "source_id", "source_start"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    empty = [np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64), np.empty(0, np.int64)]

    def settle(parts: list[list[np.ndarray]]) -> tuple[pa.RecordBatch | None, list[np.ndarray]]:
        windows, anchors, ids, null, keys, starts = (np.concatenate(x) for x in zip(*parts, strict=True))
        first = first_of_equals(windows)
        here = np.arange(len(first))
        # A repeated row is the same document: the same window at the same place isn't earlier.
        copied = (first != here) & ~((ids == ids[first]) & (keys == keys[first]) & (starts == starts[first]) & (null == null[first]))
        known = np.flatnonzero(copied)
        source = first[known]
        out = None
        if len(known):
            apart = (np.diff(starts) != 1) | (np.diff(ids) != 0) | (np.diff(keys) != 0)
            place = here + np.concatenate(([0], np.cumsum(apart)))
            begins, n = _runs(place[known], place[source])
            own, source = known[begins], source[begins]
            out = pa.RecordBatch.from_arrays(
                [pa.array(ids[own], mask=null[own]), pa.array(keys[own].astype(np.int32)), pa.array(starts[own].astype(np.int32)),
                 pa.array(n.astype(np.int32)), pa.array(ids[source], mask=null[source]), pa.array(starts[source].astype(np.int32))], schema=schema)
        open_ = np.flatnonzero((first == here) & (anchors == anchors[-1])) if len(anchors) else here
        return out, [x[open_] for x in (windows, anchors, ids, null, keys, starts)]

    kept, size = [empty], 0
    for batch in batches:
        done = batch.filter(batch.column("windows").is_null())
        if done.num_rows:
            yield done.select(names).cast(schema)
        batch = batch.filter(batch.column("windows").is_valid())
        if not batch.num_rows:
            continue
        n = batch.column("n").to_numpy()
        packed = batch.column("windows").cast(pa.large_binary())
        borders = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset:packed.offset + len(packed) + 1]
        windows = np.frombuffer(packed.buffers()[2], np.uint8)[borders[0]:borders[-1]].copy().view(np.uint64)
        ids = batch.column("doc_id")
        step = np.arange(len(windows)) - np.repeat(np.cumsum(n) - n, n)
        kept.append([windows, np.repeat(batch.column("anchor").to_numpy(), n), np.repeat(ids.fill_null(0).to_numpy(), n),
                     np.repeat(ids.is_null().to_numpy(zero_copy_only=False), n), np.repeat(batch.column("text_key").to_numpy().astype(np.int64), n),
                     np.repeat(batch.column("start").to_numpy().astype(np.int64), n) + step])
        size += len(windows)
        if size >= _MATCH_WINDOWS:
            out, rest = settle(kept)
            kept, size = [rest], 0
            if out is not None:
                yield out
    out, _ = settle(kept)
    if out is not None:
        yield out


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").bitwiseAND(0x7FFFFFFF).cast("int").alias("text_key"))


def repeated_factors(docs: DataFrame) -> DataFrame:
    """Stretches of ``docs`` (doc_id, text) whose windows of 20 words occur earlier.

    Earlier means a smaller doc_id, or the same document further up; nulls come
    before all ids. A row has the word number ``start`` of its first window, how
    many consecutive windows (``n``) are copied, which covers ``n + 19`` words, and
    where the copied text stands. Rows that repeat both doc_id and text are one
    document. Texts that are null or shorter than 20 words have no factors.
    """
    filed = _keyed(docs).mapInArrow(_window_filer(_common_anchors(docs)), _FILED)
    return (filed.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "text_key", "start")
            .mapInArrow(_match, FACTORS))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", _BATCH_BYTES):
        texts, totals, removed = [], [], []
        for text, factors in zip(batch.column("text"), batch.column("factors"), strict=True):
            words = (text.as_py() or "").encode().split()
            totals.append(len(words))
            if factors.is_valid:
                gone = np.zeros(len(words) + 1, np.int32)
                for factor in factors.values.to_pylist():
                    gone[factor["start"]] += 1
                    gone[factor["start"] + factor["n"] + WINDOW - 1] -= 1
                stays = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
                words = [words[i] for i in stays]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            names=["doc_id", "text", "n_words", "n_removed"])


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document of ``docs`` without the passages that occur earlier in the corpus.

    Returns doc_id, text (the kept words, joined by one space), n_words and
    n_removed, one row for each row of ``docs``; null texts have no words and an
    empty text. Passages are judged on the texts as given, not on what is left.
    Only documents with something to remove are shuffled.
    """
    found = materialize(spark, repeated_factors(docs), "factors")
    has_factors = possible_partners(found, "doc_id", "text_key")("doc_id", "text_key")
    factors = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n")).alias("factors"))
    keyed = _keyed(docs)
    factors = factors.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    touched = keyed.where(has_factors).join(
        factors, keyed.doc_id.eqNullSafe(F.col("_id")) & (keyed.text_key == F.col("_key")), "left")
    untouched = keyed.where(~has_factors).select("doc_id", "text", F.lit(None).cast(factors.schema["factors"].dataType).alias("factors"))
    schema = "doc_id long, text string, n_words long, n_removed long"
    return (touched.select("doc_id", "text", "factors").mapInArrow(_cut, schema)
            .unionByName(untouched.mapInArrow(_cut, schema)))


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every stored document once repeated passages are gone, as a digest."""
    cut = remove_repeats(spark, spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
