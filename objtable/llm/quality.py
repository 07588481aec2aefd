"""Text quality scores from random-indexing word vectors and a small neural network.

Words are runs of letters and digits without regard to case, hashed into a fixed large
number of terms. Every term has a sparse random index vector; a term's word vector sums
the index vectors of its neighbours over the whole corpus, so words used alike have like
vectors. A document is the mean of its word vectors, joined by the extremes over its
passages, so that one bad passage in a long text still shows. How well neighbouring words
fit each other tells sentences from words thrown together.

The shapes of words say more: letter case, digits and punctuation, each run as one sign,
and whether the word repeats the one before. Shapes have vectors and features of their own.

A two-layer network turns all that into a probability. Its temperature is fitted on
labelled rows that the weights haven't seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.llm.filters import possible_partners
from objtable.llm.labelled import held_out, training_labels
from objtable.llm.words import ALPHANUMERIC, Words, flat_text, slices

_TERMS, _SHAPES, _DIM, _PASSAGE, _REACH = 1 << 17, 1 << 10, 24, 24, 2
_BATCH_BYTES = 1 << 20  # a text slice takes some fifty times its size while its words are looked up


def _shape_signs() -> np.ndarray:
    signs = np.arange(256, dtype=np.uint8)
    signs[65:91] = 65
    signs[97:123] = signs[128:] = 97
    signs[48:58] = 48
    return signs


def _word_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The term of every word, and where each row's words begin."""
    words = Words(column, ALPHANUMERIC, fold_case=True)
    return (words.hashes() % np.uint64(_TERMS)).astype(np.int64), words.first


def _shape_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shape of every run without white space, and where each row's runs begin."""
    words = Words(column)
    hashes = words.hashes()
    data, rows = flat_text(column)
    signs = _shape_signs()[data]
    new = np.ones(len(signs), bool)
    new[1:] = signs[1:] != signs[:-1]
    new[rows[:-1][np.diff(rows) > 0]] = True
    borders = np.concatenate(([0], np.cumsum(new)))[rows]
    shapes = Words(pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(signs[new])])).hashes()
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    return ((shapes + again.astype(np.uint64)) % np.uint64(_SHAPES)).astype(np.int64), words.first


def _index_vectors() -> np.ndarray:
    """The random index vectors of all words, then of all shapes."""
    return np.random.default_rng(4).choice(np.array([-1, 0, 0, 1], np.int8), (_TERMS + _SHAPES, _DIM))


def _add_neighbours(sums: np.ndarray, index: np.ndarray, terms: np.ndarray, first: np.ndarray) -> None:
    """Add to each term's row of ``sums`` the index vectors of its neighbours in the same text."""
    if not len(terms):
        return
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    own, near = index[terms], np.zeros((len(terms), _DIM), np.int8)
    for d in range(1, _REACH + 1):
        same = (rows[:-d] == rows[d:])[:, None]
        near[:-d] += own[d:] * same
        near[d:] += own[:-d] * same
    order = np.argsort(terms, kind="stable")
    ranked = terms[order]
    begins = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    sums[ranked[begins]] += np.add.reduceat(near[order], begins, axis=0, dtype=np.int32)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all words, then of all shapes, from the neighbours they have in all of ``docs``."""
    index = _index_vectors()
    columns = [f"v{i}" for i in range(_DIM)]

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_TERMS + _SHAPES, _DIM), np.int64)
        for batch in slices(batches, "text", _BATCH_BYTES):
            _add_neighbours(sums[:_TERMS], index[:_TERMS], *_word_terms(batch.column("text")))
            _add_neighbours(sums[_TERMS:], index[_TERMS:], *_shape_terms(batch.column("text")))
        filled = np.flatnonzero(sums.any(axis=1))
        for at in range(0, len(filled), 10_000):
            terms = filled[at:at + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(terms), *(pa.array(c) for c in sums[terms].T)], names=["term", *columns])

    found = (docs.select("text").mapInArrow(neighbours, "term long, " + ", ".join(f"{c} long" for c in columns))
             .groupBy("term").agg(*(F.sum(c).alias(c) for c in columns)).toArrow())
    vectors = np.zeros((_TERMS + _SHAPES, _DIM), np.float32)
    vectors[found.column("term").to_numpy()] = np.column_stack([found.column(c).to_numpy() for c in columns])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    # A term's own index vector keeps terms with like neighbours apart.
    vectors += index / np.float32(np.sqrt(_DIM))
    return vectors


def _pool(terms: np.ndarray, first: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each text its mean vector, the extremes over passages, its length, and how alike neighbours are."""
    out = np.zeros((len(first) - 1, 3 * _DIM + 2), np.float32)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        n = np.diff(first)[filled]
        passages = -(-n // _PASSAGE)
        starts = np.cumsum(passages) - passages
        row_of = np.repeat(np.arange(len(filled)), passages)
        begins = first[filled][row_of] + (np.arange(len(row_of)) - starts[row_of]) * _PASSAGE
        found = vectors[terms]
        sums = np.add.reduceat(found, begins, axis=0)
        means = sums / np.diff(np.append(begins, len(terms)))[:, None]
        out[filled, :_DIM] = np.add.reduceat(sums, starts, axis=0) / n[:, None]
        out[filled, _DIM:2 * _DIM] = np.maximum.reduceat(means, starts, axis=0)
        out[filled, 2 * _DIM:3 * _DIM] = np.minimum.reduceat(means, starts, axis=0)
        out[filled, -2] = np.log1p(n) / 5
        alike = np.zeros(len(terms), np.float32)
        alike[1:] = np.einsum("ij,ij->i", found[1:], found[:-1])
        alike[first[filled]] = 0
        out[filled, -1] = np.add.reduceat(alike, first[filled]) / np.maximum(n - 1, 1)
    return out


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row of features for each text, from its words and from their shapes."""
    return np.hstack([_pool(*_word_terms(column), vectors[:_TERMS]), _pool(*_shape_terms(column), vectors[_TERMS:])])


class Network:
    """Two layers, trained by Adam on log loss, with a fitted temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500, seed: int = 4):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        fit = rng.random(len(x)) < 0.8 if len(x) >= 50 else np.ones(len(x), bool)
        self._train((x[fit] - self.mean) / self.scale, y[fit], steps, rng)
        check, truth = self._logits(x[~fit] if (~fit).any() else x), y[~fit] if (~fit).any() else y
        choices = np.geomspace(0.3, 10, 60)
        losses = [np.mean(np.logaddexp(0, check / t) - truth * check / t) for t in choices]
        self.temperature = float(choices[int(np.argmin(losses))])

    def _train(self, x: np.ndarray, y: np.ndarray, steps: int, rng: np.random.Generator) -> None:
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), min(256, len(x)))
            a, b, c, d = self.weights
            layer = np.tanh(x[rows] @ a + b)
            error = (1 / (1 + np.exp(-np.clip(layer @ c + d, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, c) * (1 - layer**2)
            for k, slope in enumerate([x[rows].T @ back + 1e-4 * a, back.sum(axis=0), layer.T @ error + 1e-4 * c, error.sum(keepdims=True)]):
                first, second = moments[k]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                self.weights[k] = self.weights[k] - 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logits(x) / self.temperature, -30, 30)))


def quality_model(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> Callable[[Column], Column]:
    """A function from a text column to the probability that the text is good.

    The network learns from at most ``max_labelled`` rows of ``labels`` (doc_id, quality
    0 or 1), none of them held out; word vectors cover all of ``docs`` (doc_id, text). Null
    and empty texts get the score of a text without words. Without any label to learn from,
    all scores are 0.5.
    """
    vectors = word_vectors(docs)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            pooled = [x.tobytes() for x in pool(batch.column("text"), vectors)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(pooled, pa.binary())], names=["doc_id", "label", "pooled"])

    chosen = training_labels(labels, "quality", max_labelled)
    texts = docs.where(possible_partners(chosen, "doc_id")(F.col("doc_id").cast("long"))).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.join(chosen, "doc_id").select("doc_id", "label", "text").mapInArrow(
        features, "doc_id long, label int, pooled binary").orderBy("doc_id", "pooled").toArrow()
    network = None
    if known.num_rows:
        x = np.frombuffer(b"".join(known.column("pooled").to_pylist()), np.float32).reshape(known.num_rows, -1)
        network = Network(x.astype(float), known.column("label").to_numpy().astype(float))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], names=["text"])
        found = [network.probabilities(pool(part.column("text"), vectors)) if network else np.full(part.num_rows, 0.5)
                 for part in slices(iter([batch]), "text", _BATCH_BYTES)]
        return pd.Series(np.concatenate([np.empty(0), *found]))

    return score


def quality_classifier(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """A quality score for every stored document, and whether it passes the threshold."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scores = docs.select("doc_id", quality_model(spark, docs, spark.read.parquet(f"{root}/labels.parquet"))("text").alias("score"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
