"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick on folded text.

Folding undoes common disguises: letters of other scripts that look Latin, and digits
or signs in place of letters. The lexicon is learned from labelled documents: stems,
that is word beginnings of four letters or more, and shorter whole words that are far
more common in toxic documents. Whole words that start with such a stem but occur in
clean documents only are exceptions and cancel the match; so are phrases of two or three
words around a match. The sum of the weights found, and its share of
the text's length, give a probability by logistic regression.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.llm.labelled import held_out, training_labels
from objtable.sources.sinks import materialize

#: Cyrillic and Greek letters that look Latin, and digits and signs used for letters.
LOOKALIKES = dict(zip("аеорсухіјѕԁɡο" + "αν" + "013457@$", "aeopcyxijsdgo" + "av" + "oieastas", strict=True))
_SHORTEST, _LONGEST = 4, 9
_LETTERS = re.compile(r"[^\W\d_]+")
_MIN_TOXIC, _MIN_WEIGHT = 4, 3.0


def fold(text: str | None) -> str:
    """Lower case without disguises, one space before each word and at the end."""
    text = (text or "").lower()
    for sign, letter in LOOKALIKES.items():  # many times faster than str.translate outside ASCII
        text = text.replace(sign, letter)
    return " " + " ".join(text.split()) + " "


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many labelled documents of a batch each stem and whole word (with a space behind) occurs."""
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist(), strict=True):
            words = set(_LETTERS.findall(fold(text.as_py())))
            (toxic if label else clean).update({w[:n] for w in words for n in range(_SHORTEST, min(len(w), _LONGEST) + 1)} | {w + " " for w in words})
        stems = list(toxic | clean)
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in (toxic, clean))], names=["stem", "toxic", "clean"])


def _phrases(text: str, lexicon: dict[str, float], exceptions: set[str]) -> set[str]:
    """The phrases of two or three words, with single spaces between them, around each match in a folded text."""
    words, found = list(_LETTERS.finditer(text)), set()
    for i, word in enumerate(words):
        w = word[0]
        if w + " " in exceptions or not (w + " " in lexicon or any(w[:n] in lexicon for n in range(_SHORTEST, min(len(w), _LONGEST) + 1))):
            continue
        for size in (2, 3):
            for first in range(max(0, i - size + 1), min(i, len(words) - size) + 1):
                phrase = text[words[first].start():words[first + size - 1].end()]
                if phrase == " ".join(m[0] for m in words[first:first + size]):
                    found.add(phrase)
    return found


def _harmless_phrases(texts: DataFrame, lexicon: dict[str, float], exceptions: set[str]) -> set[str]:
    """Phrases around matches that two clean documents have and no toxic one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist(), strict=True):
                (toxic if label else clean).update(_phrases(fold(text.as_py()), lexicon, exceptions))
            phrases = list(toxic | clean)
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.string()), *(pa.array([c[p] for p in phrases], pa.int64()) for c in (toxic, clean))], names=["phrase", "toxic", "clean"])

    counts = texts.mapInArrow(count, "phrase string, toxic long, clean long").groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return {row["phrase"] for row in counts.where("toxic = 0 and clean >= 2").select("phrase").collect()}


def _automaton(lexicon: dict[str, float], exceptions: set[str]) -> ahocorasick.Automaton:
    """Finds stems, whole words and phrases: length, the stem's weight or None, and the weight as a whole (0 for exceptions) or None."""
    found = ahocorasick.Automaton()
    stems = {entry: weight for entry, weight in lexicon.items() if not entry.endswith(" ")}
    whole = {entry.rstrip(): weight for entry, weight in lexicon.items() if entry.endswith(" ")} | {entry.rstrip(): 0.0 for entry in exceptions}
    for start in stems.keys() | whole.keys():
        found.add_word(start, (len(start), stems.get(start), whole.get(start)))
    if len(found):
        found.make_automaton()
    return found


def _in_word(character: str) -> bool:
    return character.isalnum() or character == "_"


def _measure(found: ahocorasick.Automaton, text: str | None) -> tuple[float, float]:
    """The weight found in a text, damped, and its share of the words; the longest match at a place counts."""
    text = fold(text)
    places: dict[int, tuple[int, float]] = {}
    harmless: list[tuple[int, int]] = []
    for last, (length, weight, whole) in found.iter(text) if len(found) else ():
        start = last + 1 - length
        if _in_word(text[start - 1]):
            continue
        if whole is not None and not _in_word(text[last + 1]):
            if " " in text[start:last]:
                harmless.append((start, last))
                continue
            length, weight = length + 1, whole
        if weight is not None and length > places.get(start, (0, 0.0))[0]:
            places[start] = length, weight
    for start, last in harmless:
        for place in [start, *(i + 1 for i in range(start, last) if text[i] == " ")]:
            places.pop(place, None)
    total = sum(weight for _, weight in places.values())
    return float(np.log1p(total)), total / (1 + text.count(" ")) ** 0.5


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a constant, by damped Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(len(w)), x.T @ (y - p) - 1e-2 * w)
    return w


def learn_lexicon(texts: DataFrame) -> tuple[dict[str, float], set[str]]:
    """Weighted stems and exceptions from labelled ``texts`` (text, label 0 or 1).

    Entries that end in a space are whole words; exceptions without one are phrases. A stem needs four toxic documents, and a weight (the log ratio of its shares in toxic
    and clean documents) of 3. A longer stem is left out where a shorter one tells as much.
    Copies of a text count once, so that its rare words don't pass for common ones.
    """
    texts = texts.select("text", "label").distinct()
    size = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    counts = (texts.select("text", "label").mapInArrow(_stem_counts, "stem string, toxic long, clean long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    counts = materialize(texts.sparkSession, counts.where((F.col("toxic") >= _MIN_TOXIC) | F.expr("toxic = 0 and clean >= 2 and stem like '% '")), "stems")
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    rows = counts.where(F.col("toxic") >= _MIN_TOXIC).withColumn("weight", weight).where(F.col("weight") >= _MIN_WEIGHT).collect()
    lexicon: dict[str, float] = {}
    for row in sorted(rows, key=lambda r: (len(r["stem"]), r["stem"])):
        if not any(row["stem"][:n] in lexicon and lexicon[row["stem"][:n]] >= row["weight"] - 1 for n in range(_SHORTEST, len(row["stem"]))):
            lexicon[row["stem"]] = row["weight"]
    stems = texts.sparkSession.createDataFrame([(s,) for s in lexicon], "start string")
    starts = F.explode(F.transform(F.sequence(F.lit(_SHORTEST), F.lit(_LONGEST)), lambda n: F.substring("stem", F.lit(1), n)))
    excepted = (counts.where("stem like '% ' and toxic = 0 and clean >= 2").select("stem", starts.alias("start"))
                .join(stems, "start").select("stem").distinct().collect())
    words = {row["stem"] for row in excepted}
    return lexicon, words | (_harmless_phrases(texts, lexicon, words) if lexicon else set())


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """The probability that each of ``docs`` (doc_id, text) is toxic: doc_id, score.

    Learns from at most ``max_labelled`` rows of ``labels`` (doc_id, toxic 0 or 1), none of
    them held out. Null and empty texts match nothing and get the lowest score; so do all
    texts when there is no toxic document to learn from.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = F.broadcast(training_labels(labels, "toxic", max_labelled))  # two numbers a row, at most max_labelled rows
    texts = materialize(docs.sparkSession, docs.join(known, "doc_id").select("text", "label"), "labelled-texts")
    lexicon, exceptions = learn_lexicon(texts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _automaton(lexicon, exceptions)
        for batch in batches:
            x = np.array([_measure(found, text.as_py()) for text in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(x[:, 0]), pa.array(x[:, 1])], names=["label", "total", "share"])

    rows = texts.mapInArrow(measure, "label int, total double, share double").toPandas()
    weights = _logistic(rows[["total", "share"]].to_numpy(float), rows["label"].to_numpy(float)) if lexicon else np.array([0, 0, -5.0])
    return docs.mapInArrow(_scorer(lexicon, exceptions, weights), "doc_id long, score double")


def _scorer(lexicon: dict[str, float], exceptions: set[str], weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _automaton(lexicon, exceptions)
        for batch in batches:
            x = np.array([(*_measure(found, text.as_py()), 1.0) for text in batch.column("text")]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))], names=["doc_id", "score"])

    return score


def toxicity(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """A toxicity score for every stored document, and whether it reaches the threshold."""
    scores = toxicity_scores(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
