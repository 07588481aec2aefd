"""Secrets in text: known forms by pattern, unknown ones by a battery of randomness tests.

Keys and passwords are random strings; words, names and paths are not. Every string of
20 characters or more is read in the smallest encoding that has all its characters. The
signs of encodings also join the parts of paths and addresses, so the parts between them
are read too, each in its own encoding. Four tests ask whether a string could be uniformly
random there: a chi-squared test of how evenly characters are used, a runs test of values
above and below the middle, the serial correlation of neighbours, and whether its letter
pairs are those of the documents' words. Strings that fail are ordinary text.

Short strings give weak tests. Randomness is therefore rejected under a bound on the share
of false rejections, by the Benjamini-Hochberg rule over all documents, for each class of
length on its own. What isn't rejected is reported as a secret, the longest string at a place.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.llm.words import Words, byte_flags, flat_text, slices
from objtable.sources.sinks import materialize

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
_KINDS = ("assign", "access", "hex", "random")
#: Encodings from the smallest alphabet to the largest, in the order of their values.
ENCODINGS = [string.digits + "abcdef", string.digits + "ABCDEF", string.ascii_lowercase, string.ascii_uppercase, string.ascii_uppercase + "234567",
             string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase, string.ascii_letters, string.ascii_uppercase + string.ascii_lowercase + string.digits,
             string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/", string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_"]
_LENGTHS = (28, 40, 64)
_STEPS = 400  # p-values are kept in steps of a twentieth of a power of ten
_FALSE_REJECTIONS = 0.01
_BATCH_BYTES = 4 << 20


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of letters, without regard to case, stands in the texts."""
    codes = np.full(256, 26, np.int16)
    codes[65:91] = codes[97:123] = np.arange(26)
    counts = np.zeros(27 * 27, np.int64)
    for batch in slices(batches, "text", _BATCH_BYTES):
        data, rows = flat_text(batch.column("text"))
        own = codes[data]
        pairs = own[:-1] * 27 + own[1:]
        pairs[rows[(rows > 0) & (rows < len(data))] - 1] = 27 * 27 - 1
        counts += np.bincount(pairs, minlength=27 * 27)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(27 * 27)), pa.array(counts)], names=["pair", "n"])


def letter_pairs(docs: DataFrame) -> np.ndarray:
    """Which of the 26 x 26 pairs of letters are common: the fewest that make up four fifths of those in ``docs`` (text)."""
    counts = np.zeros(27 * 27, np.int64)
    for row in docs.select("text").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row["pair"]] = row["n"]
    counts = counts.reshape(27, 27)[:26, :26].ravel()
    order = np.argsort(-counts, kind="stable")
    before = np.cumsum(counts[order]) - counts[order]
    common = np.zeros(26 * 26, bool)
    common[order[before < 0.8 * counts.sum()]] = True
    return common.reshape(26, 26)


def _like_words(text: str, common: np.ndarray) -> float:
    """A bound on the chance that random letters have as many common pairs as ``text`` (Chernoff's, for a binomial count)."""
    codes = np.frombuffer(text.lower().encode(), np.uint8).astype(int) - 97
    letter = (codes >= 0) & (codes < 26)
    at = np.flatnonzero(letter[:-1] & letter[1:])
    expected = float(common.mean())
    share = float(common[codes[at], codes[at + 1]].mean()) if len(at) else 0.0
    if share <= expected or expected == 0:
        return 1.0
    rest = (1 - share) * math.log((1 - share) / (1 - expected)) if share < 1 else 0.0
    return math.exp(-len(at) * (share * math.log(share / expected) + rest))


def randomness(text: str, pairs: np.ndarray | None = None) -> float | None:
    """The p-value of ``text`` being uniformly random in its encoding; null without one.

    Strings of letters only are too much like words to be told without ``pairs``, which
    letter pairs are common; they are null then. So are strings without any letter.
    """
    text = text.rstrip("=")
    letters = next((e for e in ENCODINGS if set(text) <= set(e)), None)
    if letters is None or not re.search("[A-Za-z]", text) or (pairs is None and not re.search(r"\d", text)):
        return None
    values, n, k = np.array([letters.index(c) for c in text]), len(text), len(letters)
    chi = float(((np.bincount(values, minlength=k) - n / k) ** 2).sum() * k / n)
    uneven = ((chi / (k - 1)) ** (1 / 3) - (1 - 2 / (9 * (k - 1)))) / math.sqrt(2 / (9 * (k - 1)))
    high = values >= k / 2
    a, b = int(high.sum()), int((~high).sum())
    runs = 0.0
    if a and b:
        mean = 1 + 2 * a * b / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs = (1 + int((high[1:] != high[:-1]).sum()) - mean) / spread
    centred = values - (k - 1) / 2
    serial = float((centred[1:] * centred[:-1]).sum()) / ((k * k - 1) / 12 * math.sqrt(n - 1))
    tails = [math.erfc(uneven / math.sqrt(2)) / 2, math.erfc(abs(runs) / math.sqrt(2)), math.erfc(abs(serial) / math.sqrt(2))]
    if pairs is not None and "z" in letters.lower():
        tails.append(_like_words(text, pairs))
    return min(1.0, len(tails) * min(tails))


def candidate_spans(text: str) -> set[tuple[int, int]]:
    """Spans of all strings that may be keys: whole runs, and their parts between any of the joining signs they hold."""
    found = set()
    for run in _CANDIDATE.finditer(text):
        found.add(run.span())
        signs = [c for c in "+/_-" if c in run[0]]
        for cut in (c for n in range(1, len(signs) + 1) for c in combinations(signs, n)):
            found.update((run.start() + m.start(), run.start() + m.end()) for m in re.finditer(f"[^={re.escape(''.join(cut))}]{{20,}}={{0,2}}", run[0]))
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the known forms, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    return sorted(found)


class Apart:
    """Spans that don't overlap, in order, so that a new one is compared with its neighbours only."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start

    def add(self, start: int, end: int) -> None:
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def covered(spans: list[tuple[int, int, int]]) -> Apart:
    """What spans (start, kind, end), sorted by start, cover together."""
    out = Apart()
    for start, _, end in spans:
        if out.ends and start < out.ends[-1]:
            out.ends[-1] = max(out.ends[-1], end)
        else:
            out.add(start, end)
    return out


def _long_words(column: pa.Array, flags: np.ndarray, least: int) -> np.ndarray:
    """Which rows have a run of the flagged bytes of at least ``least``."""
    words = Words(column, flags)
    out = np.zeros(len(column), bool)
    out[words.rows()[words.ends - words.starts >= least]] = True
    return out


def _scan(batches: Iterator[pa.RecordBatch], pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    letters = (string.ascii_letters + string.digits).encode()
    hexadecimal, encoded = byte_flags(word=b"0123456789abcdef", non_ascii=False), byte_flags(word=letters + b"+/_-", non_ascii=False)
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    unsure = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("length_class", pa.int32()), ("step", pa.int32())])
    for batch in slices(batches, "text", _BATCH_BYTES):
        column = batch.column("text")
        maybe = _long_words(column, hexadecimal, 24) | _long_words(column, encoded, 20)
        base, candidates = [], []
        for text, long_run in zip(column, maybe.tolist(), strict=True):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            lower = raw.lower()
            if not (long_run or any(hint in lower for hint in _ASSIGN_HINTS)):
                base.append([])
                candidates.append([])
                continue
            words = raw.decode()
            known = base_spans(words)
            base.append([{"start": a, "kind": k, "end": b} for a, k, b in known])
            own, taken = [], covered(known)
            for start, end in sorted(candidate_spans(words)) if long_run else ():
                if not taken.overlaps(start, end) and (p := randomness(words[start:end], pairs)) is not None:
                    size = sum(end - start >= x for x in _LENGTHS)
                    own.append({"start": start, "end": end, "length_class": size, "step": min(_STEPS, int(-20 * math.log10(max(p, 1e-20))))})
            candidates.append(own)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, pa.list_(span)), pa.array(candidates, pa.list_(unsure))],
                                         names=["doc_id", "base", "candidates"])


def _limits(found: DataFrame) -> dict[int, int]:
    """For each length class the first step of p-values at which randomness is rejected."""
    counts = found.select(F.explode("candidates").alias("c")).groupBy("c.length_class", "c.step").count().collect()
    limits = {}
    for size in {row["length_class"] for row in counts}:
        own = {row["step"]: row["count"] for row in counts if row["length_class"] == size}
        total, at_least = sum(own.values()), 0
        limits[size] = _STEPS + 1
        for step in sorted(own, reverse=True):
            at_least += own[step]
            if 10 ** (-step / 20) * total <= _FALSE_REJECTIONS * at_least:
                limits[size] = step
    return limits


def longest(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans (start, kind, end) without those that overlap a longer one that stays; of equally long ones the first stays."""
    kept: list[tuple[int, int, int]] = []
    spans = sorted(spans)
    reach, group = 0, []
    for span in [*spans, None]:
        if span and group and span[0] < reach:
            group.append(span)
            reach = max(reach, span[2])
            continue
        places = Apart()  # only spans that hang together can be in each other's way
        for own in sorted(group, key=lambda s: (s[0] - s[2], s)):
            if not places.overlaps(own[0], own[2]):
                places.add(own[0], own[2])
                kept.append(own)
        if span:
            reach, group = span[2], [span]
    return kept


def _reporter(limits: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def joined(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{_KINDS[k]}:{a}:{b}" for a, k, b in spans)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, base, candidates in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "base", "candidates")), strict=True):
                known = [(s["start"], s["kind"], s["end"]) for s in base]
                random = longest([(s["start"], 3, s["end"]) for s in candidates if s["step"] < limits[s["length_class"]]])
                kinds = [k for _, k, _ in known]
                out.append((doc_id, kinds.count(0), kinds.count(1), kinds.count(2), hashlib.sha256(joined(known).encode()).hexdigest(), joined(sorted(known + random))))
            columns = list(zip(*out, strict=True)) or [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return report


def find_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Secrets in ``docs`` (doc_id, text), a row for each document.

    ``spans`` lists kind:start:end, by start, in characters with the end exclusive. Kinds
    are ``assign`` (a password or key set to a value), ``access`` (access key ids), ``hex``
    (24 or more hex digits) and ``random`` (strings that pass for random, where no known form
    stands). n_assign, n_access, n_hex and base_sha256, a digest of their spans, cover the
    known forms. Null texts have no spans.
    """
    pairs = letter_pairs(docs)
    found = materialize(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _scan(batches, pairs), "doc_id long, base array<struct<start:int,kind:int,end:int>>, candidates array<struct<start:int,end:int,length_class:int,step:int>>"), "secrets")
    return found.mapInArrow(_reporter(_limits(found)), "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every stored document."""
    return find_secrets(spark, spark.read.parquet(f"{root}/documents.parquet"))
