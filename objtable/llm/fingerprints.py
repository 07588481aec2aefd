"""Document fingerprints: MinHash over word shingles.

A fingerprint holds 128 MinHash values, each the smallest of a text's shingle hashes under
its own universal hash permutation, kept to eight bits and written as hex digits. The share
of equal values estimates the Jaccard similarity of two shingle sets. Similar documents are
found by joining bands of four values; what meets there is confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from objtable.llm.words import Words, grams, mix, slices
from objtable.sources.sinks import materialize

VALUES, SHINGLE_WORDS = 128, 5
_BAND = 4
_BLOCK = 512
_BATCH_BYTES = 4 << 20


def _text_slices(texts: pd.Series) -> Iterator[pa.Array]:
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], names=["text"])
    for part in slices(iter([batch]), "text", _BATCH_BYTES):
        yield part.column("text")


def shingle_sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text; a text with fewer words is one shingle."""
    words = Words(column, fold_case=True)
    hashes = words.hashes()
    shingles = grams(hashes, shingle_words)
    return [np.unique(shingles[a:b - shingle_words + 1] if b - a >= shingle_words else grams(hashes[a:b], b - a) if b > a else hashes[:0])
            for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def _signer() -> Callable[[np.ndarray], str]:
    """A function from a shingle set to its fingerprint; an empty set has an empty one."""
    rng = np.random.default_rng(5)
    scale = rng.integers(0, 2**31, (VALUES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 2**32, (VALUES, 1), dtype=np.uint32)

    def one(shingles: np.ndarray) -> str:
        if not len(shingles):
            return ""
        low, small = np.full(VALUES, 2**32 - 1, np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(small), _BLOCK):
            low = np.minimum(low, (small[at:at + _BLOCK] * scale + shift).min(axis=1))
        return mix(low.astype(np.uint64)).astype(np.uint8).tobytes().hex()

    return one


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Callable[[Column | str], Column]:
    """A function from a text column to fingerprints. Texts without words, and nulls, get an empty one."""
    one = _signer()

    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([one(s) for column in _text_slices(texts) for s in shingle_sets(column, shingle_words)], dtype=object)

    return prints


def _alike(x: str, y: str) -> float:
    """The similarity that two fingerprints tell, 0 to 1; values that agree by chance are taken off."""
    if not x or not y:
        return float(x == y)
    same = np.mean(np.frombuffer(bytes.fromhex(x), np.uint8) == np.frombuffer(bytes.fromhex(y), np.uint8))
    return max(0.0, float(same - 1 / 256) / (1 - 1 / 256))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The similarity of two columns of fingerprints."""
    return pd.Series([_alike(x, y) for x, y in zip(a, b, strict=True)], dtype=float)


def _jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """The exact similarity of two shingle sets; two empty ones are equal."""
    common = len(np.intersect1d(x, y, assume_unique=True))
    return common / (len(x) + len(y) - common) if len(x) + len(y) else 1.0


def jaccard(shingle_words: int = SHINGLE_WORDS) -> Callable[[Column | str, Column | str], Column]:
    """A function from two text columns to the exact similarity of their shingle sets."""
    @F.pandas_udf("double")
    def exact(a: pd.Series, b: pd.Series) -> pd.Series:
        sets = [[s for column in _text_slices(x) for s in shingle_sets(column, shingle_words)] for x in (a, b)]
        return pd.Series([_jaccard(x, y) for x, y in zip(*sets, strict=True)], dtype=float)

    return exact


def similar_documents(docs: DataFrame, least: float = 0.8, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """For documents of ``docs`` (doc_id, text) an earlier one that is similar: doc_id, match_id, jaccard.

    Bands of four fingerprint values are joined. In every band a document is compared with
    the smallest doc_id that shares its values, so a large group of like documents gives one
    pair for each member and band, not all pairs. Documents that are like none of these are
    then compared with every earlier one that shares a band, so none hides a match behind
    it. Only pairs with an exact similarity of ``least`` stay.
    Null ids and texts without words match nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = docs.where("doc_id is not null").select("doc_id", fingerprint(shingle_words)("text").alias("print")).where("print <> ''")
    width = 2 * _BAND
    bands = materialize(docs.sparkSession, prints.select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(VALUES // _BAND - 1)), lambda i: F.struct(
        i.alias("band"), F.substring("print", i * width + 1, F.lit(width)).alias("values")))).alias("b")).select("doc_id", "b.*"), "bands")
    first = bands.groupBy("band", "values").agg(F.min("doc_id").alias("match_id"), F.max("doc_id").alias("last")).where("last > match_id").drop("last")
    pairs = bands.join(first, ["band", "values"]).where("doc_id > match_id").select("doc_id", "match_id").distinct()
    other = docs.select(F.col("doc_id").alias("match_id"), F.col("text").alias("match_text"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (pairs.join(docs, "doc_id").join(other, "match_id")
                .select("doc_id", "match_id", jaccard(shingle_words)("text", "match_text").alias("jaccard")).where(F.col("jaccard") >= least))

    found = materialize(docs.sparkSession, confirmed(pairs), "similar")
    alone = bands.join(found.select("doc_id").distinct(), "doc_id", "left_anti")
    earlier = bands.withColumnRenamed("doc_id", "match_id")
    rest = alone.join(earlier, ["band", "values"]).where("doc_id > match_id").select("doc_id", "match_id").distinct()
    return found.unionByName(confirmed(rest.join(pairs, ["doc_id", "match_id"], "left_anti")))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All comparisons of a row in one pass, so that a task needs one Python worker and each text is cut once."""
    sign = _signer()
    for batch in slices(batches, "text", _BATCH_BYTES):
        out = []
        for part in (batch.slice(at, 64) for at in range(0, batch.num_rows, 64)):
            for text, edited, following in zip(*(shingle_sets(part.column(c), SHINGLE_WORDS) for c in ("text", "edited", "following")), strict=True):
                own, other = sign(text), sign(edited)
                out.append((own, other, _alike(own, other), _alike(own, sign(following)), _jaccard(text, edited)))
        found = [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), [pa.string()] * 2 + [pa.float64()] * 3, strict=True)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_chars", "edited_sha256")), *found],
                                         names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "jaccard_edited"])


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts and their edited versions, and how alike they are.

    ``texts`` has doc_id, text, edited (another version) and following (another document's
    text). Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and the
    similarity to the edited version by fingerprint (near_edited) and on full sets
    (jaccard_edited), and to the other document (near_next). Null texts count as empty.
    """
    sized = texts.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                         F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"), "text", "edited", "following")
    return sized.mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                      "near_edited double, near_next double, jaccard_edited double")
