"""Token ids in binary shards, with an index for access by document key.

A shard is one row of a Parquet table: the raw little-endian ids of consecutive
documents, where each document begins, and a minimal perfect hash index of their
keys. The index takes a key to its document in constant time. It stores a
fingerprint per key, so a key that isn't in the shard is told apart without a
search. In shards written in key order, Parquet's statistics tell which hold a key.

Spark's writer commits the files, so a lost executor leaves no half-written shard,
and any file system that Spark can reach will do.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from objtable.llm.words import mix, slices
from objtable.sources.sinks import materialize

END_ID = 2
_BATCH_BYTES = 2 << 20
_SHARD_TOKENS = 1 << 20
_CACHED_WORDS = 200_000  # some 40 MB that a worker process keeps
_SIGNS = b".,;:!?%&*$#"
_SHARDS = ("part int, shard int, first_id long, last_id long, n_docs long, n_tokens long, "
           "keys binary, n_null int, places binary, bounds binary, levels binary, slots binary, width int, ids binary")
_SLOT = np.dtype([("fingerprint", "<u4"), ("row", "<u4")])


class KeyIndex:
    """A minimal perfect hash of distinct 64-bit keys, with a fingerprint and a row for each.

    Level by level, keys that have a bit to themselves keep it, and the others move on to
    the next, smaller level. The rank of a key's bit among all set bits is its slot.
    """

    def __init__(self, levels: bytes, slots: bytes):
        self.sizes, bits = [], []
        at = 0
        while at < len(levels):
            size = int.from_bytes(levels[at:at + 4], "little")
            bits.append(np.unpackbits(np.frombuffer(levels, np.uint8, size // 8, at + 4)))
            self.sizes.append(size)
            at += 4 + size // 8
        self.bits = bits
        self.ranks = []
        before = 0
        for level in bits:
            self.ranks.append(before + np.cumsum(level, dtype=np.int64) - 1)
            before = int(self.ranks[-1][-1]) + 1
        self.slots = np.frombuffer(slots, _SLOT)

    @staticmethod
    def _hash(keys: np.ndarray, level: int) -> np.ndarray:
        return mix(keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))

    @classmethod
    def build(cls, keys: np.ndarray, rows: np.ndarray) -> tuple[bytes, bytes]:
        """The stored form for distinct ``keys`` and the row each leads to."""
        levels, placed, left = [], [], np.arange(len(keys))
        while len(left):
            size = (len(left) * 3 // 2 + 8) // 8 * 8
            place = (cls._hash(keys[left], len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(size.to_bytes(4, "little") + np.packbits(alone).tobytes())
            own = alone[place]
            placed.append(left[own][np.argsort(place[own])])
            left = left[~own]
        order = np.concatenate(placed) if placed else left
        slots = np.empty(len(keys), _SLOT)
        slots["fingerprint"] = cls._hash(keys[order], -1) >> np.uint64(32)
        slots["row"] = rows[order]
        return b"".join(levels), slots.tobytes()

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The row of every key, -1 where the key isn't in the index."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            place = (self._hash(keys[left], level) % np.uint64(size)).astype(np.int64)
            own = self.bits[level][place] == 1
            slot = self.slots[self.ranks[level][place[own]]]
            right = slot["fingerprint"] == self._hash(keys[left[own]], -1) >> np.uint64(32)
            out[left[own][right]] = slot["row"][right]
            left = left[~own]
        return out


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + k) for k, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, kind: np.dtype) -> Callable[[list[bytes]], list[bytes]]:
    """Encodes texts, each distinct word once.

    The tokenizer splits at white space and between letters and the signs behind them, and
    folds case, so a text's ids are those of its words in a row. Words of Latin letters go
    straight to its merge table. Texts that may hold a special token are encoded whole.
    A worker process keeps the encoder and the words it knows for its next task.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encode, known, parts, letters = Tokenizer.from_str(tokenizer), {}, {}, _byte_letters()
    merge, packed = encode.model.tokenize, [np.array(i, kind).tobytes() for i in range(encode.get_vocab_size())]

    def pack(texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, kind).tobytes() for x in encode.encode_batch_fast(texts, add_special_tokens=False)]

    def stem_ids(stem: bytes) -> bytes | None:
        """The ids of a word of Latin letters, null for any other word."""
        word = stem.decode()
        if not stem.isalpha():
            if not word.isalpha() or max(word) > "\u024f" or "\u0130" in word:
                return None
            word = word.lower().encode().decode("latin-1").translate(letters)
        return b"".join([packed[token.id] for token in merge(word)])

    def learn(words: set[bytes]) -> None:
        others = []
        for word in words:
            stem = word.rstrip(_SIGNS)
            behind = word[len(stem):]
            if stem not in parts:
                parts[stem] = stem_ids(stem)
            if behind not in parts:
                parts[behind] = pack([behind.decode()])[0]
            if parts[stem] is None:
                others.append(word)
            else:
                known[word] = parts[stem] + parts[behind]
        known.update(zip(others, pack([x.decode() for x in others]), strict=True))

    def texts_to_ids(texts: list[bytes]) -> list[bytes]:
        split = [None if b"<|" in text else text.lower().split() for text in texts]
        words = set().union(*filter(None, split))
        if len(known) + len(parts) > _CACHED_WORDS:
            known.clear()
            parts.clear()
        parts[b""] = b""
        learn(words.difference(known))
        return [pack([text.decode()])[0] if own is None else b"".join(map(known.__getitem__, own))
                for text, own in zip(texts, split, strict=True)]

    return texts_to_ids


def _shard_writer(tokenizer: str, end_id: int, kind: np.dtype) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shard(part: int, number: int, ids: list[bytes], keys: list[int | None]) -> pa.RecordBatch:
        missing = np.array([key is None for key in keys])
        values = np.array([key or 0 for key in keys], np.int64)
        places = np.lexsort((values, ~missing))  # where the document of each key stands, null keys first
        n_null = int(missing.sum())
        known = values[places[n_null:]]
        distinct, first = np.unique(known, return_index=True)
        levels, slots = KeyIndex.build(distinct, first + n_null)
        bounds = np.cumsum([0, *map(len, ids)], dtype=np.int64) // kind.itemsize
        row = {"part": part, "shard": number, "first_id": int(known[0]) if len(known) else None, "last_id": int(known[-1]) if len(known) else None,
               "n_docs": len(ids), "n_tokens": int(bounds[-1]), "keys": known.tobytes(), "n_null": n_null, "places": places.astype("<u4").tobytes(), "bounds": bounds.tobytes(),
               "levels": levels, "slots": slots, "width": kind.itemsize, "ids": b"".join(ids)}
        schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("n_docs", pa.int64()),
                            ("n_tokens", pa.int64()), ("keys", pa.binary()), ("n_null", pa.int32()), ("places", pa.binary()), ("bounds", pa.binary()), ("levels", pa.binary()),
                            ("slots", pa.binary()), ("width", pa.int32()), ("ids", pa.binary())])
        return pa.RecordBatch.from_pylist([row], schema=schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer, kind), np.array([end_id], kind).tobytes()
        part, number, ids, keys, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in slices(batches, "text", _BATCH_BYTES):
            texts = [(x or "").encode() for x in batch.column("text").to_pylist()]
            for key, text_ids in zip(batch.column("doc_id").to_pylist(), encode(texts), strict=True):
                keys.append(key)
                ids.append(text_ids + end)
                size += len(ids[-1]) // kind.itemsize
                if size >= _SHARD_TOKENS:
                    yield shard(part, number, ids, keys)
                    number, ids, keys, size = number + 1, [], [], 0
        if ids:
            yield shard(part, number, ids, keys)

    return write


def token_shards(spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, path: str | None = None, order: Column | None = None) -> DataFrame:
    """Write the token ids of ``docs`` (doc_id, text) in ascending doc_id order and return the shards.

    With ``order``, an expression over the columns of ``docs``, documents follow that instead.

    Each document ends with ``end_id``. Null and empty texts have only that id. Null
    doc_ids come first; rows that share a doc_id stand side by side, ordered by text.
    ``path`` must not exist yet; left out, a new folder in the cluster's shared one is used.
    The tokenizer has to be a byte-level one that splits at white space and signs and ignores case.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    kind = np.dtype("<u2" if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 2**16 else "<u4")
    keys = ["doc_id", "text_key"] if order is None else ["place", "doc_id", "text_key"]
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"), *([] if order is None else [order.alias("place")]))
               .repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text"))
    return materialize(spark, ordered.mapInArrow(_shard_writer(tokenizer, end_id, kind), _SHARDS), "token-shards", path)


def _documents(shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A shard's rising keys, ids, the bounds of its documents, where those of each key stand, and where the index finds each key."""
    keys = np.frombuffer(shard["keys"], np.int64)
    ids = np.frombuffer(shard["ids"], f"<u{shard['width']}")
    return keys, ids, np.frombuffer(shard["bounds"], np.int64), np.frombuffer(shard["places"], "<u4"), KeyIndex(shard["levels"], shard["slots"]).rows(keys)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard = batch.slice(row, 1).to_pylist()[0]
            keys, ids, bounds, places, found = _documents(shard)
            # Rows that share a key follow the one that the index names.
            again = np.arange(len(keys)) - np.searchsorted(keys, keys)
            rows = places[np.concatenate((np.arange(shard["n_null"]), found + again))].astype(np.int64)
            crc = [zlib.crc32(ids[bounds[r]:bounds[r + 1]].astype("<u4").tobytes()) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), shard["part"], np.int32)), pa.array(np.full(len(rows), shard["shard"], np.int32)),
                 pa.array([*[None] * shard["n_null"], *keys.tolist()], pa.int64()), pa.array(bounds[rows]),
                 pa.array(bounds[rows + 1] - bounds[rows]), pa.array(crc, pa.int64())],
                names=["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def token_summary(shards: DataFrame) -> DataFrame:
    """Where each document of ``shards`` starts among all ids, its number of ids and their CRC-32.

    The checksum is over the ids as little-endian 32-bit integers.
    """
    docs = shards.select("part", "shard", "keys", "n_null", "places", "bounds", "levels", "slots", "width", "ids").mapInArrow(
        _summaries, "part int, shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    sizes = shards.select("part", "shard", "n_tokens")
    before = Window.unboundedPreceding
    in_part = sizes.withColumn("skip", F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard").rowsBetween(before, 0)) - F.col("n_tokens"))
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part").rowsBetween(before, 0)) - F.col("n")).alias("part_start"))
    starts = in_part.join(parts, "part").select("part", "shard", (F.col("skip") + F.col("part_start")).alias("shard_start"))
    return docs.join(starts, ["part", "shard"]).select("doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")


def read_documents(shards: DataFrame, keys: list[int]) -> DataFrame:
    """The ids of the documents with the given keys: doc_id, ids; unknown keys have no row.

    Only shards whose key range holds a key are read; there each key is one index lookup.
    """
    wanted = np.array(sorted(set(keys)), np.int64)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.slice(row, 1).to_pylist()[0]
                stored, ids, bounds, places, _ = _documents(shard)
                found = KeyIndex(shard["levels"], shard["slots"]).rows(wanted)
                out = []
                for key, at in zip(wanted.tolist(), found.tolist(), strict=True):
                    while 0 <= at - shard["n_null"] < len(stored) and stored[at - shard["n_null"]] == key:
                        out.append({"doc_id": key, "ids": ids[bounds[places[at]]:bounds[places[at] + 1]].tolist()})
                        at += 1
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))]))

    inside = reduce(lambda a, b: a | b, [(F.col("first_id") <= k) & (F.col("last_id") >= k) for k in wanted.tolist()], F.lit(False))
    return shards.where(inside).mapInArrow(look_up, "doc_id long, ids array<int>")


def document_tokens(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize all stored documents into shards and summarise what the shards hold.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names, unless given.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_summary(token_shards(spark, spark.read.parquet(f"{root}/documents.parquet"), file))
