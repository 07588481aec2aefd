"""Near-duplicate documents: a Hamming join of MinHash signatures, confirmed on full sets.

A document is the set of its distinct 2-word shingles. Its signature holds 96
MinHash values of 16 bits, cut into 16 chunks of 6. Two signatures that differ in
fewer than 32 places agree in one chunk up to a single value, by the pigeonhole
principle. Listing each chunk with one value left out, six ways, turns that into
equal keys, so every pair under the distance meets in a bucket. At a similarity
of 0.8 a pair shares no bucket once in some 20 million times.

Documents with equal sets are one class and are compared once. Inside a bucket
no list of all pairs is made. Classes are first compared with one leader per
bucket, and linked classes become one component. In every bucket, each component is
then compared with the class nearest to it. The last round compares all classes of a
bucket that are still in different components, so no link is lost; a bound on how much
two sets differ rules out nearly all pairs that aren't similar before they are written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.llm.components import connected_components
from objtable.llm.filters import possible_partners
from objtable.llm.words import Words, grams, mix, slices
from objtable.sources.sinks import materialize

SHINGLE_WORDS = 2
SIMILARITY = 80  # per cent
_CHUNKS, _CHUNK = 16, 6
_VALUES = _CHUNKS * _CHUNK
_CLASSES = 2048
_BATCH_BYTES = 1 << 20
_BLOCK = 512


def _sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(column, fold_case=True)
    hashes = words.hashes()
    shingles = grams(hashes, n)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= n:
            yield np.unique(shingles[a:b - n + 1])
        elif b > a:
            yield grams(hashes[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield np.empty(0, np.uint64)


def _minhash() -> Callable[[np.ndarray], np.ndarray]:
    """The signature function: 96 universal hash permutations, the low 16 bits of each minimum."""
    rng = np.random.default_rng(96)
    scale = rng.integers(0, 2**31, (_VALUES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 2**32, (_VALUES, 1), dtype=np.uint32)

    def signature(shingles: np.ndarray) -> np.ndarray:
        low = np.full(_VALUES, 2**32 - 1, np.uint32)
        small = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(small), _BLOCK):
            low = np.minimum(low, (small[at:at + _BLOCK] * scale + shift).min(axis=1))
        return mix(low.astype(np.uint64)).astype(np.uint16)

    return signature


def _sketcher(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature = _minhash()
        for batch in slices(batches, "text", _BATCH_BYTES):
            sizes, keys, signatures = [], [], []
            for shingles in _sets(batch.column("text"), n):
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "signature"])

    return sketch


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, _VALUES)


def _bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every chunk with each one of its values left out, as a 64-bit key."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            values = _signatures(part.column("signature")).astype(np.uint64).reshape(-1, _CHUNKS, _CHUNK)
            nodes = part.column("node").to_numpy()
            for left_out in range(_CHUNK):
                key = np.broadcast_to(np.arange(_CHUNKS, dtype=np.uint64) * np.uint64(_CHUNK) + np.uint64(left_out), values.shape[:2])
                for j in range(_CHUNK):
                    if j != left_out:
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + values[:, :, j])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.reshape(-1).view(np.int64)), pa.array(np.repeat(nodes, _CHUNKS))], names=["bucket", "node"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Only rows whose bucket has another row; rows come sorted by bucket."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets = batch.column("bucket").to_numpy()
        same = buckets[1:] == buckets[:-1]
        shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
        if last is not None:
            if last.column("bucket")[0].as_py() == buckets[0]:
                shared[0] = True
                yield last
            elif last_shared:
                yield last
        yield batch.slice(0, batch.num_rows - 1).filter(pa.array(shared[:-1]))
        last, last_shared = batch.slice(batch.num_rows - 1), bool(shared[-1])
    if last is not None and last_shared:
        yield last


def _sets_of_nodes(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _BATCH_BYTES):
            found = list(_sets(batch.column("text"), n))
            right = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() == k for s, k in zip(found, batch.column("set_key").to_pylist(), strict=True)]
            out = pa.RecordBatch.from_arrays([batch.column("node"), pa.array([s.tobytes() for s in found], pa.binary())], names=["node", "shingles"])
            yield out.filter(pa.array(right, pa.bool_()))

    return sets


def _similar(similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= similarity * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's size, and for 2048 classes of shingles whether it has an odd number of them."""
    for batch in batches:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("shingles")]
        odd = [np.packbits(np.bincount((s & np.uint64(_CLASSES - 1)).astype(np.int64), minlength=_CLASSES) & 1 == 1).tobytes() for s in sets]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([len(s) for s in sets], pa.int64()), pa.array(odd, pa.binary())],
                                         names=["node", "size", "parity"])


def _remaining_pairs(similarity: int, nearest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of one bucket in different components that may be similar enough.

    Every shingle that only one of two sets has changes one parity, so sets differ in at
    least as many shingles as parities. That rules out nearly all dissimilar pairs, and no
    similar one. With ``nearest``, each component of a bucket gives only its closest pair.
    Rows come sorted by bucket; only those of one bucket are held.
    """
    def compare(old: tuple, new: tuple) -> Iterator[tuple[np.ndarray, ...]]:
        for at in range(0, len(new[0]), 64):
            nodes, parts, sizes, parities = (x[at:at + 64] for x in new)
            i, j = np.nonzero(parts[:, None] != old[1][None, :])
            differ = np.bitwise_count(parities[i] ^ old[3][j]).sum(axis=1, dtype=np.int64)
            both = sizes[i] + old[2][j]
            near = differ * (100 + similarity) <= both * (100 - similarity)
            if near.any():
                i, j = i[near], j[near]
                yield nodes[i], old[0][j], parts[i], old[1][j], differ[near] / both[near]

    def found(kept: list[tuple]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple] = {}
        for k, new in enumerate(kept):
            for old in kept[:k + 1]:
                for a, b, part_a, part_b, share in compare(old, new):
                    if not nearest:
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
                        continue
                    order = np.argsort(share, kind="stable")
                    for parts in (part_a, part_b):
                        for at in order[np.unique(parts[order], return_index=True)[1]].tolist():
                            row = float(share[at]), int(min(a[at], b[at])), int(max(a[at], b[at]))
                            best[int(parts[at])] = min(best.get(int(parts[at]), row), row)
        if best:
            _, a, b = zip(*set(best.values()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, bucket = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets = batch.column("bucket").to_numpy()
            columns = [batch.column(c).to_numpy() for c in ("node", "component", "size")]
            columns.append(np.frombuffer(b"".join(batch.column("parity").to_pylist()), np.uint64).reshape(-1, _CLASSES // 64))
            borders = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1], [True])))
            for start, end in zip(borders[:-1], borders[1:], strict=True):
                if buckets[start] != bucket:
                    yield from found(kept)
                    kept, bucket = [], buckets[start]
                kept += [tuple(x[at:min(end, at + _BLOCK)] for x in columns) for at in range(start, end, _BLOCK)]
        yield from found(kept)

    return pairs


def _linked(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b").mapInArrow(_similar(similarity), "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    similarity: int = SIMILARITY) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (doc_id, text).

    Words are runs without ASCII white space, with A-Z in lower case. Documents are
    linked when their sets of distinct shingles have a Jaccard similarity of at least
    ``similarity`` per cent, and groups are what links connect. A text with fewer
    words than a shingle is one shingle. Returns doc_id, n_shingles and component_id,
    the smallest doc_id of the group. Null texts and texts without words have no
    shingles and stand alone. Rows with a null doc_id join groups, but name one only if
    all its ids are null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(spark, docs.mapInArrow(
        _sketcher(shingle_words), "doc_id long, n_shingles long, set_key binary, signature binary"), "sketches")
    nodes = materialize(spark, sketches.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()), "sets")
    buckets = materialize(spark, nodes.select("node", "signature").mapInArrow(_bucket_keys, "bucket long, node long")
                          .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_shared, "bucket long, node long"), "buckets")

    near = nodes.join(buckets.select("node").distinct(), "node").select("node", "doc_id", "set_key")
    texts = near.join(docs.where(possible_partners(near, "doc_id")("doc_id")), near.doc_id.eqNullSafe(docs.doc_id)).select("node", "set_key", "text")
    sets = materialize(spark, texts.mapInArrow(_sets_of_nodes(shingle_words), "node long, shingles binary")
                       .dropDuplicates(["node"]), "shingles")

    links = spark.createDataFrame([], "a long, b long")
    components = buckets.select("node", F.col("node").alias("component")).distinct()
    for step in ("leaders", "nearest", "all"):
        placed = buckets.join(components, "node")
        mixed = placed.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min(F.struct(F.xxhash64("node").alias("order"), "node", "component")).alias("leader")).where("low <> high")
        if step == "leaders":
            pairs = (placed.join(mixed, "bucket").where("component <> leader.component")
                     .groupBy("node").agg(F.min("leader").alias("leader"))
                     .select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct())
        else:
            pairs = (placed.join(mixed.select("bucket"), "bucket").join(
                sets.mapInArrow(_parities, "node long, size long, parity binary"), "node")
                     .repartition("bucket").sortWithinPartitions("bucket").select("bucket", "node", "component", "size", "parity")
                     .mapInArrow(_remaining_pairs(similarity, step == "nearest"), "a long, b long").distinct())
        found = materialize(spark, _linked(pairs, sets, similarity), "links")
        links = links.unionByName(found)
        grouped = connected_components(spark, links)
        if step == "all":
            break
        components = materialize(spark, buckets.select("node").distinct().join(grouped, "node", "left")
                                 .select("node", F.coalesce("component", "node").alias("component")), "components")

    member = nodes.join(grouped, "node", "left").select("set_key", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = member.join(smallest, "component").select("set_key", "component_id")
    return sketches.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every stored document, and whether it is the one to keep."""
    groups = near_duplicates(spark, spark.read.parquet(f"{root}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
