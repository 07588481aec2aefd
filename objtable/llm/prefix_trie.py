"""Which beginnings conversations share: a trie over their turns, with what sharing them would save.

Conversations are sorted by their turns and cut into shards of neighbours, each of bounded
size. A shard numbers its distinct turns and packs its trie into a double array: the child of
node s by turn c stands at BASE[s] + c, where CHECK names s. All conversations then walk the
array, and their counts run up from the deepest nodes.

As neighbours stay together, a node lies in several shards only if it is on the way to a
shard's first or last conversation. These few upper nodes leave their shard unfinished and
are merged in the order of the shards, with no more in memory than one way down the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.sources.sinks import materialize

_SHARD_TURNS = 200_000  # turns in a shard, at least
_IDS_A_ROW = 65_536  # conversation ids put together at once
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_COUNTS = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NODES = pa.schema([(c, pa.int64()) for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
                   + [("ends_sha256", pa.string()), ("above", pa.string()), ("shard", pa.int64()), ("side", pa.int64()), ("turn", pa.binary()), ("n_bytes", pa.int64())])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Conversations from rows (conv_id, turn, role, text): conv_id and turns, an array of role and text.

    Turns follow their number, nulls first, and then role and text. Null roles and texts are
    empty. Rows without a conv_id are left out.
    """
    turn = F.struct(F.coalesce(F.col("turn").cast("long"), F.lit(-2**63)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


class DoubleArray:
    """A trie of sorted sequences of turn numbers, packed into BASE and CHECK."""

    def __init__(self, numbers: np.ndarray, first: np.ndarray):
        """Sequence i is ``numbers[first[i]:first[i + 1]]``; sequences come in rising order."""
        self._least = self._free = int(numbers.max(initial=0)) + 1  # slots below are left to the root, so that no BASE is negative
        self.base, self.check = np.zeros(self._least + 2 * len(numbers) + 2, np.int64), np.full(self._least + 2 * len(numbers) + 2, -1, np.int64)
        state, left, depth, lengths = np.zeros(len(first) - 1, np.int64), np.arange(len(first) - 1), 0, np.diff(first)
        while len(left := left[lengths[left] > depth]):
            turns, parents = numbers[first[left] + depth], state[left]
            new = np.append(True, (turns[1:] != turns[:-1]) | (parents[1:] != parents[:-1]))
            state[left] = self._place(parents[new], turns[new])[np.cumsum(new) - 1]
            depth += 1

    def _place(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Give the children of some nodes their slots."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes, slots = np.diff(np.append(starts, len(parents))), np.empty(len(parents), np.int64)
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            own = turns[start:start + size]
            slots[start:start + size] = placed = self._fit(own - own[0]) + own - own[0]
            self.base[parents[start]], self.check[placed] = placed[0] - own[0], parents[start]
        single = starts[sizes == 1]
        slots[single] = placed = self._free_slots(len(single))
        self.base[parents[single]], self.check[placed] = placed - turns[single], parents[single]
        return slots

    def _free_slots(self, n: int) -> np.ndarray:
        """The first ``n`` free slots."""
        width = 2 * n + 64
        while True:
            self._grow(self._free + width)
            free = np.flatnonzero(self.check[self._free:self._free + width] < 0)[:n] + self._free
            if len(free) == n:
                self._free = int(free[-1]) + 1 if n and free[-1] - free[0] == n - 1 and free[0] == self._free else self._free
                return free
            width *= 2

    def _fit(self, steps: np.ndarray) -> int:
        """The first slot from which all slots at ``steps`` are free, among some; else one behind all that are used."""
        some = self._free_slots(max(1, (1 << 14) // len(steps)))
        self._grow(int(some[-1] + steps[-1]) + 1)
        fits = np.flatnonzero((self.check[some[:, None] + steps] < 0).all(axis=1))
        if len(fits):
            return int(some[fits[0]])
        end = int(np.flatnonzero(self.check >= 0)[-1]) + 1
        self._grow(end + int(steps[-1]) + 1)
        return end

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))

    def walk(self, numbers: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 1, which sequences reach it and at what nodes."""
        state, left, depth, lengths = np.zeros(len(first) - 1, np.int64), np.arange(len(first) - 1), 0, np.diff(first)
        while len(left := left[lengths[left] > depth]):
            nodes = self.base[state[left]] + numbers[first[left] + depth]
            if (self.check[nodes] != state[left]).any():
                raise ValueError("a sequence isn't in the trie")
            state[left] = nodes
            depth += 1
            yield left, nodes


def _numbered(turns: np.ndarray) -> np.ndarray:
    """Dense numbers of 16-byte turn keys, in the order of the keys."""
    halves = turns.view(">u8").reshape(-1, 2)
    order = np.lexsort((halves[:, 1], halves[:, 0]))
    new = np.zeros(len(order), np.int64)
    new[1:] = (halves[order[1:]] != halves[order[:-1]]).any(axis=1)
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _shard_nodes(shard: int, rows: pa.Table) -> pa.RecordBatch:
    """All nodes of a shard's trie; those on the way to its first and last conversation as parts to be merged."""
    keys, sizes, ends = rows.column("path").to_pylist(), rows.column("sizes").combine_chunks().flatten().to_numpy(zero_copy_only=False), rows.column("ends_sha256").to_pylist()
    weights, lowest = rows.column("n").to_numpy(), rows.column("conv_id").to_numpy()
    first = np.concatenate(([0], np.cumsum([len(k) // 16 for k in keys])))
    turns = np.frombuffer(b"".join(keys), np.uint8)
    numbers = _numbered(turns)
    trie = DoubleArray(numbers, first)
    n_slots = len(trie.check)
    count, least, depths, texts, last_row = (np.zeros(n_slots, np.int64) for _ in range(5))
    count[0], least[0], last_row[:] = weights.sum(), lowest.min(), -1
    if first[1] == 0:
        last_row[0] = 0
    ways, levels = [[0], [0]], [np.zeros(1, np.int64)]
    for at, (left, nodes) in enumerate(trie.walk(numbers, first)):
        starts = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        own = nodes[starts]
        count[own], least[own] = np.add.reduceat(weights[left], starts), np.minimum.reduceat(lowest[left], starts)
        depths[own], texts[own] = at + 1, sizes[first[left[starts]] + at]
        ending = np.diff(first)[left] == at + 1
        last_row[nodes[ending]] = left[ending]
        for way, row in zip(ways, (0, len(keys) - 1), strict=True):
            if left[0 if row == 0 else -1] == row:
                way.append(int(nodes[0 if row == 0 else -1]))
        levels.append(own)
    shared = np.zeros(n_slots, bool)
    shared[ways[0] + ways[1]] = True
    children = np.bincount(trie.check[np.concatenate(levels[1:])], minlength=n_slots) if len(levels) > 1 else np.zeros(n_slots, np.int64)
    leaves, saved = np.where(shared, 0, children == 0).astype(np.int64), np.where(shared, 0, (count - 1) * texts)
    for own in reversed(levels[1:]):
        inner = own[~shared[own]]
        np.add.at(leaves, trie.check[inner], leaves[inner])
        np.add.at(saved, trie.check[inner], saved[inner])
    inner_children = children - np.bincount(trie.check[[s for s in set(ways[0] + ways[1]) if s]], minlength=n_slots) if shared.sum() > 1 else children

    place = {slot: f"{shard}:1:{d}" for d, slot in enumerate(ways[1])} | {slot: f"{shard}:0:{d}" for d, slot in enumerate(ways[0])}
    nodes = np.concatenate(levels)
    nodes = nodes[~shared[nodes]]
    parents = trie.check[nodes]
    under = shared[parents]
    n = len(nodes)
    inside = [pa.array(depths[nodes]), pa.array(least[nodes]), pa.array(least[parents], mask=under), pa.array(count[nodes]), pa.array(children[nodes]), pa.array(leaves[nodes]), pa.array(saved[nodes]),
              pa.array([ends[r] if r >= 0 else _NO_ENDS for r in last_row[nodes].tolist()], pa.string()), pa.array([place[p] if u else None for p, u in zip(parents.tolist(), under.tolist(), strict=True)], pa.string()),
              pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.int64())]
    out, seen = [], set()
    for side, way in enumerate(ways if len(keys) > 1 else ways[:1]):
        for d, slot in enumerate(way):
            counted = slot not in seen
            seen.add(slot)
            key = keys[-side][16 * (d - 1):16 * d] if d else b""
            end = ends[last_row[slot]] if counted and last_row[slot] >= 0 else None
            out.append({"depth": d, "conv_id": int(least[slot]), "n_convs": int(count[slot]) * counted, "n_children": int(inner_children[slot]) * counted, "n_leaves": int(leaves[slot]) * counted,
                        "saved_tokens": int(saved[slot]) * counted, "ends_sha256": end, "shard": shard, "side": side, "turn": key, "n_bytes": int(texts[slot])})
    return pa.Table.from_batches([pa.RecordBatch.from_arrays(inside, schema=_NODES), pa.RecordBatch.from_pylist(out, schema=_NODES)]).combine_chunks().to_batches()[0]


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries of the sorted paths, a shard after the other."""
    shard, held, turns = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            held.append(part)
            turns += len(part.column("sizes").flatten())
            if turns >= _SHARD_TURNS:
                yield _shard_nodes(shard, pa.Table.from_batches(held))
                shard, held, turns = shard + 1, [], 0
    if held and sum(part.num_rows for part in held):
        yield _shard_nodes(shard, pa.Table.from_batches(held))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the parts of all shards, which come in order; ``places`` names the parts of each."""
    schema = pa.schema([*list(_NODES)[:9], ("places", pa.list_(pa.string()))])
    way: list[dict] = []
    done: list[dict] = []

    def finish(depth: int) -> None:
        while len(way) > depth:
            node = way.pop()
            node["n_leaves"] += node["n_children"] == 0
            node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("n_bytes")
            node["ends_sha256"] = node["ends_sha256"] or _NO_ENDS
            if way:
                node["above"] = way[-1]["places"][0]
                way[-1]["n_children"] += 1
                for total in ("n_leaves", "saved_tokens"):
                    way[-1][total] += node[total]
            done.append(node)

    for batch in batches:
        for part in batch.to_pylist():
            depth, place = part["depth"], f"{part['shard']}:{part['side']}:{part['depth']}"
            if depth < len(way) and way[depth]["turn"] == part["turn"]:
                node = way[depth]
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                node["ends_sha256"] = node["ends_sha256"] or part["ends_sha256"]
                for total in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[total] += part[total]
                node["places"].append(place)
            else:
                finish(depth)
                way.append(part | {"places": [place], "above": None})
        yield pa.RecordBatch.from_pylist(done, schema=schema)
        done.clear()
    finish(0)
    yield pa.RecordBatch.from_pylist(done, schema=schema)


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct path, from rows in order of path and ids; the ids' digest takes them one by one."""
    schema = pa.schema([("path", pa.binary()), ("sizes", pa.list_(pa.int64())), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
    key, row, digest = None, {}, hashlib.sha256()
    for batch in batches:
        out = []
        for path_key, path, sizes, ids in zip(*(batch.column(c) for c in ("path_key", "path", "sizes", "ids")), strict=True):
            own, text = ids.values.to_numpy(), ",".join(map(str, ids.values.to_pylist())).encode()
            if path_key == key:
                digest.update(b"," + text)
                row["n"] += len(own)
                continue
            if key is not None:
                out.append(row | {"ends_sha256": digest.hexdigest()})
            key, digest = path_key, hashlib.sha256(text)
            row = {"path": path.as_py(), "sizes": sizes.as_py(), "n": len(own), "conv_id": int(own[0])}
        yield pa.RecordBatch.from_pylist(out, schema=schema)
    if key is not None:
        yield pa.RecordBatch.from_pylist([row | {"ends_sha256": digest.hexdigest()}], schema=schema)


def prefix_trie(spark: SparkSession, sessions: DataFrame) -> DataFrame:
    """The trie of all beginnings of ``sessions`` (conv_id, turns: array of role and text), a row for each node.

    A node is a distinct sequence of the first ``depth`` turns; its members are the
    conversations that start so. Returns conv_id (the smallest member, with depth the node's
    name), depth, parent_conv_id (null for the root), n_convs (members), n_children, n_leaves
    (nodes without children below or at it), saved_tokens (bytes of text that need not be read
    again if the nodes below and at it are read once) and ends_sha256 (a digest of the ids of
    members with no further turn, rising and joined by commas).

    Ids must be distinct and not null. Null roles and texts equal empty ones, null turns no
    turns; conversations without turns are members of the root. No conversations give no rows.
    """
    turns = F.coalesce("turns", F.array().cast(sessions.schema["turns"].dataType))
    paths = sessions.select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, lambda t: F.md5(F.concat(
        F.md5(F.coalesce(t["role"], F.lit(""))), F.coalesce(t["text"], F.lit(""))))), "")).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("long")).alias("sizes"))
    alike = (paths.groupBy(F.md5("path").alias("path_key"), F.floor(F.col("conv_id") / _IDS_A_ROW).alias("range"))
             .agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.array_sort(F.collect_list("conv_id")).alias("ids")))
    distinct = alike.repartition("path_key").sortWithinPartitions("path_key", "range").mapInArrow(
        _put_together, "path binary, sizes array<long>, n long, conv_id long, ends_sha256 string")
    distinct = materialize(spark, distinct, "paths")
    nodes = materialize(spark, distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        _build, f"{_COUNTS}, above string, shard long, side long, turn binary, n_bytes long"), "nodes")
    upper = materialize(spark, nodes.where("shard is not null").repartition(1).sortWithinPartitions("shard", "side", "depth").mapInArrow(
        _merge, f"{_COUNTS}, above string, places array<string>"), "upper")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("shard is null")
    known = upper.select(F.explode("places").alias("place"), F.col("conv_id").alias("parent"))
    below = inner.where("above is not null").select(*columns, "above").unionByName(upper.select(*columns, "above"))
    return inner.where("above is null").select(columns).unionByName(
        below.join(known, F.col("above") == F.col("place"), "left").withColumn("parent_conv_id", F.col("parent")).select(columns))
