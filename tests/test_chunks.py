"""Chunks cut by content, against the rule applied byte by byte."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from objtable.plans import chunks
from objtable.plans.chunks import chunk_ends, payload_chunk_savings, rebuild
from tests.test_metering_and_restore import at, write


def plain_ends(content: bytes) -> list[int]:
    ends, start = [], 0
    for end in range(1, len(content) + 1):
        value = sum(byte * pow(257, k, 1_000_003) for k, byte in enumerate(reversed(content[max(0, end - 32):end]))) % 1_000_003
        if (end - start >= 64 and value < 4_000) or end - start == 4_096 or end == len(content):
            ends.append(end)
            start = end
    return ends


@pytest.mark.parametrize("content", [b"", b"a", b"x" * 64, b"\0" * 200, b"\xff" * 9_000, random.Random(1).randbytes(20_000), random.Random(2).randbytes(4_096), b"abc" * 3_000])
def test_ends_follow_the_rule(content, monkeypatch):
    assert list(chunk_ends(content)) == plain_ends(content)
    monkeypatch.setattr(chunks, "BLOCK", 1_000)  # windows that cross the borders of blocks
    assert list(chunk_ends(content)) == plain_ends(content)


def test_partly_alike_objects_share_chunks(spark, scratch):
    body = random.Random(3).randbytes(30_000)
    contents = {"a": body, "moved": b"a few bytes in front" + body, "copy": body, "twice": body + body, "empty": b""}
    rows = [{"container_id": 1, "name": name, "fetched_at": at(1, 2), "content": content} for name, content in contents.items()]
    rows += [{"container_id": 1, "name": "a", "fetched_at": at(1, 1), "content": b"older"}, {"container_id": 1, "name": "a", "fetched_at": at(1, 3)}]
    write(spark, scratch, "payloads", rows)
    got = {r.chunk_sha256: r for r in payload_chunk_savings(spark, scratch, f"{scratch}/chunks", f"{scratch}/recipes").collect()}
    uses = {}
    for name, content in contents.items():
        start = 0
        for end in plain_ends(content):
            uses.setdefault(hashlib.sha256(content[start:end]).hexdigest(), []).append((name, end - start))
            start = end
    assert {k: (r.length, r.n_uses, r.n_objects, r.saved_bytes) for k, r in got.items()} == {
        k: (u[0][1], len(u), len({n for n, _ in u}), (len(u) - 1) * u[0][1]) for k, u in uses.items()}
    assert sum(r.length * r.n_uses for r in got.values()) == sum(map(len, contents.values()))
    assert sum(r.length for r in got.values()) < 1.2 * len(body)
    stored = spark.read.parquet(f"{scratch}/chunks")
    assert stored.count() == len(got)
    again = {r.name: bytes(r.content) for r in rebuild(spark.read.parquet(f"{scratch}/recipes"), stored).collect()}
    assert again == {name: content for name, content in contents.items() if content}


def test_no_payloads(spark, scratch):
    write(spark, scratch, "payloads", [])
    assert payload_chunk_savings(spark, scratch).agg(F.count("*")).first()[0] == 0
