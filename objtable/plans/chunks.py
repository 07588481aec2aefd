"""Storing fetched objects as chunks cut by content, equal chunks only once."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.plans.payloads import IDENTITY, latest_payloads, object_table
from objtable.sources.sinks import materialize

LEAST_BYTES, MOST_BYTES = 64, 4096
# A chunk may end where the hash of the last 32 bytes is below 4,000 of 1,000,003: about every 250 bytes.
WINDOW, BASE, MODULUS, BELOW = 32, 257, 1_000_003, 4_000
BLOCK = 1 << 20
PIECES = "container_id long, name string, version_id string, digest string, position long, chunk_sha256 string, length long, chunk binary"


def borders(content: bytes) -> list[int]:
    """Ends of the windows whose hash allows a border, in blocks of 1 MB.

    The hash of a window is that of its later half plus that of its earlier half times a power of
    the base, so it takes five steps, each doubling the width.
    """
    found = []
    for start in range(0, len(content), BLOCK):
        first = max(0, start - WINDOW + 1)
        values = np.frombuffer(content, np.uint8, min(len(content), start + BLOCK) - first, first).astype(np.int64)
        width, power = 1, BASE
        while width < WINDOW:
            values = (values[width:] + values[:-width] * power) % MODULUS
            width, power = 2 * width, power * power % MODULUS
        found.extend((np.flatnonzero(values < BELOW) + first + WINDOW).tolist())
    return found


def chunk_ends(content: bytes) -> Iterator[int]:
    """Where each chunk of a content ends: at its first border from 64 bytes on, after 4,096 at the latest."""
    allowed, end = borders(content), 0
    while end < len(content):
        nearest = bisect_left(allowed, end + LEAST_BYTES)
        end = min([end + MOST_BYTES, len(content), *allowed[nearest:nearest + 1]])
        yield end


def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks of each object in order, handed on about every megabyte."""
    columns = [field.split()[0] for field in PIECES.split(", ")]
    rows, held = [], 0
    for batch in batches:
        for *identity, content in batch[[*IDENTITY, "digest", "content"]].itertuples(index=False):
            content, start = bytes(content), 0
            for position, end in enumerate(chunk_ends(content)):
                chunk = content[start:end]
                rows.append((*identity, position, hashlib.sha256(chunk).hexdigest(), end - start, chunk))
                held, start = held + len(chunk), end
                if held >= BLOCK:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def rebuild(recipes: DataFrame, chunks: DataFrame) -> DataFrame:
    """Objects put together again from their lists of chunks: identity, digest as recorded, and content."""
    part = F.struct("position", F.hex("chunk").alias("chunk"))
    ordered = F.transform(F.array_sort(F.collect_list(part)), lambda p: p["chunk"])
    return recipes.join(chunks.select("chunk_sha256", "chunk"), "chunk_sha256").groupBy(*IDENTITY, "digest").agg(F.unhex(F.array_join(ordered, "")).alias("content"))


def payload_chunk_savings(spark: SparkSession, root: str, chunks_path: str | None = None, recipes_path: str | None = None) -> DataFrame:
    """Per distinct chunk of the fetched objects its uses and the bytes saved by storing it once.

    Borders depend on nearby bytes only, so objects that are partly alike share chunks even where
    the common part has moved. Two tables are written: each distinct chunk with its bytes, and
    each object's list of chunks. All objects are then rebuilt from them; ``ValueError`` is
    raised if one differs from what was fetched. Empty objects have no chunks.
    """
    objects = materialize(spark, object_table(latest_payloads(spark, root)), "objects")
    pieces = objects.select(*IDENTITY, "digest", "content").mapInPandas(cut, PIECES)
    recipes = materialize(spark, pieces.drop("chunk"), "recipes", recipes_path, sort_by=["container_id", "name", "position"])
    chunks = materialize(spark, pieces.select("chunk_sha256", "length", "chunk").dropDuplicates(["chunk_sha256"]), "chunks", chunks_path, sort_by=["chunk_sha256"])
    whole = rebuild(recipes, chunks).where(F.sha2("content", 256) == F.col("digest")).count()
    if whole != objects.where("size > 0").count():
        raise ValueError("some objects cannot be rebuilt from their chunks")
    per_object = recipes.groupBy("chunk_sha256", "length", *IDENTITY).agg(F.count("*").alias("n"))
    return per_object.groupBy("chunk_sha256", "length").agg(F.sum("n").alias("n_uses"), F.count("*").alias("n_objects")).select(
        "chunk_sha256", "length", "n_uses", "n_objects", ((F.col("n_uses") - 1) * F.col("length")).alias("saved_bytes"))
