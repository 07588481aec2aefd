"""Labelled rows for models: which may be learned from, and how many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by the CRC-32 of its id; models never learn from these. A null id is held out."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def training_labels(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows (doc_id, label) to learn from, an even choice by hashed id.

    Null labels are left out; of repeated ids the larger label counts.
    """
    return (labels.where(~held_out() & F.col(label).isNotNull())
            .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
