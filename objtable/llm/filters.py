"""Filters of fixed size that spare rows without a partner from a shuffle.

A filter takes 4 MB whatever the number of keys. With very many keys it lets more
rows through, which costs shuffle but never a row: a join still decides.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 25
_ROW_BITS = 1 << 15  # what one bitmap of Spark's aggregate holds


def fixed_filter(keys: DataFrame, hashed: Column | str) -> Callable[[np.ndarray], np.ndarray]:
    """A test for 64-bit hashes that holds for all of ``keys`` and few others, for use in tasks."""
    slots = keys.select((F.col(hashed) if isinstance(hashed, str) else hashed).bitwiseAND(_BITS - 1).alias("slot"))
    rows = (slots.groupBy(F.expr(f"slot div {_ROW_BITS}").alias("row"))
            .agg(F.bitmap_construct_agg(F.col("slot") % _ROW_BITS).alias("bits")).collect())
    bits = np.zeros((_BITS // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row in rows:
        bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def known(hashes: np.ndarray) -> np.ndarray:
        slot = hashes.view(np.uint64) & np.uint64(_BITS - 1)
        return (shared.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1

    return known


def possible_partners(keys: DataFrame, *columns: str) -> Callable[..., Column]:
    """A condition on another table that holds for every row whose key is in ``keys``.

    The condition takes the other table's key columns, of the same types.
    """
    test = fixed_filter(keys, F.xxhash64(*columns))

    @F.pandas_udf("boolean")
    def known(hashes: pd.Series) -> pd.Series:
        return pd.Series(test(hashes.to_numpy()))

    return lambda *names: known(F.xxhash64(*names))


def without(docs: DataFrame, unwanted: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, all columns, whose ``key`` isn't in ``unwanted``; only possible hits are shuffled."""
    hit = possible_partners(unwanted, key)(F.col(key).cast("long"))
    gone = unwanted.select(F.col(key).alias("_unwanted")).distinct()
    return docs.where(~hit).unionByName(docs.where(hit).join(gone, docs[key].eqNullSafe(gone["_unwanted"]), "left_anti"))
