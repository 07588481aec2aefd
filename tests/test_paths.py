"""Name and prefix expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from objtable.functions.paths import (
    check_prefix,
    extension,
    folder_prefixes,
    immediate_child,
    rebase,
    top_folder,
)
from objtable.functions.timefn import utc_date, utc_trunc


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "name string").select(expr.alias("v")).first().v


@pytest.mark.parametrize("name,want", [
    ("a/b/c", ["a/", "a/b/"]), ("a//c", ["a/", "a//"]), ("x", []), ("d/", ["d/"]), ("/lead", ["/"]),
])
def test_folder_prefixes(spark, name, want):
    assert _one(spark, folder_prefixes("name"), name) == want


@pytest.mark.parametrize("name,want", [
    ("a/b.TXT", "txt"), ("a.b/c", ""), ("a/b.tar.gz", "gz"), ("noext", ""), ("dir/", ""),
])
def test_extension(spark, name, want):
    assert _one(spark, extension("name"), name) == want


def test_rebase_and_children(spark):
    assert _one(spark, rebase("name", "a/", "b/c/"), "a/a/x") == "b/c/a/x"
    child, is_prefix = immediate_child("name", "p/")
    assert _one(spark, child, "p/q/r") == "p/q/"
    assert _one(spark, is_prefix, "p/file") is False
    assert _one(spark, top_folder("name"), "nofolder") is None


def test_check_prefix():
    assert check_prefix("a/") == "a/"
    assert check_prefix("", allow_empty=True) == ""
    for bad in ["a", ""]:
        with pytest.raises(ValueError):
            check_prefix(bad)


def test_utc_truncation_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 1, 2, 3, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        row = df.select(utc_date("t").alias("d"), F.unix_micros(utc_trunc("t", "day")).alias("m")).first()
        assert row.d == dt.date(2026, 1, 2)
        assert row.m == int(dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
