"""The word index on made-up payloads: odd letters, binary contents and reading one word."""

import datetime as dt

from pyspark.sql import functions as F

from objtable.plans import text_index
from objtable.plans.text_index import payload_text_index


def test_words_and_positions(spark, scratch):
    at = dt.datetime(2026, 1, 1)
    contents = {"a": "Été été, ete x2x ΟΔΟΣ-οδοσ ΟΔΟΣ".encode(), "b": b"\xff\xfe was binary", "c": b"", "d": "été_été ²".encode(), "e": "a\u0301b".encode()}
    rows = [(1, name, None, at, c) for name, c in contents.items()] + [(1, "a", None, at - dt.timedelta(days=1), b"older")]
    spark.createDataFrame(rows, "container_id long, name string, version_id string, fetched_at timestamp, content binary").write.parquet(f"{scratch}/payloads.parquet")
    index = payload_text_index(spark, scratch, f"{scratch}/index")
    assert {(r.word, r.name): (r.n_occurrences, r.first_position, r.n_objects) for r in index.collect()} == {
        ("été", "a"): (2, 1, 2), ("ete", "a"): (1, 3, 1), ("x2x", "a"): (1, 4, 1), ("οδοσ", "a"): (3, 5, 1), ("été", "d"): (2, 1, 2), ("a", "e"): (1, 1, 1), ("b", "e"): (1, 2, 1)}


def test_a_word_is_read_without_the_rest(spark, medium, scratch):
    index = payload_text_index(spark, medium, f"{scratch}/index")
    word = index.agg(F.max("word")).first()[0]
    plan = index.where(F.col("word") == word)._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(word,{word})" in plan
    files = index.groupBy(F.input_file_name()).agg(F.min("word").alias("low"), F.max("word").alias("high")).orderBy("low").collect()
    assert all(a.high <= b.low for a, b in zip(files, files[1:], strict=False))


def test_words_are_counted_object_by_object(spark, scratch, medium, monkeypatch):
    texts = spark.createDataFrame([(1, "a", None, ["b", "a", "b"]), (1, "b", "v", [])], "container_id long, name string, version_id string, words array<string>")
    places = text_index.word_places(texts)
    assert sorted(tuple(r) for r in places.collect()) == [(1, "a", None, "a", 1, 2), (1, "a", None, "b", 2, 1)]
    plan = places._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
    monkeypatch.setattr(text_index, "_ROWS_PER_FILE", 1000)
    index = payload_text_index(spark, medium, f"{scratch}/index")
    assert len(index.inputFiles()) > index.count() / 2000
