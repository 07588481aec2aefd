"""The corpus pipeline: what each stage keeps, and in what order."""

import corpus_pipeline
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from objtable.llm.mixing import mix_sources


def test_stages_keep_documents_and_their_columns(spark, data_root):
    root = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr("*", "'x' as text_key", "1 as size", "2 as _id", "3 as _key", "4 as _times", "5 as row_key", "6 as mixed_id", "7 as _metadata", "8 as place")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = corpus_pipeline.materialize(spark, stage(spark, docs, root), "stage")
        assert docs.columns == before.columns, name
        counts.append(docs.count())
        if name == "quality classifier":
            kept = {r.doc_id for r in docs.select("doc_id").collect()}
            assert sum(q == (i in kept) for i, q in labels.items()) > 0.95 * len(labels)
        elif name != "source mixing":
            assert 0.5 * counts[-2] < counts[-1] < counts[-2]
            assert docs.select("doc_id").distinct().count() == counts[-1]
        else:
            assert docs.select("doc_id").distinct().count() == counts[-2]
            order = mix_sources(spark, before).selectExpr("doc_id", "start / weight as place").collect()
            want = [r.doc_id for r in sorted(order, key=lambda r: (r.place, r.doc_id))]
    found = corpus_pipeline.tokenize(spark, docs, root).orderBy("start").select("doc_id").collect()
    assert [r.doc_id for r in found] == want


def test_odd_and_empty_tables(spark, small):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (None, "a b", "s"), (2, "", "s"), (3, "some words " * 3, "t"), (3, "some words " * 3, "t")],
                                 "doc_id long, text string, source string")
    for rows in (docs, docs.limit(0)):
        kept = rows
        for _, stage in corpus_pipeline.STAGES[1:]:
            kept = corpus_pipeline.materialize(spark, stage(spark, kept, small), "stage")
        assert {r.doc_id for r in kept.select("doc_id").collect()} == ({1, 2, 3, None} if rows is docs else set())


@pytest.fixture(scope="module")
def without_ids(spark):
    """Made-up texts, several without an id and two that share one."""
    words = [" ".join(f"{c}{i}" for i in range(40)) for c in "abcdef"]
    return spark.createDataFrame([(None, words[0]), (None, words[1]), (None, words[1]), (None, words[2] + " more"), (7, words[2]), (8, words[3]), (8, words[4]), (9, None), (None, None), (None, None)],
                                 "doc_id long, text string").withColumn("source", F.lit("s"))


def test_rows_without_an_id_have_their_own_fate(spark, small, without_ids):
    kept = corpus_pipeline.keep_one_of_each_group(spark, without_ids, small).collect()
    assert sorted((str(r.doc_id), (r.text or "-")[0]) for r in kept) == [("7", "c"), ("8", "d"), ("8", "e"), ("9", "-"), ("None", "-"), ("None", "a"), ("None", "b")]
    item = spark.read.parquet(f"{small}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    mixed = without_ids.unionByName(spark.createDataFrame([(None, item, "s"), (8, item, "s")], without_ids.schema))
    assert corpus_pipeline.drop_benchmark_text(spark, mixed, small).count() == without_ids.count()
    assert corpus_pipeline.mix(spark, without_ids, small).count() == without_ids.count()


def test_shards_go_where_they_are_asked_to(spark, small, scratch):
    summary = corpus_pipeline.run(spark, small, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").agg(F.sum("n_docs")).first()[0] == summary.count() > 0


def test_stages_send_small_batches_to_python(spark):
    own = spark.newSession()
    docs = own.createDataFrame([(1, "one text")], "doc_id long, text string")
    corpus_pipeline.keep_one_of_each_group(own, docs, "")
    long_texts = own.range(0, 32, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    sizes = long_texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long").collect()
    assert sum(r["size"] for r in sizes) >= 32 << 20
    assert max(r["size"] for r in sizes) < 8 << 20
