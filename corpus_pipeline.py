"""From raw documents to token shards: filter, de-duplicate, decontaminate, mix, tokenize.

Each stage takes the documents that the one before kept and returns documents with the
same columns; the last returns a summary of the token shards. ``run`` writes every stage's
result to shared storage and reads it back, so a lost executor costs one stage at most.

Documents may have any further columns, and any column may be null. Documents are told apart
by id and text together, so rows without an id, or that share one, each keep their own fate.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.llm.decontamination import benchmark_overlap
from objtable.llm.filters import possible_partners, without
from objtable.llm.mixing import mix_sources
from objtable.llm.near_dedup import near_duplicates
from objtable.llm.quality import quality_model
from objtable.llm.token_shards import token_shards, token_summary
from objtable.session import limit_python_batches
from objtable.sources.sinks import materialize

LEAST_QUALITY = 0.3
SHINGLE_WORDS, SIMILARITY = 5, 80


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def _row_hash(*columns: str) -> Column:
    """A hash of some columns that tells nulls from values."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject. Null and empty texts are scored like texts without words."""
    limit_python_batches(spark)
    score = quality_model(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score("text") >= LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id; ids come before nulls.

    Of rows equal in id and text one stays, also if the text is null or has no words. Should
    the hashes of two unlike rows ever agree, both stay.
    """
    limit_python_batches(spark)
    key = _unused(docs, "row_key")
    keyed = docs.withColumn(key, _row_hash("doc_id", "text"))
    rows = keyed.groupBy(F.col(key).alias("row")).agg(
        F.min("doc_id").alias("id"), F.count("*").alias("n"), (F.min(_row_hash("text", "doc_id")) == F.max(_row_hash("text", "doc_id"))).alias("equal"))
    groups = near_duplicates(spark, keyed.select(F.col(key).alias("doc_id"), "text"), SHINGLE_WORDS, SIMILARITY)
    placed = materialize(spark, rows.join(groups.select(F.col("doc_id").alias("row"), "component_id").distinct(), "row").where("equal"), "groups")
    first = placed.groupBy("component_id").agg(F.min(F.struct(F.isnull("id"), "id", "row")).alias("first")).select("first.row")
    copies = materialize(spark, placed.join(first, "row", "left_anti").select(F.col("row").alias(key)), "copies")
    repeated = materialize(spark, placed.where("n > 1").join(first, "row").select(F.col("row").alias(key)), "repeated")
    one_each = keyed.where(possible_partners(repeated, key)(key)).join(repeated, key, "left_semi").dropDuplicates([key])
    return without(keyed, copies.unionByName(repeated), key).unionByName(one_each).drop(key)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark. Null and empty texts hold none."""
    limit_python_batches(spark)
    key = _unused(docs, "row_key")
    keyed = docs.withColumn(key, _row_hash("doc_id", "text"))
    overlap = benchmark_overlap(spark, keyed.select(F.col(key).alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(keyed, materialize(spark, overlap.where(F.size("spans") > 0).select(F.col("doc_id").alias(key)), "contaminated"), key).drop(key)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix reads them, and in its order.

    Sources advance together: a document comes when its source has had its share of all tokens
    up to there. Null sources are one source; texts without words come first, once each.
    """
    limit_python_batches(spark)
    id_, text, place = (_unused(docs, name) for name in ("mixed_id", "mixed_text", "mixed_place"))
    readings = mix_sources(spark, docs).groupBy(F.col("doc_id").alias(id_), F.col("text_key").alias(text), "pass").agg(
        F.min(F.coalesce(F.try_divide("start", "weight"), F.lit(0.0))).alias(place)).drop("pass")
    joined = docs.join(readings, docs["doc_id"].eqNullSafe(readings[id_]) & (F.xxhash64(docs["text"]) == readings[text]))
    return joined.repartitionByRange(place, id_, text).sortWithinPartitions(place, id_, text).drop(id_, text, place)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None) -> DataFrame:
    """Token shards of all documents, summarised by document. Null and empty texts have only the end id.

    Documents read from files keep the order in which they are stored; others follow doc_id.
    The shards are written to ``path``, or a new folder in the cluster's shared one.
    """
    limit_python_batches(spark)
    try:
        file = docs.metadataColumn("_metadata")
        docs = docs.select("doc_id", "text", F.struct(F.length(file["file_path"]), file["file_path"], file["row_index"]).alias("place"))
        order = F.col("place")
    except AnalysisException:
        order = None
    return token_summary(token_shards(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path=path, order=order))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix),
    ("token shards", tokenize),
]


def run(spark: SparkSession, sf_dir: str, shards_path: str | None = None) -> DataFrame:
    """Apply all stages to the stored documents; the token shards go to ``shards_path``, which must not exist yet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, sf_dir), "corpus")
    return materialize(spark, tokenize(spark, docs, sf_dir, shards_path), "corpus")
