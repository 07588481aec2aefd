"""A word index over the text of fetched objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objtable.plans.payloads import _LATEST_SQL, IDENTITY, latest_payloads
from objtable.sources.sinks import materialize

_ROWS_PER_FILE = 250_000


def words(text: Column | str) -> Column:
    """Runs of letters and decimal digits in lower case.

    Letters change one by one. Spark's ``lower`` looks at neighbours only for a capital sigma,
    which ends a word in another form, and makes two characters only of a dotted capital I.
    """
    plain = F.lower(F.translate(text, "Σİ", "σi"))
    return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def word_places(texts: DataFrame) -> DataFrame:
    """Per object and distinct word of its ``words``: how often it occurs, and where first.

    Each object's words are sorted and counted in its own row, so a task holds one object's
    words at a time, however many objects it reads.
    """
    placed = texts.select(*IDENTITY, F.sort_array(F.transform("words", lambda word, i: F.struct(word.alias("word"), (i + 1).cast("long").alias("place")))).alias("placed"))

    def word(i: Column) -> Column:
        return F.get("placed", i)["word"]

    indexes = F.sequence(F.lit(0), F.greatest(F.size("placed") - 1, F.lit(0)))
    starts = placed.withColumn("starts", F.filter(indexes, lambda i: ~word(i).eqNullSafe(word(i - 1))))
    runs = F.transform("starts", lambda start, i: F.struct(
        word(start).alias("word"), (F.coalesce(F.get("starts", i + 1), F.size("placed")) - start).cast("long").alias("n_occurrences"),
        F.get("placed", start)["place"].alias("first_position")))
    return starts.select(*IDENTITY, F.inline(runs))


def payload_text_index(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Per word and object: how often the word occurs, where first, and how many objects hold it.

    Each object counts with its latest fetch; contents that aren't UTF-8 throughout are left
    out. Positions count an object's words from 1. The table is written in order of words, so
    that Parquet's statistics lead a reader who filters by a word to its rows alone.
    """
    text = F.col("content").cast("string")
    texts = latest_payloads(spark, root).where(F.is_valid_utf8(text)).select(*IDENTITY, words(text).alias("words"))
    found = materialize(spark, word_places(texts), "word-places")
    index = found.join(found.groupBy("word").agg(F.count("*").alias("n_objects")), "word")
    order = ["word", *IDENTITY]
    files = 1 + found.count() // _ROWS_PER_FILE
    index = index.select(*order, "n_occurrences", "first_position", "n_objects").repartitionByRange(files, *order)
    return materialize(spark, index, "text-index", output_path, sort_by=order)


PAYLOAD_TEXT_INDEX_SQL = _LATEST_SQL + """
, t AS (SELECT container_id, name, version_id, TRY(decode(content)) AS text FROM p)
, w AS (SELECT container_id, name, version_id, list_transform(regexp_extract_all(text, '[\\p{L}\\p{Nd}]+'), lambda x: lower(x)) AS words FROM t WHERE text IS NOT NULL)
, u AS (SELECT container_id, name, version_id, UNNEST(words) AS word, generate_subscripts(words, 1) AS place FROM w)
, g AS (SELECT word, container_id, name, version_id, COUNT(*) AS n_occurrences, MIN(place) AS first_position FROM u GROUP BY ALL)
SELECT *, COUNT(*) OVER (PARTITION BY word) AS n_objects FROM g
"""
