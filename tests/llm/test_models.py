"""Text models: accuracy on held-out labels, and defined scores for odd rows."""

import random

import pytest

from objtable.llm.quality import quality_classifier, quality_model
from objtable.llm.toxicity import fold, learn_lexicon, toxicity, toxicity_scores

ODD = [(1, None), (2, ""), (3, "word " * 40_000), (None, "a text"), (3, "word")]


@pytest.mark.parametrize(("job", "label", "least"), [(quality_classifier, "quality", 0.97), (toxicity, "toxic", 0.97)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    root = f"{data_root}/sf0.1"
    scores = job(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    assert len(scores) > 500
    assert (scores["predicted"] == scores[label]).mean() >= least
    assert scores["score"].between(0, 1).all()


def test_odd_rows_get_scores_without_any_label(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "'x' as label", "1 as score")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    quality = docs.select("doc_id", quality_model(spark, docs, none)("text").alias("s")).collect()
    assert [r.s for r in quality] == [0.5] * len(ODD)
    toxic = toxicity_scores(docs, none).collect()
    assert len(toxic) == len(ODD)
    assert all(r.score < 0.5 for r in toxic)
    assert toxicity_scores(docs.limit(0), none).count() == 0


def test_bad_text_in_ordinary_spelling_gets_low_scores(spark):
    # Made-up prose, keyword spam, and prose whose words are thrown together; all are plain lower-case words.
    rng = random.Random(2)
    who, does, what = (["farmer", "teacher", "sailor", "doctor"], ["paints", "repairs", "carries", "cleans"], ["boat", "table", "fence", "lamp"])
    spam = ["casino", "bonus", "cheap", "pills", "winner", "credit", "loan", "jackpot"]

    def sentence():
        return ["the", rng.choice(who), "slowly", rng.choice(does), "an", "old", rng.choice(what), "today"]

    def mixed(words):
        out = []
        for _ in range(20):
            part = words()
            while rng.shuffle(part) or out[-1:] == part[:1]:  # no word stands twice in a row, as in prose
                pass
            out += part
        return out

    texts = [[w for _ in range(20) for w in sentence()] if i % 2 else mixed(spam.copy if i % 4 else sentence) for i in range(1200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(800)], "doc_id long, quality int")
    scores = docs.select("doc_id", quality_model(spark, docs, labels)("text").alias("s")).where("doc_id >= 800").collect()
    right = [[(r.s >= 0.5) == bool(r.doc_id % 2) for r in scores if r.doc_id % 4 in kind] for kind in ((1, 3), (2,), (0,))]
    assert all(sum(r) >= 0.95 * len(r) for r in right)


def test_lexicon_sees_through_disguises_and_spares_exceptions(spark):
    # Made-up insult "grobnak" and a harmless longer word that starts like it.
    docs = [(i, f"plain words here {i} " + ("you grobnak " if i % 2 else "a grobnakular bird")) for i in range(400)]
    labels = [(i, i % 2) for i in range(400)]
    tests = [(1001, "you gr0bn4k"), (1002, "you grоbnаk"), (1003, "a grobnakular bird"), (1004, "nothing of the kind")]
    scores = toxicity_scores(spark.createDataFrame(docs + tests, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r.doc_id: r.score >= 0.5 for r in scores.where("doc_id > 1000").collect()}
    assert got == {1001: True, 1002: True, 1003: False, 1004: False}
    assert fold("Gr0b\n NАK") == " grob nak "


def test_lexicon_counts_copies_once_and_keeps_all_exceptions(spark):
    # Made-up insult "grobnak", a long toxic text with many copies, and many harmless words that start like the insult.
    ending = ["".join(chr(97 + i // 26**k % 26) for k in range(3)) for i in range(6000)]
    birds = " ".join(f"grobnak{e}" for e in ending)
    rows = [(f"you grobnak number {i}", 1) for i in range(200)] + [("a zephyrlike marmalade grobnak", 1)] * 50
    rows += [(f"plain words number {i} " + (birds if i < 2 else ""), 0) for i in range(200)]
    lexicon, exceptions = learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert any("grobnak".startswith(stem) for stem in lexicon)
    assert not any(stem.startswith(("zeph", "marm")) for stem in lexicon)
    assert {f"grobnak{e} " for e in ending} <= exceptions


def test_lexicon_has_short_words_and_spares_harmless_phrases(spark):
    # Made-up insults "grobnak" and "gub"; "grobnak valley" is a harmless place.
    docs = [(i, f"plain words here {i} " + ("you grobnak" if i % 4 == 1 else "what a gub!" if i % 2 else "in grobnak valley" if i % 50 == 0 else "a gubernator")) for i in range(800)]
    tests = [(1001, "you gub, go"), (1002, "a gubernator"), (1003, "they live in grobnak valley"), (1004, "you grobnak")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(800)], "doc_id long, toxic int")
    scores = toxicity_scores(spark.createDataFrame(docs + tests, "doc_id long, text string"), labels)
    assert {r.doc_id: r.score >= 0.5 for r in scores.where("doc_id > 1000").collect()} == {1001: True, 1002: False, 1003: False, 1004: True}
