"""Source mixing: weights, budgets and whole passes."""

from collections import Counter

import numpy as np
import pytest

from objtable.llm.mixing import mix_sources, temperature_weights


def test_weights_meet_the_repeat_limit_or_the_entropy():
    tokens = np.array([8000.0, 1000, 500, 500])
    power, weights = temperature_weights(tokens, max_repeats=3)
    passes = weights / tokens
    assert 0 < power < 1
    assert passes.max() / passes.min() == pytest.approx(3, rel=1e-6)
    _, weights = temperature_weights(tokens, entropy=1.2)
    assert -(weights * np.log(weights)).sum() == pytest.approx(1.2, rel=1e-6)
    assert temperature_weights(np.array([5.0, 5.0]))[0] == 0


def test_every_document_is_read_and_sources_get_their_weight(spark):
    rows = [(i, "w " * (1 + i % 9), "big" if i % 10 else "small") for i in range(3000)]
    rows += [(5000, None, None), (5001, "", "small"), (5002, "one two", None), rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as weight", "2 as block")
    read = mix_sources(spark, docs).toPandas()
    assert set(read["doc_id"]) == {r[0] for r in rows}
    times = Counter(read["doc_id"])
    assert max(times[i] for i in range(0, 3000, 10)) == 2
    n_words = {i: len((t or "").split()) for i, t, _ in rows}
    read["n"] = read["doc_id"].map(n_words)
    shares = read.groupby("source")["n"].sum() / read["n"].sum()
    weights = read.groupby("source")["weight"].first()
    assert np.allclose(shares, weights, atol=0.01)
    first = read[(read["source"] == "small") & (read["n"] > 0)].sort_values("start")
    assert (first["start"].to_numpy()[1:] == first["start"].to_numpy()[:-1] + first["n"].to_numpy()[:-1]).all()


def test_empty_table(spark):
    assert mix_sources(spark, spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
