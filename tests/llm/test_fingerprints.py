"""Fingerprints against exact Jaccard similarity."""

import random

from objtable.llm.fingerprints import compare_versions, fingerprint, likeness, similar_documents


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_follows_exact_similarity_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(1, None, "", "x"), (2, "", None, None), (3, "Same words", "same\nWORDS", ""), (4, "long " * 40_000, "long " * 9, "a")]
    for i in range(5, 60):
        words = [rng.choice("abcdefghijk") * rng.randint(1, 4) for _ in range(300)]
        cut = rng.randint(0, 300)
        rows.append((i, " ".join(words), " ".join(words[:cut]), " ".join(reversed(words))))
    texts = spark.createDataFrame(rows, "doc_id long, text string, edited string, following string").selectExpr("*", "1 as fingerprint")
    got = {r.doc_id: r for r in compare_versions(texts).collect()}
    for i, text, edited, _ in rows:
        a, b = shingles(text), shingles(edited)
        exact = len(a & b) / len(a | b) if a | b else 1
        assert abs(got[i].jaccard_edited - exact) < 1e-9
        assert abs(got[i].near_edited - exact) < 0.2
    assert got[3].fingerprint == got[3].edited_fingerprint
    assert got[1].n_chars == 0


def test_similar_documents_are_found_and_confirmed(spark):
    rng = random.Random(9)
    base = [f"w{rng.randint(0, 10**6)}" for _ in range(400)]
    rows = [(10 + i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(0, 60, 3)]
    rows += [(500 + i, " ".join(f"z{rng.randint(0, 10**6)}" for _ in range(50))) for i in range(50)] + [(900, None), (901, ""), (None, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_documents(docs).collect()
    assert {r.doc_id for r in found} == {i for i, _ in rows[1:20]}
    assert all(r.jaccard >= 0.8 and r.match_id < r.doc_id for r in found)
    same = docs.where("doc_id < 13").select(likeness(fingerprint()("text"), fingerprint()("text")).alias("s")).first()
    assert same.s == 1.0
    assert similar_documents(docs.limit(0)).count() == 0


def test_unlike_documents_with_smaller_ids_hide_no_match(spark):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(400)]
    # Each early document shares some bands with the last two, but is too unlike both.
    changed = [set(rng.sample(range(5, 395, 5), 12)) for _ in range(150)]
    rows = [(i, " ".join(f"u{i}" if at in places else w for at, w in enumerate(base))) for i, places in enumerate(changed)]
    rows += [(1000, " ".join(base)), (1001, " ".join(["new", *base[1:]]))]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.match_id) for r in found if r.doc_id >= 1000] == [(1001, 1000)]
