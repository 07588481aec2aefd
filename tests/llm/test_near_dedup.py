"""Near-duplicate groups against a comparison of all pairs."""

import random

from objtable.llm.near_dedup import near_dedup, near_duplicates


def shingles(text):
    words = bytes(text or "", "utf-8").lower().split()
    return frozenset(zip(words, words[1:], strict=False)) or frozenset([tuple(words)] if words else [])


def plain(rows):
    sets = {}
    for i, text in rows:
        sets.setdefault(shingles(text), []).append(i)
    group = {s: s for s in sets}

    def root(s):
        while group[s] != s:
            s = group[s]
        return s

    keys = [s for s in sets if s]
    for k, a in enumerate(keys):
        for b in keys[:k]:
            if 100 * len(a & b) >= 80 * len(a | b):
                group[root(a)] = root(b)
    low = {}
    for s in keys:
        low[root(s)] = min([low.get(root(s), 10**9), *sets[s]])
    return sorted((i, len(shingles(t)), low[root(shingles(t))] if shingles(t) else i) for i, t in rows)


def test_families_of_edited_copies_and_odd_rows(spark):
    rng = random.Random(8)
    vocabulary = [f"v{i}" for i in range(500)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "one two"), (7, "ÀB Àb"), (8, "àb Àb")]
    for family in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([5, 12, 60, 400]))]
        for _ in range(rng.choice([2, 5, 40])):
            words = [rng.choice(vocabulary) if rng.random() < rng.choice([0, 0.03, 0.08]) else w for w in base]
            rows.append((len(rows) * 7 % 1009 + 10 * 1009, " ".join(words)))
    rows += [rows[20], (9, " ".join(rng.choice(vocabulary) for _ in range(30_000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(tuple(r) for r in near_duplicates(spark, docs).collect()) == plain(rows)


def test_empty_table(spark):
    assert near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, small):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    got = near_dedup(spark, small).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == plain(docs)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
