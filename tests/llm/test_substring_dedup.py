"""Repeated passages against a plain scan over all windows."""

import hashlib
import random

from objtable.llm.substring_dedup import remove_repeats, substring_dedup


def plain(rows):
    seen, cut = {}, {}
    order = sorted({(i, t) for i, t in rows}, key=lambda r: (r[0] is not None, r[0] or 0))
    for i, text in order:
        words = (text or "").encode().split()
        gone = set()
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                gone |= set(range(s, s + 20))
            seen.setdefault(window, (i, s))
        cut[i, text] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return sorted((str(i), *cut[i, t]) for i, t in rows)


def compare(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in remove_repeats(spark, docs).collect())
    assert got == plain(rows)
    return got


def test_copied_passages_self_repeats_and_odd_rows(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["é x", "Σ"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(18, 45))] for _ in range(5)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(passages)[rng.randint(0, 3):] if rng.random() < 0.6 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 40))]
        rows.append((i * 3, rng.choice([" ", "\n", "  "]).join(words)))
    rows += [(1, None), (2, ""), (4, "again " * 50), (7, rows[3][1]), (8, rows[3][1]), (None, " ".join(passages[0]))]
    rows += [rows[5], rows[5], (10_000, " ".join(rng.choice(vocabulary) for _ in range(9000)))]
    assert sum(r[2] for r in compare(spark, rows)) > 500


def test_empty_table(spark):
    assert remove_repeats(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, small):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    want = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in plain(docs)]
    assert sorted((str(r[0]), *r[1:]) for r in substring_dedup(spark, small).collect()) == want
