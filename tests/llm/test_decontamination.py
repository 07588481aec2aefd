"""Benchmark passages against a plain scan of every document for every window."""

import hashlib
import random
import re

from objtable.llm.decontamination import benchmark_overlap, decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for s in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[s:s + 10]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for s in range(len(w) - size + 1):
                if (own := tuple(w[s:s + size])) in windows:
                    hit |= set(range(s, s + size))
                    found |= windows[own]
        out.append((str(i), len(w), len(hit), sorted(found)))
    return sorted(out)


def covered(row):
    return len({p for s in row.spans for p in range(s.start, s.start + s.length)})


def test_passages_short_items_and_odd_rows(spark):
    rng = random.Random(6)
    vocabulary = ["the", "of", "a", *(f"x{i}" for i in range(40)), "École", "straße"]
    items = [(k, " ".join(rng.choice(vocabulary) for _ in range(n))) for k, n in enumerate([30, 10, 11, 25, 9, 2, 14])]
    items += [(20, "Once-only"), (21, None), (22, "..."), (3, items[3][1]), (23, items[0][1][:60]), (24, "the " * 12)]
    docs = [(1, None), (2, ""), (3, "once. ONLY"), (4, items[1][1].upper().replace("É", "é")), (5, "the " * 30)]
    for i in range(80):
        parts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 30)))]
        if i % 3 == 0:
            w = words(rng.choice(items[:4])[1])
            a = rng.randint(0, 5)
            parts += [" - ".join(w[a:a + rng.randint(8, 25)]), "end"]
        docs.append((100 + i, "\n".join(parts)))
    docs += [docs[8], (None, items[0][1]), (108, items[2][1])]
    got = benchmark_overlap(spark, spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, covered(r), r.item_ids) for r in got) == plain(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert benchmark_overlap(spark, docs.limit(0), items).count() == 0
    assert [(r.n_words, r.spans, r.item_ids) for r in benchmark_overlap(spark, docs, items.limit(0)).collect()] == [(3, [], [])]


def test_stored_documents(spark, small):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{small}/{t}.parquet").select(k, "text").collect()]
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = [(i, n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0) for i, n, hit, found in plain(docs, items)]
    got = sorted((str(r[0]), *r[1:]) for r in decontamination(spark, small).collect())
    assert got == want
    assert any(r[-1] for r in got)
