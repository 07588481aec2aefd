"""Near-duplicate payload pairs against exact all-pairs Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pandas as pd

from objtable.plans import payloads


def test_near_duplicates_recall_precision_and_error(spark, medium):
    rows = payloads.latest_payloads(spark, medium, 64) \
        .select("container_id", "name", "version_id", "content").collect()
    objs = [((r.container_id, r.name, r.version_id), bytes(r.content)) for r in rows]
    sets = {b: {b[i:i + 8] for i in range(len(b) - 7)} for _, b in objs}

    def order(o):
        return (o[0], o[1], o[2] is not None, o[2] or "")

    truth = {}
    for i in range(len(objs)):
        for j in range(i + 1, len(objs)):
            (oa, ba), (ob, bb) = objs[i], objs[j]
            if ba == bb:
                continue
            s = len(sets[ba] & sets[bb]) / len(sets[ba] | sets[bb])
            if s >= 0.7:
                truth[tuple(sorted([oa, ob], key=order))] = s
    got = {((r.a_container_id, r.a_name, r.a_version_id), (r.b_container_id, r.b_name, r.b_version_id)): r.similarity
           for r in payloads.near_duplicate_payloads(spark, medium).collect()}
    strong = {p for p, s in truth.items() if s >= 0.8}
    assert strong, "the test data should hold near duplicates"
    assert len(strong & set(got)) >= 0.9 * len(strong)
    assert set(got) <= set(truth)
    assert all(abs(got[p] - truth[p]) <= 0.1 for p in got)
    assert all(order(a) < order(b) for a, b in got)


def test_identical_copies_are_not_pairs(spark, medium):
    got = payloads.near_duplicate_payloads(spark, medium)
    assert got.where("similarity >= 1.0").count() == 0


def test_shingles_leave_in_slices():
    # Made-up contents of 300 kB each.
    rng = np.random.default_rng(1)
    batch = pd.DataFrame({"digest": [str(i) for i in range(12)], "content": [rng.bytes(300_000) for _ in range(12)]})
    parts = list(payloads.shingle_and_sign(8, 2)(iter([batch])))
    assert [d for part in parts for d in part["digest"]] == list(batch["digest"])
    assert all(len(part) <= 4 for part in parts)
