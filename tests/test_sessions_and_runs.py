"""Chunked sessionization and consecutive runs against a plain-Python model."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from objtable.operators.runs import consecutive_runs, sessions


def _brute(events, gap):
    out = {}
    by_key = {}
    for k, t, obj, b in events:
        by_key.setdefault(k, []).append((t, obj, b))
    for k, evs in by_key.items():
        evs.sort(key=lambda e: e[0])
        cur = None
        for t, obj, b in evs:
            if cur is None or (t - cur["end"]).total_seconds() > gap:
                cur = {"start": t, "end": t, "n": 0, "objs": set(), "b": 0}
                out[(k, t)] = cur
            cur["end"] = t
            cur["n"] += 1
            cur["b"] += b or 0
            if obj is not None:
                cur["objs"].add(obj)
    return {key: (v["end"], v["n"], len(v["objs"]), v["b"]) for key, v in out.items()}


def test_sessions_match_brute_force_across_chunks(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    events = []
    for key in ["a", "b", "hot"]:
        t = base
        for _ in range(300 if key == "hot" else 40):
            t += dt.timedelta(seconds=rng.choice([0, 5, 600, 1799, 1800, 1801, 4000]))
            events.append((key, t, rng.choice([None, "x", "y", "z"]), rng.choice([None, 10, 20])))
    df = spark.createDataFrame(events, "k string, t timestamp, obj string, b long")
    got = sessions(df, "k", "t", 1800, sums={"bytes": "b"}, distinct=["obj"], distinct_name="n_obj",
                   chunk_seconds=900).collect()
    want = _brute(events, 1800)
    assert {(r.k, r.session_start): (r.session_end, r.n_events, r.n_obj, r.bytes) for r in got} == want


def test_consecutive_runs_group_adjacent_periods(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("a", 7), ("b", 2), ("b", 4)], "k string, p long")
    runs = consecutive_runs(df, ["k"], "p").groupBy("k", "_run").agg(F.min("p").alias("lo"), F.max("p").alias("hi"))
    assert sorted((r.k, r.lo, r.hi) for r in runs.collect()) == [("a", 1, 3), ("a", 7, 7), ("b", 2, 2), ("b", 4, 4)]
