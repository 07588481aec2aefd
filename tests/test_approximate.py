"""Approximate jobs stay inside their stated error bounds, checked against exact answers."""

from __future__ import annotations

import bisect
import math

from objtable.plans import access_log, inventory
from tests.oracle import connect


def _rank_ok(sorted_vals, value, p, slack):
    n = len(sorted_vals)
    target = math.ceil(p * n)
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    return lo <= hi and lo - slack <= target + 0 and hi + slack >= target


def test_latency_percentiles_approx_rank_error(spark, medium):
    con = connect(medium)
    rows = con.execute("""
        SELECT operation, CAST(timezone('UTC', request_time) AS DATE) AS day, list(e2e_latency_ms ORDER BY e2e_latency_ms)
        FROM (SELECT DISTINCT ON (request_id) * FROM requests) GROUP BY 1, 2""").fetchall()
    exact = {(op, day): vals for op, day, vals in rows}
    got = access_log.latency_percentiles_approx(spark, medium).collect()
    assert len(got) == len(exact)
    for r in got:
        vals = exact[(r.operation, r.day)]
        assert r.n_requests == len(vals)
        for p, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            assert _rank_ok(vals, v, p, 0.01 * len(vals)), (r, p)


def test_size_quantiles_approx_rank_error(spark, medium):
    con = connect(medium)
    rows = con.execute("""
        SELECT container_id, list(size ORDER BY size), SUM(size) FROM (
          SELECT DISTINCT ON (container_id, name, version_id) * FROM listings
          WHERE NOT deleted AND COALESCE(is_current_version, TRUE)) GROUP BY 1""").fetchall()
    exact = {c: (vals, total) for c, vals, total in rows}
    got = inventory.size_quantiles_approx(spark, medium).collect()
    assert len(got) == len(exact)
    for r in got:
        vals, total = exact[r.container_id]
        assert (r.n_objects, r.total_bytes) == (len(vals), total)
        for p, v in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)]:
            assert _rank_ok(vals, v, p, 0.01 * len(vals)), (r, p)


def _check_distinct(got, exact, small_limit, typical, worst):
    errors = []
    for key, (n, truth) in exact.items():
        est = got[key]
        if truth <= small_limit:
            assert est == truth, (key, est, truth)
        err = abs(est - truth) / truth
        assert err <= worst
        errors.append(err)
    assert sum(e <= typical for e in errors) >= 0.95 * len(errors)


def test_distinct_clients_approx_error(spark, medium):
    con = connect(medium)
    rows = con.execute("""
        SELECT container_id, CAST(timezone('UTC', request_time) AS DATE), COUNT(*), COUNT(DISTINCT client_ip)
        FROM (SELECT DISTINCT ON (request_id) * FROM requests) WHERE container_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    exact = {(c, d): (n, k) for c, d, n, k in rows}
    got_rows = access_log.distinct_clients_approx(spark, medium).collect()
    got = {(r.container_id, r.day): r.approx_clients for r in got_rows}
    assert {(r.container_id, r.day): r.n_requests for r in got_rows} == {k: v[0] for k, v in exact.items()}
    _check_distinct(got, exact, 100, 0.05, 0.15)


def test_distinct_digests_approx_error(spark, medium):
    con = connect(medium)
    rows = con.execute("""
        SELECT c.account_id, COUNT(*), COUNT(DISTINCT lower(content_md5)) FROM (
          SELECT DISTINCT ON (container_id, name, version_id) * FROM listings
          WHERE NOT deleted AND COALESCE(is_current_version, TRUE)) l JOIN containers c USING (container_id)
        WHERE content_md5 IS NOT NULL GROUP BY 1""").fetchall()
    exact = {a: (n, k) for a, n, k in rows}
    got_rows = inventory.distinct_digests_approx(spark, medium).collect()
    assert {r.account_id: r.n_objects for r in got_rows} == {a: v[0] for a, v in exact.items()}
    _check_distinct({r.account_id: r.approx_distinct for r in got_rows}, exact, 1000, 0.02, 0.06)


def test_heavy_hitters_guarantees(spark, medium):
    con = connect(medium)
    rows = con.execute("""
        SELECT container_id, name, COUNT(*) FROM (SELECT DISTINCT ON (request_id) * FROM requests)
        WHERE operation = 'GetBlob' AND container_id IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2""").fetchall()
    counts = {(c, n): k for c, n, k in rows}
    total = sum(counts.values())
    got = {(r.container_id, r.name): r.est_reads for r in access_log.heavy_hitter_objects_approx(spark, medium).collect()}
    for key, k in counts.items():
        if k >= 0.01 * total:
            assert key in got
    for key, est in got.items():
        assert counts[key] >= 0.009 * total
        assert abs(est - counts[key]) <= 0.001 * total


def test_frequent_items_undercount_bound_with_tiny_summary(spark):
    from objtable.operators.sketches import frequent_items
    # Made-up skewed keys: one key holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "key string").repartition(4)
    out = {r.key: (r.est, r.total) for r in frequent_items(df, ["key"], error=0.01).collect()}
    assert out["hot"][1] == 9000
    assert 3000 - 0.01 * 9000 <= out["hot"][0] <= 3000
