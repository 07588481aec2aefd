"""Predictive jobs: held-out accuracy of the read model and the forecast against a direct computation."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from objtable.plans import models
from tests.oracle import connect
from tests.test_metering_and_restore import at, write


def test_read_model_beats_chance_on_held_out_weeks(spark, medium):
    _, auc, _, _ = models.train_read_model(spark, medium)
    assert auc > 0.55
    out = models.read_probability_model(spark, medium)
    probs = [r.p_read for r in out.select("p_read").collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def test_capacity_forecast_matches_direct_least_squares(spark, small):
    con = connect(small)
    ev = con.execute("""
        SELECT c.account_id, CAST(timezone('UTC', e.event_time) AS DATE) AS day, e.container_id, e.name,
               e.event_type, e.size, c.versioning_enabled, COALESCE(c.soft_delete_days, 0)
        FROM (SELECT DISTINCT ON (event_id) * FROM change_events) e JOIN containers c USING (container_id)
        WHERE e.event_type IN ('BlobCreated', 'BlobDeleted') ORDER BY e.container_id, e.name, e.sequencer""").fetchall()
    listed = dict(((c, n), s) for c, n, s in con.execute("""
        SELECT container_id, name, arg_max(size, last_modified) FROM listings GROUP BY 1, 2""").fetchall())
    state, net = {}, {}
    for acct, day, cont, name, typ, size, keeps_versions, soft_days in ev:
        key = (cont, name)
        if key not in state:
            state[key] = 0 if typ == "BlobCreated" else (listed.get(key) or 0)
        new = (size or 0) if typ == "BlobCreated" else 0
        net[(acct, day)] = net.get((acct, day), 0) + new
        if not keeps_versions:
            freed = day + dt.timedelta(days=soft_days)
            net[(acct, freed)] = net.get((acct, freed), 0) - state[key]
        state[key] = new
    end = dt.date(2026, 4, 1)
    slopes = {}
    for acct in {a for a, _ in net}:
        first = min(d for a, d in net if a == acct)
        xs, ys, y = [], [], 0
        day = first
        while day < end:
            y += net.get((acct, day), 0)
            xs.append((day - dt.date(2026, 1, 1)).days)
            ys.append(y)
            day += dt.timedelta(days=1)
        n = len(xs)
        sx, sy = sum(xs), sum(ys)
        sxy = sum(a * b for a, b in zip(xs, ys))
        sxx = sum(a * a for a in xs)
        slopes[acct] = (n * sxy - sx * sy) / (n * sxx - sx * sx) if n * sxx != sx * sx else 0.0
    got = {r.account_id: r for r in models.capacity_forecast(spark, small).collect()}
    assert len(got) == con.execute("SELECT COUNT(*) FROM accounts").fetchone()[0]
    for acct, g in slopes.items():
        assert abs(got[acct].daily_growth_bytes - g) <= 1e-6 * max(1.0, abs(g))
    held = con.execute("""SELECT account_id, CAST(SUM(size) AS BIGINT) FROM (SELECT DISTINCT container_id, name, version_id, size FROM listings)
        JOIN containers USING (container_id) GROUP BY 1""").fetchall()
    assert {a: r.current_bytes for a, r in got.items() if r.current_bytes} == {a: b for a, b in held if b}


def test_tiering_recommendations_follow_their_rules(spark, medium):
    rows = models.tiering_recommendations(spark, medium).collect()
    assert {r.recommended_tier for r in rows} == {"Cool", "Hot"}
    cooled, warmed = ([r for r in rows if r.recommended_tier == tier] for tier in ("Cool", "Hot"))
    assert {r.access_tier for r in cooled} == {"Hot"} and {r.access_tier for r in warmed} <= {"Cool", "Cold"}
    assert max(r.p_read for r in cooled) < min(r.p_read for r in warmed)


def test_suggestions_hold_in_the_weeks_held_out(spark, data_root):
    """Objects to cool were then read less often than average, those to warm more often."""
    model, _, objects, reads = models.train_read_model(spark, f"{data_root}/sf0.1")
    later = models._features(objects, reads, models._shift(models.WINDOW_END, -14), 14)
    scored = model.transform(later).select("container_id", "name", "label", vector_to_array("probability")[1].alias("p_read")) \
        .join(objects.select("container_id", "name", "access_tier"), ["container_id", "name"])
    average, read = scored.agg(F.avg("p_read"), F.avg("label")).first()
    shares = {r.tier: r.read for r in scored.groupBy(models.suggested_tier(average).alias("tier")).agg(F.avg("label").alias("read")).collect()}
    assert shares["Cool"] < 0.75 * read and shares["Hot"] > 2 * read


def test_reads_at_the_replica_count_once_per_report(spark, scratch):
    write(spark, scratch, "requests", [{"request_id": "r", "request_time": at(1, 2, 5), "operation": "GetBlob", "status_code": 200, "container_id": 1, "name": "a"}])
    write(spark, scratch, "replica_reads", [{"container_id": 1, "name": n, "day": dt.date(2026, 1, 2), "n_reads": 3} for n in ("a", "a", "b")])
    assert {(r.name, r.reads) for r in models.daily_reads(spark, scratch).collect()} == {("a", 4), ("b", 3)}
