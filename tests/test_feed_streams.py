"""Feed streams on built events: odd dates, redeliveries that differ, stopped snapshots, overlaps."""

import datetime as dt
import os

import pytest

from objtable.plans.feed import feed_state_as_of, tier_change_audit
from objtable.sources.schemas import CHANGE_EVENTS
from objtable.streaming.feed import hourly_counts_stream, merge_feed_into_inventory, replicate_from_feed

T = dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def _event(event_id, happened, arrived, name="in/a", seq="01", md5="m1", tier="Hot"):
    return (event_id, "BlobCreated", "PutBlob", happened, arrived, 1, name, None, seq, 5, md5, None, tier, None, None)


def _write(spark, rows, path):
    spark.createDataFrame(rows, CHANGE_EVENTS).coalesce(1).write.parquet(path)


def test_hourly_counts_keep_events_after_one_dated_ahead(spark, scratch):
    # The first file holds an event dated ten days after its arrival; later ones are on time.
    _write(spark, [_event("ahead", T + 240 * HOUR, T)], f"{scratch}/change_events_0.parquet")
    work = f"{scratch}/work"
    hourly_counts_stream(spark, scratch, work)
    _write(spark, [_event("e1", T, T + HOUR), _event("ahead", T + 240 * HOUR, T + HOUR), _event("late", T, T + 49 * HOUR)],
           f"{scratch}/change_events_1.parquet")
    got = {r.window_start: r.n_events for r in hourly_counts_stream(spark, scratch, work).collect()}
    assert got == {T.replace(tzinfo=None): 1, (T + 240 * HOUR).replace(tzinfo=None): 1}


def test_first_delivery_of_an_event_counts(spark, scratch):
    _write(spark, [_event("e1", T, T + HOUR, md5="z", tier="Hot")], f"{scratch}/change_events_1.parquet")
    _write(spark, [_event("e1", T, T, md5="a", tier="Cool")], f"{scratch}/change_events_0.parquet")
    out = replicate_from_feed(spark, scratch, f"{scratch}/work", 1, "in/", 2, "in/", max_files_per_trigger=1).collect()
    assert [(r.name, r.content_md5, r.source_name) for r in out] == [("in/a", "a", "in/a")]
    spark.read.parquet(f"{scratch}/change_events_*.parquet").write.parquet(f"{scratch}/batch/change_events.parquet")
    assert [(r.content_md5, r.access_tier) for r in feed_state_as_of(spark, f"{scratch}/batch").collect()] == [("a", "Cool")]


def test_replica_may_not_overlap_its_source(spark, scratch):
    with pytest.raises(ValueError, match="overlap"):
        replicate_from_feed(spark, scratch, f"{scratch}/work", 1, "in/", 1, "in/copy/")


def test_merge_restarts_after_a_stop_in_its_snapshot(spark, small, scratch):
    expected = merge_feed_into_inventory(spark, small, small, f"{scratch}/whole").count()
    # What a job leaves that was stopped while it wrote its snapshot.
    os.makedirs(f"{scratch}/work/start/stopped/_temporary/0")
    os.makedirs(f"{scratch}/work/start/finished/_temporary/0")
    assert merge_feed_into_inventory(spark, small, small, f"{scratch}/work").count() == expected


def test_feed_filter_reaches_the_scan(spark, small):
    plan = tier_change_audit(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(event_type,BlobTierChanged)" in plan
