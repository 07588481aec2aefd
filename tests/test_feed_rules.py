"""Feed folds and copy chains on small made-up feeds with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from objtable.operators.feed import copy_parents, fold_state, follow_chains, latest_facts
from objtable.sources.schemas import CHANGE_EVENTS
from objtable.streaming import feed as feed_stream

T = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def ev(eid, typ, name, seq, minutes, size=None, md5=None, tier=None, src=None, container=1):
    t = T + dt.timedelta(minutes=minutes)
    return (eid, typ, "api", t, t, container, name, None, f"{seq:04x}", size, md5, None, tier,
            1 if src else None, src)


def test_fold_applies_events_in_sequencer_order(spark):
    rows = [ev("1", "BlobCreated", "a", 1, 0, 10, "m1", "Hot"),
            ev("2", "BlobTierChanged", "a", 3, 2, tier="Cool"),
            ev("3", "BlobCreated", "a", 2, 5, 20, "m2", "Hot"),        # late arrival, earlier change
            ev("4", "BlobCreated", "b", 1, 0, 5, "m3", "Hot"),
            ev("5", "BlobDeleted", "b", 2, 1),
            ev("6", "BlobTierChanged", "c", 1, 0, tier="Cool"),         # never created
            ev("7", "BlobDeleted", "d", 1, 0), ev("8", "BlobCreated", "d", 2, 1, 7, "m4", None)]
    state = {r.name: (r.size, r.content_md5, r.access_tier) for r in
             fold_state(latest_facts(spark.createDataFrame(rows, CHANGE_EVENTS), ["container_id", "name"]),
                        ["container_id", "name"]).collect()}
    assert state == {"a": (20, "m2", "Cool"), "d": (7, "m4", None)}


def test_merge_respects_the_starting_row_and_property_updates(spark):
    start = spark.createDataFrame(
        [(1, "s", 3, "m0", "Hot", T + dt.timedelta(minutes=10)), (1, "t", 4, "m9", "Cool", T)],
        "container_id long, name string, size long, content_md5 string, access_tier string, last_modified timestamp")
    rows = [ev("1", "BlobDeleted", "s", 1, 5),                      # before the starting row: ignored
            ev("2", "BlobPropertiesUpdated", "s", 2, 20),
            ev("3", "BlobTierChanged", "t", 1, 1, tier="Archive"),
            ev("4", "BlobCreated", "n", 1, 30, 9, "m5", "Hot")]
    events = spark.createDataFrame(rows, CHANGE_EVENTS)
    lm = start.select("container_id", "name", start.last_modified.alias("_start_lm"))
    applicable = events.join(lm, ["container_id", "name"], "left") \
        .where("_start_lm IS NULL OR event_time > _start_lm")
    out = {r.name: (r.size, r.access_tier, r.last_modified) for r in
           feed_stream.apply_facts(start, latest_facts(applicable, ["container_id", "name"])).collect()}
    assert out == {"s": (3, "Hot", (T + dt.timedelta(minutes=20)).replace(tzinfo=None)),
                   "t": (4, "Archive", T.replace(tzinfo=None)),
                   "n": (9, "Hot", (T + dt.timedelta(minutes=30)).replace(tzinfo=None))}


@pytest.mark.parametrize("rows,want", [
    # x <- y <- z (x copied from y, y copied from z): z is the root.
    ([("x", "y"), ("y", "z")], {"x": ("z", 2), "y": ("z", 1)}),
    # a copy of b, b copy of c, c copy of b: the chain stops before revisiting.
    ([("a", "b"), ("b", "c"), ("c", "b")], {"a": ("c", 2), "b": ("c", 1), "c": ("b", 1)}),
])
def test_copy_chains_follow_parents_and_stop_on_revisits(spark, rows, want):
    events = [ev(f"{i}", "BlobCreated", child, 1, i, 1, "m", "Hot", src=parent)
              for i, (child, parent) in enumerate(rows)]
    parents = copy_parents(spark.createDataFrame(events, CHANGE_EVENTS))
    got = {r.name: (r.root_name, r.hops) for r in follow_chains(parents).collect()}
    assert got == want


def test_only_the_latest_create_decides_a_copy(spark):
    events = [ev("1", "BlobCreated", "x", 1, 0, 1, "m", src="y"), ev("2", "BlobCreated", "x", 2, 1, 1, "m")]
    assert copy_parents(spark.createDataFrame(events, CHANGE_EVENTS)).count() == 0
