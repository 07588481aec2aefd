"""Rule-heavy jobs on small tables built by the test, including odd rows.

All rows here are made up for the test. Each table is written as
``<table>.parquet`` under a fresh folder, which the jobs read like any store.
"""

from __future__ import annotations

import datetime as dt

import pytest

from objtable.plans import access_log, feed, inventory
from objtable.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
AT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def listing(container, name, size=1, *, version=None, current=None, deleted=False, tier="Hot",
            ctype=None, modified=T0, blob="BlockBlob", md5="aa", metadata=None):
    return (container, name, version, current, blob, size, md5, "e", ctype, tier, T0, modified, None,
            deleted, None, metadata, AT)


@pytest.fixture
def store(spark, scratch):
    def build(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return build


def test_inventory_load_reasons_in_order(spark, store):
    rows = [listing(1, n) for n in ["", "x" * 1025, "/lead", "trail ", "a//b", "bad\x01name", "dir/", "ok.txt"]]
    rows.append(listing(1, "ok.txt"))  # a repeated listing page
    root = store(listings=rows)
    got = {r.name: (r.valid, r.reason) for r in inventory.inventory_load(spark, root).collect()}
    assert got == {
        "": (False, "empty"), "x" * 1025: (False, "too_long"), "/lead": (False, "leading_slash"),
        "trail ": (False, "trailing_space"), "a//b": (False, "double_slash"),
        "bad\x01name": (False, "control_char"), "dir/": (True, None), "ok.txt": (True, None)}


def test_lifecycle_action_falls_through_by_tier(spark, store):
    old = AT - dt.timedelta(days=400)
    rows = [listing(1, "logs/a", tier="Archive", modified=old), listing(1, "logs/b", tier="Cool", modified=old),
            listing(1, "logs/c", tier=None, modified=old), listing(1, "keep/d", tier="Hot", modified=old),
            listing(1, "logs/e", tier="Hot", modified=AT - dt.timedelta(days=40), blob="PageBlob")]
    rules = [(10, 1, "tiering", "logs/", 30, 365, None, True), (11, 1, "off", "", 1, 1, 1, False),
             (12, 1, "cool-all", "", 30, None, None, True)]
    root = store(listings=rows, lifecycle_rules=rules)
    got = {r.name: (r.action, r.rule_id) for r in inventory.lifecycle_actions_due(spark, root).collect()}
    # Archive is not due for an archived object and cool not for Cool/Archive; null tier gets archive.
    assert got == {"logs/b": ("archive", 10), "logs/c": ("archive", 10), "keep/d": ("cool", 12)}


def test_size_buckets_and_age_bands(spark, store):
    sizes = [0, 1, 2, 3, 4, 1023, 1024]
    rows = [listing(1, f"s{s}", s, modified=AT - dt.timedelta(days=d))
            for s, d in zip(sizes, [0, 29, 30, 89, 364, 365, -5])]
    root = store(listings=rows)
    buckets = {(r.bucket, r.n_objects, r.min_size, r.max_size) for r in inventory.size_histogram(spark, root).collect()}
    assert buckets == {(-1, 1, 0, 0), (0, 1, 1, 1), (1, 2, 2, 3), (2, 1, 4, 4), (9, 1, 1023, 1023), (10, 1, 1024, 1024)}
    bands = {r.band: r.n_objects for r in inventory.object_age_profile(spark, root).collect()}
    assert bands == {"0-29": 3, "30-89": 2, "180-364": 1, "365+": 1}


def test_extensions_and_types(spark, store):
    rows = [listing(1, "a/b.TXT", ctype=" Text/Plain "), listing(1, "c.txt", ctype="text/plain"),
            listing(1, "d.v1/noext", ctype=None), listing(1, "e.txt", ctype="application/octet-stream")]
    root = store(listings=rows)
    got = {r.extension: (r.n_objects, r.n_untyped, r.types, r.inconsistent)
           for r in inventory.content_type_consistency(spark, root).collect()}
    assert got == {"txt": (3, 0, ["application/octet-stream", "text/plain"], True), "": (1, 1, [], False)}


def test_current_objects_rule(spark, store):
    rows = [listing(1, "v", 5, version="1", current=False), listing(1, "v", 7, version="2", current=True),
            listing(1, "d", 3, deleted=True), listing(1, "u", 2)]
    root = store(listings=rows)
    got = {(r.container_id, r.n_current, r.current_bytes, r.n_noncurrent, r.n_soft_deleted)
           for r in inventory.usage_by_container(spark, root).collect()}
    assert got == {(1, 2, 9, 1, 1)}


def test_log_line_checks(spark, store):
    def line(rid, status=200, req=0, resp=0, e2e=5, srv=1, op="GetBlob", name="x"):
        return (rid, T0, 1, 1, name, op, status, None, "SAS", req, resp, e2e, srv, "1.2.3.4", None)
    rows = [line("a", status=99), line("b", resp=-1), line("c", e2e=-1), line("d", srv=9, e2e=5),
            line("e", name=None), line("f", op="ListBlobs", name=None), line("g", srv=None), line("g", srv=None)]
    root = store(requests=rows)
    got = {r.request_id: r.reason for r in access_log.request_log_load(spark, root).collect()}
    assert got == {"a": "bad_status", "b": "negative_bytes", "c": "bad_latency", "d": "bad_latency",
                   "e": "missing_object", "f": None, "g": None}


def request(rid, minute=0, status=200, *, container=1, name="x", op="GetBlob", ip="1.1.1.1", auth="SAS"):
    return (rid, T0 + dt.timedelta(minutes=minute), 1, container, name, op, status, None, auth, 0, 0, 5, 1, ip, None)


def container(cid, *, public=None, keep_days=None, deleted_at=None):
    return (cid, 100 + cid, f"c{cid}", T0, public, False, keep_days, deleted_at)


def removed(cid, name, at, size=1, version=None):
    row = list(listing(cid, name, size, version=version, deleted=True))
    row[14] = at
    return tuple(row)


def test_bursts_need_enough_throttled_lines_in_every_minute(spark, store):
    rows = [request(f"{minute}-{i}", minute, 503) for minute, n in [(0, 5), (1, 5), (2, 4), (3, 6)] for i in range(n)]
    root = store(requests=[*rows, rows[10], request("ok", 2)])  # minute 2 has four lines, one of them logged twice
    got = {(r.n_minutes, r.n_throttled) for r in access_log.throttling_bursts(spark, root).collect()}
    assert got == {(2, 10), (1, 6)}


def test_misses_tell_exact_names_from_other_letter_case(spark, store):
    root = store(listings=[listing(1, "Dir/A"), listing(2, "dir/a")], requests=[
        request("a", status=404, name="dir/a"), request("b", status=404, name="dir/a", ip="2.2.2.2"), request("b", status=404, name="dir/a", ip="2.2.2.2"),
        request("c", status=404, name="Dir/A", op="GetBlobProperties"), request("d", status=404, name="new", op="PutBlob"), request("e", status=404, name=None)])
    got = {(r.name, r.n_misses, r.n_clients, r.exists_exact, r.case_variant) for r in access_log.not_found_hotspots(spark, root).collect()}
    assert got == {("dir/a", 2, 2, False, True), ("Dir/A", 1, 1, True, False)}


def test_late_reads_count_after_the_earliest_delete(spark, store):
    at = [T0 + dt.timedelta(minutes=m) for m in (10, 20)]
    root = store(listings=[removed(1, "gone", at[1], version="2"), removed(1, "gone", at[0], version="1"), removed(1, "quiet", at[0])], requests=[
        request("a", 10, name="gone"), request("b", 11, 304, name="gone"), request("c", 12, 404, name="gone"),
        request("d", 13, name="gone", op="GetBlobProperties"), request("e", 9, name="quiet")])
    assert [(r.name, r.n_late_reads) for r in access_log.reads_after_delete(spark, root).collect()] == [("gone", 1)]


def test_unused_containers_had_no_success(spark, store):
    root = store(containers=[container(c) for c in (1, 2, 3, 4)], listings=[listing(2, "a", 5), listing(2, "b", 7), listing(1, "c", 9)], requests=[
        request("a"), request("b", status=404, container=2), request("c", status=500, container=2), request("d", status=304, container=4)])
    got = {(r.container_id, r.account_id, r.n_objects, r.total_bytes, r.n_failed_requests) for r in access_log.unused_containers(spark, root).collect()}
    assert got == {(2, 102, 2, 12, 2), (3, 103, 0, 0, 0)}


def test_private_containers_that_served_anonymous_reads_are_flagged(spark, store):
    root = store(containers=[container(1), container(2, public="blob"), container(3)], requests=[
        request("a", auth="Anonymous"), request("b", status=403, auth="Anonymous"), request("c", container=2, auth="Anonymous"),
        request("d", status=403, container=3, auth="Anonymous"), request("e", container=3)])
    got = {(r.container_id, r.public_access, r.n_anonymous, r.n_anonymous_ok, r.n_clients, r.flagged) for r in access_log.anonymous_access_audit(spark, root).collect()}
    assert got == {(1, None, 2, 1, 1, True), (2, "blob", 1, 1, 1, False), (3, None, 1, 0, 0, False)}


def test_equal_digests_and_sizes_are_one_content(spark, store):
    root = store(listings=[listing(1, "a", 4, md5="AA"), listing(2, "b", 4, md5="aa"), listing(1, "c", 5, md5="aa"), listing(1, "d", 0, md5="bb"),
                           listing(1, "e", 0, md5="bb"), listing(1, "f", 3, md5=None), listing(3, "g", 3, md5=None)])
    got = [(r.content_md5, r["size"], r.n_objects, r.n_containers, r.wasted_bytes) for r in inventory.duplicate_content_groups(spark, root).collect()]
    assert got == [("aa", 4, 2, 2, 4)]
    missing = {(r.container_id, r.n_objects, r.n_missing_md5, r.missing_bytes, r.missing_share) for r in inventory.missing_digest_report(spark, root).collect()}
    assert missing == {(1, 5, 1, 3, 0.2), (2, 1, 0, 0, 0.0), (3, 1, 1, 3, 1.0)}


def test_names_that_are_files_and_folders_and_empty_markers(spark, store):
    names = ["a", "a/b", "a/c", "a/c/d", "A", "a0", "f/x"]
    root = store(listings=[*(listing(1, n) for n in names), listing(2, "A/x"), listing(1, "e/", 0), listing(1, "f/", 0), listing(1, "g/", 3)])
    assert {(r.name, r.n_below) for r in inventory.file_folder_conflicts(spark, root).collect()} == {("a", 3), ("a/c", 1)}
    assert {(r.name, r.n_children, r.is_empty) for r in inventory.folder_markers(spark, root).collect()} == {("e/", 0, True), ("f/", 1, False)}


def test_purges_fall_due_at_the_exact_instant(spark, store):
    week = AT - dt.timedelta(days=7)
    root = store(containers=[container(1, keep_days=7), container(2)], listings=[
        removed(1, "due", week, 5), removed(1, "later", week + dt.timedelta(seconds=1), 50), removed(2, "now", AT, 2), removed(9, "unknown", AT, 3)])
    got = {(r.container_id, r.n_due, r.due_bytes) for r in inventory.soft_delete_purge_due(spark, root).collect()}
    assert got == {(1, 1, 5), (2, 1, 2), (9, 1, 3)}


def test_events_are_late_after_more_than_an_hour(spark, store):
    def event(eid, delay):
        return (eid, "BlobCreated", "PutBlob", T0, T0 + dt.timedelta(seconds=delay), 1, eid, None, "01", 1, None, None, None, None, None)
    root = store(change_events=[event("a", 3600), event("a", 9999), event("b", 3600.5)])
    got = [(r.n_events, r.n_late, r.max_delay_seconds) for r in feed.feed_late_arrivals(spark, root).collect()]
    assert got == [(2, 1, 3600)]
