"""Backup sets and two-way sync, worked out by hand on made-up events and listings."""

import datetime as dt

from pyspark.sql import functions as F

from objtable.plans.backups import incremental_backups, restored
from objtable.plans.feed import feed_state_as_of
from objtable.plans.two_way import two_way_sync
from tests.test_metering_and_restore import at, event, listing, write


def day(month, number):
    return dt.date(2026, month, number)


def test_backup_sets_by_hand(spark, scratch):
    write(spark, scratch, "change_events", [
        event("a", "Created", at(1, 1, 5), 1, size=3, content_md5="m"), event("b", "Created", at(1, 1, 1), 1, size=3, content_md5="m"),
        event("a", "Created", at(1, 2), 2, size=3, content_md5="m"),  # the same content again: nothing to back up
        event("a", "Deleted", at(1, 3), 4), event("a", "Created", at(1, 4), 3, size=9, content_md5="late"),  # a late event of an earlier change
        event("c", "Created", at(1, 5), 1, size=1), event("c", "Created", at(1, 6), 2, size=1),  # unknown digests are never equal
        event("d", "Created", at(1, 7), 1, size=3, content_md5="m"), event("d", "Deleted", at(1, 7, 9), 2)])  # gone by the day's end
    got = {tuple(r) for r in incremental_backups(spark, scratch, restore_day="2026-01-02", restored_path=f"{scratch}/restored").collect()}
    assert got == {(day(1, 1), 1, "a", "store", 3, "m", day(1, 1)), (day(1, 1), 1, "b", "link", 3, "m", day(1, 1)), (day(1, 3), 1, "a", "drop", None, None, None),
                   (day(1, 5), 1, "c", "store", 1, None, day(1, 5)), (day(1, 6), 1, "c", "store", 1, None, day(1, 6))}
    assert {(r.name, r.size) for r in spark.read.parquet(f"{scratch}/restored").collect()} == {("a", 3), ("b", 3)}


def test_any_day_can_be_restored(spark, medium):
    backups = incremental_backups(spark, medium)
    for end in (day(1, 10), day(2, 14), day(3, 31)):
        state = feed_state_as_of(spark, medium, f"{end}T23:59:59.999999Z").select("container_id", "name", "size", "content_md5")
        again = restored(backups, F.lit(end)).select("container_id", "name", "size", "content_md5")
        assert again.count() == state.count() > 0
        assert again.exceptAll(state).isEmpty()


def test_two_way_sync_by_hand(spark, scratch):
    left, right = {"etag": "0x1"}, {"etag": "0xF"}
    write(spark, scratch, "listings", [listing(name, when, version_id=version, content_md5=digest, size=len(digest or ""), **more) for name, when, version, digest, more in [
        ("untouched", at(1), "1", "old", right), ("left", at(1), "1", "old", right), ("left", at(3, 2), "2", "newer", left),
        ("right", at(3, 2), "1", "new", right), ("left-gone", at(1), "1", "old", left), ("left-gone", at(3, 2), "2", "old", left | {"deleted": True}),
        ("right-gone", at(1), "1", "old", left), ("right-gone", at(3, 2), "2", "old", right | {"deleted": True}),
        ("both", at(1), "1", "old", left), ("both", at(3, 2), "2", "mine", left), ("both", at(3, 3), "3", "yours", right),
        ("both-alike", at(3, 2), "2", "same", left), ("both-alike", at(3, 3), "3", "same", right)]])
    paths = [f"{scratch}/{side}" for side in ("left", "right", "conflicts")]
    got = {tuple(r)[1:] for r in two_way_sync(spark, scratch, "2026-03-01T00:00:00Z", *paths).collect()}
    assert got == {("left", "copy_right", 5, "newer"), ("right", "copy_left", 3, "new"), ("left-gone", "delete_right", None, None),
                   ("right-gone", "delete_left", None, None), ("both", "conflict", None, None)}
    after = [{r.name: r.content_md5 for r in spark.read.parquet(path).collect()} for path in paths[:2]]
    shared = {"untouched": "old", "left": "newer", "right": "new", "both-alike": "same"}
    assert after == [shared | {"both": "mine"}, shared | {"both": "yours"}]
    assert [(r.name, r.left.content_md5, r.right.content_md5) for r in spark.read.parquet(paths[2]).collect()] == [("both", "mine", "yours")]
