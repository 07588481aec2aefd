"""Stored byte-hours and restore plans, worked out by hand on made-up events and listings."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from objtable.plans.metering import STORAGE_BYTE_HOURS_SQL, storage_byte_hours
from objtable.plans.restore import point_in_time_restore
from objtable.sources.schemas import SCHEMAS
from tests.oracle import connect


def at(month: int, day: int = 1, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


def write(spark, folder, table, rows):
    """Rows given as dictionaries, missing columns null, as a table of the store."""
    schema = SCHEMAS[table]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{folder}/{table}.parquet")


def event(name, kind, when, number, **more):
    return {"event_id": f"{name}{number}", "event_type": f"Blob{kind}", "event_time": when, "ingested_at": when, "container_id": 1, "name": name, "sequencer": f"{number:04}", **more}


def listing(name, modified, **more):
    return {"container_id": 1, "name": name, "last_modified": modified, "deleted": False, **more}


def test_byte_hours_by_hand(spark, scratch):
    write(spark, scratch, "containers", [{"container_id": 1, "account_id": 7}])
    write(spark, scratch, "change_events", [
        # 10 bytes: Hot for a day, Cool over the month's end for two days, then gone; tier changes of nothing have no effect.
        event("a", "Created", at(1, 30), 1, size=10, access_tier="Hot"), event("a", "TierChanged", at(1, 31), 2, access_tier="Cool"), event("a", "Deleted", at(2, 2), 3),
        event("a", "TierChanged", at(2, 3), 4, access_tier="Hot"),
        # Not created in the feed: starts at its listing, an earlier tier change is ignored.
        event("b", "TierChanged", at(2, 1), 1, access_tier="Cool"), event("b", "TierChanged", at(3, 31), 2, access_tier="Cold")])
    write(spark, scratch, "listings", [listing("b", at(3, 30), size=5, access_tier="Hot"), listing("a", at(1, 1), size=99), listing("c", at(3, 1, 6), deleted_at=at(3, 1, 8)),
                                       listing("d", at(3, 1), is_current_version=False, size=3)])
    got = {(r.month.month, r.access_tier): (r.byte_hours, r.n_objects) for r in storage_byte_hours(spark, scratch).collect()}
    assert got == {(1, "Hot"): (240.0, 1), (1, "Cool"): (240.0, 1), (2, "Cool"): (240.0, 1), (3, "Hot"): (120.0, 1), (3, "Cold"): (120.0, 1), (3, None): (0.0, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_byte_hours_like_the_reference_sql(spark, data_root, folder):
    want = {(a, m, t): (h, n) for a, m, t, h, n in connect(f"{data_root}/{folder}").execute(STORAGE_BYTE_HOURS_SQL).fetchall()}
    got = {(r.account_id, r.month, r.access_tier): (r.byte_hours, r.n_objects) for r in storage_byte_hours(spark, f"{data_root}/{folder}").collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k][0], want[k][0], rel_tol=1e-9) and got[k][1] == want[k][1] for k in want)


def test_restore_plan_by_hand(spark, scratch):
    early, late = at(2), at(3, 5)
    write(spark, scratch, "change_events", [
        event("new", "Created", late, 1, content_md5="x"), event("gone", "Created", early, 1, content_md5="x"), event("gone", "Deleted", late, 2),
        event("changed", "Created", early, 1, content_md5="x"), event("changed", "Created", late, 2, content_md5="y"), event("same", "Created", early, 1, content_md5="x"), event("same", "Created", late, 2, content_md5="x"),
        event("other copy", "Created", early, 1, content_md5="x"), event("other copy", "Deleted", late, 2), event("no copy", "Deleted", late, 1), event("brief", "Created", late, 1), event("brief", "Deleted", late, 2),
        event("old", "Created", early, 1), event("listed", "Created", late, 1, content_md5="y"), event("no digest", "Created", early, 1), event("no digest", "Created", late, 2)])
    write(spark, scratch, "listings", [listing("gone", early, version_id="v1", size=1, content_md5="x", deleted=True), listing("gone", late, version_id="v2", size=2), listing("changed", at(1), version_id="v1", size=3),
                                       listing("changed", at(1), version_id="v2", size=4), listing("other copy", early, content_md5="z"), listing("listed", at(1), size=5, content_md5="x"), listing("no digest", at(1), size=6)])
    got = {r.name: (r.action, r.version_id, r.size) for r in point_in_time_restore(spark, scratch, lost_path=f"{scratch}/lost").collect()}
    assert got == {"new": ("remove", None, None), "gone": ("restore", "v1", 1), "changed": ("restore", "v2", 4), "other copy": ("lost", None, None), "no copy": ("lost", None, None),
                   "listed": ("restore", None, 5), "no digest": ("restore", None, 6)}
    assert {r.name for r in spark.read.parquet(f"{scratch}/lost").select(F.col("name")).collect()} == {"other copy", "no copy"}
