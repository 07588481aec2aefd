"""Waves of bulk commands, worked out by hand."""

from objtable.plans.schedule import transfer_schedule
from tests.test_metering_and_restore import at, write


def command(number, verb, src, dst=None, **more):
    return {"request_id": number, "submitted_at": at(1, 1, number), "principal": "p", "verb": verb, "src_container_id": 1, "src_prefix": src,
            "dst_container_id": 2 if dst else None, "dst_prefix": dst, "recursive": True, "dry_run": False, **more}


def test_waves_by_hand(spark, scratch):
    write(spark, scratch, "transfer_requests", [
        command(1, "cp", "a/", "x/"),
        command(2, " CP ", "a/", "y/"),  # both only read a/
        command(3, "rm", "a/b/"),  # inside what 1 and 2 read
        command(4, "rm", None, keys=["a/b/c", None, "z", "a/b/c"]),  # after 1, 2 and 3
        command(5, "rm", None, keys=["z"]),  # the same name as in 4
        command(6, "rm", None, keys=["z/"]),  # another name
        command(7, "sync", "q/", "x/deep/"),  # inside what 1 writes
        command(8, "mv", "q/", "w/"),  # takes away what 7 reads
        command(9, "rm", "a/", dry_run=True), command(10, "ls", ""), command(11, "rm", "no-slash")])
    got = {r.request_id: (r.verb, r.n_clashes, r.wave) for r in transfer_schedule(spark, scratch).collect()}
    assert got == {1: ("cp", 0, 1), 2: ("cp", 0, 1), 3: ("rm", 2, 2), 4: ("rm", 3, 3), 5: ("rm", 1, 4), 6: ("rm", 0, 1), 7: ("sync", 1, 2), 8: ("mv", 1, 3)}


def test_no_commands(spark, scratch):
    write(spark, scratch, "transfer_requests", [])
    assert transfer_schedule(spark, scratch).collect() == []
