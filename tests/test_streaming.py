"""Streaming jobs give the batch answer however the input is split and restarted.

Each test splits one table into three files in arrival order (the split is
made by the test), runs the job on the first file, adds the other two and
runs it again on the same checkpoint, then compares the final table with
the reference SQL over the whole table.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from objtable.streaming import access_log as log_stream
from objtable.streaming import feed as feed_stream
from tests.oracle import connect, duck_rows, spark_rows


def _split(src_root: str, table: str, order: str, dest: str, parts: int = 3) -> list[str]:
    t = pq.read_table(f"{src_root}/{table}.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dest}/{table}_{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), path + ".tmp")
        paths.append(path)
    return paths


def _release(path: str) -> None:
    os.rename(path + ".tmp", path)


def _run_in_two_phases(paths, run):
    _release(paths[0])
    first = run()
    first.count()
    for p in paths[1:]:
        _release(p)
    return run()


def test_change_feed_ingest_survives_restart(spark, small, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    paths = _split(small, "change_events", "ingested_at", src)
    work = f"{scratch}/work"
    out = _run_in_two_phases(paths, lambda: feed_stream.ingest_change_feed(
        spark, src, work, max_files_per_trigger=1))
    assert spark_rows(out) == duck_rows(connect(small), feed_stream.CHANGE_FEED_INGEST_SQL)
    again = feed_stream.ingest_change_feed(spark, src, work, max_files_per_trigger=1)
    assert again.count() == out.count()


def test_hourly_counts_stream_survives_restart(spark, small, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    paths = _split(small, "change_events", "ingested_at", src)
    out = _run_in_two_phases(paths, lambda: feed_stream.hourly_counts_stream(
        spark, src, f"{scratch}/work", max_files_per_trigger=1))
    assert spark_rows(out) == duck_rows(connect(small), feed_stream.FEED_HOURLY_COUNTS_STREAM_SQL)


def test_inventory_merge_survives_restart(spark, small, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    paths = _split(small, "change_events", "ingested_at", src)
    out = _run_in_two_phases(paths, lambda: feed_stream.merge_feed_into_inventory(
        spark, small, src, f"{scratch}/work", max_files_per_trigger=1))
    assert spark_rows(out) == duck_rows(connect(small), feed_stream.INVENTORY_FEED_MERGE_SQL)


def test_replication_survives_restart(spark, small, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    paths = _split(small, "change_events", "ingested_at", src)
    container, prefix = feed_stream.busiest_feed_folder(spark, small)
    out = _run_in_two_phases(paths, lambda: feed_stream.replicate_from_feed(
        spark, src, f"{scratch}/work", container, prefix, container, prefix.rstrip("/") + "-replica/",
        max_files_per_trigger=1))
    assert spark_rows(out) == duck_rows(connect(small), feed_stream.FEED_DRIVEN_REPLICATION_SQL)


def test_minute_counts_stream_survives_restart(spark, small, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    paths = _split(small, "requests", "request_time", src)
    out = _run_in_two_phases(paths, lambda: log_stream.minute_counts_stream(
        spark, src, f"{scratch}/work", max_files_per_trigger=1))
    assert spark_rows(out) == duck_rows(connect(small), log_stream.REQUEST_MINUTE_COUNTS_STREAM_SQL)


def _drop_last_commit(checkpoint: str) -> int:
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    return commits[-1]


def test_replayed_batch_replaces_its_own_output(spark, small, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    for p in _split(small, "change_events", "ingested_at", src):
        _release(p)
    work = f"{scratch}/work"
    first = feed_stream.ingest_change_feed(spark, src, work, max_files_per_trigger=1)
    n = first.count()
    # As if the query died after writing its last batch but before recording it as done.
    replayed = _drop_last_commit(f"{work}/_checkpoint")
    again = feed_stream.ingest_change_feed(spark, src, work, max_files_per_trigger=1)
    assert again.count() == n
    assert spark_rows(again) == duck_rows(connect(small), feed_stream.CHANGE_FEED_INGEST_SQL)
    assert replayed >= 1


def test_replayed_counts_batch_is_not_double_counted(spark, small, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    for p in _split(small, "requests", "request_time", src):
        _release(p)
    work = f"{scratch}/work"
    log_stream.minute_counts_stream(spark, src, work, max_files_per_trigger=1).count()
    _drop_last_commit(f"{work}/_checkpoint")
    out = log_stream.minute_counts_stream(spark, src, work, max_files_per_trigger=1)
    assert spark_rows(out) == duck_rows(connect(small), log_stream.REQUEST_MINUTE_COUNTS_STREAM_SQL)


def test_ingest_quarantines_rows_missing_required_fields(spark, scratch):
    import datetime as dt

    from objtable.sources.schemas import CHANGE_EVENTS
    t = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    # Made-up feed rows: two good events (one delivered twice) and three broken ones.
    rows = [("e1", "BlobCreated", "PutBlob", t, t, 1, "a", None, "01", 1, "m", None, "Hot", None, None),
            ("e1", "BlobCreated", "PutBlob", t, t + dt.timedelta(hours=2), 1, "a", None, "01", 1, "m", None, "Hot", None, None),
            ("e2", "BlobDeleted", "DeleteBlob", t, t, 1, "b", None, "02", None, None, None, None, None, None),
            (None, "BlobCreated", "PutBlob", t, t, 1, "c", None, "03", 1, "m", None, "Hot", None, None),
            ("e4", "BlobCreated", "PutBlob", None, t, 1, "d", None, "04", 1, "m", None, "Hot", None, None),
            ("e5", "BlobCreated", "PutBlob", t, t, 1, None, None, "05", 1, "m", None, "Hot", None, None)]
    src = f"{scratch}/src"
    spark.createDataFrame(rows, CHANGE_EVENTS).coalesce(1).write.parquet(src)
    out = feed_stream.ingest_change_feed(spark, src, f"{scratch}/work", glob="part-*.parquet")
    got = {r.event_id: r.ingested_at for r in out.collect()}
    assert set(got) == {"e1", "e2"}
    assert got["e1"] == t.replace(tzinfo=None)
    assert spark.read.parquet(f"{scratch}/work/quarantine").count() == 3
