"""Jobs that write tables write them where asked, split as promised, and never over existing data."""

from __future__ import annotations

import os

import pytest

from objtable.plans import access_log, folders, inventory, payloads


def test_request_log_is_written_by_day_with_a_quarantine(spark, small, scratch):
    log, bad = f"{scratch}/log", f"{scratch}/bad"
    out = access_log.request_log_load(spark, small, log_path=log, quarantine_path=bad)
    days = [d for d in os.listdir(log) if d.startswith("request_date=")]
    assert days
    written = spark.read.parquet(log)
    assert written.where("NOT valid").count() == 0
    assert written.count() + spark.read.parquet(bad).count() == out.count()
    assert spark.read.parquet(bad).where("reason IS NULL").count() == 0


def test_inventory_load_splits_valid_and_quarantined_rows(spark, small, scratch):
    good, bad = f"{scratch}/inventory", f"{scratch}/quarantine"
    out = inventory.inventory_load(spark, small, inventory_path=good, quarantine_path=bad)
    assert spark.read.parquet(good).where("NOT valid").count() == 0
    assert spark.read.parquet(bad).where("valid").count() == 0
    assert spark.read.parquet(good).count() + spark.read.parquet(bad).count() == out.count()


def test_results_never_overwrite_an_existing_path(spark, small, scratch):
    target = f"{scratch}/objects"
    payloads.object_table_build(spark, small, output_path=target)
    with pytest.raises(Exception):
        payloads.object_table_build(spark, small, output_path=target)
    with pytest.raises(Exception):
        folders.cp_prefix(spark, small, output_path=target)
