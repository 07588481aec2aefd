"""Edge cases and invariants of the five object operators on small hand-built tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from objtable.operators import INVENTORY, Folder, build_objects, check_unique, cp, ls, mv, rm, sync, sync_plan

SCHEMA = "key string, size long, digest string, content binary"


def obj(key, body):
    data = body.encode("utf-8")
    return (key, len(data), hashlib.sha256(data).hexdigest(), bytearray(data))


def table(spark, *rows, schema=SCHEMA):
    return spark.createDataFrame(list(rows), schema)


def keys(df):
    return sorted(r["key"] for r in df.select("key").collect())


def test_ls_one_level_separates_object_and_folder(spark):
    t = table(spark, obj("a", "1"), obj("a/x", "22"), obj("ab/x", "333"))
    rows = {(r.name, r.is_prefix): (r.n_objects, r.total_bytes) for r in ls(t, "").collect()}
    assert rows == {("a", False): (1, 1), ("a/", True): (1, 2), ("ab/", True): (1, 3)}


def test_prefix_wildcards_are_literal(spark):
    t = table(spark, obj("a_/x", "1"), obj("ab/x", "1"))
    assert keys(ls(t, "a_/", recursive=True)) == ["a_/x"]


def test_prefix_is_case_sensitive(spark):
    t = table(spark, obj("A/x", "1"), obj("a/x", "1"))
    assert keys(ls(t, "a/", recursive=True)) == ["a/x"]


def test_mv_rebases_only_the_leading_prefix(spark):
    t = table(spark, obj("a/a/x", "1"))
    assert keys(mv(t, "a/", "b/", "overwrite")) == ["b/a/x"]


def test_copy_counts_bytes_not_characters(spark):
    # A made-up two-byte character payload.
    t = table(spark, obj("é/x", "é"))
    out = {r.key: r.size for r in cp(t, "é/", "b/", "skip").collect()}
    assert out == {"é/x": 2, "b/x": 2}


def test_empty_content_is_listed_and_copied(spark):
    t = table(spark, obj("a/e", ""))
    assert [r.total_bytes for r in ls(t, "a/").collect()] == [0]
    assert {r.key: r.size for r in cp(t, "a/", "b/").collect()} == {"a/e": 0, "b/e": 0}


def test_extra_column_travels_and_manifest_works(spark):
    t = spark.createDataFrame([("a/x", 1, "d1", "red"), ("b/x", 1, "d2", "blue")],
                              "key string, size long, digest string, colour string")
    copied = {r.key: r.colour for r in cp(t, "a/", "c/").collect()}
    assert copied == {"a/x": "red", "b/x": "blue", "c/x": "red"}
    assert keys(mv(t, "a/", "c/")) == ["b/x", "c/x"]
    assert keys(rm(t, prefix="a/")) == ["b/x"]
    assert {r.key: r.action for r in sync_plan(t, "a/", "b/").collect()} == {"b/x": "update"}
    assert keys(sync(t, "a/", "b/", delete=True)) == ["a/x", "b/x"]


def test_rm_keys_ignores_null_repeated_and_unknown(spark):
    t = table(spark, obj("a", "1"), obj("b", "2"), obj("c", "3"))
    ks = spark.createDataFrame([("a",), ("a",), (None,), ("zzz",)], "key string")
    assert keys(rm(t, keys=ks)) == ["b", "c"]


def test_empty_table_lists_nothing_with_schema(spark):
    t = spark.createDataFrame([], SCHEMA)
    out = ls(t, "")
    assert out.count() == 0
    assert out.columns == ["name", "is_prefix", "n_objects", "total_bytes"]


@pytest.mark.parametrize("rows", [
    [obj("a", "1"), obj("a", "2")],
    [(None, 1, "d", bytearray(b"x"))],
    [("a", 1, "d", None)],
    [("", 1, "d", bytearray(b"x"))],
])
def test_bad_tables_are_refused(spark, rows):
    with pytest.raises(ValueError):
        check_unique(table(spark, *rows), payload="content")


def test_argument_checks(spark):
    t = table(spark, obj("a/x", "1"))
    with pytest.raises(ValueError):
        ls(t, "a")
    with pytest.raises(ValueError):
        rm(t, prefix="")
    with pytest.raises(ValueError):
        cp(t, "a/", "a/b/")
    with pytest.raises(ValueError):
        rm(t)
    with pytest.raises(ValueError):
        rm(t, prefix="a/", keys=t.select("key"))
    with pytest.raises(ValueError):
        mv(t, "a/", "b/", "skip")


def test_conflict_under_error_is_refused(spark):
    t = table(spark, obj("a/x", "1"), obj("b/x", "1"))
    with pytest.raises(ValueError):
        cp(t, "a/", "b/", "error")
    with pytest.raises(ValueError):
        mv(t, "a/", "b/", "error")


def test_mirror_from_empty_source_is_refused(spark):
    t = table(spark, obj("b/x", "1"))
    with pytest.raises(ValueError):
        sync(t, "a/", "b/", delete=True)


def test_skip_and_overwrite_policies(spark):
    t = table(spark, obj("a/x", "new"), obj("b/x", "old"), obj("b/y", "keep"))
    skip = {r.key: r.size for r in cp(t, "a/", "b/", "skip").collect()}
    over = {r.key: r.digest for r in cp(t, "a/", "b/", "overwrite").collect()}
    assert skip == {"a/x": 3, "b/x": 3, "b/y": 4}
    assert over["b/x"] == obj("a/x", "new")[2]


def test_sync_actions_and_second_sync_is_a_no_op(spark):
    t = table(spark, obj("s/new", "n"), obj("s/chg", "v2"), obj("s/same", "eq"),
              obj("d/chg", "v1"), obj("d/same", "eq"), obj("d/extra", "x"))
    plan = {r.key: r.action for r in sync_plan(t, "s/", "d/", delete=True).collect()}
    assert plan == {"d/new": "create", "d/chg": "update", "d/same": "unchanged", "d/extra": "delete"}
    keep = {r.key: r.action for r in sync_plan(t, "s/", "d/").collect()}
    assert keep["d/extra"] == "keep"
    mirrored = sync(t, "s/", "d/", delete=True)
    again = {r.action for r in sync_plan(mirrored, "s/", "d/", delete=True).collect()}
    assert again == {"unchanged"}
    assert keys(mirrored) == ["d/chg", "d/new", "d/same", "s/chg", "s/new", "s/same"]


def test_null_digest_is_never_equal(spark):
    t = spark.createDataFrame([("s/x", 1, None), ("d/x", 1, None)], "key string, size long, digest string")
    assert [r.action for r in sync_plan(t, "s/", "d/").collect()] == ["update"]


def test_move_out_and_back_restores_the_table(spark):
    t = table(spark, obj("a/x", "1"), obj("a/y/z", "22"), obj("b/q", "3"))
    back = mv(mv(t, "a/", "tmp/"), "tmp/", "a/")
    assert sorted(map(tuple, back.select("key", "size", "digest").collect())) == \
        sorted(map(tuple, t.select("key", "size", "digest").collect()))


def test_keys_stay_unique_and_digests_match_content(spark):
    t = table(spark, obj("a/x", "1"), obj("b/x", "2"), obj("b/y", "3"))
    for out in [cp(t, "a/", "b/", "overwrite"), cp(t, "a/", "b/", "skip"), mv(t, "a/", "b/", "overwrite"),
                sync(t, "a/", "b/"), sync(t, "a/", "b/", delete=True)]:
        check_unique(out, payload="content")
        assert out.where(F.sha2("content", 256) != F.col("digest")).count() == 0


def test_inventory_layout_copies_across_containers(spark):
    inv = spark.createDataFrame(
        [(1, "p/x", 5, "m1"), (1, "p/y", 6, "m2"), (2, "p/x", 7, "m3"), (2, "q/z", 1, "m4")],
        "container_id long, name string, size long, content_md5 string")
    out = {(r.container_id, r.name): (r.size, r.copied_from) for r in
           cp(inv, Folder("p/", 1), Folder("p/", 2), "skip", INVENTORY, origin="copied_from").collect()}
    assert out[(2, "p/x")] == (7, None)
    assert out[(2, "p/y")] == (6, "p/y")
    moved = mv(inv, Folder("p/", 1), Folder("p/", 2), "overwrite", INVENTORY, origin="moved_from")
    assert sorted((r.container_id, r.name) for r in moved.collect()) == [(2, "p/x"), (2, "p/y"), (2, "q/z")]
    # The same prefix in two containers does not overlap.
    assert sync_plan(inv, Folder("p/", 1), Folder("p/", 2), layout=INVENTORY).count() == 2


def test_plan_prunes_payload_and_pushes_prefix(spark, scratch):
    import re
    path = f"{scratch}/store"
    table(spark, obj("live/a/x", "1"), obj("live/b/y", "2"), obj("backup/a/x", "3")) \
        .write.parquet(path)
    stored = spark.read.parquet(path)
    for df in [ls(stored, "live/"), sync_plan(stored, "live/", "backup/")]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
        assert schemas and all("content" not in s for s in schemas)
        assert "StringStartsWith" in plan


def test_build_objects_from_text_and_bytes(spark):
    # Made-up keys and payloads.
    text = spark.createDataFrame([("a/x", "é"), ("a/y", "")], "key string, body string")
    out = {r.key: (r.size, r.digest) for r in build_objects(text, content="body").collect()}
    assert out == {"a/x": (2, hashlib.sha256("é".encode()).hexdigest()),
                   "a/y": (0, hashlib.sha256(b"").hexdigest())}
    raw = spark.createDataFrame([("k", bytearray(b"\x00\xff"))], "key string, content binary")
    assert build_objects(raw).first().size == 2
    with pytest.raises(ValueError):
        build_objects(spark.createDataFrame([("k", "1"), ("k", "2")], "key string, content string"))
