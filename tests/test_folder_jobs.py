"""Container-folder jobs on a real inventory: rejections, refusals and round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from objtable.operators import INVENTORY, Folder, cp, mv, sync, sync_plan
from objtable.plans import folders
from objtable.sources import read_current_objects


@pytest.fixture(scope="module")
def pair(spark, medium):
    return folders.default_pair(spark, medium)


def test_prefix_rules_are_enforced(spark, medium, pair):
    with pytest.raises(ValueError):
        folders.ls_children(spark, medium, pair.src.container, "shared")
    with pytest.raises(ValueError):
        folders.ls_recursive(spark, medium, pair.src.container, "x")
    with pytest.raises(ValueError):
        folders.rm_prefix(spark, medium, pair.src.container, "")
    with pytest.raises(ValueError):
        folders.mv_prefix(spark, medium, on_conflict="skip")
    with pytest.raises(ValueError):
        folders.cp_prefix(spark, medium, pair.src.container, "a/", pair.src.container, "a/b/")


def test_copy_under_error_is_refused_when_names_exist(spark, medium, pair):
    objects = read_current_objects(spark, medium, "size", "content_md5") \
        .select("container_id", "name", "size", "content_md5")
    once = cp(objects, pair.src, Folder("copy-target/", pair.dst.container), "error", INVENTORY)
    assert once.count() > objects.count()
    with pytest.raises(ValueError):
        cp(once, pair.src, Folder("copy-target/", pair.dst.container), "error", INVENTORY)
    skipped = cp(once, pair.src, Folder("copy-target/", pair.dst.container), "skip", INVENTORY)
    assert skipped.count() == once.count()


def test_mirror_of_an_empty_source_is_refused(spark, medium, pair):
    with pytest.raises(ValueError):
        folders.sync_mirror(spark, medium, pair.src.container, "no-such-folder/", pair.dst.container,
                            pair.dst.prefix)


def test_move_to_unused_folder_and_back_restores_rows(spark, medium, pair):
    objects = read_current_objects(spark, medium, "size", "content_md5") \
        .select("container_id", "name", "size", "content_md5")
    c, p = pair.src.container, pair.src.prefix
    away = mv(objects, Folder(p, c), Folder("unused-folder/", c), "error", INVENTORY)
    back = mv(away, Folder("unused-folder/", c), Folder(p, c), "error", INVENTORY)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, objects.collect()))


def test_second_sync_plans_nothing(spark, medium, pair):
    objects = read_current_objects(spark, medium, "size", "content_md5") \
        .select("container_id", "name", "size", "content_md5") \
        .where(F.col("content_md5").isNotNull())
    src, dst = pair.src, pair.dst
    synced = sync(objects, src, dst, delete=True, layout=INVENTORY)
    actions = {r.action for r in sync_plan(synced, src, dst, delete=True, layout=INVENTORY).collect()}
    assert actions <= {"unchanged"}


def test_copy_keeps_everything_outside_the_destination(spark, medium, pair):
    objects = read_current_objects(spark, medium, "size", "content_md5") \
        .select("container_id", "name", "size", "content_md5")
    out = cp(objects, pair.src, pair.dst, "overwrite", INVENTORY)
    outside = ~((F.col("container_id") == pair.dst.container) & F.col("name").startswith(pair.dst.prefix))
    assert sorted(map(tuple, out.where(outside).collect())) == sorted(map(tuple, objects.where(outside).collect()))
