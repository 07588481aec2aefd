"""Changed folders and heavy folders, worked out by hand and against a plain walk over all folders."""

from collections import Counter

from objtable.plans.folder_trees import contents_then_and_now, folder_digest_diff, folder_digests, hierarchical_heavy_folders
from tests.test_metering_and_restore import at, listing, write


def read(number, name, container=1, **more):
    return {"request_id": f"r{number}", "operation": "GetBlob", "status_code": 200, "container_id": container, "name": name, **more}


def test_only_the_top_of_a_new_or_removed_folder_is_reported(spark, scratch):
    write(spark, scratch, "listings", [
        listing("kept/a", at(1), content_md5="m1"), listing("kept/a", at(1), content_md5="m1"),
        listing("new/deep/b", at(3, 5), content_md5="m2"), listing("new/c", at(3, 5)),
        listing("gone/deep/d", at(1), content_md5="m3", deleted=True, deleted_at=at(3, 9)),
        listing("earlier/e", at(1), content_md5="m4", deleted=True, deleted_at=at(2, 1)),  # gone at both times
        listing("same/f", at(1), version_id="1", is_current_version=False, content_md5="m5"), listing("same/f", at(3, 5), version_id="2", content_md5="m5"),
        listing("unknown/g", at(1), version_id="1", is_current_version=False), listing("unknown/g", at(3, 5), version_id="2")])
    got = {tuple(r) for r in folder_digest_diff(spark, scratch).collect()}
    assert got == {(1, "", "changed", 4, 5), (1, "new/", "added", 0, 2), (1, "gone/", "removed", 1, 0), (1, "unknown/", "changed", 1, 1)}


def test_folders_with_equal_names_and_contents_have_equal_digests(spark, scratch):
    write(spark, scratch, "listings", [listing(f"{folder}/{name}", at(1), content_md5=digest) for folder, name, digest in [
        ("one", "a", "m1"), ("one", "b", "m2"), ("two", "b", "m2"), ("two", "a", "m1"), ("swapped", "a", "m2"), ("swapped", "b", "m1"), ("unknown", "a", None)]])
    contents = contents_then_and_now(spark.read.parquet(f"{scratch}/listings.parquet"), "2026-03-01T00:00:00Z")
    digests = {r.folder: r.digest_now for r in folder_digests(contents, "now").collect()}
    assert digests["one/"] == digests["two/"]
    assert len(set(digests.values())) == 4


def test_heavy_parts_are_taken_from_the_folders_above(spark, scratch):
    names = ["hot/x"] * 5 + ["hot/y"] * 1 + ["mild/a", "mild/b", "mild/c/d"] + ["top"]
    write(spark, scratch, "requests", [read(i, n) for i, n in enumerate(names)] + [read(0, "hot/x"), read(90, "hot/x", status_code=404), read(91, None)])
    got = {tuple(r) for r in hierarchical_heavy_folders(spark, scratch, share=0.3).collect()}
    assert got == {(1, "hot/x", False, 5, 5), (1, "mild/", True, 3, 3)}
    # With a smaller share the rest of the container is heavy as well, without what is counted already.
    got = {tuple(r) for r in hierarchical_heavy_folders(spark, scratch, share=0.2).collect()}
    assert got == {(1, "hot/x", False, 5, 5), (1, "mild/", True, 3, 3), (1, "", True, 2, 10)}


def test_no_reads_no_heavy_folders(spark, scratch):
    write(spark, scratch, "requests", [])
    assert hierarchical_heavy_folders(spark, scratch).collect() == []


def test_heavy_folders_equal_a_walk_over_all_folders(spark, medium):
    lines = {r.request_id: (r.container_id, r.name) for r in spark.read.parquet(f"{medium}/requests.parquet").where(
        "operation = 'GetBlob' and status_code in (200, 206, 304) and container_id is not null and name is not null").collect()}
    objects, expected = Counter(lines.values()), set()
    held = {}
    for (container, name), n in objects.items():
        for end in [0, *[i + 1 for i, c in enumerate(name) if c == "/"]]:
            held.setdefault((container, name[:end]), set()).add(name)
    heavy_objects = {key for key, n in objects.items() if n * 1000 >= len(lines)}
    expected |= {(c, name, False, objects[c, name], objects[c, name]) for c, name in heavy_objects}
    for (container, folder), names in sorted(held.items(), key=lambda f: -f[0][1].count("/")):
        total = sum(objects[container, name] for name in names)
        own = total - sum(r[3] for r in expected if r[0] == container and r[1].startswith(folder))
        if own * 1000 >= len(lines):
            expected.add((container, folder, True, own, total))
    assert {tuple(r) for r in hierarchical_heavy_folders(spark, medium).collect()} == expected
    assert any(r[2] for r in expected) and any(not r[2] for r in expected)
