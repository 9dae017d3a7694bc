"""Merged tables change all at once or not at all, and only where updates touch them."""

import pytest

from linkrank.sources import files
from linkrank.sources.keyed_table import KeyedTables, bucket_of, keep_greatest, merge_keyed, read_keyed

RESOLVE = keep_greatest(["at"], ["key"], ["key", "at", "value"])


def rows(spark, *values):
    return spark.createDataFrame(list(values), "key string, at int, value string")


def merge(tables, name, updates):
    return tables.merge(name, updates, ["key"], RESOLVE, 4)


def content(tables, name):
    return sorted((r["key"], r["value"]) for r in tables.read(name).collect())


def test_two_tables_change_together_or_not_at_all(spark, out_dir, monkeypatch):
    tables = KeyedTables(spark, out_dir)
    merge(tables, "a", rows(spark, ("x", 1, "old"), ("y", 1, "old")))
    merge(tables, "b", rows(spark, ("x", 1, "old")))
    assert not KeyedTables(spark, out_dir).exists("a")
    tables.publish()

    stopped = KeyedTables(spark, out_dir)
    merge(stopped, "a", rows(spark, ("x", 2, "new")))
    assert content(KeyedTables(spark, out_dir), "a") == [("x", "old"), ("y", "old")]
    merge(stopped, "b", rows(spark, ("x", 2, "new")))
    with monkeypatch.context() as fault:
        fault.setattr(files, "rename", lambda *args: 1 / 0)  # as if the run were stopped just before the rename
        with pytest.raises(ZeroDivisionError):
            stopped.publish()
    seen = KeyedTables(spark, out_dir)
    assert content(seen, "a") == [("x", "old"), ("y", "old")] and content(seen, "b") == [("x", "old")]

    merge(seen, "a", rows(spark, ("x", 2, "new")))
    merge(seen, "b", rows(spark, ("x", 2, "new")))
    seen.publish()
    after = KeyedTables(spark, out_dir)
    assert content(after, "a") == [("x", "new"), ("y", "old")] and content(after, "b") == [("x", "new")]
    with pytest.raises(FileExistsError):
        stopped.publish()


def test_a_small_merge_leaves_other_parts_alone(spark, out_dir):
    merge_keyed(spark, out_dir, rows(spark, *[(f"k{i}", 1, "old") for i in range(200)]), ["key"], RESOLVE)
    before = KeyedTables(spark, out_dir)._tables["rows"]["parts"]
    for turn in (2, 3, 4):
        merge_keyed(spark, out_dir, rows(spark, ("k7", turn, "new"), ("k7", 0, "late")), ["key"], RESOLVE)
    after = KeyedTables(spark, out_dir)._tables["rows"]["parts"]
    assert before.keys() == after.keys() and sum(before[p] != after[p] for p in before) == 1
    assert sorted((r["key"], r["value"]) for r in read_keyed(spark, out_dir).collect()) == sorted((f"k{i}", "new" if i == 7 else "old") for i in range(200))
    # The first folder still holds most parts; of the others the last two stay.
    assert len(files.child_names(spark, f"{out_dir}/data")) == 3


def test_a_small_part_is_one_file(spark, out_dir):
    updates = rows(spark, *[(f"k{i}", 1, "new") for i in range(400)]).repartition(8)
    tables = KeyedTables(spark, out_dir)
    tables.replace("a", updates.withColumn("bucket", bucket_of(["key"], 4)))
    for part, folder in tables._tables["a"]["parts"].items():
        assert len([n for n in files.child_names(spark, f"{folder}/bucket={part}") if n.endswith(".parquet")]) == 1
