import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starmart.schema import SCHEMAS
from starmart.sources import store as store_module
from starmart.sources.buckets import Buckets
from starmart.sources.key_index import KeyIndex
from starmart.sources.scratch import Scratch, materialize, scratch_scope, shared_root
from starmart.sources.store import (
    ConcurrentModificationError,
    TableNotFoundError,
    Store,
    create_working_copy,
)
from tests.rows import values


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def append(store: Store, table: str, start: int, end: int) -> None:
    with store.change() as txn:
        txn.append(table, store.spark.range(start, end, numPartitions=1))


def test_creates_empty_tables_only_if_missing(store):
    append(store, "sales_fact", 0, 2)
    with store.change() as txn:
        txn.create_tables(SCHEMAS)
    assert store.read("sales_fact").count() == 2
    assert store.read("stg_time").schema == SCHEMAS["stg_time"]
    assert store.read("stg_time").count() == 0
    with pytest.raises(TableNotFoundError):
        store.read("other")


def test_snapshot_is_isolated_from_later_writes(spark, store):
    append(store, "numbers", 0, 2)
    before = store.snapshot()
    with store.change() as txn:
        txn.replace(
            "numbers", txn.read("numbers").select((F.col("id") + 10).alias("shifted"))
        )
    assert values(before.read("numbers"), "id") == [0, 1]
    assert values(store.read("numbers"), "shifted") == [10, 11]
    assert store.unused_folders() == before.paths("numbers")


def test_failed_transaction_rolls_back_and_deletes_only_its_own_files(spark, store):
    append(store, "numbers", 0, 2)
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.replace("numbers", spark.range(5))
        txn.append("other", spark.range(5))
        assert txn.count("numbers") == 5
        raise ZeroDivisionError
    assert values(store.read("numbers"), "id") == [0, 1]
    assert not store.snapshot().has("other")
    assert store.unused_folders() == []


def test_concurrent_transactions_conflict_only_on_shared_tables(spark, store):
    with store.change() as txn:
        txn.append("left", spark.range(1))
        append(store, "right", 0, 1)
    with pytest.raises(ConcurrentModificationError), store.change() as txn:
        txn.append("left", txn.read("right"))
        append(store, "right", 1, 2)
    assert (store.read("left").count(), store.read("right").count()) == (1, 2)


def test_append_allows_new_columns_but_rejects_incompatible_schema(spark, store):
    append(store, "numbers", 0, 1)
    with store.change() as txn:
        with pytest.raises(ValueError, match="id"):
            txn.append("numbers", spark.range(1).selectExpr("string(id) AS id"))
        txn.append("numbers", spark.range(1, 2).withColumn("note", F.lit("new")))
    assert values(store.read("numbers"), "id", "note") == [(0, None), (1, "new")]


def test_upsert_rewrites_only_files_with_matching_keys(spark, store):
    for start in (0, 10):
        with store.change() as txn:
            txn.append(
                "numbers",
                spark.range(start, start + 2, numPartitions=1).withColumn(
                    "note", F.lit("old")
                ),
            )
    files_before = set(store.read("numbers").inputFiles())
    with store.change() as txn:
        txn.upsert(
            "numbers", spark.range(11, 13).withColumn("note", F.lit("new")), ["id"]
        )
    notes = values(store.read("numbers"), "id", "note")
    assert notes == [(0, "old"), (1, "old"), (10, "old"), (11, "new"), (12, "new")]
    assert len(files_before & set(store.read("numbers").inputFiles())) == 1


def test_upsert_into_empty_table(spark, store):
    with store.change() as txn:
        txn.create("numbers", spark.range(1).schema)
        txn.upsert("numbers", spark.range(2), ["id"])
    assert values(store.read("numbers"), "id") == [0, 1]


def test_key_index_stays_in_sync_and_is_joined_without_shuffle(
    spark, store, no_broadcasts, capsys
):
    def find_new_ids(target_store: Store = store) -> list[int]:
        with target_store.change() as txn:
            unmatched_df = KeyIndex(txn, "numbers", "id", buckets=3).join(
                spark.range(6), "anti"
            )
        unmatched_df.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
        return values(unmatched_df, "id")

    append(store, "numbers", 0, 2)
    assert find_new_ids() == [2, 3, 4, 5]
    append(store, "numbers", 2, 4)
    assert find_new_ids() == [4, 5]
    assert spark.catalog.listTables() == []
    working_copy = create_working_copy(spark, store.location, ["numbers"])
    append(working_copy, "numbers", 4, 5)
    assert (find_new_ids(working_copy), find_new_ids()) == ([5], [4, 5])
    assert store.unused_folders() == []
    with store.change() as txn:
        txn.replace("numbers", spark.range(1, 6))
    assert find_new_ids() == [0]


@pytest.mark.parametrize("buckets", [None, Buckets("id", 2)])
def test_small_appends_are_compacted_with_correct_row_count(
    spark, store, monkeypatch, buckets
):
    monkeypatch.setattr(store_module, "MOST_SMALL_FOLDERS", 3)
    for start in range(0, 14, 2):
        with store.change() as txn:
            txn.append("numbers", spark.range(start, start + 2), buckets)
        assert len(store.snapshot().paths("numbers")) < 3
    snapshot = store.snapshot()
    assert values(
        snapshot.read_bucketed("numbers").join(spark.range(20), "id"), "id"
    ) == list(range(14))
    assert (snapshot.entry("numbers")["rows"], snapshot.buckets("numbers")) == (
        14,
        buckets,
    )


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_file, *_ = materialize(spark.range(1)).inputFiles()
        assert to_local_path(scoped_file).exists()
    assert not to_local_path(scoped_file).exists() and outer_df.count() == 1


def test_working_copy_does_not_modify_source(spark, store):
    append(store, "numbers", 0, 2)
    working_copy = create_working_copy(spark, store.location, ["numbers"])
    append(working_copy, "numbers", 2, 3)
    assert (
        values(store.read("numbers"), "id"),
        values(working_copy.read("numbers"), "id"),
    ) == ([0, 1], [0, 1, 2])


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    append(store, "numbers", 0, 2)
    shutil.copytree(to_local_path(store.location), tmp_path / "elsewhere")
    (path,) = Store(spark, str(tmp_path / "elsewhere")).read("numbers").inputFiles()
    assert "/elsewhere/data/" in path


def test_scratch_uses_shared_root_and_is_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        raise ZeroDivisionError
    assert to_local_path(scratch.location).parent == to_local_path(shared_root(spark))
    assert not to_local_path(scratch.location).exists()


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
