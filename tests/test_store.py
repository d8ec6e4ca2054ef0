"""Tests for the table store: snapshot isolation, upsert rewrites and concurrent writers."""

import random
import re
import time
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from hoopmart.queries.faults import InjectedFault
from hoopmart.session import run_concurrently
from hoopmart.sources.files import create_literal_df
from hoopmart.sources.scratch import new_scratch_path, scratch_space
from hoopmart.sources.store import CommitConflict, Store, Transaction
from hoopmart.sources.table import IDS_PER_RANGE, Table
from tests.support.compare import get_physical_plan, sorted_values

COLUMNS = {"id": "bigint", "month": "int", "amount": "int"}
UNPARTITIONED_TABLE = Table("plain", COLUMNS, ["id"])
MONTHLY_TABLE = Table("monthly", COLUMNS, ["id"], ["month"], range_by="id")
LOG_TABLE = Table("log", COLUMNS)
DISTANT_RANGE_ID = 5 * IDS_PER_RANGE


def make_df(spark, *rows):
    return create_literal_df(
        spark, COLUMNS, [dict(zip(COLUMNS, row, strict=True)) for row in rows]
    )


def upsert(store, table, *rows, removed=()):
    with store.transaction() as transaction:
        if removed:
            keys_df = make_df(store.spark, *rows, *removed)
            transaction.replace_keys(table, keys_df, make_df(store.spark, *rows))
        else:
            transaction.upsert(table, make_df(store.spark, *rows))


def test_failed_transaction_leaves_no_visible_writes(spark, store):
    upsert(store, UNPARTITIONED_TABLE, (1, 1, 10))
    with pytest.raises(InjectedFault), store.transaction() as transaction:
        transaction.upsert(UNPARTITIONED_TABLE, make_df(spark, (1, 1, 11)))
        transaction.append(LOG_TABLE, make_df(spark, (1, 1, 11)))
        assert sorted_values(store.read(UNPARTITIONED_TABLE)) == [(1, 1, 10)]
        raise InjectedFault
    assert sorted_values(store.read(UNPARTITIONED_TABLE)) == [(1, 1, 10)]
    assert store.read(LOG_TABLE).isEmpty()


def test_snapshot_is_isolated_from_later_commits(store):
    upsert(store, UNPARTITIONED_TABLE, (1, 1, 10))
    snapshot = store.snapshot()
    upsert(store, UNPARTITIONED_TABLE, (1, 1, None), (2, 1, 20))
    assert sorted_values(snapshot.read(UNPARTITIONED_TABLE)) == [(1, 1, 10)]
    assert sorted_values(store.read(UNPARTITIONED_TABLE)) == [(1, 1, None), (2, 1, 20)]


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, MONTHLY_TABLE], ids=lambda table: table.name
)
def test_repeated_upserts_match_dict_model_and_read_in_single_scan(
    store, as_if_large, table
):
    rng, expected = random.Random(7), {}
    for step in range(20):
        batch = [
            (key * DISTANT_RANGE_ID // 20, rng.randrange(3), step)
            for key in rng.sample(range(-3, 9), 4)
        ]
        upsert(store, table, *batch[:3], removed=batch[3 : 3 + step % 2])
        expected |= {row[0]: row for row in batch[:3]}
        if step % 2:
            expected.pop(batch[3][0], None)
    assert sorted_values(store.read(table)) == sorted(expected.values())
    plan = get_physical_plan(store.read(table))
    assert plan.count("Location:") == 1 and not re.search("Join|Exchange", plan)


@pytest.mark.parametrize("stored_rows", [10, 300_000])
def test_upsert_semantics_are_independent_of_table_size(spark, store, stored_rows):
    with store.transaction() as transaction:
        columns = ("nullif(id, 0) AS id", "1 AS month", "hash(id) AS amount")
        initial_df = spark.range(stored_rows).selectExpr(*columns)
        transaction.upsert(UNPARTITIONED_TABLE, initial_df)
    batch = [(None, 1, 1), (None, 1, 2), (1, 1, 3), (1, 1, 4)]
    upsert(store, UNPARTITIONED_TABLE, *batch)
    assert (
        sorted_values(store.read(UNPARTITIONED_TABLE).filter("id IS NULL OR id = 1"))
        == batch
    )


def test_rewrites_only_partitions_with_removed_rows_and_compacts_only_fragmented_ones(
    store,
):
    upsert(
        store,
        MONTHLY_TABLE,
        (1, 1, 10),
        (2, 2, 20),
        (3, 2, 30),
        (DISTANT_RANGE_ID, 2, 40),
    )
    before = store.snapshot()
    upsert(store, MONTHLY_TABLE, (2, 1, 21))
    after = store.snapshot()
    assert sorted_values(after.written_since(before, MONTHLY_TABLE)) == [
        (2, 1, 21),
        (3, 2, 30),
    ]

    compact = partial(Transaction.consolidate, table=MONTHLY_TABLE)
    assert [store.update(compact) for _ in range(2)] == [["month=1/id_range=0"], []]
    assert sorted_values(store.snapshot().written_since(after, MONTHLY_TABLE)) == [
        (1, 1, 10),
        (2, 1, 21),
    ]
    assert sorted_values(store.read(MONTHLY_TABLE)) == sorted_values(
        after.read(MONTHLY_TABLE)
    )


def test_upsert_lists_each_stored_file_once(spark, store):
    rows = [(i, i % 10, 1) for i in range(20)]
    upsert(store, MONTHLY_TABLE, *rows)
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()
    upsert(store, MONTHLY_TABLE, removed=rows[:9])
    assert files_discovered.getCount() - count_before == 10
    assert sorted_values(store.read(MONTHLY_TABLE)) == rows[9:]


def test_read_by_keys_prunes_files_and_range_partitions(spark, store):
    upsert(
        store,
        MONTHLY_TABLE,
        (1, 1, 10),
        (DISTANT_RANGE_ID, 2, 40),
        (DISTANT_RANGE_ID + 1, 3, 50),
    )
    df = store.snapshot().read_for(
        MONTHLY_TABLE, make_df(spark, (DISTANT_RANGE_ID, None, None))
    )
    assert sorted_values(df, "amount") == [(40,), (50,)] and len(df.inputFiles()) == 2
    assert re.search(r"PartitionFilters: \[.*id_range", get_physical_plan(df))


def test_excluding_unused_folders_leaves_no_duplicate_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    upsert(store, MONTHLY_TABLE, (1, 1, 10), (2, 2, 20))
    for amount in (21, 22):
        upsert(store, MONTHLY_TABLE, (2, 2, amount))
    assert store.unused_folders(keep_commits=5) == []

    unused_dirs = store.unused_folders(keep_commits=1)
    files = map(str, Path(store.root).rglob("*.parquet"))
    live_files = {file for file in files if not file.startswith(tuple(unused_dirs))}
    assert live_files == {
        urlparse(file).path for file in store.read(MONTHLY_TABLE).inputFiles()
    }
    assert sorted_values(spark.read.parquet(*live_files), "amount") == [(10,), (22,)]

    Transaction(store.snapshot()).append(MONTHLY_TABLE, make_df(spark, (3, 3, 30)))
    assert store.unused_folders(keep_commits=1) == unused_dirs


def test_failed_writer_rolls_back_without_affecting_other_writers(spark, store):
    def write_then_fail(subtransaction):
        subtransaction.append(LOG_TABLE, make_df(spark, (1, 1, 1)))
        raise InjectedFault

    def write_successfully(subtransaction):
        subtransaction.upsert(UNPARTITIONED_TABLE, make_df(spark, (1, 1, 1)))

    with store.transaction() as transaction:
        errors = transaction.attempt_each(
            {"bad": write_then_fail, "good": write_successfully}
        )
    assert list(errors) == ["bad"]
    assert (store.read(LOG_TABLE).count(), store.read(UNPARTITIONED_TABLE).count()) == (
        0,
        1,
    )


def test_concurrent_commits_conflict_only_on_overlapping_ranges(spark, store):
    overlapping_txn = Transaction(store.snapshot())
    disjoint_txn = Transaction(store.snapshot())
    overlapping_txn.upsert(MONTHLY_TABLE, make_df(spark, (1, 1, 1)))
    disjoint_txn.upsert(MONTHLY_TABLE, make_df(spark, (DISTANT_RANGE_ID, 2, 3)))
    upsert(store, MONTHLY_TABLE, (1, 2, 2))
    disjoint_txn.commit()
    with pytest.raises(CommitConflict):
        overlapping_txn.commit()
    assert sorted_values(store.read(MONTHLY_TABLE)) == [
        (1, 2, 2),
        (DISTANT_RANGE_ID, 2, 3),
    ]


def test_concurrent_store_instances_have_no_lost_updates(spark, store):
    def increment(transaction):
        count = transaction.notes.get("count", 0)
        time.sleep(0.002)
        transaction.notes["count"] = count + 1

    def run_increments(writer_store):
        for _ in range(15):
            writer_store.update(increment)

    run_concurrently(
        spark, *(partial(run_increments, Store(spark, store.root)) for _ in range(4))
    )
    assert Store(spark, store.root).snapshot().notes == {"count": 60}


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    scratch_dir = Path(new_scratch_path(spark, "rows")).parent
    assert scratch_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.glob("*"))
    with scratch_space(spark) as materialize:
        assert materialize(materialize(spark.range(3))).count() == 3
        assert len(set(scratch_dir.glob("*")) - paths_before) == 1
    assert set(scratch_dir.glob("*")) == paths_before
