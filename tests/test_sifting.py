"""Tests for filtering a large table by a much smaller key set that is too large to broadcast."""

import pytest

from hoopmart.operators.joins import Lookup, lookup
from hoopmart.plans.load import run_load
from hoopmart.sources.catalog import SCORE
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.sources.scratch import materialize
from hoopmart.sources.store import Store
from hoopmart.sources.table import Table
from hoopmart.warehouse.tables import SCORES
from tests.support.compare import sorted_values
from tests.support.league import LOADED_AT, REPLICATED_AT, ROWS, source_rows
from tests.support.tables import write_export
from tests.test_costs import counted_rows

STORED_ROW_COUNT = 60_000
STEP = 40


@pytest.fixture(autouse=True)
def no_room_for_the_keys(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 20_000)


def every(spark, step, *columns):
    return materialize(spark.range(0, STORED_ROW_COUNT, step, 1).selectExpr(*columns))


@pytest.mark.parametrize(
    ("key_type", "shuffled_share"), [("bigint", 0.2), ("int", 1.2)]
)
def test_semi_join_shuffles_few_unmatched_rows(
    spark, tmp_path, key_type, shuffled_share
):
    stored_df = every(spark, 1, "id")
    keys_df = every(spark, STEP, f"{key_type}(id) AS id")
    with counted_rows(spark, tmp_path / "log") as row_counts:
        matched_rows = sorted_values(
            lookup(stored_df, Lookup(keys_df, ["id"], "left_semi"))
        )
    assert matched_rows == [(i,) for i in range(0, STORED_ROW_COUNT, STEP)]
    assert row_counts["shuffled"] < shuffled_share * STORED_ROW_COUNT


def test_upsert_shuffles_unchanged_rows_only_for_write(spark, store, tmp_path):
    table = Table("amounts", {"id": "bigint", "amount": "int"}, ["id"], range_by="id")
    with store.transaction() as transaction:
        transaction.append(table, every(spark, 1, "nullif(id, 0) AS id", "1 AS amount"))
        batch_df = every(spark, STEP, "nullif(id, 0) AS id", "2 AS amount")
        with counted_rows(spark, tmp_path / "log") as row_counts:
            transaction.upsert(table, batch_df)
    expected = [(i or None, 1 if i % STEP else 2) for i in range(STORED_ROW_COUNT)]
    assert sorted_values(store.read(table)) == expected
    assert row_counts["shuffled"] < 1.3 * STORED_ROW_COUNT


def test_incremental_load_shuffles_unchanged_facts_once(spark, store, tmp_path):
    def make_source(name, **overrides):
        tables = {f"src_{table.name}": source_rows(table) for table in ROWS}
        score = source_rows(SCORE)[0]
        tables["src_score"] = [
            {**score, "id": i, **({} if i % STEP else overrides)}
            for i in range(STORED_ROW_COUNT)
        ]
        return ScoreboardFolder(spark, write_export(tmp_path / name, **tables))

    run_load(make_source("first"), store, LOADED_AT)
    with counted_rows(spark, tmp_path / "log") as row_counts:
        run_load(
            make_source("second", points=3, updated_at=REPLICATED_AT),
            store,
            REPLICATED_AT,
        )
    expected = [(i, 2 if i % STEP else 3) for i in range(STORED_ROW_COUNT)]
    assert sorted_values(store.read(SCORES.loaded), "id", "points") == expected
    assert row_counts["shuffled"] < 1.5 * STORED_ROW_COUNT


@pytest.mark.parametrize("step", [STEP, 10 * STEP])
def test_upsert_rewrites_large_files_without_shuffle(spark, store, tmp_path, step):
    table = Table("notes", {"id": "bigint", "note": "string"}, ["id"], range_by="id")
    initial_df = every(spark, 1, "nullif(id, 0) AS id", "md5(string(id)) AS note")
    with store.transaction() as transaction:
        for predicate in (
            "id IS NULL OR id > 500",
            "id <= 100",
            "id BETWEEN 101 AND 500",
        ):
            transaction.append(table, initial_df.filter(predicate))
        batch_df = every(spark, step, "nullif(id, 0) AS id", "'new' AS note")
        with counted_rows(spark, tmp_path / "log") as row_counts:
            transaction.upsert(table, batch_df)
    expected = [
        (i, note if i and i % step else "new") for i, note in sorted_values(initial_df)
    ]
    assert sorted_values(store.read(table)) == expected
    assert row_counts["shuffled"] < 0.3 * STORED_ROW_COUNT
    assert len(store.read(table).inputFiles()) <= 3

    store.update(lambda transaction: transaction.consolidate(table))
    assert sorted_values(store.read(table)) == expected
    assert len(store.read(table).inputFiles()) == 1


def test_large_initial_load_writes_facts_once_and_matches_broadcast_load(
    spark, store, tmp_path, configure
):
    defects = [
        {column: None} for column in ("points", "match_id", "period_id", "player_id")
    ]
    defects += [
        {"match_id": 404},
        {"player_id": 404},
        {"match_id": 404, "points": None},
    ]
    defects += [{"period_id": 404}]
    tables = {f"src_{table.name}": source_rows(table) for table in ROWS}
    tables["src_period"].append(
        {**tables["src_period"][0], "period_id": 404, "team_id": 404}
    )
    scores = enumerate([*defects, *[{}] * STORED_ROW_COUNT], start=100)
    tables["src_score"] += [
        {**tables["src_score"][0], "id": i, **defect} for i, defect in scores
    ]
    source = ScoreboardFolder(spark, write_export(tmp_path / "export", **tables))
    with counted_rows(spark, tmp_path / "log") as row_counts:
        run_load(source, store, LOADED_AT)
    assert row_counts["written"] < 1.1 * STORED_ROW_COUNT

    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    baseline_store = Store(spark, str(tmp_path / "unsifted"))
    run_load(source, baseline_store, LOADED_AT)
    for table in (*SCORES.tables, SCORES.unlinked):
        assert (
            sorted_values(store.read(table))
            == sorted_values(baseline_store.read(table))
            != []
        )
    pending = sorted_values(
        store.read(SCORES.pending).filter("id >= 100"), "id", "reason"
    )
    assert pending == [(101, "no_match"), (104, "no_match"), (107, "no_team")]
