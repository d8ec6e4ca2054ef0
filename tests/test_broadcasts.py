"""Tests for broadcast behavior when tables are small on disk but large in memory."""

from types import SimpleNamespace

import pytest

from hoopmart.operators.changes import INSERT
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.plans import reports
from hoopmart.plans.cache import invalidate_matches
from hoopmart.queries.faults import FaultyStore
from hoopmart.sources.catalog import PLAYER, SCORE
from hoopmart.sources.scratch import materialize
from hoopmart.sources.table import Table
from hoopmart.streaming.replicator import Replicator
from hoopmart.warehouse.facts import (
    ChangedKeys,
    extract_changed_keys,
    build_candidates_by_fact,
)
from hoopmart.warehouse.tables import DIM_PLAYER, DEFERRED_CHANGES, SCORES
from tests.support.compare import get_physical_plan
from tests.support.tables import make_change_batch, make_change
from tests.test_costs import counted_rows

ROWS = 20_000
AMOUNTS = Table("amounts", {"id": "bigint", "amount": "int"}, ["id"], range_by="id")


@pytest.fixture(autouse=True)
def room_for_the_files_only(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 200_000)


def make_range_df(spark, start, *columns):
    return materialize(spark.range(start, start + ROWS, 1, 1).selectExpr(*columns))


@pytest.mark.parametrize(
    ("how", "expected"), [("left", ROWS), ("inner", ROWS - 5), ("left_anti", 5)]
)
def test_lookup_does_not_broadcast_small_file_with_many_rows(spark, how, expected):
    lookup_df = make_range_df(spark, 5, "id", "1 AS amount")
    joined = lookup(
        make_range_df(spark, 0, "id"), Lookup(lookup_df, ["id"], how, may_be_hot=False)
    )
    assert len(joined.collect()) == expected
    assert "Broadcast" not in get_physical_plan(joined)


@pytest.mark.parametrize(("replaced", "broadcast"), [(10, 10), (ROWS - 10, 0)])
def test_large_upsert_broadcasts_replaced_keys_only_when_few(
    spark, store, tmp_path, replaced, broadcast
):
    with store.transaction() as transaction:
        transaction.upsert(AMOUNTS, make_range_df(spark, 0, "id", "1 AS amount"))
        batch = make_range_df(spark, ROWS - replaced, "id", "2 AS amount")
        with counted_rows(spark, tmp_path / "log") as row_counts:
            transaction.upsert(AMOUNTS, batch)
    assert row_counts["broadcast"] == broadcast
    amount_counts = store.read(AMOUNTS).groupBy("amount").count()
    assert dict(amount_counts.collect()) == {1: ROWS - replaced, 2: ROWS}


def test_top_scorers_does_not_broadcast_with_many_players(spark):
    scores = make_range_df(spark, 0, "id AS player_sk", "2 AS measure")
    player_columns = (
        "player_sk AS player_id",
        "'Ana' AS first_name",
        "'Paz' AS last_name",
    )
    star = SimpleNamespace(
        facts=lambda fact: scores,
        players=scores.selectExpr("player_sk", *player_columns),
        matches=spark.sql("SELECT 1L AS match_sk, string(NULL) AS season"),
    )
    scorers = reports.top_scorers(star)
    assert [row.player_id for row in scorers.collect()] == list(range(ROWS))
    assert "Broadcast" not in get_physical_plan(scorers)


def test_large_batch_with_failing_table_does_not_broadcast_keys(
    spark, league, tmp_path
):
    scores = (make_change(i, INSERT, SCORE, 100 + i, 1, 100, 1, 2) for i in range(ROWS))
    player = make_change(ROWS, INSERT, PLAYER, 102, "Eva", *[None] * 5, 10)
    batch = make_change_batch(spark, player, *scores)
    with counted_rows(spark, tmp_path / "log") as row_counts:
        Replicator(FaultyStore(league.warehouse, DIM_PLAYER)).apply(batch)
    assert league.warehouse.read(SCORES.loaded).filter("id >= 100").count() == ROWS
    assert league.warehouse.read(DEFERRED_CHANGES[PLAYER]).count() == 1
    assert row_counts["broadcast"] < ROWS / 10


def test_fact_lookup_broadcasts_late_arriving_players_once(spark, league, tmp_path):
    players = materialize(spark.range(900, 2_900, 1, 1).selectExpr("id AS player_id"))
    snapshot = league.warehouse.snapshot()
    empty_df = league.source.read(SCORE).filter("false")
    changed = ChangedKeys.of(
        materialize(extract_changed_keys({PLAYER: players})), snapshot
    )
    with counted_rows(spark, tmp_path / "log") as row_counts:
        facts = build_candidates_by_fact(
            snapshot, {SCORES: empty_df}, changed, materialize
        )[SCORES]
    assert [(fact.player_id, fact.measure) for fact in facts.collect()] == [(900, 3)]
    assert row_counts["broadcast"] < 1.1 * players.count()


def test_large_cache_listing_is_not_broadcast(spark, store, tmp_path):
    listing = make_range_df(spark, 0, "string(id) AS cache_key")
    with counted_rows(spark, tmp_path / "log") as row_counts:
        stale_keys = invalidate_matches(
            store, listing, spark.sql("SELECT 1L AS match_id")
        )
    assert [row.was_cached for row in stale_keys.collect()] == [False, False]
    assert row_counts["broadcast"] < ROWS / 10
