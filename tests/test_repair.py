"""Tests for detecting warehouse discrepancies and repairing them from the source."""

from datetime import datetime

from hoopmart.plans import reports
from hoopmart.plans.reconcile import compare_block_checksums
from hoopmart.plans.repair import REPAIRED_FACTS, REPAIRS, repair
from hoopmart.sources.catalog import TABLE_NAMES
from hoopmart.warehouse.deletes import DeletePolicy
from hoopmart.warehouse.facts import get_current_plays
from hoopmart.warehouse.plays import read_source_plays
from hoopmart.warehouse.tables import DIM_MATCH, DIM_TEAM, SCORES
from tests.support.compare import sorted_values, values
from tests.support.league import CREATED_AT, REPLICATED_AT

ZERO_COUNTS = dict.fromkeys(TABLE_NAMES, 0)


def test_checks_detect_corrupted_facts_until_repaired(league):
    def find_mismatched_blocks():
        stored_df = get_current_plays(league.warehouse.snapshot())
        blocks_df = compare_block_checksums(
            read_source_plays(league.source), stored_df, ids_per_block=2
        )
        return sorted_values(blocks_df.filter("NOT is_equal"), "kind", "block_id")

    def corrupt_score(fact_id, column, value):
        with league.warehouse.transaction() as transaction:
            score_df = (
                transaction.read(SCORES.loaded).filter(f"id = {fact_id}").drop(column)
            )
            transaction.upsert(
                SCORES.loaded, score_df.selectExpr("*", f"{value} AS {column}")
            )

    assert find_mismatched_blocks() == []
    corrupt_score(3, "player_id", "100L")
    assert find_mismatched_blocks() == [("score", 2)]
    corrupt_score(6, "points", "30")
    assert values(reports.compute_match_totals(league.star)) == [(2, 2, 30), (1, 4, 4)]
    assert repair(league.source, league.warehouse, REPLICATED_AT) == {
        **ZERO_COUNTS,
        "score": 2,
    }
    assert find_mismatched_blocks() == []


def test_repair_ignores_audit_timestamps_preserves_keys_and_history_and_is_idempotent(
    league,
):
    source = league.edited_source(
        CREATED_AT,
        without={"team": [30], "score": [1], "match": [2]},
        venue=[(2, "New Dome")],
        match=[(99, datetime(2025, 8, 1), 10, 20, 1)],
        period=[(2, 9, 5, 10)],
        score=[(3, 1, 200, 2, None), (8, 1, 100, 1, 1)],
    )
    original_team = league.row(DIM_TEAM, 30)
    policy = DeletePolicy("deactivate", "zero")
    counts = repair(source, league.warehouse, REPLICATED_AT, policy)

    assert counts == {
        **ZERO_COUNTS,
        "venue": 2,
        "team": 2,
        "match": 1,
        "period": 1,
        "score": 3,
    }
    actions = sorted_values(league.warehouse.read(REPAIRED_FACTS), "id", "action")
    assert actions == [(1, "zeroed"), (3, "updated"), (8, "inserted")]
    assert league.row(DIM_TEAM, 30) == {**original_team, "active": False}
    assert league.row(DIM_MATCH, 3)["home_team"] == "Bears"
    assert league.row(SCORES.loaded, 3) is None and league.row(SCORES.rejected, 3)
    assert league.results() == {1: (3, 1), 2: (0, 5), 3: (0, 0), 99: (2, 0)}

    before = league.contents()
    assert repair(source, league.warehouse, REPLICATED_AT, policy) == ZERO_COUNTS
    assert league.contents() == before and league.warehouse.read(REPAIRS).count() == 14
