"""Test the integrity check and the nightly repairs."""

import pytest
from hoopmart.plans import reports
from hoopmart.plans.integrity import count_constraint_violations
from hoopmart.sources.catalog import FOUL, PLAYER
from hoopmart.warehouse.tables import DIM_PLAYER, DIM_TEAM, SCORES
from tests.support.compare import sorted_values, values


def test_injected_constraint_violations_are_counted(league):
    with league.warehouse.transaction() as transaction:
        team_df = (
            transaction.read(DIM_TEAM)
            .filter("team_id = 30")
            .drop("team_id", "team_name")
        )
        duplicate_df = team_df.selectExpr(
            "*", "31L AS team_id", "repeat('x', 121) AS team_name"
        )
        transaction.upsert(DIM_TEAM, duplicate_df)
        transaction.replace(
            DIM_PLAYER, transaction.read(DIM_PLAYER).filter("player_id <> 200")
        )
        score_df = transaction.read(SCORES.loaded).filter("id = 1").drop("points")
        transaction.upsert(
            SCORES.loaded, score_df.selectExpr("*", "int(NULL) AS points")
        )
    violations_df = count_constraint_violations(league.warehouse.snapshot()).filter(
        "violations > 0"
    )
    assert sorted_values(violations_df) == [
        ("dim_team", "max_length", "team_name", 1),
        ("dim_team", "unique", "team_sk", 2),
        ("fact_foul", "foreign_key", "player_sk", 1),
        ("fact_score", "foreign_key", "player_sk", 2),
        ("fact_score", "not_null", "points", 1),
    ]
