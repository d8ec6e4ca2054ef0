"""Tests for the batch load: load windows, merges, watermarks and failure recovery."""

from datetime import date, datetime

import pytest

from hoopmart.plans.extract import LoadWindow
from hoopmart.plans.load import run_load
from hoopmart.queries.dimensions import surrogate_key_maps
from hoopmart.queries.faults import FaultyStore, InjectedFault
from hoopmart.sources.catalog import SCORE
from hoopmart.warehouse.control import Checkpoints
from hoopmart.warehouse.tables import (
    CONTROL_LOG,
    DIM_PLAYER,
    DIM_TEAM,
    DIM_TIME,
    DIMENSION_TABLES,
    FOULS,
    SCORES,
)
from tests.support.compare import get_physical_plan, sorted_values
from tests.support.league import LOADED_AT

EDITED_AT = datetime(2025, 11, 3)
NEXT_RUN = datetime(2025, 11, 4)


def collect_star_tables(store):
    tables = (*DIMENSION_TABLES, *SCORES.tables, *FOULS.tables)
    return {table.name: sorted_values(store.read(table)) for table in tables}


def get_watermark(store):
    return Checkpoints.of_warehouse(store.snapshot()).watermark


@pytest.mark.parametrize(
    ("options", "start", "end"),
    [
        ({}, None, NEXT_RUN),
        ({"watermark": LOADED_AT}, LOADED_AT, NEXT_RUN),
        ({"watermark": LOADED_AT, "mode": "lookback"}, datetime(2025, 10, 5), NEXT_RUN),
        ({"mode": "lookback", "lookback_days": 1}, EDITED_AT, NEXT_RUN),
        ({"watermark": EDITED_AT, "start": date(2025, 11, 1)}, LOADED_AT, NEXT_RUN),
        (
            {"start": "2025-11-01", "end": "2025-11-02T18:00-06:00"},
            LOADED_AT,
            EDITED_AT,
        ),
    ],
)
def test_load_window_is_resolved_from_options(options, start, end):
    assert LoadWindow.choose(NEXT_RUN, **options) == LoadWindow(start, end)


def test_load_window_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        LoadWindow.choose(NEXT_RUN, start=EDITED_AT, end=LOADED_AT)


def test_load_window_filter_is_pushed_down(loaded_league):
    plan = get_physical_plan(
        loaded_league.source.read(SCORE, LoadWindow(LOADED_AT, NEXT_RUN).span(SCORE))
    )
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(created_at" in plan


def test_initial_load_conforms_rows_and_marks_unresolved_facts_pending(loaded_league):
    league = loaded_league
    player = league.row(DIM_PLAYER, 100)
    assert (player["jersey"], player["height_cm"], player["current_team"]) == (
        0,
        180,
        "Owls",
    )
    assert league.row(DIM_PLAYER, 900) is None
    assert league.row(DIM_TEAM, 10)["city"] == "North Hall"
    assert league.row(SCORES.pending, 7)["reason"] == "no_match"

    score = league.row(SCORES.loaded, 6)
    time_row = (
        league.warehouse.read(DIM_TIME).filter(f"time_sk = {score['time_sk']}").first()
    )
    assert score["player_sk"] is None
    assert (time_row.second_no, time_row.month_name, time_row.day_name) == (
        59,
        "Oct",
        "Fri",
    )
    assert get_watermark(league.warehouse) == LOADED_AT


@pytest.mark.parametrize("is_large", [False, True])
def test_incremental_load_merges_changes_and_retries_pending_facts(
    league, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    team_sk = league.row(DIM_TEAM, 30)["team_sk"]
    source = league.edited_source(
        EDITED_AT,
        team=[(30, "Lynx", None, None)],
        player=[
            (101, "Bo", None, 7, 33, None, None, 10),
            (200, "Cy", None, 9, 30, None, "MX", 20),
        ],
        match=[(99, datetime(2025, 8, 1), 10, 20, 1)],
        period=[(2, 9, 5, 10)],
        score=[(3, 99, 200, 2, 1)],
    )
    report = run_load(source, league.warehouse, NEXT_RUN)

    assert report.rows_taken == dict(
        venue=0, team=1, player=2, match=1, period=1, score=1, foul=0
    )
    assert get_watermark(league.warehouse) == NEXT_RUN
    team = league.row(DIM_TEAM, 30)
    assert (team["team_sk"], team["team_name"], team["valid_from"]) == (
        team_sk,
        "Lynx",
        NEXT_RUN,
    )
    age_changed = league.row(DIM_PLAYER, 101)
    name_cleared = league.row(DIM_PLAYER, 200)
    assert (age_changed["age"], age_changed["valid_from"]) == (33, LOADED_AT)
    assert (name_cleared["last_name"], name_cleared["valid_from"]) == (None, NEXT_RUN)
    # Score 3 moved to another month; the match for score 7 and the period for score 5 now resolve.
    assert league.results() == {1: (4, 1), 2: (0, 5), 3: (0, 0), 99: (3, 0)}
    assert league.warehouse.read(SCORES.pending).isEmpty()


def test_incremental_load_matches_full_load_without_duplicate_facts(league, store):
    source = league.edited_source(
        EDITED_AT,
        player=[(900, "Di", "Lee", 4, 22, None, "US", 10)],
        score=[(3, 1, 200, 2, None), (2, 98, 100, 1, 2), (7, 1, 100, 1, 1)],
    )
    run_load(source, league.warehouse, NEXT_RUN)
    run_load(source, store, NEXT_RUN)

    def collect_facts(warehouse):
        columns = ("id", "match_id", "team_id", "player_sk IS NULL", "points")
        return [
            sorted_values(warehouse.read(table), *columns) for table in SCORES.tables
        ]

    assert collect_facts(league.warehouse) == collect_facts(store)
    assert list(map(len, collect_facts(store))) == [5, 1, 1]
    assert league.results()[1] == (3, 1)


def test_surrogate_keys_are_stable_and_increase_across_loads(spark, messy_dir):
    keys = surrogate_key_maps(spark, messy_dir).collect()
    assert all(
        row.first_sk == (row.surrogate_key if row.load_no == 1 else None)
        for row in keys
    )
    for dim in ("team", "player", "match"):
        pairs = sorted(
            (row.surrogate_key, row.load_no)
            for row in keys
            if row.dimension_name == dim
        )
        assert pairs[0][0] > 0 and pairs == sorted(pairs, key=lambda pair: pair[1])


def test_empty_window_writes_only_watermark(league):
    before = league.warehouse.snapshot()
    run_load(league.source, league.warehouse, NEXT_RUN)
    after = league.warehouse.snapshot()
    written = [
        t.name
        for t in after.tables.values()
        if after.partitions(t) != before.partitions(t)
    ]
    assert written == [CONTROL_LOG.name]


def test_backfill_is_idempotent_and_preserves_watermark(league):
    before = collect_star_tables(league.warehouse)
    report = run_load(league.source, league.warehouse, NEXT_RUN, start="2025-01-01")
    assert report.rows_taken["score"] == 7
    assert collect_star_tables(league.warehouse) == before
    assert get_watermark(league.warehouse) == LOADED_AT


def test_lookback_with_gap_does_not_advance_watermark(league):
    run_load(league.source, league.warehouse, NEXT_RUN, "lookback", lookback_days=1)
    assert get_watermark(league.warehouse) == LOADED_AT


@pytest.mark.parametrize(
    "broken", [DIM_TIME, FOULS.loaded], ids=lambda table: table.name
)
def test_restarted_load_matches_uninterrupted_load(loaded_league, store, broken):
    with pytest.raises(InjectedFault):
        run_load(loaded_league.source, FaultyStore(store, broken), LOADED_AT)
    assert get_watermark(store) is None
    assert store.read(broken).isEmpty()
    assert store.read(SCORES.loaded).isEmpty() == (broken is DIM_TIME)

    run_load(loaded_league.source, store, LOADED_AT)
    assert collect_star_tables(store) == collect_star_tables(loaded_league.warehouse)
    assert sorted_values(store.read(CONTROL_LOG), "last_run_ts") == [(LOADED_AT,)]
