"""Tests for reports and checks on the handwritten league fixture, including output row order."""

import hashlib
import re

import pytest

from hoopmart.plans import cache, reports
from hoopmart.plans.reconcile import RECONCILIATIONS, reconcile
from hoopmart.queries.reports import match_history, match_history_range
from hoopmart.sources.catalog import CACHE_COLUMNS
from hoopmart.sources.files import create_literal_df
from hoopmart.warehouse.star import SourceStarSchema
from hoopmart.warehouse.tables import DIM_MATCH
from tests.support.compare import get_physical_plan, sorted_values, values
from tests.support.league import LOADED_AT

TODAY = "2025-10-31"


@pytest.fixture(params=["stored", "source"])
def star(request, loaded_league):
    return (
        loaded_league.star
        if request.param == "stored"
        else SourceStarSchema(loaded_league.source)
    )


def test_match_history(star):
    columns = (
        "match_id",
        "home_team",
        "home_points",
        "away_team",
        "away_points",
        "venue",
    )
    assert values(reports.match_history(star), *columns) == [
        (2, "Foxes", 2, "Owls", 3, "South Dome"),
        (1, "Owls", 4, "Foxes", 4, "North Hall"),
        (3, "Bears", 0, "Owls", 0, None),
    ]


def test_match_history_date_bounds_are_optional(star):
    assert values(
        reports.match_history(star, start="2025-10-01 18:00"), "match_id"
    ) == [(2,), (1,)]
    assert values(reports.match_history(star, end="2025-10-01"), "match_id") == [(3,)]
    assert reports.match_history(star, "2030-01-01", "2030-02-01").isEmpty()


def test_match_history_range_prunes_month_partitions(loaded_league):
    plan = get_physical_plan(
        reports.match_history(loaded_league.star, start="2025-10-02")
    )
    assert re.search(r"PartitionFilters: \[.*match_month#\d+ = 2025-10-01", plan)


def test_match_history_range_is_subset_of_full_history(spark, messy_dir):
    rows_in_range = values(match_history_range(spark, messy_dir))
    assert rows_in_range and set(rows_in_range) < set(
        values(match_history(spark, messy_dir))
    )


def test_recent_fouls_prunes_old_month_partitions(loaded_league):
    plan = get_physical_plan(
        reports.recent_team_fouls(loaded_league.star, "2025-11-15")
    )
    assert re.search(r"PartitionFilters: \[.*event_month#\d+ >= 2025-10-01", plan)


def test_match_roster(star):
    assert values(reports.match_roster(star), "match_id", "team_name", "player_id") == [
        (1, "Foxes", 200),
        (1, "Owls", 100),
        (1, "Owls", 101),
        (2, "Foxes", 200),
        (3, "Bears", 100),
    ]


def test_top_scorers(star):
    scorers = values(reports.top_scorers(star), "season", "player_id", "total_points")
    assert scorers == [(None, 200, 5), (None, 100, 4)]


def test_top_scorers_sorts_null_season_last(league):
    with league.warehouse.transaction() as transaction:
        match_df = transaction.read(DIM_MATCH).filter("match_id = 1")
        transaction.upsert(
            DIM_MATCH, match_df.selectExpr("* EXCEPT (season)", "'2025' AS season")
        )
    scorers = values(
        reports.top_scorers(league.star), "season", "player_id", "total_points"
    )
    assert scorers == [("2025", 100, 4), ("2025", 200, 3), (None, 200, 2)]


def test_recent_fouls_counts_rows_and_excludes_match_one_day_outside_window(star):
    assert values(reports.recent_team_fouls(star, TODAY)) == [("Owls", 2), ("Foxes", 1)]


def test_post_load_checks(star):
    assert values(reports.compute_match_totals(star)) == [(2, 2, 3), (1, 4, 4)]
    assert values(reports.count_players_per_team(star)) == [("Owls", 2), ("Foxes", 1)]


def test_reconciliation_is_recorded_without_modifying_inputs(loaded_league, store):
    snapshot = loaded_league.warehouse.snapshot()
    assert sorted_values(
        reconcile(loaded_league.source, snapshot, store, LOADED_AT)
    ) == [
        ("foul", 4, 4, True, 2),
        ("match", 3, 3, True, 2),
        ("player", 4, 3, False, 2),
        ("score", 7, 6, False, 2),
        ("team", 3, 3, True, 2),
    ]
    assert store.read(RECONCILIATIONS).count() == 5
    assert loaded_league.warehouse.snapshot().version == snapshot.version


def test_cache_invalidation_persists_listing_without_stale_keys(spark, store):
    def make_roster_cache_key(match_id):
        digest = hashlib.sha256(b'{"nk_partido_id": %d}' % match_id).hexdigest()
        return f"api:v1:roster_partido:{digest}"

    def get_cached_keys():
        listing_df = store.read(store.snapshot().tables[cache.CACHE_LISTING])
        return {key for (key,) in values(listing_df, "cache_key")}

    keys = [
        make_roster_cache_key(7),
        make_roster_cache_key(7),
        make_roster_cache_key(8),
        "pdf_1",
        "pdf:1",
    ]
    listing_df = create_literal_df(
        spark, CACHE_COLUMNS, [{"cache_key": key} for key in keys]
    )
    stale_df = cache.invalidate_matches(
        store, listing_df, spark.sql("SELECT 7L AS match_id")
    )
    assert sorted_values(stale_df, "match_id", "was_cached") == [
        (None, False),
        (7, True),
    ]
    assert get_cached_keys() == {make_roster_cache_key(8), "pdf_1", "pdf:1"}

    assert values(cache.invalidate_prefix(store, listing_df, "pdf_"), "cache_key") == [
        ("pdf_1",)
    ]
    assert get_cached_keys() == {
        make_roster_cache_key(7),
        make_roster_cache_key(8),
        "pdf:1",
    }
