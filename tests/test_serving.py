"""Tests for automatic report refresh and cache invalidation after loads and replication passes."""

import hashlib
from datetime import datetime

import pytest

from hoopmart.operators.changes import AFTER_UPDATE, DELETE, INSERT
from hoopmart.plans.serving import CACHE_LISTING, REPORT_INPUTS, ReportTables
from hoopmart.queries.faults import FaultyStore, InjectedFault
from hoopmart.sources.catalog import CACHE_COLUMNS, FOUL, PLAYER, SCORE
from hoopmart.sources.files import create_literal_df
from hoopmart.sources.table import Table
from hoopmart.warehouse.tables import FOULS
from tests.support.compare import sorted_values, values
from tests.support.tables import make_change

TODAY = "2025-10-31"
EDITED_AT = datetime(2025, 11, 3)
NEXT_RUN = datetime(2025, 11, 4)


def make_roster_cache_key(match_id):
    digest = hashlib.sha256(b'{"nk_partido_id": %d}' % match_id).hexdigest()
    return f"api:v1:roster_partido:{digest}"


CACHED_KEYS = {make_roster_cache_key(1), make_roster_cache_key(3), "pdf:1"}


@pytest.fixture
def served(spark, league, store):
    report_tables = ReportTables(league.warehouse, store)
    assert report_tables.refresh(TODAY) == list(REPORT_INPUTS)
    listing = [{"cache_key": key} for key in CACHED_KEYS]
    report_tables.adopt_cache_listing(create_literal_df(spark, CACHE_COLUMNS, listing))
    return report_tables


def get_cached_keys(report_tables):
    return {
        key for (key,) in values(report_tables.store.read(CACHE_LISTING), "cache_key")
    }


def test_refresh_rebuilds_only_reports_with_changed_inputs_or_date(
    spark, league, served
):
    assert served.refresh(TODAY) == []
    assert served.refresh("2025-11-15") == ["team_fouls_30d"]
    served.register_views()
    assert spark.table("team_fouls_30d").count() == 1
    league.replicate(make_change(1, INSERT, FOUL, 5, 1, 100, 1, 1))
    assert served.refresh("2025-11-15") == ["match_roster", "team_fouls_30d"]


def test_cache_is_invalidated_only_after_load_and_refresh_succeed(league, served):
    source = league.edited_source(EDITED_AT, foul=[(5, 2, 200, 1, 1)])
    for faulty_reports in (
        ReportTables(FaultyStore(league.warehouse, FOULS.loaded), served.store),
        ReportTables(
            league.warehouse, FaultyStore(served.store, Table("match_roster", {}))
        ),
    ):
        with pytest.raises(InjectedFault):
            faulty_reports.load(source, NEXT_RUN, today=TODAY)
        assert sorted_values(served.read("team_fouls_30d")) == [
            ("Foxes", 1),
            ("Owls", 2),
        ]
        assert get_cached_keys(served) == CACHED_KEYS
    served.load(source, NEXT_RUN, today=TODAY)
    assert sorted_values(served.read("team_fouls_30d")) == [("Foxes", 2), ("Owls", 2)]
    assert get_cached_keys(served) == {"pdf:1"}


def test_replication_pass_refreshes_rosters_only_for_matches_it_closes(league, served):
    version = served.store.snapshot().version
    player_rename = make_change(
        1, AFTER_UPDATE, PLAYER, 100, "Anna", "Ruiz", 0, 24, None, "GT", 10
    )
    league.replicate(player_rename, follower=served)
    assert served.store.snapshot().version == version

    # Move match 3's only play to match 2. The refresh fails and is retried on the next pass.
    faulty_reports = ReportTables(
        league.warehouse, FaultyStore(served.store, Table("match_roster", {}))
    )
    play_changes = [
        make_change(2, DELETE, FOUL, 3, 3, 100, 1, 1),
        make_change(3, INSERT, FOUL, 3, 2, 100, 2, 1),
        make_change(4, INSERT, SCORE, 8, 2, 100, 2, 2),
    ]
    league.replicate(*play_changes, follower=faulty_reports, isolate_errors=True)
    assert get_cached_keys(served) == CACHED_KEYS
    league.replicator(follower=served).run_pass()

    roster_df = served.read("match_roster").filter("player_id = 100")
    assert sorted_values(roster_df, "match_id", "first_name") == [
        (1, "Ana"),
        (2, "Anna"),
    ]
    assert (2, 5) in values(served.read("match_history"), "match_id", "away_points")
    assert get_cached_keys(served) == {make_roster_cache_key(1), "pdf:1"}
