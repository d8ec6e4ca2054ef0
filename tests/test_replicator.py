"""Tests for CDC replication: conflicting changes, duplicates, failures and restarts."""

import random
import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hoopmart.functions.times import utc_now
from hoopmart.operators.changes import AFTER_UPDATE, BEFORE_UPDATE, DELETE, INSERT
from hoopmart.plans import reports
from hoopmart.plans.load import run_load
from hoopmart.plans.warehouse_status import find_replication_alerts
from hoopmart.queries.faults import CrashingReplicator, FaultyStore, InjectedFault
from hoopmart.sources.catalog import FOUL, MATCH, PERIOD, PLAYER, SCORE, TEAM, VENUE
from hoopmart.sources.feed import stream_changes
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.sources.scratch import materialize
from hoopmart.sources.store import Store
from hoopmart.streaming.polling import ChangeFeedPoller
from hoopmart.streaming.replicator import Replicator
from hoopmart.warehouse.control import Checkpoints, reset_checkpoint
from hoopmart.warehouse.deletes import DeletePolicy
from hoopmart.warehouse.facts import Context, build_candidate_plays, store_facts
from hoopmart.warehouse.tables import (
    DIM_MATCH,
    DIM_PLAYER,
    DIM_TEAM,
    DIM_VENUE,
    QUARANTINED_CHANGES,
    RUN_LOG,
    SCORES,
)
from tests.support.compare import sorted_values, values
from tests.support.league import LOADED_AT
from tests.support.tables import (
    FEED_STARTS_AT,
    make_change_batch,
    make_change,
    deliver,
    lsn,
    write_export,
)


def make_team_rename(position, name):
    return make_change(position, AFTER_UPDATE, TEAM, 10, name, 1, "Alba")


def test_rejects_empty_table_list_or_unknown_table(store):
    for tables in ([], ["team", "coach"]):
        with pytest.raises(ValueError):
            Replicator(store, tables)


def test_dimension_updates_preserve_keys_and_do_not_rewrite_facts(league):
    match = league.row(DIM_MATCH, 1)
    fact_partitions = league.warehouse.snapshot().partitions(SCORES.loaded)
    new_start = datetime(2025, 12, 24, 19)
    league.replicate(
        make_team_rename(1, "Hawks"),
        make_change(2, AFTER_UPDATE, PLAYER, 100, "Ana", "", 0, 25, None, "GT", 20),
        make_change(3, INSERT, PLAYER, 300, "Eva", None, 5, 20, None, "GT", 99),
        make_change(4, AFTER_UPDATE, VENUE, 1, "East Hall"),
        make_change(5, AFTER_UPDATE, VENUE, 1, "North Hall"),
        make_change(6, AFTER_UPDATE, MATCH, 1, new_start, 10, 20, 1),
    )
    assert league.row(DIM_MATCH, 1) == {
        **match,
        "starts_at": new_start,
        "home_team": "Hawks",
    }
    assert league.row(DIM_PLAYER, 100)["current_team"] == "Foxes"
    assert league.row(DIM_PLAYER, 300)["current_team"] is None
    venue_history_df = league.warehouse.read(DIM_VENUE).filter("venue_id = 1")
    is_current = dict(values(venue_history_df, "venue_name", "is_current"))
    assert is_current == {"North Hall": True, "East Hall": False}
    assert league.warehouse.snapshot().partitions(SCORES.loaded) == fact_partitions
    # Match 2 still has the old team name, so the renamed away team's points are not counted there.
    assert league.results() == {1: (4, 4), 2: (2, 0), 3: (0, 0)}
    december_df = reports.match_history(league.star, start="2025-12-01")
    assert values(december_df, "match_id", "home_points", "away_points") == [(1, 4, 4)]


def test_early_arriving_fact_stays_pending_until_match_and_team_arrive(league):
    league.replicate(make_change(3, INSERT, SCORE, 8, 4, 100, 1, 3))
    assert league.row(SCORES.pending, 8)["reason"] == "no_match"
    league.replicate(make_change(2, INSERT, MATCH, 4, datetime(2025, 11, 5), 40, 10, 1))
    assert league.row(SCORES.pending, 8)["reason"] == "no_team"
    league.replicate(make_change(1, INSERT, TEAM, 40, "Elks", None, None))
    assert league.row(SCORES.pending, 8) is None
    assert (
        league.row(SCORES.loaded, 8)["team_sk"] == league.row(DIM_TEAM, 40)["team_sk"]
    )
    assert league.results()[4] == (3, 0)


def test_late_arriving_dimensions_backfill_fact_links_and_player_team_names(league):
    league.replicate(
        make_change(2, AFTER_UPDATE, PLAYER, 900, "Di", "Lee", 4, 22, None, "US", 99)
    )
    assert (900, 3) in values(
        reports.top_scorers(league.star), "player_id", "total_points"
    )
    assert league.row(DIM_PLAYER, 900)["current_team"] is None
    league.replicate(make_change(1, INSERT, TEAM, 99, "Elks", None, None))
    assert league.row(DIM_PLAYER, 900)["current_team"] == "Elks"
    league.replicate(make_change(3, AFTER_UPDATE, TEAM, 99, "Moose", None, None))
    assert league.row(DIM_PLAYER, 900)["current_team"] == "Elks"


def test_late_or_duplicate_change_does_not_overwrite_newer_change(league):
    newer, older = (
        make_change(pos, AFTER_UPDATE, SCORE, 3, 1, 200, 2, pos) for pos in (2, 1)
    )
    league.replicate(newer, newer)
    league.replicate(older)
    assert league.results()[1] == (4, 3)

    version = league.warehouse.snapshot().version
    assert league.replicate(older, newer) == []
    assert league.warehouse.snapshot().version == version


def test_deletes_are_ignored_unless_enabled_by_policy(league):
    def make_deletes(position):
        yield make_change(position, DELETE, TEAM, 30, "Bears", None, None)
        yield make_change(position, DELETE, SCORE, 1, 1, 100, 1, 2, seq=2)
        yield make_change(position, DELETE, SCORE, 77, 1, 100, 1, 2, seq=3)

    def get_active_team_ids():
        return sorted_values(reports.active_teams(league.star), "team_id")

    league.replicate(*make_deletes(1))
    assert (league.results()[1], get_active_team_ids()) == (
        (4, 4),
        [(10,), (20,), (30,)],
    )
    league.replicate(
        *make_deletes(2), deletes=DeletePolicy(teams="deactivate", facts="zero")
    )
    assert (league.results()[1], get_active_team_ids()) == ((2, 4), [(10,), (20,)])
    assert league.row(SCORES.loaded, 1)["points"] == 0
    assert league.row(SCORES.loaded, 77) is None


def test_delete_zeroes_both_loaded_fact_and_pending_correction(spark, league):
    correction = make_change(1, AFTER_UPDATE, SCORE, 1, 99, 100, 1, 3)
    candidates_df = build_candidate_plays(SCORES, make_change_batch(spark, correction))
    with league.warehouse.transaction() as transaction:
        context = Context.of_warehouse(transaction, candidates_df, materialize)
        store_facts(transaction, SCORES, candidates_df, context, defer=True)
    league.replicate(
        make_change(2, DELETE, SCORE, 1, 99, 100, 1, 3),
        deletes=DeletePolicy(facts="zero"),
    )
    assert [
        league.row(table, 1)["points"] for table in (SCORES.loaded, SCORES.pending)
    ] == [0, 0]


@pytest.mark.parametrize("run_at", [LOADED_AT, utc_now()], ids=["export_time", "now"])
def test_load_from_stale_snapshot_does_not_revert_replicated_changes(league, run_at):
    league.replicate(
        make_change(1, AFTER_UPDATE, SCORE, 3, 1, 200, 2, 1),
        make_change(2, DELETE, SCORE, 1, 1, 100, 1, 2),
        make_change(3, DELETE, TEAM, 30, "Bears", None, None),
        deletes=DeletePolicy(teams="deactivate", facts="zero"),
    )
    run_load(league.source, league.warehouse, run_at, start="2025-01-01")
    assert league.results()[1] == (2, 2)
    assert league.row(DIM_TEAM, 30)["active"] is False


def test_loads_row_updated_after_last_replicated_change(league):
    league.replicate(make_change(1, AFTER_UPDATE, SCORE, 3, 1, 200, 2, 1))
    source = league.edited_source(datetime(2025, 11, 3), score=[(3, 1, 200, 2, 2)])
    run_load(source, league.warehouse, datetime(2025, 11, 4))
    assert league.results()[1] == (4, 3)


def test_concurrent_replication_and_load_lose_no_rows(spark, league):
    corrections = [make_change(1, AFTER_UPDATE, SCORE, 3, 1, 200, 2, 1)]
    passes = []

    class ConcurrentCommitStore(Store):
        def write(self, table, df):
            if table is SCORES.loaded and corrections:
                passes.extend(league.replicate(corrections.pop()))
            return super().write(table, df)

    source = league.edited_source(LOADED_AT, score=[(8, 1, 100, 1, 3)])
    run_load(
        source,
        ConcurrentCommitStore(spark, league.warehouse.root),
        utc_now(),
        start="2025-01-01",
    )
    assert passes and league.results()[1] == (7, 2)


def test_incomplete_changes_are_counted_and_quarantined(league):
    (result,) = league.replicate(
        make_team_rename(1, ""),
        make_change(2, INSERT, TEAM, None, "Elks", None, None),
        make_change(3, BEFORE_UPDATE, TEAM, 10, None, None, None),
        tables=["team"],
    )
    assert (result.rows_read, result.rows_applied, result.to_lsn) == (3, 2, lsn(3))
    assert result.lag_seconds == 86_400 - 180
    quarantined_df = league.warehouse.read(QUARANTINED_CHANGES)
    assert sorted_values(quarantined_df, "reason") == [("no_key",), ("no_team_name",)]
    assert league.row(DIM_TEAM, 10)["team_name"] == "Owls"


def test_failing_table_is_deferred_without_blocking_other_tables(league):
    passes = league.replicate(
        make_change(1, INSERT, PERIOD, 2, 9, 5, 10),
        make_change(2, AFTER_UPDATE, SCORE, 3, 1, 200, 2, 2),
        make_change(3, INSERT, FOUL, 5, 1, 100, 1, 1),
        warehouse=FaultyStore(league.warehouse, SCORES.loaded, "no room " * 200),
        isolate_errors=True,
    )
    failures = [
        (result.table_name, len(result.message))
        for result in passes
        if result.status == "ERROR"
    ]
    assert failures == [("score", 800)]
    checkpoints = Checkpoints.of_warehouse(league.warehouse.snapshot())
    assert (checkpoints.position(SCORE), checkpoints.position(FOUL)) == (None, lsn(3))

    # Both the deferred correction and the period that arrived during the failure take effect.
    league.replicator().catch_up()
    assert league.results() == {1: (4, 3), 2: (0, 5), 3: (0, 0)}
    assert Checkpoints.of_warehouse(league.warehouse.snapshot()).position(SCORE) == lsn(
        2
    )
    assert league.replicator().catch_up() == []


def test_idle_stream_retries_deferred_changes_and_logs_increasing_lag(
    spark, league, tmp_path
):
    class RecoverableStore(Store):
        is_broken = True

        def write(self, table, df):
            if table is DIM_TEAM and self.is_broken:
                raise InjectedFault
            return super().write(table, df)

    def wait_for_passes(status, count):
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline:
            log_df = league.warehouse.read(RUN_LOG).filter(f"status = '{status}'")
            if len(lags := sorted_values(log_df, "id", "lag_seconds")) >= count:
                return [lag for _, lag in lags]
            query.awaitTermination(0.3)
        raise TimeoutError(status)

    warehouse = RecoverableStore(spark, league.warehouse.root)
    deliver(tmp_path / "feed", make_team_rename(1, "Hawks"))
    changes_df = stream_changes(spark, str(tmp_path / "feed"))
    query = Replicator(warehouse, ["team"]).start(changes_df, every="1 second")
    try:
        wait_for_passes("ERROR", 1)
        warehouse.is_broken = False
        lags = wait_for_passes("OK", 3)
    finally:
        query.stop()
    assert league.row(DIM_TEAM, 10)["team_name"] == "Hawks"
    assert lags[0] < lags[1] < lags[2]


def test_alerts_distinguish_stalled_feed_from_stopped_replicator(league):
    def run_pass_and_get_alerts(pass_minute, now_minute, *changes):
        run_at, now = (
            FEED_STARTS_AT + timedelta(minutes=m) for m in (pass_minute, now_minute)
        )
        replicator = league.replicator(tables=["score"], clock=lambda: run_at)
        (result,) = replicator.run_pass(make_change_batch(league.spark, *changes))
        alerts = values(
            find_replication_alerts(league.warehouse.snapshot(), now), "alert"
        )
        return result.lag_seconds, result.pending_facts, alerts

    assert run_pass_and_get_alerts(
        2, 2, make_change(1, INSERT, SCORE, 8, 98, 100, 1, 3)
    ) == (60, 2, [])
    assert run_pass_and_get_alerts(7, 8) == (360, 2, [("lagging",)])
    assert run_pass_and_get_alerts(8, 14) == (420, 2, [("silent",)])


def test_purged_lsn_fails_until_checkpoint_is_reset(spark, league, tmp_path):
    class PurgedFeed(ScoreboardFolder):
        def oldest_position(self):
            return lsn(5)

    def poll():
        replicator = league.replicator(tables=["venue", "team"], isolate_errors=True)
        return [
            (result.status, result.rows_read)
            for result in ChangeFeedPoller(replicator, feed).poll()
        ]

    league.replicate(make_team_rename(1, "Hawks"), tables=["team"])
    retained_changes = [
        make_team_rename(5, "Kites"),
        make_change(6, INSERT, VENUE, 3, "West Gym"),
    ]
    feed = PurgedFeed(
        spark, write_export(tmp_path / "export", cdc_changes=retained_changes)
    )
    assert [poll(), poll()] == [[("OK", 1), ("ERROR", 0)], [("OK", 0), ("ERROR", 0)]]
    assert Checkpoints.of_warehouse(league.warehouse.snapshot()).position(TEAM) == lsn(
        1
    )
    reset_checkpoint(league.warehouse, TEAM)
    assert poll() == [("OK", 0), ("OK", 1)]
    assert league.row(DIM_TEAM, 10)["team_name"] == "Kites"


def test_replicating_other_tables_preserves_deferred_changes(league):
    faulty_store = FaultyStore(league.warehouse, DIM_TEAM)
    league.replicate(
        make_team_rename(1, "Hawks"),
        warehouse=faulty_store,
        isolate_errors=True,
        tables=["team"],
    )
    league.replicate(make_change(2, INSERT, VENUE, 3, "West Gym"), tables=["venue"])
    league.replicator(tables=["team"]).catch_up()
    assert league.row(DIM_TEAM, 10)["team_name"] == "Hawks"


def test_crash_before_checkpoint_does_not_create_duplicates(spark, league, tmp_path):
    deliver(tmp_path / "feed", make_team_rename(1, "Hawks"))
    changes_df = stream_changes(spark, str(tmp_path / "feed"))
    with pytest.raises(StreamingQueryException):
        CrashingReplicator(league.warehouse, ["team"]).drain(changes_df)
    deliver(tmp_path / "feed", make_team_rename(2, "Kites"))
    league.replicator(tables=["team"]).drain(changes_df)

    assert league.row(DIM_TEAM, 10)["team_name"] == "Kites"
    passes = sorted_values(league.warehouse.read(RUN_LOG), "to_lsn", "rows_read")
    assert passes == [(lsn(1), 1), (lsn(2), 1)]


def test_polling_resumes_from_checkpoint(spark, league, tmp_path):
    changes = [
        make_team_rename(1, "Hawks"),
        make_change(2, INSERT, VENUE, 3, "West Gym"),
    ]
    feed = ScoreboardFolder(
        spark, write_export(tmp_path / "export", cdc_changes=changes)
    )
    query = ChangeFeedPoller(league.replicator(tables=["team"]), feed).start(
        every="0 seconds"
    )
    try:
        deadline = time.monotonic() + 120
        while len(query.recentProgress) < 2 and time.monotonic() < deadline:
            query.awaitTermination(0.1)
    finally:
        query.stop()
    passes = sorted_values(
        league.warehouse.read(RUN_LOG), "id", "from_lsn", "to_lsn", "rows_read"
    )
    assert [row[1:] for row in passes[:2]] == [(lsn(1), lsn(2), 1), (lsn(2), lsn(2), 0)]
