"""End-to-end tests for the CLI commands, invoked as a scheduler would run them."""

import shlex

import pytest

from hoopmart.cli import EXIT_CHECKS_FAILED, main
from hoopmart.operators.changes import AFTER_UPDATE, DELETE, INSERT
from hoopmart.sources.catalog import SCORE
from hoopmart.sources.store import Store
from tests.support.compare import sorted_values
from tests.support.league import LOADED_AT
from tests.support.tables import make_change, deliver


@pytest.fixture
def run(spark):
    return lambda command: main(shlex.split(command))


@pytest.fixture
def select(spark, run, tmp_path_factory):
    def run_sql_command(warehouse_dir, statement):
        output = tmp_path_factory.mktemp("result") / "rows"
        assert (
            run(f'sql --warehouse {warehouse_dir} --output {output} "{statement}"') == 0
        )
        return sorted_values(spark.read.parquet(str(output)))

    return run_sql_command


def test_daily_warehouse_workflow(run, select, loaded_league, tmp_path, capsys):
    source = f"--source {loaded_league.folder}/source"
    warehouse = f"--warehouse {tmp_path}/dw"
    deliver(tmp_path / "feed", make_change(1, DELETE, SCORE, 1, 1, 100, 1, 2))

    assert run(f"load {source} {warehouse} --run-at 2025-11-01") == 0
    assert (
        run(f"replicate --feed {tmp_path}/feed {warehouse} --once --deleted-facts zero")
        == 0
    )
    assert run(f"maintain {warehouse} --repair-team-names") == 0
    assert run(f"check {warehouse}") == 0
    assert (
        run(f"reconcile {source} {warehouse} --results {tmp_path}/results")
        == EXIT_CHECKS_FAILED
    )
    assert run(f"refresh-reports {warehouse} --reports {tmp_path}/reports") == 0
    assert run(f"status {warehouse}") == 0
    assert "no_match" in capsys.readouterr().out

    assert run(f"unused {warehouse} --keep-commits 1") == 0
    unused_dirs = capsys.readouterr().out.split()
    stored = Store(loaded_league.spark, f"{tmp_path}/dw").snapshot()
    in_use = [
        file
        for table in stored.tables.values()
        for file in stored.read(table).inputFiles()
    ]
    assert unused_dirs and not any(
        folder in file for folder in unused_dirs for file in in_use
    )

    first_match_sql = (
        "SELECT home_points, away_points FROM match_history WHERE match_id = 1"
    )
    assert select(tmp_path / "dw", first_match_sql) == [(2, 4)]
    assert select(tmp_path / "reports", first_match_sql) == [(2, 4)]


def test_outage_is_detected_and_repaired_and_load_refreshes_reports(
    run, select, league, tmp_path
):
    warehouse = f"--warehouse {league.warehouse.root}"
    source = f"--source {league.folder}/source"
    league.replicate(
        make_change(1, AFTER_UPDATE, SCORE, 1, 1, 100, 1, 9), clock=lambda: LOADED_AT
    )
    assert run(f"alerts {warehouse} --run-at 2025-11-01T00:04") == 0
    assert run(f"alerts {warehouse} --run-at 2025-11-01T00:06") == EXIT_CHECKS_FAILED
    assert run(f"reset {warehouse} --tables score") == 0
    assert run(f"repair {source} {warehouse}") == 0
    payloads = f"--payloads {league.folder}/source/raw_payloads.parquet"
    assert run(f"load-payloads {payloads} {warehouse}") == 0
    assert run(f"load {source} {warehouse} --reports {tmp_path}/reports") == 0
    assert select(
        tmp_path / "reports", "SELECT max(home_points) FROM match_history"
    ) == [(4,)]


def test_invalidates_cached_reports_for_inactive_matches(
    run, select, empty_dir, tmp_path
):
    scores = [
        make_change(minute, INSERT, SCORE, minute, minute, 100, 1, 2)
        for minute in (1, 90)
    ]
    deliver(tmp_path / "feed", *scores)
    assert (
        run(
            f"follow match_close --feed {tmp_path}/feed --state {tmp_path}/closer --once"
        )
        == 0
    )

    invalidate = f"invalidate --listing {empty_dir}/report_cache.parquet --results {tmp_path}/cache"
    for match_option, match_id in (
        (f"--closed-in {tmp_path}/closer", 1),
        ("--matches 7", 7),
    ):
        assert run(f"{invalidate} {match_option}") == 0
        stale_keys = select(tmp_path / "cache", "SELECT match_id FROM stale_keys")
        assert stale_keys == [(None,), (match_id,)]


def test_runs_predefined_query_by_name(run, loaded_league, capsys):
    assert (
        run(f"query check_players_per_team --data {loaded_league.folder}/source") == 0
    )
    assert "Foxes" in capsys.readouterr().out


def test_check_fails_for_nonexistent_warehouse(run, tmp_path):
    with pytest.raises(SystemExit, match="no tables"):
        run(f"check --warehouse {tmp_path}/typo")
