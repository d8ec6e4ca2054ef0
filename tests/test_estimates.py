"""Tests that validate sketches, ratings and models against exact results and held-out games."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from hoopmart.plans import models
from hoopmart.plans.statistics import games
from hoopmart.queries import health, statistics, teams
from hoopmart.queries.inputs import build_source_star
from hoopmart.queries.shared_sql import GAMES_CTES, LOADED_CTES
from tests.support.compare import connect_duckdb, sorted_values, values
from tests.support.tables import write_export


@pytest.fixture(params=["larger_sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def test_approx_active_players_is_within_five_percent(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"""{LOADED_CTES}
        SELECT coalesce(month, year, 'all'), count(*), count(DISTINCT player_id)
        FROM (SELECT *, strftime(starts_at, '%Y') AS year, strftime(starts_at, '%Y-%m') AS month
              FROM credited WHERE starts_at IS NOT NULL AND player_id IS NOT NULL)
        GROUP BY ROLLUP (year, month) ORDER BY 1""",
    )
    estimates = statistics.approx_active_players(spark, data_dir)
    assert sorted_values(estimates, "period_label", "facts", "active_players") == [
        (label, facts, pytest.approx(players, rel=0.05))
        for label, facts, players in expected
    ]


def test_approx_hot_keys_finds_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"""{LOADED_CTES}
        SELECT kind, name, value, count(*), sum(count(*)) OVER (PARTITION BY kind, name)
        FROM (UNPIVOT plays ON match_id, player_id) GROUP BY kind, name, value""",
    )
    hot_keys = {
        row[:3]: row[3:] for row in values(statistics.approx_hot_keys(spark, data_dir))
    }
    for *key, row_count, total in expected:
        if estimate := hot_keys.pop(tuple(key), None):
            assert row_count >= total * 0.005
            assert estimate == (pytest.approx(row_count, abs=total * 0.005), total)
        else:
            assert row_count < total * 0.01
    assert not hot_keys


def test_approx_lag_percentiles_are_within_rank_tolerance(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT table_name, commit_ts::DATE,
                  list(greatest(epoch_us(captured_at) - epoch_us(commit_ts), 0) / 1e6)
           FROM (SELECT DISTINCT * FROM cdc_changes) GROUP BY ALL ORDER BY 1, 2""",
    )
    estimates = sorted_values(health.approx_lag_percentiles(spark, data_dir))
    for (table_name, day, lags), row in zip(expected, estimates, strict=True):
        assert row[:3] == (table_name, day, len(lags))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            assert estimate in lags
            assert (
                sum(lag < estimate for lag in lags)
                <= (quantile + 0.005) * len(lags) + 1
            )
            assert (
                sum(lag <= estimate for lag in lags)
                >= (quantile - 0.005) * len(lags) - 1
            )


def test_team_ratings_satisfy_fixed_point_equation(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        f"""{GAMES_CTES}
        SELECT team_id, list(opponent_id),
               (count_if(own > other) + count_if(own = other) / 2 + 1) / (count(*) + 2)
        FROM team_games GROUP BY ALL""",
    )
    ratings = {
        row.team_id: row
        for row in teams.team_strength_ratings(spark, data_dir).collect()
    }
    assert len(ratings) == len(expected)
    for team_id, opponents, win_share in expected:
        rating = (
            win_share + np.mean([ratings[opponent].rating for opponent in opponents])
        ) / 2
        assert ratings[team_id][1:] == pytest.approx(
            (len(opponents), win_share, rating), abs=1e-8
        )


def test_predictions_beat_home_win_rate_baseline_on_holdout_games(spark, data_dir):
    sql = f"{GAMES_CTES} SELECT match_id, home_points > away_points FROM games WHERE starts_at"
    holdout = dict(query_exact_results(data_dir, f"{sql} >= '2025-07-01'"))
    predictions = values(teams.predict_match_winner(spark, data_dir))
    assert sorted(row[:2] for row in predictions) == sorted(holdout.items())
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    if len(holdout) >= 150:
        baseline = np.mean(
            [won for _, won in query_exact_results(data_dir, f"{sql} < '2025-07-01'")]
        )
        brier_score = np.mean(
            [(probability - won) ** 2 for _, won, probability in predictions]
        )
        assert brier_score < 0.9 * np.mean(
            [(baseline - won) ** 2 for won in holdout.values()]
        )


def test_form_features_have_no_leakage_and_saved_model_round_trips(
    spark, sample_dir, tmp_path
):
    games_df = games(build_source_star(spark, sample_dir))
    is_early = "starts_at < '2025-01-01'"
    train_df = models.with_form_features(games_df).filter(is_early)
    altered = games_df.selectExpr(
        "* EXCEPT (home_points)", f"IF({is_early}, home_points, 999) AS home_points"
    )
    assert sorted_values(
        models.with_form_features(altered).filter(is_early)
    ) == sorted_values(train_df)

    model = models.fit_winner_model(train_df)
    model.save(str(tmp_path / "model"))
    reloaded = LogisticRegressionModel.load(str(tmp_path / "model"))
    predictions = [
        sorted_values(models.predict_winners(m, train_df)) for m in (model, reloaded)
    ]
    assert predictions[0] == predictions[1]


def test_style_clusters_explain_most_shot_share_variance(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT player_id, count(*), avg((points = 1)::INT), avg((points = 2)::INT),
                  avg((points = 3)::INT)
           FROM src_score WHERE player_id IS NOT NULL AND points IN (1, 2, 3)
           GROUP BY ALL HAVING count(*) >= 10 ORDER BY 1""",
    )
    players = sorted_values(teams.player_style_clusters(spark, data_dir))
    assert [row[:5] for row in players] == [pytest.approx(row) for row in expected]
    assert len({row[2:] for row in players}) == len({row[2:5] for row in players})
    if len(players) >= 50:
        shares = np.array(players)[:, 2:5]
        styles = np.array(players)[:, 5]
        assert set(styles) == {0, 1, 2, 3}
        within_var = sum(
            shares[styles == n].var(0).sum() * np.mean(styles == n) for n in range(4)
        )
        assert within_var <= 0.3 * shares.var(0).sum()


def test_volume_anomalies_are_detected_per_table_and_hour(spark, tmp_path):
    rng = random.Random(6)
    start = datetime(2025, 10, 1)
    metrics = []
    for run_id in range(24 * 30):
        run_at = start + timedelta(hours=run_id)
        rows_read = rng.randint(380, 420) if run_at.hour >= 12 else rng.randint(2, 8)
        metrics.append(
            dict(
                id=run_id,
                run_at=run_at,
                table_name="score",
                status="OK",
                rows_read=rows_read,
            )
        )
    metrics[3]["rows_read"] = 400
    metrics[18]["rows_read"] = 5
    metrics[42].update(status="ERROR", rows_read=0)
    metrics[43].update(rows_read=None)
    metrics[44].update(table_name=None, rows_read=10**6)

    alerts = health.replication_anomaly_alerts(
        spark, write_export(tmp_path, cdc_metrics=metrics)
    )
    assert sorted_values(alerts, "id", "anomaly") == [(3, "burst"), (18, "drop")]
