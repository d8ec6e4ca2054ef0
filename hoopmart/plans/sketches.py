"""Approximate aggregates from mergeable sketches, where exact results would shuffle every key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.functions.times import truncate_to_month
from hoopmart.operators.changes import POSITION
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.sources.catalog import MATCH
from hoopmart.sources.feed import CAPTURE_LAG
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.warehouse.plays import read_source_plays

HOT_KEY_SHARE = 0.01

# 2^14 registers take at most 16 kB and give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def build_monthly_player_sketches(source: Scoreboard) -> DataFrame:
    """Count facts that have a player and build a HyperLogLog player sketch per match month."""
    match_months = (
        source.read(MATCH)
        .filter("starts_at IS NOT NULL")
        .selectExpr("match_id", f"{truncate_to_month('starts_at')} AS month")
    )
    plays = read_source_plays(source).filter("player_id IS NOT NULL")
    return (
        lookup(plays, Lookup(match_months, ["match_id"], "inner"))
        .groupBy("month")
        .agg(
            expr("count(*) AS facts"),
            expr(f"hll_sketch_agg(player_id, {_REGISTER_BITS}) AS players"),
        )
    )


def active_players(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct players per month, per year and overall by merging the monthly sketches."""
    agg_exprs = (
        expr("coalesce(sum(facts), 0) AS facts"),
        expr(
            "coalesce(hll_sketch_estimate(hll_union_agg(players)), 0) AS active_players"
        ),
    )
    periods_expr = """explode(map('month', format_string('%04d-%02d', year(month), month(month)),
                             'year', format_string('%04d', year(month))))
                 AS (grain, period_label)"""
    period_totals = (
        monthly_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_label")
        .agg(*agg_exprs)
    )
    return period_totals.union(
        monthly_sketches.agg(*agg_exprs).selectExpr("'all'", "'all'", "*")
    )


def estimate_lag_percentiles(changes: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 capture lag per table and commit date."""
    percentiles_expr = (
        f"approx_percentile(lag, array(0.5, 0.95, 0.99), {_RANK_ACCURACY})"
    )
    return (
        changes.selectExpr(
            *POSITION,
            "table_name",
            "date(commit_ts) AS commit_date",
            f"double({CAPTURE_LAG}) AS lag",
        )
        .distinct()
        .groupBy("table_name", "commit_date")
        .agg(expr("count(*) AS changes"), expr(f"{percentiles_expr} AS lags"))
        .selectExpr(
            "* EXCEPT (lags)",
            "lags[0] AS p50_seconds",
            "lags[1] AS p95_seconds",
            "lags[2] AS p99_seconds",
        )
    )


def find_hot_keys(source: Scoreboard, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Find matches and players with at least `min_share` of the scores or fouls, in a single scan.

    The frequent-items sketch is sized for an error below `min_share / 4`. Filtering at
    `0.75 * min_share` therefore returns every hot key and no key below `min_share / 2`.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(20 / min_share)
    keys_expr = "explode(map('match_id', match_id, 'player_id', player_id)) AS (column_name, key_value)"
    return (
        read_source_plays(source)
        .selectExpr("kind", keys_expr)
        .filter("key_value IS NOT NULL")
        .groupBy("kind", "column_name")
        .agg(
            expr("count(*) AS total_rows"),
            expr(f"approx_top_k(key_value, {top_k}, {max_items_tracked}) AS frequent"),
        )
        .selectExpr(
            "kind",
            "column_name",
            "inline(frequent) AS (key_value, estimated_rows)",
            "total_rows",
        )
        .filter(f"estimated_rows >= {0.75 * min_share} * total_rows")
    )
