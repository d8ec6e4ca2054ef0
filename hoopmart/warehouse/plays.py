"""Common schema and team assignment for plays (scores and fouls).

A play has no team or timestamp of its own. It is assigned to the team of its period, falling back
to the home team if the period is unknown, and uses the match start time as its timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.operators.joins import Lookup, fits_broadcast, lookup
from hoopmart.operators.rows import union_all
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.warehouse.tables import FACTS, Fact

PERIOD_KEY = ("match_id", "period_id")
"""The join key between plays and periods."""

_PLAY_COLUMNS = ("id", "match_id", "player_id", "period_id")


def conform_plays(df: DataFrame, fact: Fact, *extra_columns: str) -> DataFrame:
    """Project scores or fouls onto the common play schema, adding `kind` and `measure`."""
    kind = f"'{fact.kind}' AS kind"
    measure = f"{fact.measure} AS measure"
    return df.selectExpr(kind, *_PLAY_COLUMNS, measure, *extra_columns)


def read_source_plays(source: Scoreboard, *extra_columns: str) -> DataFrame:
    """Read all scores and fouls from the source as one DataFrame."""
    return union_all(
        conform_plays(source.read(fact.source), fact, *extra_columns) for fact in FACTS
    )


def zero_deleted_measures(df: DataFrame, fact: Fact) -> DataFrame:
    """Set the measure to 0 for rows flagged `is_deleted`. Null measures stay null."""
    return df.withColumn(fact.measure, expr(f"{fact.measure} * int(NOT is_deleted)"))


def deduplicate_periods(periods: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per match and period, keeping the lowest `team_id` if there are several."""
    return periods.groupBy(*PERIOD_KEY).agg(
        expr("min(team_id) AS team_id"),
        *(
            expr(f"min_by({name}, team_id) AS {name}")
            for name in ("period_no", *extra_columns)
        ),
        expr("count(*) AS period_rows"),
    )


def assign_teams(
    plays: DataFrame,
    periods: DataFrame,
    matches: DataFrame,
    teams: DataFrame,
    *extra_lookups: Lookup,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add each play's `team_id`, `team_sk`, `period_no`, `period_rows` and the match's columns.

    Team keys are joined to periods and matches first to avoid an extra shuffle of the plays.
    """
    # A small set of plays prefilters periods and matches, so team keys only skew in bulk loads.
    is_bulk = not fits_broadcast(plays)

    def build_team_lookup(id_column: str, key_column: str) -> Lookup:
        keys = teams.selectExpr(f"team_id AS {id_column}", f"team_sk AS {key_column}")
        return Lookup(keys, [id_column], may_be_hot=is_bulk)

    period_teams = deduplicate_periods(
        lookup(periods, build_team_lookup("team_id", "side_team_sk")), "side_team_sk"
    )
    matches_with_home_sk = lookup(
        matches, build_team_lookup("home_team_id", "home_team_sk")
    )
    return lookup(
        plays,
        Lookup(period_teams.withColumnRenamed("team_id", "side_team_id"), PERIOD_KEY),
        Lookup(matches_with_home_sk, ["match_id"]),
        *extra_lookups,
        keys_like=keys_like,
    ).selectExpr(
        "* EXCEPT (side_team_id, side_team_sk, home_team_sk)",
        "coalesce(side_team_id, home_team_id) AS team_id",
        "IF(side_team_id IS NULL, home_team_sk, side_team_sk) AS team_sk",
    )
