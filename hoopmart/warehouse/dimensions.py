"""Conform source rows to the dimension schemas and merge them into the warehouse."""

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.functions.times import truncate_to_month, time_key, truncate_to_second
from hoopmart.operators.joins import Lookup, lookup, materialize_unless_small
from hoopmart.operators.merge import merge_type1
from hoopmart.sources.catalog import SourceTable
from hoopmart.sources.store import Snapshot, Transaction
from hoopmart.warehouse.tables import DIM_TIME, DIM_VENUE, REJECTED_MATCH, Dimension


def _build_team_name_lookup(
    teams: DataFrame, id_column: str, name_column: str, how: str = "left"
) -> Lookup:
    team_names = teams.selectExpr(
        f"team_id AS {id_column}", f"team_name AS {name_column}"
    )
    return Lookup(team_names, [id_column], how)


def _build_venue_name_lookup(venues: DataFrame) -> Lookup:
    return Lookup(venues.selectExpr("venue_id", "venue_name AS venue"), ["venue_id"])


def conform_teams(teams: DataFrame, venues: DataFrame | None = None) -> DataFrame:
    """Conform teams to the dimension schema, marking rows flagged `is_deleted` as inactive.

    Batch loads pass `venues` and use the home venue's name as the team's city. Replication uses
    the city from the team row.
    """
    if venues is not None:
        teams = lookup(
            teams.drop("city"), _build_venue_name_lookup(venues)
        ).withColumnRenamed("venue", "city")
    return teams.selectExpr(
        "team_id",
        "coalesce(team_name, '') AS team_name",
        "nullif(city, '') AS city",
        f"{'NOT is_deleted' if 'is_deleted' in teams.columns else 'true'} AS active",
    )


def conform_players(
    players: DataFrame,
    teams: DataFrame,
    *,
    require_team: bool,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Conform players to the dimension schema, adding the team name.

    Batch loads set `require_team` to drop players with an unknown team; replication keeps them.
    Columns in `carried` are passed through.
    """
    how = "inner" if require_team else "left"
    return lookup(
        players, _build_team_name_lookup(teams, "team_id", "current_team", how)
    ).selectExpr(
        "player_id",
        "coalesce(first_name, '') AS first_name",
        "nullif(last_name, '') AS last_name",
        "jersey",
        "age",
        "int(height) AS height_cm",
        "nationality",
        "nullif(current_team, '') AS current_team",
        *carried,
    )


def conform_matches(
    matches: DataFrame, teams: DataFrame, venues: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Conform matches to the dimension schema, adding team and venue names (null if unknown)."""
    return lookup(
        matches,
        _build_team_name_lookup(teams, "home_team_id", "home_team"),
        _build_team_name_lookup(teams, "away_team_id", "away_team"),
        _build_venue_name_lookup(venues),
    ).selectExpr(
        "match_id",
        "starts_at",
        "home_team",
        "away_team",
        "venue",
        "home_team_id",
        "away_team_id",
        f"{truncate_to_month('starts_at')} AS match_month",
        *carried,
    )


def merge_dimension(
    transaction: Transaction,
    dimension: Dimension,
    rows: DataFrame,
    as_of: datetime | None = None,
    *,
    whole_rows: bool = False,
) -> DataFrame:
    """Upsert conformed rows into a dimension (SCD Type 1) and return inserted and updated rows.

    Replication updates a subset of columns and preserves the rest, such as a team's code. Batch
    loads set `whole_rows`: attributes missing from the source are set to null, and a change in a
    tracked column resets `valid_from`.
    """
    if whole_rows:
        rows = add_missing_attributes(dimension, rows)
    metadata_key = f"highest_key_of_{dimension.name}"
    max_key = transaction.notes.get(metadata_key, 0)
    with (
        materialize_unless_small(rows)
        if transaction.is_written(dimension)
        else nullcontext(rows)
    ) as incoming:
        changed = merge_type1(
            transaction.read_for(dimension, incoming),
            incoming,
            dimension.key,
            dimension.surrogate_key,
            max_key,
            as_of=as_of,
            tracked=dimension.tracked if whole_rows else (),
            insert_only=dimension.insert_only,
        )
        upserted = transaction.upsert(dimension, changed)
    max_key_sql = f"greatest(max({dimension.surrogate_key}), {max_key}L)"
    transaction.notes[metadata_key] = upserted.selectExpr(max_key_sql).first()[0]
    return upserted


def add_missing_attributes(dimension: Dimension, rows: DataFrame) -> DataFrame:
    """Add a typed null column for each dimension attribute missing from `rows`."""
    excluded_columns = {
        *rows.columns,
        dimension.surrogate_key,
        "valid_from",
        "valid_to",
    }
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in dimension.columns.items()
        if name not in excluded_columns
    )
    return rows.selectExpr("*", *null_exprs)


def reject_unscheduled(transaction: Transaction, matches: DataFrame) -> None:
    """Quarantine matches with no start time, since the dimension requires one."""
    unscheduled = matches.filter("starts_at IS NULL").selectExpr(
        "*", "'no_start' AS reason"
    )
    transaction.upsert(REJECTED_MATCH, unscheduled)


def build_key_map(table: SourceTable) -> Dimension:
    """Define a minimal dimension that maps a table's natural keys to surrogate keys."""
    columns = {"natural_key": "bigint", "surrogate_key": "bigint"}
    name, key = f"{table.name}_keys", "natural_key"
    return Dimension(name, columns, [key], range_by=key, surrogate_key="surrogate_key")


def extend_key_map(
    transaction: Transaction, table: SourceTable, rows: DataFrame
) -> None:
    """Assign a surrogate key to each new natural key in `rows`."""
    natural_keys = rows.selectExpr(f"{table.key[0]} AS natural_key").distinct()
    merge_dimension(transaction, build_key_map(table), natural_keys)


def merge_venues(
    transaction: Transaction, seen: DataFrame, latest: DataFrame
) -> DataFrame:
    """Insert new (venue, name) pairs from `seen` and mark the names in `latest` as current.

    Renaming a venue inserts a row; reverting to a previous name reuses that name's row. Returns
    the inserted and updated rows.
    """
    key_columns = ["venue_id", "venue_name"]
    seen = seen.filter("venue_name <> ''").selectExpr(
        *key_columns, "false AS is_current"
    )
    latest = latest.filter("venue_name <> ''").selectExpr(
        "venue_id", "venue_name AS latest_name"
    )
    existing = transaction.read(DIM_VENUE).selectExpr(*key_columns, "is_current")
    venue_names = (
        lookup(existing, Lookup(seen.select("venue_id"), ["venue_id"], "left_semi"))
        .unionByName(seen)
        .groupBy(*key_columns)
        .agg(expr("bool_or(is_current) AS was_current"))
    )
    updates = lookup(venue_names, Lookup(latest, ["venue_id"])).selectExpr(
        *key_columns, "coalesce(venue_name = latest_name, was_current) AS is_current"
    )
    return merge_dimension(transaction, DIM_VENUE, updates)


def get_current_venues(snapshot: Snapshot) -> DataFrame:
    """Return the current row for each venue, for use in name lookups."""
    return snapshot.read(DIM_VENUE).filter("is_current")


def build_time_dimension_rows(matches: DataFrame) -> DataFrame:
    """Build one time dimension row per distinct match start time, truncated to the second."""
    start_times = matches.filter("starts_at IS NOT NULL").selectExpr(
        f"{truncate_to_second('starts_at')} AS second_ts"
    )
    return start_times.distinct().selectExpr(
        f"{time_key('second_ts')} AS time_sk",
        "second_ts",
        "date(second_ts) AS calendar_date",
        "year(second_ts) AS year_no",
        "month(second_ts) AS month_no",
        "day(second_ts) AS day_no",
        "quarter(second_ts) AS quarter_no",
        "hour(second_ts) AS hour_no",
        "minute(second_ts) AS minute_no",
        "second(second_ts) AS second_no",
        "monthname(second_ts) AS month_name",
        "dayname(second_ts) AS day_name",
    )


def extend_time_dimension(transaction: Transaction, matches: DataFrame) -> None:
    """Append match start times that are not yet in the time dimension."""
    existing_keys = transaction.read(DIM_TIME).select("time_sk")
    new_key_filter = Lookup(existing_keys, ["time_sk"], "left_anti", may_be_hot=False)
    transaction.append(
        DIM_TIME, lookup(build_time_dimension_rows(matches), new_key_filter)
    )
