"""Reconstruct the history that SCD Type 1 dimensions overwrite, using the snapshot and CDC feed."""

from pyspark.sql import DataFrame

from hoopmart.functions.times import TimestampLike, timestamp
from hoopmart.operators.changes import (
    INSERT,
    IS_DELETE,
    IS_UPSERT,
    IS_WRITE,
    POSITION,
    apply_changes,
    as_inserts,
    last_images,
)
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.ordered import OrderedGroups
from hoopmart.operators.rows import get_latest_by_key, union_all
from hoopmart.sources.catalog import PLAYER, SCORE, TEAM, SourceTable
from hoopmart.sources.feed import changes_of, in_tables_sql, filter_valid_changes
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.sources.store import Store
from hoopmart.sources.table import Table
from hoopmart.warehouse.deletes import IGNORE_DELETES, DeletePolicy
from hoopmart.warehouse.plays import conform_plays, zero_deleted_measures
from hoopmart.warehouse.tables import FACTS, Fact


def get_row_versions(
    source: Scoreboard, changes_df: DataFrame, table: SourceTable
) -> DataFrame:
    """Return all row versions of a table: the snapshot rows plus every upsert image."""
    snapshot_df = as_inserts(source.read(table))
    return snapshot_df.union(
        changes_of(changes_df, table).filter(IS_UPSERT).selectExpr(*snapshot_df.columns)
    )


def plays_as_of(
    source: Scoreboard, changes_df: DataFrame, as_of: TimestampLike | None = None
) -> DataFrame:
    """Return the source's scores and fouls at `as_of`, or after all changes if it is omitted.

    Changes are filtered by commit time, not arrival time. `origin` is 'snapshot' or 'feed'.
    """
    if as_of:
        changes_df = changes_df.filter(f"commit_ts <= {timestamp(as_of)}")

    def get_active_plays(fact: Fact) -> DataFrame:
        df = apply_changes(
            source.read(fact.source), changes_of(changes_df, fact.source), ["id"]
        )
        origin = "IF(is_changed, 'feed', 'snapshot') AS origin"
        return conform_plays(df.filter("NOT is_deleted"), fact, origin)

    return union_all(map(get_active_plays, FACTS))


def facts_after_changes(
    source: Scoreboard,
    changes_df: DataFrame,
    delete_policy: DeletePolicy = IGNORE_DELETES,
) -> DataFrame:
    """Return the latest valid image of every score and foul that ever had a non-null measure.

    Deleted rows are retained and flagged `is_deleted`. The zero policy sets their measure to 0.
    """

    def apply_fact_changes(fact: Fact) -> DataFrame:
        snapshot_df = source.read(fact.source).filter(f"{fact.measure} IS NOT NULL")
        df = apply_changes(
            snapshot_df, filter_valid_changes(changes_df, fact.source), ["id"]
        )
        if delete_policy.honours(fact.source):
            df = zero_deleted_measures(df, fact)
        return conform_plays(df, fact, "is_deleted")

    return union_all(map(apply_fact_changes, FACTS))


def build_player_team_history(source: Scoreboard, changes_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's team membership.

    An interval ends on a team change or a delete. A null team is treated as a distinct value.
    """
    event_columns = ("player_id", *POSITION, "op", "team_id")
    snapshot_df = as_inserts(source.read(PLAYER)).selectExpr(
        *event_columns, "created_at AS valid_from"
    )
    feed_df = (
        changes_of(changes_df, PLAYER)
        .filter(IS_WRITE)
        .selectExpr(*event_columns, "commit_ts AS valid_from")
    )
    membership = f"struct({IS_DELETE} AS is_gone, team_id)"
    return (
        OrderedGroups.of(
            snapshot_df.union(feed_df.distinct()),
            ["player_id"],
            POSITION,
            keys_like=feed_df,
        )
        .with_previous(was=membership)
        .transform(lambda df: df.filter(f"was IS DISTINCT FROM {membership}"))
        .with_running_sum(spell_no=f"int({IS_UPSERT})")
        .with_next(valid_to="valid_from")
        .rows()
        .filter(IS_UPSERT)
        .selectExpr(
            "player_id",
            "int(spell_no) AS spell_no",
            "team_id",
            "valid_from",
            "valid_to",
        )
    )


def attribute_scores_point_in_time(
    source: Scoreboard, changes_df: DataFrame
) -> DataFrame:
    """Return each inserted score with the player's team at that log position and their latest team.

    Scores and player versions are unioned into one sequence per player to avoid a range join.
    """
    players_df = get_row_versions(source, changes_df, PLAYER).selectExpr(
        "player_id", *POSITION, "op", "struct(team_id) AS membership"
    )
    scores_df = changes_df.filter(
        f"{in_tables_sql([SCORE])} AND op = {INSERT}"
    ).selectExpr(*POSITION, "id", "player_id", "points")
    events_df = union_all([scores_df, players_df.drop("op")]).distinct()
    keys_df = scores_df.select("player_id").union(players_df.select("player_id"))
    attributed_df = (
        OrderedGroups.of(events_df, ["player_id"], POSITION, keys_like=keys_df)
        .with_previous(membership_then="membership")
        .rows()
        .filter("membership IS NULL")
    )
    latest_teams_df = last_images(players_df, ["player_id"]).selectExpr(
        "player_id", "membership.team_id AS team_now"
    )
    return lookup(
        attributed_df, Lookup(latest_teams_df, ["player_id"]), keys_like=scores_df
    ).selectExpr(
        *scores_df.columns,
        "membership_then.team_id AS team_then",
        "team_now",
        "membership_then.team_id IS DISTINCT FROM team_now AS has_moved",
    )


def stage_latest_versions(
    source: Scoreboard, changes_df: DataFrame, staging: Store
) -> DataFrame:
    """Stage the most recently updated version of each team and player, and return the players.

    Versions are ordered by `updated_at`, with log position used only as a tiebreaker.
    """

    def get_latest_versions(table: SourceTable) -> DataFrame:
        return get_latest_by_key(
            get_row_versions(source, changes_df, table),
            table.key,
            ["updated_at", *POSITION],
        )

    teams_df = get_latest_versions(TEAM).selectExpr(
        "team_id", "team_name", "city", "updated_at"
    )
    staged_teams = Table.like("staged_team", teams_df, TEAM.key)
    with staging.transaction() as transaction:
        transaction.replace(staged_teams, teams_df)
        team_names_df = transaction.read(staged_teams).selectExpr(
            "team_id", "team_name AS current_team"
        )
        players_df = lookup(
            get_latest_versions(PLAYER),
            Lookup(team_names_df, TEAM.key),
            keys_like=source.read(PLAYER),
        ).selectExpr(
            "player_id",
            "first_name",
            "last_name",
            "jersey",
            "age",
            "int(height) AS height_cm",
            "nationality",
            "current_team",
            "updated_at",
        )
        staged_players = Table.like("staged_player", players_df, PLAYER.key)
        transaction.replace(staged_players, players_df)
    return transaction.read(staged_players)
