"""Resynchronize the warehouse with its source after missed changes."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hoopmart.functions.times import TimestampLike, timestamp, to_datetime
from hoopmart.operators.joins import size_aware_join
from hoopmart.operators.rows import row_counts, struct_of, union_all
from hoopmart.session import run_concurrently
from hoopmart.sources.catalog import MATCH, PERIOD, PLAYER, TEAM, VENUE, SourceTable
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.sources.scratch import Materializer, scratch_space
from hoopmart.sources.store import Snapshot, Store, Transaction
from hoopmart.sources.table import Table
from hoopmart.warehouse import dimensions
from hoopmart.warehouse.deletes import IGNORE_DELETES, DeletePolicy
from hoopmart.warehouse.facts import (
    extract_changed_keys,
    get_current_facts,
    resolve_and_upsert_facts,
)
from hoopmart.warehouse.plays import conform_plays
from hoopmart.warehouse.tables import (
    ALL_TABLES,
    DIM_MATCH,
    DIM_PLAYER,
    DIM_TEAM,
    FACTS,
    PERIODS,
    Fact,
)

_FACT_VALUE_COLUMNS = {
    "match_id": "bigint",
    "player_id": "bigint",
    "period_id": "bigint",
    "measure": "int",
}
_RowsByTable = Mapping[SourceTable, DataFrame]

REPAIRS = Table(
    "repairs", {"run_at": "timestamp_ntz", "table_name": "string", "repairs": "bigint"}
)
REPAIRED_FACTS = Table(
    "repaired_facts",
    {
        "run_at": "timestamp_ntz",
        "kind": "string",
        "id": "bigint",
        **_FACT_VALUE_COLUMNS,
        "action": "string",
    },
)


def repair(
    source: Scoreboard,
    warehouse: Store,
    run_at: TimestampLike,
    delete_policy: DeletePolicy = IGNORE_DELETES,
) -> dict[str, int]:
    """Compare all seven tables by value, upsert the differences, and return their count per table.

    Unlike a load, this does not rely on audit timestamps, so it detects any changes the feed
    missed. Surrogate keys and rows deleted from the source are retained, though `delete_policy` can
    mark deleted teams inactive and zero out deleted facts. The counts are appended to `repairs` and
    the facts to `repaired_facts`. A second run finds no differences.
    """
    run_at_expr = f"{timestamp(run_at)} AS run_at"

    def apply_repairs(transaction: Transaction) -> dict[str, int]:
        transaction.create(*ALL_TABLES)
        with scratch_space(transaction.spark) as materialize:
            source_rows = _read_dimensions(transaction.spark, source, materialize)
            repaired = _repair_dimensions(
                transaction, source_rows, to_datetime(run_at), delete_policy
            )
        differences = union_all(
            _find_fact_repairs(transaction, source, fact, delete_policy)
            for fact in FACTS
        )
        fact_repairs = transaction.append(
            REPAIRED_FACTS, differences.selectExpr("*", run_at_expr)
        )
        facts = {
            fact: fact_repairs.filter(f"kind = '{fact.kind}'").withColumnRenamed(
                "measure", fact.measure
            )
            for fact in FACTS
        }
        keys = extract_changed_keys(
            {table: repaired[table] for table in (TEAM, PLAYER, MATCH, PERIOD)}
        )
        resolve_and_upsert_facts(transaction, facts, keys)

        all_repairs = {**repaired, **{fact.source: df for fact, df in facts.items()}}
        counts = row_counts({table.name: df for table, df in all_repairs.items()})
        logged = transaction.append(
            REPAIRS, counts.selectExpr("*", "row_count AS repairs", run_at_expr)
        )
        return dict(logged.select("table_name", "repairs").collect())

    return warehouse.update(apply_repairs)


def _read_dimensions(
    spark: SparkSession, source: Scoreboard, keep: Materializer
) -> _RowsByTable:
    """Materialize each table once so that all merges see the same rows if the source changes."""

    def read(table: SourceTable) -> DataFrame:
        return keep(source.read(table).select(*table.fields))

    tables = (VENUE, TEAM, PLAYER, MATCH, PERIOD)
    staged = run_concurrently(spark, *(partial(read, table) for table in tables))
    return dict(zip(tables, staged, strict=True))


def _repair_dimensions(
    transaction: Transaction,
    source_rows: _RowsByTable,
    run_at: datetime,
    delete_policy: DeletePolicy,
) -> _RowsByTable:
    """Merge all source dimension rows and return the changed rows per table."""
    merge = partial(
        dimensions.merge_dimension, transaction, as_of=run_at, whole_rows=True
    )
    source_venues = source_rows[VENUE]
    source_teams = source_rows[TEAM]
    # Include deleted teams and venues in name lookups, as matches and players may reference them.
    stored_venues = dimensions.get_current_venues(transaction)
    deleted_venues = size_aware_join(
        stored_venues, source_venues, "venue_id", "left_anti"
    )
    deleted_teams = size_aware_join(
        transaction.read(DIM_TEAM), source_teams, "team_id", "left_anti"
    )
    venues = union_all([source_venues, deleted_venues]).select("venue_id", "venue_name")
    team_names = union_all([source_teams, deleted_teams]).select("team_id", "team_name")

    teams = dimensions.conform_teams(source_teams, venues)
    if delete_policy.honours(TEAM):
        inactive = deleted_teams.selectExpr(
            "team_id", "team_name", "city", "code", "false AS active"
        )
        teams = union_all([teams, inactive])
    players = dimensions.conform_players(
        source_rows[PLAYER], team_names, require_team=True
    )
    scheduled = source_rows[MATCH].filter("starts_at IS NOT NULL")
    period_struct = struct_of(PERIOD.fields)
    stored_periods = transaction.read(PERIODS).selectExpr(f"{period_struct} AS known")
    periods = size_aware_join(
        source_rows[PERIOD],
        stored_periods,
        expr(f"{period_struct} = known"),
        "left_anti",
    ).distinct()
    writers = {
        VENUE: partial(
            dimensions.merge_venues, transaction, source_venues, latest=source_venues
        ),
        TEAM: partial(merge, DIM_TEAM, teams),
        PLAYER: partial(merge, DIM_PLAYER, players),
        MATCH: partial(
            merge, DIM_MATCH, dimensions.conform_matches(scheduled, team_names, venues)
        ),
        PERIOD: partial(transaction.upsert, PERIODS, periods),
    }
    extend_time_dim = partial(dimensions.extend_time_dimension, transaction, scheduled)
    *changed_rows, _ = run_concurrently(
        transaction.spark, *writers.values(), extend_time_dim
    )
    return dict(zip(writers, changed_rows, strict=True))


def _find_fact_repairs(
    snapshot: Snapshot, source: Scoreboard, fact: Fact, delete_policy: DeletePolicy
) -> DataFrame:
    """Return the facts to be 'inserted', 'updated' or 'zeroed', with their corrected values."""
    values = struct_of(_FACT_VALUE_COLUMNS)
    source_facts = conform_plays(source.read(fact.source), fact).selectExpr(
        "id", f"{values} AS live"
    )
    stored_facts = conform_plays(get_current_facts(snapshot, fact), fact).selectExpr(
        "id", f"{values} AS stored"
    )
    is_zeroed = (
        "live IS NULL AND stored.measure <> 0"
        if delete_policy.honours(fact.source)
        else "false"
    )
    action = f"""CASE WHEN stored IS NULL THEN 'inserted'
                      WHEN {is_zeroed} THEN 'zeroed'
                      WHEN live <> stored THEN 'updated' END AS action"""
    return (
        source_facts.join(stored_facts, "id", "full")
        .selectExpr(
            f"'{fact.kind}' AS kind",
            "id",
            action,
            "inline(array(coalesce(live, stored)))",
        )
        .filter("action IS NOT NULL")
        .selectExpr(
            "* EXCEPT (measure)", "IF(action = 'zeroed', 0, measure) AS measure"
        )
    )
