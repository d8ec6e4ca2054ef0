"""Incrementally maintain each match's score from the change stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.operators.changes import IS_UPSERT, POSITION, as_inserts, last_images
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.merge import merge_increments, with_stored_row
from hoopmart.operators.rows import union_all
from hoopmart.session import run_concurrently
from hoopmart.sources.catalog import MATCH, PERIOD, SCORE, SourceTable
from hoopmart.sources.feed import is_complete, in_tables_sql
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.sources.scratch import materialized
from hoopmart.sources.store import Snapshot, Transaction
from hoopmart.sources.table import PartitionFilter, Table, collect_id_ranges
from hoopmart.streaming.job import StreamJob
from hoopmart.warehouse.plays import PERIOD_KEY, deduplicate_periods

_TRACKED_TABLES = (MATCH, PERIOD, SCORE)

# The latest row per source key, with the log position of the change that produced it.
_STATE_TABLES = {
    table: Table(
        f"live_{table.name}",
        {**table.fields, "lsn": "binary", "seq": "int"},
        key=table.key,
        range_by=table.key[0],
    )
    for table in _TRACKED_TABLES
}
# `period_id` is wrapped in a struct so that scores with a null period still get a non-null key.
_PERIOD_POINTS = Table(
    "live_period_points",
    {"match_id": "bigint", "period": "struct<period_id:bigint>", "points": "bigint"},
    key=["match_id", "period"],
    range_by="match_id",
)
SCOREBOARD = Table(
    "live_scoreboard",
    {
        "match_id": "bigint",
        "starts_at": "timestamp_ntz",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "home_points": "bigint",
        "away_points": "bigint",
    },
    key=["match_id"],
    range_by="match_id",
)


class LiveScores(StreamJob):
    """Maintains the scoreboard from match, period and score changes, ignoring deletes.

    Points are aggregated by period, not by team. A correction therefore updates at most two
    totals, and a late period or a new home team reattributes totals without rereading scores.
    """

    name = "live_scores"

    def starting_tables(self, source: Scoreboard) -> dict[Table, DataFrame]:
        source_dfs = {table: source.read(table) for table in _TRACKED_TABLES}
        points = _sum_by_period(source_dfs[SCORE])
        return {
            **{
                _STATE_TABLES[table]: as_inserts(source_dfs[table])
                for table in _TRACKED_TABLES
            },
            _PERIOD_POINTS: points,
            SCOREBOARD: _build_scoreboard(
                source_dfs[MATCH], source_dfs[PERIOD], points
            ),
        }

    def narrow(self, changes: DataFrame) -> DataFrame:
        is_valid = " OR ".join(
            f"{in_tables_sql([table])} AND {is_complete(table)}"
            for table in _TRACKED_TABLES
        )
        columns = {column: None for table in _TRACKED_TABLES for column in table.fields}
        valid_upserts = changes.filter(f"{IS_UPSERT} AND ({is_valid})")
        return valid_upserts.selectExpr(
            *POSITION, "table_name", "op", "captured_at", *columns
        )

    def apply(self, batch: DataFrame) -> None:
        """Upsert newer rows, apply deltas to the period totals, and refresh the scoreboard."""
        with (
            self.store.transaction() as transaction,
            materialized(_get_newer_images(transaction, batch)) as updates,
        ):
            affected_matches = updates.selectExpr(
                "explode(array(match_id, old_match_id)) AS match_id"
            )
            partition_filter = collect_id_ranges(affected_matches.dropna(), "match_id")
            scores = updates.filter(in_tables_sql([SCORE]))
            deltas = scores.selectExpr(*PERIOD_KEY, "bigint(points) AS points").union(
                scores.selectExpr(
                    "old_match_id", "old_period_id", "-bigint(old_points)"
                )
            )
            stored_points = transaction.read(_PERIOD_POINTS, partition_filter)
            points = merge_increments(
                stored_points, _sum_by_period(deltas), _PERIOD_POINTS.key
            )
            run_concurrently(
                transaction.spark,
                partial(transaction.upsert, _PERIOD_POINTS, points),
                *(
                    partial(
                        transaction.upsert,
                        state_table,
                        updates.filter(in_tables_sql([table])),
                    )
                    for table, state_table in _STATE_TABLES.items()
                ),
            )
            _refresh_scoreboard(transaction, affected_matches, partition_filter)

    def scoreboard(self) -> DataFrame:
        """Return one row per scheduled match, with home and away points."""
        return self.store.read(SCOREBOARD)


def _get_newer_images(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """Return the batch's row images that are newer than the stored rows, with old score values."""
    partition_filter = collect_id_ranges(batch, "id", "match_id")

    def get_table_updates(table: SourceTable) -> DataFrame:
        changes = batch.filter(in_tables_sql([table])).selectExpr(
            "table_name", *POSITION, "op", *table.fields
        )
        images = last_images(changes, table.key)
        old_columns = (*PERIOD_KEY, "points") if table is SCORE else ()
        return (
            with_stored_row(
                images, snapshot.read(_STATE_TABLES[table], partition_filter), table.key
            )
            .filter("struct(lsn, seq) > struct(stored.lsn, stored.seq)")
            .selectExpr(
                "* EXCEPT (stored)",
                *(f"stored.{name} AS old_{name}" for name in old_columns),
            )
        )

    return union_all(map(get_table_updates, _TRACKED_TABLES))


def _sum_by_period(scores: DataFrame) -> DataFrame:
    return (
        scores.filter("match_id IS NOT NULL AND points IS NOT NULL")
        .groupBy(*PERIOD_KEY)
        .agg(expr("sum(points) AS points"))
        .selectExpr("match_id", "struct(period_id) AS period", "points")
    )


def _refresh_scoreboard(
    transaction: Transaction, matches: DataFrame, partition_filter: PartitionFilter
) -> None:
    """Recompute the scoreboard rows of the given matches from their period totals."""
    match_filter = Lookup(matches, ["match_id"], "left_semi")
    inputs = (_STATE_TABLES[MATCH], _STATE_TABLES[PERIOD], _PERIOD_POINTS)
    rows = _build_scoreboard(
        *(
            lookup(transaction.read(table, partition_filter), match_filter)
            for table in inputs
        )
    )
    transaction.upsert(SCOREBOARD, rows)


def _build_scoreboard(
    matches: DataFrame, periods: DataFrame, period_points: DataFrame
) -> DataFrame:
    team_points = (
        period_points.selectExpr("match_id", "period.period_id", "points")
        .join(deduplicate_periods(periods), list(PERIOD_KEY), "left")
        .groupBy("match_id", "team_id")
        .agg(expr("sum(points) AS points"))
    )
    points_template = (
        "coalesce(sum(points) FILTER (WHERE coalesce(team_id, home_team_id) = {}), 0)"
    )
    return (
        matches.filter("starts_at IS NOT NULL")
        .join(team_points, "match_id", "left")
        .groupBy("match_id", "starts_at", "home_team_id", "away_team_id")
        .agg(
            expr(f"{points_template.format('home_team_id')} AS home_points"),
            expr(f"{points_template.format('away_team_id')} AS away_points"),
        )
    )
