"""Incrementally maintain each player's point total from the change stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.operators.changes import IS_DELETE, IS_UPSERT, POSITION, as_inserts
from hoopmart.operators.merge import merge_increments, with_stored_row
from hoopmart.session import run_concurrently
from hoopmart.sources.catalog import SCORE
from hoopmart.sources.feed import is_complete, in_tables_sql
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.sources.scratch import scratch_space
from hoopmart.sources.table import Table
from hoopmart.streaming.job import StreamJob

_SCORE_IMAGE_EXPR = "struct(lsn, seq, player_id, points)"

# The latest row image and tombstone per score. Both structs start with the log position, so they
# sort in log order. A tombstone is kept even without an image, since the image may arrive late.
_SCORER_ENTRIES = Table(
    "scorer_entries",
    {
        "id": "bigint",
        "image": "struct<lsn:binary,seq:int,player_id:bigint,points:int>",
        "deletion": "struct<lsn:binary,seq:int>",
    },
    key=["id"],
    range_by="id",
)
SCORER_TOTALS = Table(
    "scorer_totals",
    {"player_id": "bigint", "scores": "bigint", "total_points": "bigint"},
    key=["player_id"],
    range_by="player_id",
)


class LiveScorers(StreamJob):
    """Totals scores per player. Updates retract the old value; deleted scores count as 0 points."""

    name = "live_scorers"

    def starting_tables(self, source: Scoreboard) -> dict[Table, DataFrame]:
        scores = as_inserts(source.read(SCORE).filter("points IS NOT NULL")).selectExpr(
            "id",
            f"{_SCORE_IMAGE_EXPR} AS image",
            f"CAST(NULL AS {_SCORER_ENTRIES.columns['deletion']}) AS deletion",
        )
        return {
            _SCORER_ENTRIES: scores,
            SCORER_TOTALS: _sum_player_deltas(scores.selectExpr("*", "1 AS sign")),
        }

    def narrow(self, changes: DataFrame) -> DataFrame:
        is_valid = (
            f"{IS_DELETE} AND id IS NOT NULL OR {IS_UPSERT} AND {is_complete(SCORE)}"
        )
        return changes.filter(f"{in_tables_sql([SCORE])} AND ({is_valid})").selectExpr(
            *POSITION, "table_name", "op", "captured_at", "id", "player_id", "points"
        )

    def apply(self, batch: DataFrame) -> None:
        """Retract each changed score's old value from the totals and add its new value."""
        latest = batch.groupBy("id").agg(
            expr(f"max({_SCORE_IMAGE_EXPR}) FILTER (WHERE {IS_UPSERT}) AS image"),
            expr(f"max(struct(lsn, seq)) FILTER (WHERE {IS_DELETE}) AS deletion"),
        )
        with self.store.transaction() as transaction, scratch_space(
            self.store.spark
        ) as materialize:
            scores = materialize(
                with_stored_row(
                    latest, transaction.read_for(_SCORER_ENTRIES, batch), ["id"]
                ).selectExpr(
                    "id",
                    "greatest(image, stored.image) AS image",
                    "greatest(deletion, stored.deletion) AS deletion",
                    "stored",
                )
            )
            deltas = _sum_player_deltas(
                scores.selectExpr("image", "deletion", "1 AS sign").union(
                    scores.selectExpr("stored.image", "stored.deletion", "-1")
                )
            )
            totals = merge_increments(
                transaction.read_for(SCORER_TOTALS, deltas), deltas, SCORER_TOTALS.key
            )
            run_concurrently(
                transaction.spark,
                partial(transaction.upsert, _SCORER_ENTRIES, scores),
                partial(
                    transaction.replace_keys,
                    SCORER_TOTALS,
                    deltas,
                    totals.filter("scores <> 0"),
                ),
            )

    def totals(self) -> DataFrame:
        """Return the score count and total points for each player with at least one score."""
        return self.store.read(SCORER_TOTALS)


def _sum_player_deltas(scores: DataFrame) -> DataFrame:
    """Sum score count and point deltas per player. `sign` is 1 to add a row, -1 to retract it."""
    points_expr = "IF(deletion > struct(image.lsn, image.seq), 0L, image.points)"
    return (
        scores.filter("image.player_id IS NOT NULL")
        .groupBy("image.player_id")
        .agg(
            expr("sum(sign) AS scores"),
            expr(f"sum(sign * {points_expr}) AS total_points"),
        )
    )
