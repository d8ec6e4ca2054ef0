"""Buffer early-arriving facts until their match arrives, and track their wait times."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.functions.times import timestamp
from hoopmart.operators.changes import INSERT, IS_UPSERT, POSITION
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.merge import merge_increments
from hoopmart.operators.rows import union_all
from hoopmart.session import run_concurrently
from hoopmart.sources.catalog import FOUL, MATCH, SCORE
from hoopmart.sources.feed import is_complete, in_tables_sql
from hoopmart.sources.scoreboard import Scoreboard
from hoopmart.sources.scratch import materialized
from hoopmart.sources.store import Snapshot
from hoopmart.sources.table import Table, collect_id_ranges
from hoopmart.streaming.job import StreamJob

_FACT_KEY = ["kind", "id"]
_FACT_COLUMNS = {
    "kind": "string",
    "id": "bigint",
    "lsn": "binary",
    "seq": "int",
    "match_id": "bigint",
    "arrived_at": "timestamp_ntz",
}
WAITING_FACTS = Table("waiting_facts", _FACT_COLUMNS, _FACT_KEY, range_by="id")
RELEASED_FACTS = Table("released_facts", _FACT_COLUMNS, _FACT_KEY, range_by="id")
_KNOWN_MATCHES = Table(
    "known_matches",
    {"match_id": "bigint", "known_at": "timestamp_ntz"},
    key=["match_id"],
    range_by="match_id",
)

_MIN_TIMESTAMP = timestamp("0001-01-01")


class EarlyFactBuffer(StreamJob):
    """Buffers each newly inserted fact until its match is known, then releases it once.

    Buffered facts never expire. If an id is inserted more than once, the first insert is kept.
    """

    name = "early_facts"

    def starting_tables(self, source: Scoreboard) -> dict[Table, DataFrame]:
        scheduled = source.read(MATCH).filter("starts_at IS NOT NULL")
        return {
            _KNOWN_MATCHES: scheduled.selectExpr(
                "match_id", f"{_MIN_TIMESTAMP} AS known_at"
            )
        }

    def narrow(self, changes: DataFrame) -> DataFrame:
        is_match = f"{in_tables_sql([MATCH])} AND {IS_UPSERT} AND {is_complete(MATCH)}"
        is_new_fact = (
            f"{in_tables_sql([SCORE, FOUL])} AND op = {INSERT} AND id IS NOT NULL"
        )
        return changes.filter(f"{is_match} OR {is_new_fact}").selectExpr(
            *POSITION, "table_name", "op", "captured_at", "id", "match_id", "starts_at"
        )

    def apply(self, batch: DataFrame) -> None:
        """Upsert the batch's matches, then release or buffer incoming and pending facts."""
        matches = batch.filter(in_tables_sql([MATCH])).selectExpr(
            "match_id", "captured_at AS known_at"
        )
        facts = batch.filter(in_tables_sql([SCORE, FOUL])).selectExpr(
            "table_name AS kind",
            "id",
            *POSITION,
            "match_id",
            "captured_at AS arrived_at",
        )
        with (
            self.store.transaction() as transaction,
            materialized(
                _get_release_candidates(transaction, facts, matches)
            ) as candidates,
        ):
            stored_matches = transaction.read_for(_KNOWN_MATCHES, matches)
            known_matches = merge_increments(
                stored_matches, matches, _KNOWN_MATCHES.key, {"known_at": "min"}
            )
            transaction.upsert(_KNOWN_MATCHES, known_matches)
            known_matches = transaction.read_for(_KNOWN_MATCHES, candidates)
            released, waiting = (
                lookup(candidates, Lookup(known_matches, ["match_id"], join_type))
                for join_type in ("left_semi", "left_anti")
            )
            run_concurrently(
                transaction.spark,
                partial(transaction.replace_keys, RELEASED_FACTS, candidates, released),
                partial(transaction.replace_keys, WAITING_FACTS, candidates, waiting),
            )

    def waits(self) -> DataFrame:
        """Return each fact's arrival and release times and `status` (direct, retried, pending)."""
        snapshot = self.store.snapshot()
        fact_columns = (*_FACT_KEY, "match_id", "arrived_at")
        released = lookup(
            snapshot.read(RELEASED_FACTS),
            Lookup(snapshot.read(_KNOWN_MATCHES), ["match_id"]),
        )
        return union_all(
            [
                released.selectExpr(
                    *fact_columns,
                    "greatest(arrived_at, known_at) AS released_at",
                    "IF(known_at <= arrived_at, 'direct', 'retried') AS status",
                ),
                snapshot.read(WAITING_FACTS).selectExpr(
                    *fact_columns, "'pending' AS status"
                ),
            ]
        )


def _get_release_candidates(
    snapshot: Snapshot, facts: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the first insert of each fact that the batch contains or may release."""
    id_ranges = collect_id_ranges(facts, "id")

    def read_matching(
        table: Table, keys_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        df = snapshot.read(table, id_ranges if join_keys == _FACT_KEY else None)
        df = df.selectExpr("*", f"'{table.name}' AS stored_in")
        return lookup(
            df,
            Lookup(
                keys_df.selectExpr(*join_keys),
                join_keys,
                "left_semi",
                may_be_hot=join_keys != _FACT_KEY,
            ),
        )

    versions = union_all(
        [
            facts,
            read_matching(RELEASED_FACTS, facts, _FACT_KEY),
            read_matching(WAITING_FACTS, facts, _FACT_KEY),
            read_matching(WAITING_FACTS, matches, ["match_id"]),
        ]
    )
    # Among duplicates of a change, the released row sorts first, so it is not released again.
    is_open_expr = f"stored_in IS DISTINCT FROM '{RELEASED_FACTS.name}' AS is_open"
    return (
        versions.groupBy(*_FACT_KEY)
        .agg(
            expr(
                f"min(struct(lsn, seq, {is_open_expr}, match_id, arrived_at)) AS first_insert"
            )
        )
        .filter("first_insert.is_open")
        .selectExpr(*_FACT_KEY, "first_insert.*")
    )
