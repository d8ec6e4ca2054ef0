"""Deduplicate an at-least-once change feed into a log that holds each change exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hoopmart.operators.changes import POSITION
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.sources.feed import lsn_literal
from hoopmart.sources.store import Transaction
from hoopmart.sources.table import Table
from hoopmart.streaming.job import StreamJob
from hoopmart.warehouse.tables import CHANGE_LOG


def read_duplicate_candidates(
    transaction: Transaction, log_table: Table, batch: DataFrame
) -> DataFrame:
    """Read the logged changes within the batch's commit days and LSN ranges.

    With partition pruning, a late change scans only its own day rather than every day since.
    """
    if not transaction.is_written(log_table):
        return transaction.read(log_table)
    by_day = batch.groupBy(expr("string(date(commit_ts))"))
    daily_ranges = by_day.agg(F.min("lsn"), F.max("lsn")).collect()
    predicates = (
        f"lsn BETWEEN {lsn_literal(low)} AND {lsn_literal(high)}"
        for _, low, high in daily_ranges
    )
    logged = transaction.read(
        log_table, {"commit_day": [day for day, _, _ in daily_ranges]}
    )
    return logged.filter(" OR ".join(predicates) or "false")


def append_new_changes(
    transaction: Transaction, log_table: Table, batch: DataFrame
) -> DataFrame:
    """Deduplicate the batch against a `change_log` table, then append and return the new rows."""
    logged_positions = read_duplicate_candidates(
        transaction, log_table, batch
    ).selectExpr(*POSITION)
    incoming = batch.selectExpr("*", "date(commit_ts) AS commit_day").selectExpr(
        *log_table.columns
    )
    new_changes = lookup(
        incoming.distinct(),
        Lookup(logged_positions, POSITION, "left_anti", may_be_hot=False),
    )
    return transaction.append(log_table, new_changes).drop("commit_day")


class ChangeArchive(StreamJob):
    """Archives each change once with its full row image, however late a duplicate arrives."""

    name = "archive"

    def apply(self, batch: DataFrame) -> None:
        with self.store.transaction() as transaction:
            append_new_changes(transaction, CHANGE_LOG, batch)

    def changes(self) -> DataFrame:
        """Return the archived changes."""
        return self.store.read(CHANGE_LOG).drop("commit_day")
