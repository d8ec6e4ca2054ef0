"""Streaming jobs that monitor the change feed's volume per pass and capture lag per hour."""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, window

from hoopmart.functions.times import truncate_to_month, truncate_to_hour
from hoopmart.operators.changes import IS_DELETE, IS_UPSERT
from hoopmart.operators.merge import merge_increments
from hoopmart.sources.catalog import CHANGE_COLUMNS, IMAGE_COLUMNS
from hoopmart.sources.feed import CAPTURE_LAG
from hoopmart.sources.table import Table
from hoopmart.streaming.archive import append_new_changes
from hoopmart.streaming.job import PASS_INTERVAL, StreamJob
from hoopmart.warehouse.control import LAG_ALERT_SECONDS, LAG_TARGET_SECONDS
from hoopmart.warehouse.tables import change_log

_CDC_METADATA_COLUMNS = {
    name: dtype for name, dtype in CHANGE_COLUMNS.items() if name not in IMAGE_COLUMNS
}


class _Monitor(StreamJob):
    """Merges each batch's new changes into running totals, partitioned by month of `dated_by`."""

    totals: Table
    dated_by: str
    combine: Mapping[str, str]

    @abstractmethod
    def summarize(self, changes: DataFrame) -> DataFrame:
        """Aggregate deduplicated changes into rows matching the `totals` schema."""

    def narrow(self, changes: DataFrame) -> DataFrame:
        return changes.selectExpr(*_CDC_METADATA_COLUMNS)

    def apply(self, batch: DataFrame) -> None:
        with self.store.transaction() as transaction:
            new_changes = append_new_changes(
                transaction,
                change_log(f"{self.name}_seen", _CDC_METADATA_COLUMNS),
                batch,
            )
            with_month = new_changes.selectExpr(
                "*", f"{truncate_to_month(self.dated_by)} AS month"
            )
            stored = transaction.read_for(self.totals, with_month)
            updated = merge_increments(
                stored, self.summarize(with_month), self.totals.key, self.combine
            )
            transaction.upsert(self.totals, updated)


class PassMonitor(_Monitor):
    """Tracks the LSN range and rows read, applied and deleted per table and 15-second pass."""

    name = "pass_metrics"
    totals = Table(
        name,
        {
            "month": "date",
            "table_name": "string",
            "window_start": "timestamp_ntz",
            "from_lsn": "binary",
            "to_lsn": "binary",
            "rows_read": "bigint",
            "rows_applied": "bigint",
            "rows_deleted": "bigint",
        },
        key=["month", "table_name", "window_start"],
        partition_by=["month"],
    )
    dated_by = "captured_at"
    combine = {"from_lsn": "min", "to_lsn": "max"}

    def summarize(self, changes: DataFrame) -> DataFrame:
        pass_metrics = changes.groupBy(
            "month", "table_name", window("captured_at", PASS_INTERVAL)
        ).agg(
            expr("min(lsn) AS from_lsn"),
            expr("max(lsn) AS to_lsn"),
            expr("count(*) AS rows_read"),
            expr(f"count_if({IS_UPSERT}) AS rows_applied"),
            expr(f"count_if({IS_DELETE}) AS rows_deleted"),
        )
        return pass_metrics.selectExpr(
            "* EXCEPT (window)", "window.start AS window_start"
        )

    def metrics(self) -> DataFrame:
        """Return the stored metrics with LSNs formatted as hex strings."""
        hex_columns = {column: F.hex(column) for column in ("from_lsn", "to_lsn")}
        return self.store.read(self.totals).drop("month").withColumns(hex_columns)


class LagMonitor(_Monitor):
    """Tracks commit-to-capture lag per table and commit hour."""

    name = "hourly_lag"
    totals = Table(
        name,
        {
            "month": "date",
            "table_name": "string",
            "hour_start": "timestamp_ntz",
            "changes": "bigint",
            "total_lag": "decimal(38,6)",
            "max_lag": "decimal(18,6)",
            "late_changes": "bigint",
        },
        key=["month", "table_name", "hour_start"],
        partition_by=["month"],
    )
    dated_by = "commit_ts"
    combine = {"max_lag": "max"}

    def summarize(self, changes: DataFrame) -> DataFrame:
        lags = changes.selectExpr(
            "*",
            f"{truncate_to_hour('commit_ts')} AS hour_start",
            f"{CAPTURE_LAG} AS lag",
        )
        return lags.groupBy("month", "table_name", "hour_start").agg(
            expr("count(*) AS changes"),
            expr("sum(lag) AS total_lag"),
            expr("max(lag) AS max_lag"),
            expr(f"count_if(lag > {LAG_ALERT_SECONDS}) AS late_changes"),
        )

    def lags(self) -> DataFrame:
        """Return hourly lag metrics per table, with a `status` of 'alert', 'slow' or 'ok'."""
        return self.store.read(self.totals).selectExpr(
            "table_name",
            "hour_start",
            "changes",
            "double(total_lag) / changes AS avg_lag_seconds",
            "double(max_lag) AS max_lag_seconds",
            "late_changes",
            f"""CASE WHEN late_changes > 0 THEN 'alert'
                     WHEN total_lag >= {LAG_TARGET_SECONDS} * changes THEN 'slow'
                     ELSE 'ok' END AS status""",
        )
