"""The append-only control log. The latest row for each process is its checkpoint."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from hoopmart.functions.times import to_datetime
from hoopmart.operators.rows import get_latest_by_key, union_all
from hoopmart.sources.catalog import TABLE_NAMES, SourceTable
from hoopmart.sources.files import create_literal_df
from hoopmart.sources.store import Snapshot, Store, Transaction
from hoopmart.sources.table import Table
from hoopmart.warehouse.tables import CONTROL_LOG

BATCH_PROCESS = "main"
PROCESSES = (BATCH_PROCESS, *TABLE_NAMES)
_PROCESS_LIST = ", ".join(map(repr, PROCESSES))
_CHECKPOINTS_METADATA_KEY = "checkpoints"

# Replicator service levels: poll interval, target average lag, lag alert threshold, and the length
# at which logged error messages are truncated.
POLL_INTERVAL_SECONDS = 15
LAG_TARGET_SECONDS = 60
LAG_ALERT_SECONDS = 300
MAX_MESSAGE_LENGTH = 800


def get_latest_checkpoints(control_log: DataFrame) -> DataFrame:
    """Return the latest row for each process, even if it rewinds or clears the checkpoint.

    The batch load and each replicated table get a row of nulls if they have no entry yet.
    """
    expected_processes = control_log.sparkSession.sql(
        f"SELECT explode(array({_PROCESS_LIST})) AS process_name"
    )
    return get_latest_by_key(
        union_all([expected_processes, control_log]), ["process_name"], ["id"]
    )


@dataclass(frozen=True)
class Checkpoints:
    """The batch load's `watermark`, each table's last LSN, and the next control log id."""

    watermark: datetime | None = None
    positions: Mapping[str, bytes | None] = field(default_factory=dict)
    next_id: int = 1

    @classmethod
    def of_log(cls, control_log: DataFrame) -> "Checkpoints":
        """Build checkpoints from a control log, collecting at most nine rows.

        Unknown processes are grouped together, since only their maximum id is needed.
        """
        process_sql = (
            f"IF(process_name IN ({_PROCESS_LIST}), process_name, NULL) AS process_name"
        )
        log = control_log.selectExpr(process_sql, "id", "last_run_ts", "last_lsn")
        latest_rows = get_latest_by_key(log, ["process_name"], ["id"]).collect()
        return cls().after([row.asDict() for row in latest_rows])

    @classmethod
    def of_warehouse(cls, snapshot: Snapshot) -> "Checkpoints":
        """Read checkpoints from the metadata committed with the control log, avoiding a log scan."""
        if not (metadata := snapshot.notes.get(_CHECKPOINTS_METADATA_KEY)):
            return cls()
        positions = {
            name: bytes.fromhex(lsn) for name, lsn in metadata["positions"].items()
        }
        return cls(
            metadata["watermark"] and to_datetime(metadata["watermark"]),
            positions,
            metadata["next_id"],
        )

    def position(self, table: SourceTable) -> bytes | None:
        """Return the LSN up to which the table has been replicated."""
        return self.positions.get(table.name) or None

    def after(self, entries: Sequence[Mapping[str, Any]]) -> "Checkpoints":
        """Return the checkpoints updated with `entries`. Expects at most one entry per process."""
        by_process = {entry["process_name"]: entry for entry in entries}
        watermark = by_process.get(BATCH_PROCESS, {"last_run_ts": self.watermark})[
            "last_run_ts"
        ]
        positions = {
            name: by_process[name]["last_lsn"]
            for name in by_process.keys() & TABLE_NAMES
        }
        next_id = max([self.next_id, *(entry["id"] + 1 for entry in entries)])
        return Checkpoints(watermark, {**self.positions, **positions}, next_id)

    def save(self, transaction: Transaction) -> None:
        """Write these checkpoints to the transaction's commit metadata."""
        transaction.notes[_CHECKPOINTS_METADATA_KEY] = {
            "watermark": self.watermark and self.watermark.isoformat(),
            "positions": {
                name: lsn.hex() for name, lsn in self.positions.items() if lsn
            },
            "next_id": self.next_id,
        }


def append_log(
    transaction: Transaction, log: Table, rows: Sequence[Mapping[str, Any]]
) -> None:
    """Append a small number of rows to a log table."""
    transaction.append(log, create_literal_df(transaction.spark, log.columns, rows))


def log_positions(
    transaction: Transaction, entries: Sequence[Mapping[str, Any]]
) -> None:
    """Append entries to the control log and update the corresponding checkpoints."""
    append_log(transaction, CONTROL_LOG, entries)
    Checkpoints.of_warehouse(transaction).after(entries).save(transaction)


def reset_checkpoint(
    warehouse: Store, table: SourceTable, lsn: bytes | None = None
) -> None:
    """Reset polling to resume after `lsn` or, by default, from the oldest retained change."""

    def reset(transaction: Transaction) -> None:
        entry_id = Checkpoints.of_warehouse(transaction).next_id
        entry = {
            "id": entry_id,
            "process_name": table.name,
            "last_lsn": lsn,
            "note": "RESET",
        }
        log_positions(transaction, [entry])

    warehouse.update(reset)


def import_control_log(warehouse: Store, control_log: DataFrame) -> None:
    """Overwrite the control log with an existing one so that loads resume from its checkpoints."""
    with warehouse.transaction() as transaction:
        transaction.replace(CONTROL_LOG, control_log)
        Checkpoints.of_log(control_log).save(transaction)
