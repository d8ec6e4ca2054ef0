"""Policies for applying source deletes to the warehouse. Rows are never hard-deleted."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from hoopmart.sources.catalog import FOUL, SCORE, TEAM, SourceTable
from hoopmart.sources.store import Snapshot, Transaction

_DELETES_METADATA_KEY = "honoured_deletes"


@dataclass(frozen=True)
class DeletePolicy:
    """Deletes are ignored by default. Teams can be marked inactive, and facts set to zero."""

    teams: Literal["ignore", "deactivate"] = "ignore"
    facts: Literal["ignore", "zero"] = "ignore"

    def __post_init__(self) -> None:
        if self.teams not in ("ignore", "deactivate") or self.facts not in (
            "ignore",
            "zero",
        ):
            raise ValueError(f"unknown choice in {self}")

    def honours(self, table: SourceTable) -> bool:
        """Return whether deletes from this table are applied."""
        if table is TEAM:
            return self.teams != "ignore"
        return table in (SCORE, FOUL) and self.facts != "ignore"

    def record(self, transaction: Transaction, tables: Iterable[SourceTable]) -> None:
        """Save each table's policy in commit metadata so batch loads preserve replicated deletes."""
        enabled_by_table = {table.name: self.honours(table) for table in tables}
        transaction.notes[_DELETES_METADATA_KEY] = {
            **transaction.notes.get(_DELETES_METADATA_KEY, {}),
            **enabled_by_table,
        }


IGNORE_DELETES = DeletePolicy()


def deletes_are_honoured(snapshot: Snapshot, table: SourceTable) -> bool:
    """Return whether deletes were enabled when the table was last replicated."""
    return snapshot.notes.get(_DELETES_METADATA_KEY, {}).get(table.name, False)
