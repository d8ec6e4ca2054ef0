"""Schema definitions for the scoreboard database, its CDC feed and the operational logs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


AUDIT_COLUMNS = {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A table in the scoreboard database.

    `required` names the column that must be populated for a change to be replicated.
    """

    name: str
    key: tuple[str, ...]
    fields: Columns
    required: str | None = None

    @property
    def columns(self) -> Columns:
        """The table's own fields followed by its audit columns."""
        return {**self.fields, **AUDIT_COLUMNS}


VENUE = SourceTable(
    "venue",
    key=("venue_id",),
    fields={"venue_id": "bigint", "venue_name": "string"},
    required="venue_name",
)
TEAM = SourceTable(
    "team",
    key=("team_id",),
    fields={
        "team_id": "bigint",
        "team_name": "string",
        "venue_id": "bigint",
        "city": "string",
    },
    required="team_name",
)
PLAYER = SourceTable(
    "player",
    key=("player_id",),
    fields={
        "player_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "jersey": "int",
        "age": "int",
        "height": "decimal(5,2)",
        "nationality": "string",
        "team_id": "bigint",
    },
    required="first_name",
)
MATCH = SourceTable(
    "match",
    key=("match_id",),
    fields={
        "match_id": "bigint",
        "starts_at": "timestamp_ntz",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "venue_id": "bigint",
    },
    required="starts_at",
)
PERIOD = SourceTable(
    "period",
    key=("match_id", "period_id", "team_id"),
    fields={
        "match_id": "bigint",
        "period_id": "bigint",
        "period_no": "int",
        "team_id": "bigint",
    },
)
_PLAY_COLUMNS = {
    "id": "bigint",
    "match_id": "bigint",
    "player_id": "bigint",
    "period_id": "bigint",
}
SCORE = SourceTable(
    "score", key=("id",), fields={**_PLAY_COLUMNS, "points": "int"}, required="points"
)
FOUL = SourceTable(
    "foul",
    key=("id",),
    fields={**_PLAY_COLUMNS, "foul_count": "int"},
    required="foul_count",
)

# Changes are applied in this dependency order: each table follows the tables it references.
SOURCE_TABLES = (VENUE, TEAM, PLAYER, MATCH, PERIOD, SCORE, FOUL)
TABLE_NAMES = tuple(table.name for table in SOURCE_TABLES)

# All seven tables share one feed; columns that don't belong to a change's table are null.
IMAGE_COLUMNS = {
    **{
        name: data_type
        for table in SOURCE_TABLES
        for name, data_type in table.fields.items()
    },
    **AUDIT_COLUMNS,
}
CHANGE_COLUMNS = {
    "lsn": "binary",
    "seq": "int",
    "table_name": "string",
    "op": "int",
    "commit_ts": "timestamp_ntz",
    "captured_at": "timestamp_ntz",
    **IMAGE_COLUMNS,
}
PAYLOAD_COLUMNS = {
    "payload_id": "bigint",
    "table_name": "string",
    "payload": "string",
    "tz_name": "string",
    "received_at": "timestamp_ntz",
}
CONTROL_COLUMNS = {
    "id": "bigint",
    "process_name": "string",
    "last_run_ts": "timestamp_ntz",
    "last_lsn": "binary",
    "processed": "bigint",
    "note": "string",
}
METRIC_COLUMNS = {
    "id": "bigint",
    "run_at": "timestamp_ntz",
    "table_name": "string",
    "from_lsn": "binary",
    "to_lsn": "binary",
    "rows_read": "bigint",
    "rows_applied": "bigint",
    "status": "string",
    "message": "string",
}
CACHE_COLUMNS = {
    "cache_key": "string",
    "stored_at": "timestamp_ntz",
    "size_bytes": "bigint",
}


def resolve_source_tables(names: Iterable[str]) -> tuple[SourceTable, ...]:
    """Return the named source tables in dependency order.

    Raise `ValueError` if `names` is empty or contains an unknown table.
    """
    requested = set(names)
    if not requested:
        raise ValueError(f"name at least one table of {', '.join(TABLE_NAMES)}")
    if unknown := requested.difference(TABLE_NAMES):
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
    return tuple(table for table in SOURCE_TABLES if table.name in requested)
