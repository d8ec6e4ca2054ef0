"""Warehouse table definitions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from hoopmart.sources import catalog
from hoopmart.sources.catalog import SourceTable
from hoopmart.sources.table import Table


@dataclass(frozen=True, eq=False, kw_only=True)
class Dimension(Table):
    """A dimension table, upserted on its natural key and referenced by its surrogate key.

    A batch load resets `valid_from` when a `tracked` column changes. `insert_only` columns are
    never updated after the initial insert.
    """

    surrogate_key: str
    tracked: Sequence[str] = ()
    insert_only: Sequence[str] = ()


_VALIDITY_COLUMNS = {"valid_from": "timestamp_ntz", "valid_to": "timestamp_ntz"}

DIM_VENUE = Dimension(
    "dim_venue",
    {
        "venue_sk": "bigint",
        "venue_id": "bigint",
        "venue_name": "string",
        "city": "string",
        "country": "string",
        "is_current": "boolean",
    },
    key=["venue_id", "venue_name"],
    range_by="venue_id",
    surrogate_key="venue_sk",
)
DIM_TEAM = Dimension(
    "dim_team",
    {
        "team_sk": "bigint",
        "team_id": "bigint",
        "team_name": "string",
        "city": "string",
        "code": "string",
        "active": "boolean",
        **_VALIDITY_COLUMNS,
    },
    key=["team_id"],
    range_by="team_id",
    surrogate_key="team_sk",
    tracked=["team_name", "city", "code"],
)
DIM_PLAYER = Dimension(
    "dim_player",
    {
        "player_sk": "bigint",
        "player_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "jersey": "int",
        "court_position": "string",
        "age": "int",
        "height_cm": "int",
        "nationality": "string",
        "current_team": "string",
        **_VALIDITY_COLUMNS,
    },
    key=["player_id"],
    range_by="player_id",
    surrogate_key="player_sk",
    tracked=["first_name", "last_name", "jersey", "court_position", "current_team"],
)
# `match_month` is the month a match was originally scheduled in. Its facts stay in that month's
# partition permanently, so partition pruning still finds them after the match is rescheduled.
DIM_MATCH = Dimension(
    "dim_match",
    {
        "match_sk": "bigint",
        "match_id": "bigint",
        "starts_at": "timestamp_ntz",
        "home_team": "string",
        "away_team": "string",
        "venue": "string",
        "tournament": "string",
        "season": "string",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "match_month": "date",
        **_VALIDITY_COLUMNS,
    },
    key=["match_id"],
    range_by="match_id",
    surrogate_key="match_sk",
    insert_only=["match_month"],
)
DIM_TIME = Table(
    "dim_time",
    {
        "time_sk": "bigint",
        "second_ts": "timestamp_ntz",
        "calendar_date": "date",
        "year_no": "int",
        "month_no": "int",
        "day_no": "int",
        "quarter_no": "int",
        "hour_no": "int",
        "minute_no": "int",
        "second_no": "int",
        "month_name": "string",
        "day_name": "string",
    },
)

# Not part of the star schema: used to look up a replicated fact's team and period number.
PERIODS = Table(
    "periods", catalog.PERIOD.fields, catalog.PERIOD.key, range_by="match_id"
)
REJECTED_MATCH = Table(
    "rejected_match",
    {**catalog.MATCH.fields, "reason": "string"},
    key=["match_id"],
    range_by="match_id",
)

# Optional team and timestamp set explicitly on a fact, e.g. by loosely typed clients.
EXPLICIT_VALUE_COLUMNS = {"own_team_id": "bigint", "own_ts": "timestamp_ntz"}


@dataclass(frozen=True)
class Fact:
    """A play type and its loaded, pending and rejected tables."""

    source: SourceTable
    measure: str
    type_column: str

    @property
    def kind(self) -> str:
        """The play type: 'score' or 'foul'."""
        return self.source.name

    @cached_property
    def loaded(self) -> Table:
        """The fact table of the star schema.

        The layout supports lookups by match, time or id without a full scan. The two month columns
        differ only for the few facts with a rescheduled match or an explicit timestamp.
        """
        month_columns = {"match_month": "date", "event_month": "date"}
        columns = {**self._columns(), **month_columns}
        return Table(
            f"fact_{self.kind}",
            columns,
            ["id"],
            list(month_columns),
            "id",
            sort_by=["match_id"],
        )

    @cached_property
    def pending(self) -> Table:
        """The table of rows whose match or team has not arrived yet."""
        columns = {**self._columns(), "reason": "string"}
        return Table(f"pending_{self.kind}", columns, ["id"], range_by="id")

    @cached_property
    def rejected(self) -> Table:
        """The table of rows rejected for a null measure."""
        return Table(
            f"rejected_{self.kind}", self.pending.columns, ["id"], range_by="id"
        )

    @cached_property
    def unlinked(self) -> Table:
        """The table of loaded fact ids whose player is not in the warehouse yet."""
        columns = {"id": "bigint", "player_id": "bigint"}
        return Table(f"unlinked_{self.kind}", columns, ["id"], range_by="id")

    @property
    def tables(self) -> tuple[Table, Table, Table]:
        """The loaded, pending and rejected tables."""
        return self.loaded, self.pending, self.rejected

    def _columns(self) -> catalog.Columns:
        """Return the star schema columns, then the source ids needed to re-resolve a fact."""
        return {
            "id": "bigint",
            "match_sk": "bigint",
            "time_sk": "bigint",
            "team_sk": "bigint",
            "player_sk": "bigint",
            "period_no": "int",
            self.measure: "int",
            self.type_column: "string",
            "event_ts": "timestamp_ntz",
            "match_id": "bigint",
            "period_id": "bigint",
            "team_id": "bigint",
            "player_id": "bigint",
            "is_home_fallback": "boolean",
            **EXPLICIT_VALUE_COLUMNS,
        }


SCORES = Fact(catalog.SCORE, measure="points", type_column="shot_type")
FOULS = Fact(catalog.FOUL, measure="foul_count", type_column="foul_type")
FACTS = (SCORES, FOULS)
FACT_SOURCES = {fact.source: fact for fact in FACTS}


def change_log(name: str, columns: catalog.Columns) -> Table:
    """Define a table of distinct changes, partitioned by commit day and sorted by LSN."""
    log_columns = {**columns, "commit_day": "date"}
    return Table(name, log_columns, partition_by=["commit_day"], sort_by=["lsn"])


CONTROL_LOG = Table("control_log", catalog.CONTROL_COLUMNS)
RUN_LOG = Table(
    "cdc_metrics",
    {
        **catalog.METRIC_COLUMNS,
        "feed_lsn": "binary",
        "lag_seconds": "double",
        "pending_facts": "bigint",
    },
)
CHANGE_LOG = change_log("change_log", catalog.CHANGE_COLUMNS)
QUARANTINED_CHANGES = Table(
    "quarantined_changes", {**catalog.CHANGE_COLUMNS, "reason": "string"}
)

# The latest row image and latest delete of each replicated row. Both structs start with the log
# position, so later versions compare greater. `row_id` is the first column of the source key.
VERSION_COLUMNS = {
    name: data_type
    for name, data_type in catalog.CHANGE_COLUMNS.items()
    if name not in ("table_name", "op", "captured_at", *catalog.AUDIT_COLUMNS)
}
ROW_VERSIONS = Table(
    "row_versions",
    {
        "table_name": "string",
        "row_id": "bigint",
        "row_key": "string",
        **dict.fromkeys(
            ("image", "deletion"), f"struct<{catalog.to_ddl(VERSION_COLUMNS)}>"
        ),
    },
    key=["table_name", "row_id", "row_key"],
    partition_by=["table_name"],
    range_by="row_id",
)
# Replicated players and matches that reference a team or venue whose name has not arrived yet.
UNRESOLVED_NAME_TABLES = {
    table: Table(f"unnamed_{table.name}", {**table.fields, "names_missing": "int"})
    for table in (catalog.PLAYER, catalog.MATCH)
}

# Work the replicator defers when a table fails: its unapplied changes and, for scores and fouls,
# the keys of the teams, players, matches and periods whose facts still need to be re-resolved.
CHANGED_KEY_COLUMNS = {
    "table_name": "string",
    "match_id": "bigint",
    "period_id": "bigint",
    "team_id": "bigint",
    "player_id": "bigint",
}
DEFERRED_CHANGES = {
    table: Table(f"held_{table.name}", catalog.CHANGE_COLUMNS)
    for table in catalog.SOURCE_TABLES
}
DEFERRED_KEYS = {
    table: Table(f"held_{table.name}_keys", CHANGED_KEY_COLUMNS)
    for table in FACT_SOURCES
}

DIMENSION_TABLES = (DIM_VENUE, DIM_TEAM, DIM_PLAYER, DIM_MATCH, DIM_TIME)
PRIMARY_KEYS = {
    **{
        table: table.surrogate_key
        for table in (DIM_VENUE, DIM_TEAM, DIM_PLAYER, DIM_MATCH)
    },
    DIM_TIME: "time_sk",
    **{fact.loaded: "id" for fact in FACTS},
}
ALL_TABLES = (
    *DIMENSION_TABLES,
    PERIODS,
    REJECTED_MATCH,
    *SCORES.tables,
    *FOULS.tables,
    SCORES.unlinked,
    FOULS.unlinked,
    CONTROL_LOG,
    RUN_LOG,
    CHANGE_LOG,
    ROW_VERSIONS,
    *UNRESOLVED_NAME_TABLES.values(),
    QUARANTINED_CHANGES,
    *DEFERRED_CHANGES.values(),
    *DEFERRED_KEYS.values(),
)
