"""JDBC reader for the live scoreboard database's source tables and CDC change tables."""

import threading
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoopmart.functions.times import timestamp, utc_now
from hoopmart.operators.changes import AFTER_UPDATE, INSERT
from hoopmart.operators.rows import union_all
from hoopmart.sources.catalog import (
    CHANGE_COLUMNS,
    FOUL,
    MATCH,
    PERIOD,
    PLAYER,
    SCORE,
    TEAM,
    VENUE,
    SourceTable,
)
from hoopmart.sources.files import create_empty_df
from hoopmart.sources.jdbc import Database, check_names
from hoopmart.sources.scoreboard import LsnByTable, TimeSpan
from hoopmart.sources.scratch import materialize


@dataclass(frozen=True)
class SourceNames:
    """Table and column names in the source database. Unmapped columns use their catalog name."""

    table: str
    columns: Mapping[str, str]


# Mappings from catalog names to the scoreboard application's table and column names.
_AUDIT_COLUMN_MAP = {"created_at": "FechaCrea", "updated_at": "FechaActualiza"}
_PLAY_COLUMN_MAP = {
    "match_id": "id_partido",
    "player_id": "id_jugador",
    "period_id": "id_cuarto",
    **_AUDIT_COLUMN_MAP,
}
APPLICATION_NAMES = {
    VENUE: SourceNames(
        "Localidades",
        {"venue_id": "id_Localidad", "venue_name": "Nombre", **_AUDIT_COLUMN_MAP},
    ),
    TEAM: SourceNames(
        "Equipos",
        {
            "team_id": "id_Equipo",
            "team_name": "Nombre",
            "venue_id": "id_Localidad",
            "city": "Ciudad",
            **_AUDIT_COLUMN_MAP,
        },
    ),
    PLAYER: SourceNames(
        "Jugadores",
        {
            "player_id": "id_Jugador",
            "first_name": "Nombre",
            "last_name": "Apellido",
            "jersey": "Numero_jugador",
            "age": "edad",
            "height": "altura",
            "nationality": "nacionalidad",
            "team_id": "id_Equipo",
            **_AUDIT_COLUMN_MAP,
        },
    ),
    MATCH: SourceNames(
        "Partidos",
        {
            "match_id": "id_Partido",
            "starts_at": "FechaHora",
            "home_team_id": "id_Local",
            "away_team_id": "id_Visitante",
            "venue_id": "id_Localidad",
            **_AUDIT_COLUMN_MAP,
        },
    ),
    PERIOD: SourceNames(
        "Cuartos",
        {
            "match_id": "id_partido",
            "period_id": "id_cuarto",
            "period_no": "nro_cuarto",
            "team_id": "id_equipo",
            **_AUDIT_COLUMN_MAP,
        },
    ),
    SCORE: SourceNames(
        "Anotacion", {**_PLAY_COLUMN_MAP, "points": "total_anotaciones"}
    ),
    FOUL: SourceNames("Falta", {**_PLAY_COLUMN_MAP, "foul_count": "total_falta"}),
}

# CDC metadata columns derived from a SQL Server change table. An update's before and after images
# share a command ID, so `seq` orders the after image immediately after the before image.
_CDC_METADATA_EXPRS = {
    "lsn": '"__$start_lsn"',
    "seq": f"""2 * "__$command_id"
               + CASE WHEN "__$operation" IN ({INSERT}, {AFTER_UPDATE}) THEN 1 ELSE 0 END""",
    "op": '"__$operation"',
    "commit_ts": "tran_end_time",
}


class ScoreboardDatabase:
    """Reader for the source tables in one database schema. The database clock must be in UTC.

    Create one instance per load. Each fetched table is cached as Parquet in the shared folder, so
    the load and any retried tasks see the same rows and the live database is read only once.
    """

    def __init__(
        self,
        database: Database,
        schema: str = "dbo",
        source_names: Mapping[SourceTable, SourceNames] = APPLICATION_NAMES,
    ) -> None:
        for names in source_names.values():
            check_names(schema, names.table, *names.columns.values())
        self._database = database
        self._schema = schema
        self._names = source_names
        self._fetched: dict[tuple, DataFrame] = {}
        self._fetching = {table: threading.Lock() for table in source_names}

    def read(self, table: SourceTable, span: TimeSpan | None = None) -> DataFrame:
        """Read a source table, pushing the optional `span` filter down to the database."""
        query = f"SELECT {self._renamed(table)} FROM {self._schema}.{self._names[table].table}"
        predicate = span.condition(self._database.timestamp) if span else None
        with self._fetching[table]:
            if (table, span) not in self._fetched:
                df = self._database.read_query(
                    query, table.columns, table.key[0], predicate
                )
                self._fetched[table, span] = materialize(df)
            return self._fetched[table, span]

    def oldest_position(self) -> bytes | None:
        """Return the LSN of the earliest transaction retained after CDC cleanup."""
        return self._database.first_value(
            "SELECT MIN(start_lsn) AS lsn FROM cdc.lsn_time_mapping"
        )

    def newest_position(self) -> bytes | None:
        """Return the LSN of the latest captured transaction."""
        return self._database.first_value(
            "SELECT MAX(start_lsn) AS lsn FROM cdc.lsn_time_mapping"
        )

    def changes_after(self, last_lsns: LsnByTable, end_lsn: bytes | None) -> DataFrame:
        """Read each given table's changes after its last LSN, up to and including `end_lsn`."""
        dfs = [create_empty_df(self._database.spark, CHANGE_COLUMNS)]
        if end_lsn:
            dfs += (
                self._changes_of(table, lsn, end_lsn)
                for table, lsn in last_lsns.items()
            )
        return union_all(dfs)

    def _changes_of(
        self, table: SourceTable, last_lsn: bytes | None, end_lsn: bytes
    ) -> DataFrame:
        metadata_sql = ", ".join(
            f"{expr} AS {name}" for name, expr in _CDC_METADATA_EXPRS.items()
        )
        query = f"""SELECT {metadata_sql}, {self._renamed(table)}
                    FROM cdc.{self._schema}_{self._names[table].table}_CT
                    JOIN cdc.lsn_time_mapping ON start_lsn = {_CDC_METADATA_EXPRS["lsn"]}"""
        bounds = ((">", last_lsn), ("<=", end_lsn))
        predicate = " AND ".join(
            f"lsn {operator} {self._database.binary(lsn)}"
            for operator, lsn in bounds
            if lsn
        )
        columns = {
            **{name: CHANGE_COLUMNS[name] for name in _CDC_METADATA_EXPRS},
            **table.columns,
        }
        return self._database.read_query(
            query, columns, table.key[0], predicate
        ).selectExpr(
            "*",
            f"'{table.name}' AS table_name",
            f"{timestamp(utc_now())} AS captured_at",
        )

    def _renamed(self, table: SourceTable) -> str:
        column_map = self._names[table].columns
        return ", ".join(
            f"{column_map.get(name, name)} AS {name}" for name in table.columns
        )
