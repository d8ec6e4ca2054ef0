"""Map loosely typed client payloads to the warehouse schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.json_values import (
    as_integer,
    as_local_time,
    as_text,
    first_non_empty,
    parse_json_objects,
    extract_single_object,
)
from hoopmart.sources.scratch import materialized
from hoopmart.sources.store import Store
from hoopmart.sources.table import Table

FieldAliases = Mapping[str, Sequence[str]]

# Field mappings: the JSON keys that clients use for each value, in order of precedence.
DIMENSION_KEYS: FieldAliases = {
    "venue": ["id_Localidad"],
    "team": ["id_Equipo", "id_equipo"],
    "player": ["id_Jugador", "id_jugador"],
}
DIMENSION_COLUMNS: FieldAliases = {
    "entity_name": ["Nombre", "nombre"],
    "last_name": ["Apellido", "apellido"],
    "city": ["Ciudad", "ciudad"],
    "jersey": ["Numero_jugador", "numero"],
    "age": ["edad"],
    "height_cm": ["altura", "estatura_cm"],
    "nationality": ["nacionalidad"],
}
MATCH_COLUMNS: FieldAliases = {
    "match_id": ["id_Partido", "id_partido"],
    "home_team_id": ["id_Local"],
    "away_team_id": ["id_Visitante"],
    "venue_id": ["id_Localidad"],
}
FACT_COLUMNS: FieldAliases = {
    "id": ["id"],
    "match_id": ["id_partido"],
    "team_id": ["id_Equipo", "id_equipo"],
    "player_id": ["id_jugador"],
    "period_ref": ["id_cuarto", "nro_cuarto"],
}
FACT_MEASURES: FieldAliases = {"score": ["total_anotaciones"], "foul": ["total_falta"]}
TIME_KEYS = ["FechaHora", "fecha_hora", "ts_evento"]

TEXT_COLUMNS = frozenset({"entity_name", "last_name", "city", "nationality"})

# Defaults used only when the measure key is absent from the payload.
DEFAULT_MEASURES = {"foul": 1}


def conform_dimension_payloads(
    payloads: DataFrame,
    keys: FieldAliases = DIMENSION_KEYS,
    columns: FieldAliases = DIMENSION_COLUMNS,
) -> DataFrame:
    """Return typed venues, teams and players, each with its `status` and original `payload`.

    A payload is 'malformed' if it is not a JSON object, and 'rejected' if it lacks a key or name.
    """
    raw_exprs = {
        "natural_key": _case_by_table_expr(keys),
        **{
            column: first_non_empty("fields", aliases)
            for column, aliases in columns.items()
        },
    }
    casts = {
        column: (
            as_text(column) if column in TEXT_COLUMNS else as_integer(column, "drop")
        )
        for column in raw_exprs
    }
    return _conform(
        _parse(payloads, list(keys)), raw_exprs, casts, ["natural_key", "entity_name"]
    )


def conform_match_payloads(
    payloads: DataFrame, columns: FieldAliases = MATCH_COLUMNS
) -> DataFrame:
    """Return typed matches, each with its UTC start time, `status` and original `payload`.

    A payload is 'rejected' if it lacks an id or a valid timestamp in a supported time zone.
    """
    aliases = {**columns, "starts_at": TIME_KEYS}
    raw_exprs = {
        column: first_non_empty("fields", keys) for column, keys in aliases.items()
    }
    casts = {column: as_integer(column, "drop") for column in columns}
    casts["starts_at"] = _to_utc_expr("starts_at")
    return _conform(
        _parse_with_zone(payloads, ["match"]),
        raw_exprs,
        casts,
        ["match_id", "starts_at"],
    )


def conform_fact_payloads(
    payloads: DataFrame,
    measures: FieldAliases = FACT_MEASURES,
    columns: FieldAliases = FACT_COLUMNS,
    *,
    with_time: bool = False,
) -> DataFrame:
    """Return typed scores and fouls, each with its `status` and original `payload`.

    Invalid numbers become null. A payload is 'rejected' if it lacks an id, a match or a measure.
    `with_time` adds `own_ts` in UTC, which is null without a valid timestamp in a supported zone.
    """
    default_cases = (
        f"""WHEN table_name = '{table}'
             AND NOT arrays_overlap(map_keys(fields),
                                    array({", ".join(map(repr, measures[table]))}))
            THEN CAST({default} AS variant)"""
        for table, default in DEFAULT_MEASURES.items()
        if table in measures
    )
    raw_exprs = {
        **{
            column: first_non_empty("fields", aliases)
            for column, aliases in columns.items()
        },
        "measure": f"""CASE WHEN fields IS NULL THEN NULL {" ".join(default_cases)}
                            ELSE {_case_by_table_expr(measures)} END""",
    }
    casts = {column: as_integer(column, "nearest") for column in raw_exprs}
    if with_time:
        raw_exprs["own_ts"], casts["own_ts"] = first_non_empty(
            "fields", TIME_KEYS
        ), _to_utc_expr("own_ts")
    parse = _parse_with_zone if with_time else _parse
    return _conform(
        parse(payloads, list(measures)), raw_exprs, casts, ["id", "match_id", "measure"]
    )


def times_in_utc(payloads: DataFrame) -> DataFrame:
    """Return the local and UTC timestamps of each match and fact payload, with a `status`.

    A local time in a DST gap or overlap uses the offset in effect before the transition.
    """
    return (
        _parse_with_zone(payloads, ["match", "score", "foul"])
        .selectExpr(
            "payload_id", "zone", f"{first_non_empty('fields', TIME_KEYS)} AS sent"
        )
        .selectExpr("payload_id", "zone", f"{as_local_time('sent')} AS local_ts")
        .selectExpr(
            "payload_id",
            "local_ts",
            "convert_timezone(zone, 'UTC', local_ts) AS utc_ts",
            """CASE WHEN local_ts IS NULL THEN 'bad_time'
                    WHEN zone IS NULL THEN 'bad_zone'
                    ELSE 'ok' END AS status""",
        )
    )


def store_payloads(store: Store, name: str, conformed: DataFrame) -> DataFrame:
    """Upsert valid payloads into `name`, quarantine the rest, and return both tables' rows."""
    quarantine = Table.like(
        f"quarantined_{name}", conformed, ["payload_id"], "payload_id"
    )
    accepted = Table.like(name, conformed.drop("payload"), ["payload_id"], "payload_id")
    with store.transaction() as transaction, materialized(conformed) as df:
        transaction.upsert(accepted, df.filter("status = 'ok'"))
        transaction.upsert(quarantine, df.filter("status <> 'ok'"))
    return transaction.read(accepted).unionByName(
        transaction.read(quarantine).drop("payload")
    )


def _parse(
    payloads: DataFrame, tables: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Deduplicate and parse the tables' payloads. `fields` is null for any non-object payload."""
    return (
        payloads.filter(f"table_name IN ({', '.join(map(repr, tables))})")
        .selectExpr("payload_id", "table_name", "payload", *extra_columns)
        .distinct()
        .selectExpr("*", f"{parse_json_objects('payload')} AS documents")
        .selectExpr(
            "* EXCEPT (documents)", f"{extract_single_object('documents')} AS fields"
        )
    )


def _parse_with_zone(payloads: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Parse payloads and add their time `zone`: UTC if unspecified, null if unsupported."""
    supported = ", ".join(map(repr, _get_supported_time_zones(payloads.sparkSession)))
    zone = f"CASE WHEN tz_name IS NULL THEN 'UTC' WHEN tz_name IN ({supported}) THEN tz_name END"
    return _parse(payloads, tables, f"{zone} AS zone")


def _to_utc_expr(value: str) -> str:
    return f"convert_timezone(zone, 'UTC', {as_local_time(value)})"


def _case_by_table_expr(aliases: FieldAliases) -> str:
    cases = (
        f"WHEN '{table}' THEN {first_non_empty('fields', keys)}"
        for table, keys in aliases.items()
    )
    return f"CASE table_name {' '.join(cases)} END"


def _conform(
    parsed: DataFrame,
    raw_exprs: Mapping[str, str],
    casts: Mapping[str, str],
    required: Sequence[str],
) -> DataFrame:
    """Extract fields with `raw_exprs`, convert their types with `casts`, and add the status."""
    input_columns = parsed.columns
    status = f"""CASE WHEN fields IS NULL THEN 'malformed'
                      WHEN {" OR ".join(f"{column} IS NULL" for column in required)} THEN 'rejected'
                      ELSE 'ok' END AS status"""
    return (
        parsed.selectExpr(
            *input_columns,
            *(f"{expr} AS {column}" for column, expr in raw_exprs.items()),
        )
        .selectExpr(
            *input_columns, *(f"{expr} AS {column}" for column, expr in casts.items())
        )
        .selectExpr("payload_id", "table_name", *casts, status, "payload")
    )


def _get_supported_time_zones(spark: SparkSession) -> list[str]:
    """Return the IANA zones that Spark can convert from. Spark raises an error for other names."""
    java = spark._jvm.java
    listed = java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()).split()
    # Java accepts these IANA names without listing them.
    unlisted = ["EST", "GMT+0", "GMT-0", "HST", "MST"]
    return sorted(zone for zone in listed + unlisted if not zone.startswith("SystemV/"))
