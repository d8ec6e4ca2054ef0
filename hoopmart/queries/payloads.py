"""Queries that parse and conform loosely typed client payloads."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.rows import union_all
from hoopmart.plans import payloads
from hoopmart.plans.payload_load import load_payloads, build_typed_facts
from hoopmart.queries.inputs import (
    FEED_ENDS_AT,
    build_loaded_warehouse,
    create_scratch_store,
)
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.sources.scratch import materialize, materialized
from hoopmart.warehouse.facts import get_current_facts
from hoopmart.warehouse.plays import conform_plays
from hoopmart.warehouse.tables import DIM_TEAM, FACTS, Fact

_PARSED_PAYLOADS_CTE = """
WITH parsed AS (
    SELECT DISTINCT payload_id, table_name, tz_name,
           CASE WHEN NOT json_valid(payload) THEN NULL
                WHEN json_type(payload) = 'OBJECT' THEN payload END AS fields
    FROM raw_payloads
)"""


def _coalesce_keys_sql(*keys: str) -> str:
    value_exprs = (
        f"""nullif(nullif((fields -> '{key}')::TEXT, 'null'), '""')""" for key in keys
    )
    return f"coalesce({', '.join(value_exprs)})"


def _text_sql(*keys: str) -> str:
    value = _coalesce_keys_sql(*keys)
    return f"if(json_type({value}) = 'VARCHAR', {value} ->> '$', NULL)"


def _integer_sql(rounding_func: str, *keys: str) -> str:
    text = f"({_coalesce_keys_sql(*keys)} ->> '$')"
    is_decimal = rf"regexp_full_match({text}, ' *[+-]?[0-9]+(\.[0-9]+)? *')"
    number = f"try_cast(trim({text}) AS DECIMAL(38, 18))"
    return f"if({is_decimal}, try_cast({rounding_func}({number}) AS BIGINT), NULL)"


def conform_dim_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the venue, team and player payloads, quarantine invalid ones, and return all rows.

    Clients use inconsistent key names and send numbers as strings. A payload is 'malformed' if it
    is not a JSON object, and 'rejected' if its id or name is missing.
    """
    conformed = payloads.conform_dimension_payloads(
        ScoreboardFolder(spark, data_dir).payloads()
    )
    return payloads.store_payloads(
        create_scratch_store(spark, "payloads"), "dimension_payloads", conformed
    )


CONFORM_DIM_PAYLOADS_SQL = f"""{_PARSED_PAYLOADS_CTE}
SELECT payload_id, table_name,
       CASE table_name WHEN 'venue' THEN {_integer_sql("trunc", "id_Localidad")}
                       WHEN 'team' THEN {_integer_sql("trunc", "id_Equipo", "id_equipo")}
                       ELSE {_integer_sql("trunc", "id_Jugador", "id_jugador")} END AS natural_key,
       {_text_sql("Nombre", "nombre")} AS entity_name,
       {_text_sql("Apellido", "apellido")} AS last_name,
       {_text_sql("Ciudad", "ciudad")} AS city,
       {_integer_sql("trunc", "Numero_jugador", "numero")} AS jersey,
       {_integer_sql("trunc", "edad")} AS age,
       {_integer_sql("trunc", "altura", "estatura_cm")} AS height_cm,
       {_text_sql("nacionalidad")} AS nationality,
       CASE WHEN fields IS NULL THEN 'malformed'
            WHEN natural_key IS NULL OR entity_name IS NULL THEN 'rejected' ELSE 'ok' END AS status
FROM parsed WHERE table_name IN ('venue', 'team', 'player')
"""


def conform_match_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the match payloads, quarantine invalid ones, and return all rows.

    The start time is required, so a match is 'rejected' if that time can't be converted to UTC.
    """
    conformed = payloads.conform_match_payloads(
        ScoreboardFolder(spark, data_dir).payloads()
    )
    return payloads.store_payloads(
        create_scratch_store(spark, "payloads"), "match_payloads", conformed
    )


def conform_fact_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the score and foul payloads, quarantine invalid ones, and return all rows.

    An invalid number becomes null instead of failing the job, and a missing foul count defaults to
    1. A payload is 'rejected' if its id, match id or measure is missing.
    """
    conformed = payloads.conform_fact_payloads(
        ScoreboardFolder(spark, data_dir).payloads()
    )
    return payloads.store_payloads(
        create_scratch_store(spark, "payloads"), "fact_payloads", conformed
    )


CONFORM_FACT_PAYLOADS_SQL = f"""{_PARSED_PAYLOADS_CTE}
SELECT payload_id, table_name,
       {_integer_sql("round", "id")} AS id,
       {_integer_sql("round", "id_partido")} AS match_id,
       {_integer_sql("round", "id_Equipo", "id_equipo")} AS team_id,
       {_integer_sql("round", "id_jugador")} AS player_id,
       {_integer_sql("round", "id_cuarto", "nro_cuarto")} AS period_ref,
       CASE WHEN table_name = 'score' THEN {_integer_sql("round", "total_anotaciones")}
            WHEN NOT json_exists(fields, 'total_falta') THEN 1
            ELSE {_integer_sql("round", "total_falta")} END AS measure,
       CASE WHEN fields IS NULL THEN 'malformed'
            WHEN id IS NULL OR match_id IS NULL OR measure IS NULL THEN 'rejected'
            ELSE 'ok' END AS status
FROM parsed WHERE table_name IN ('score', 'foul')
"""


def normalize_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each match and fact payload's timestamp from the sender's time zone to UTC.

    The warehouse stores all timestamps in UTC. An invalid timestamp or unknown time zone yields
    null, with a status that identifies the cause.
    """
    return payloads.times_in_utc(ScoreboardFolder(spark, data_dir).payloads())


def warehouse_payload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot, apply the payloads, and return the stored facts that came from them.

    This is the ingestion path for clients that bypass the scoreboard database. A team and
    timestamp supplied in a fact payload are preserved.
    """
    raw_payloads = ScoreboardFolder(spark, data_dir).payloads()
    warehouse = build_loaded_warehouse(spark, data_dir)
    load_payloads(raw_payloads, warehouse, FEED_ENDS_AT)
    snapshot = warehouse.snapshot()
    resolved_columns = ("team_id", "period_no", "player_sk", "event_ts", "status")
    team_lookup = Lookup(
        snapshot.read(DIM_TEAM).select("team_id", "team_name"), ["team_id"]
    )

    def get_payload_facts(fact: Fact, typed_facts: DataFrame) -> DataFrame:
        valid_ids = typed_facts.filter(
            f"status = 'ok' AND table_name = '{fact.kind}'"
        ).select("id")
        plays = conform_plays(
            get_current_facts(snapshot, fact), fact, *resolved_columns
        )
        return lookup(plays, Lookup(valid_ids, ["id"], "left_semi", may_be_hot=False))

    # Materialize the status first; otherwise filtering on it reparses the payload for every field.
    with materialized(
        build_typed_facts(raw_payloads).select("table_name", "id", "status")
    ) as typed_facts:
        facts = materialize(
            union_all(get_payload_facts(fact, typed_facts) for fact in FACTS)
        )
    return lookup(facts, team_lookup).selectExpr(
        "kind",
        "id",
        "match_id",
        "measure",
        "team_id",
        "team_name",
        "period_no",
        "IF(player_sk IS NULL, NULL, player_id) AS player_id",
        "event_ts",
        "status",
    )
