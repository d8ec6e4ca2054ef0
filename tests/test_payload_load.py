"""Tests for loading synthetic, loosely typed payloads into the test league's star schema."""

import json
from datetime import datetime

from hoopmart.operators.changes import INSERT
from hoopmart.plans import reports
from hoopmart.plans.integrity import count_constraint_violations
from hoopmart.plans.payload_load import QUARANTINED_PAYLOADS, load_payloads
from hoopmart.queries.payloads import (
    CONFORM_DIM_PAYLOADS_SQL,
    CONFORM_FACT_PAYLOADS_SQL,
    conform_match_payloads,
    warehouse_payload_load,
)
from hoopmart.queries.shared_sql import LOADED_CTES
from hoopmart.sources.catalog import MATCH, PAYLOAD_COLUMNS
from hoopmart.sources.files import create_literal_df
from hoopmart.warehouse.tables import DIM_MATCH, DIM_PLAYER, DIM_TEAM, FOULS, SCORES
from tests.support.compare import connect_duckdb, sorted_values, values
from tests.support.league import REPLICATED_AT
from tests.support.tables import make_change
from tests.test_payloads import compute_expected_utc

DECEMBER_TIMESTAMP = "2025-12-24T18:00:00"


def send(league, *payloads):
    rows = [
        {
            "payload_id": i,
            "table_name": table,
            "payload": json.dumps(body),
            "tz_name": "Asia/Tokyo",
        }
        for i, (table, body) in enumerate(payloads)
    ]
    payloads_df = create_literal_df(league.spark, PAYLOAD_COLUMNS, rows)
    load_payloads(payloads_df, league.warehouse, REPLICATED_AT)


def make_score_payload(fact_id, match_id, points, **extra):
    return "score", {
        "id": fact_id,
        "id_partido": match_id,
        "total_anotaciones": points,
        **extra,
    }


def test_dimensions_load_before_facts_and_reload_is_idempotent(league):
    team_sk = league.row(DIM_TEAM, 30)["team_sk"]
    batch = [
        make_score_payload(1, 99, "9"),
        make_score_payload(1, 99, "3", id_jugador=300),
        make_score_payload(2, 1, 2**31),
        (
            "match",
            {
                "id_partido": 99,
                "fecha_hora": DECEMBER_TIMESTAMP,
                "id_Local": 30,
                "id_Localidad": 3,
            },
        ),
        (
            "player",
            {"id_jugador": 300, "nombre": "Eva", "edad": 2**40, "id_Equipo": 77},
        ),
        ("team", {"id_equipo": 30, "nombre": "Lynx"}),
        ("venue", {"id_Localidad": 3, "Nombre": "West Gym"}),
        ("team", []),
    ]
    send(league, *batch)
    match = league.row(DIM_MATCH, 99)
    assert (match["home_team"], match["venue"]) == ("Lynx", "West Gym")
    assert match["starts_at"] == datetime(2025, 12, 24, 9)
    assert league.row(DIM_TEAM, 30)["team_sk"] == team_sk
    assert (
        league.row(SCORES.loaded, 1)["player_sk"]
        == league.row(DIM_PLAYER, 300)["player_sk"]
    )
    # Score 1 moved to match 99. Loading that match also resolves pending score 7.
    assert league.results() == {1: (2, 4), 2: (2, 3), 3: (0, 0), 99: (5, 0)}
    quarantined = sorted_values(
        league.warehouse.read(QUARANTINED_PAYLOADS), "payload_id", "status"
    )
    assert quarantined == [(2, "rejected"), (7, "malformed")]

    before = league.contents()
    send(league, *batch)
    assert league.contents() == before


def test_payload_team_and_timestamp_take_precedence_even_for_pending_facts(league):
    fields = {"id_Equipo": 20, "ts_evento": DECEMBER_TIMESTAMP, "id_cuarto": 1}
    send(
        league,
        make_score_payload(8, 4, 2, **fields),
        ("foul", {"id": 5, "id_partido": 1, **fields}),
    )
    assert league.row(SCORES.pending, 8)["team_id"] == 20
    league.replicate(make_change(1, INSERT, MATCH, 4, datetime(2025, 11, 5), 10, 20, 1))

    for fact in (league.row(SCORES.loaded, 8), league.row(FOULS.loaded, 5)):
        assert (fact["team_id"], fact["event_ts"]) == (20, datetime(2025, 12, 24, 9))
    assert values(reports.recent_team_fouls(league.star, "2026-01-10")) == [
        ("Foxes", 1)
    ]
    assert (
        values(
            count_constraint_violations(league.warehouse.snapshot()).filter(
                "violations > 0"
            )
        )
        == []
    )


def test_sample_payload_load_matches_python_reference(spark, larger_sample_dir):
    def query(sql):
        return connect_duckdb(larger_sample_dir).execute(sql).fetchall()

    def query_valid(columns, subquery):
        return query(
            f"SELECT {columns} FROM ({subquery}) WHERE status = 'ok' ORDER BY payload_id"
        )

    payloads = query("SELECT payload_id, payload, tz_name FROM raw_payloads")
    times = {
        payload_id: compute_expected_utc(text, zone)[1]
        for payload_id, text, zone in payloads
    }
    names = {
        "venue": {},
        "team": dict(query(f"{LOADED_CTES} SELECT team_id, team_name FROM teams")),
        "player": dict(
            query(f"{LOADED_CTES} SELECT player_id, first_name FROM players")
        ),
    }
    for table, key, name in query_valid(
        "table_name, natural_key, entity_name", CONFORM_DIM_PAYLOADS_SQL
    ):
        names[table][key] = name
    match_rows = query("SELECT 0, match_id, home_team_id, starts_at FROM src_match")
    conformed = conform_match_payloads(spark, larger_sample_dir).filter("status = 'ok'")
    match_rows += sorted_values(
        conformed, "payload_id", "match_id", "home_team_id", "starts_at"
    )
    matches = {
        match_id: (home, start) for _, match_id, home, start in match_rows if start
    }
    periods = {row[:2]: row[2:4] for row in query(f"{LOADED_CTES} FROM sides")}

    expected = {}
    columns = (
        "payload_id, table_name, id, match_id, measure, team_id, player_id, period_ref"
    )
    for payload_id, *fact, payload_team, player, period in query_valid(
        columns, CONFORM_FACT_PAYLOADS_SQL
    ):
        kind, fact_id, match_id, measure = fact
        home, start = matches.get(match_id, (None, None))
        period_team, period_no = periods.get((match_id, period), (None, None))
        team = next(
            (t for t in (payload_team, period_team, home) if t is not None), None
        )
        status = "loaded" if start and team in names["team"] else "pending"
        player = player if player in names["player"] else None
        if -(2**31) <= measure < 2**31:
            resolved = (
                names["team"].get(team),
                period_no,
                player,
                times[payload_id] or start,
                status,
            )
            expected[kind, fact_id] = (*fact, team, *resolved)
    actual = sorted_values(warehouse_payload_load(spark, larger_sample_dir))
    assert actual and actual == sorted(expected.values())


def test_empty_input_loads_no_facts(spark, empty_dir):
    assert warehouse_payload_load(spark, empty_dir).isEmpty()
