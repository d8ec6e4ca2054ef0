"""Tests for parsing loosely typed payloads. All data is synthetic, often deliberately invalid."""

import json
import re
from contextlib import suppress
from datetime import UTC, datetime
from zoneinfo import ZoneInfo, available_timezones

import pyarrow.parquet as pq

from hoopmart.plans import payloads
from hoopmart.queries.payloads import conform_match_payloads, normalize_utc
from hoopmart.sources.catalog import PAYLOAD_COLUMNS
from hoopmart.sources.files import create_literal_df
from tests.support.compare import sorted_values
from tests.support.tables import write_export

ZONES = available_timezones()


def sent(spark, table_name, *texts, zones=None):
    rows = [
        {
            "payload_id": payload_id,
            "table_name": table_name,
            "payload": text,
            "tz_name": zone,
        }
        for payload_id, (text, zone) in enumerate(
            zip(texts, zones or [None] * len(texts), strict=True)
        )
    ]
    return create_literal_df(spark, PAYLOAD_COLUMNS, rows)


def collect_column(df, column):
    return [value for _, value in sorted_values(df, "payload_id", column)]


def compute_expected_utc(text, zone):
    local_ts = None
    with suppress(AttributeError, StopIteration, TypeError, ValueError):
        candidates = map(json.loads(text).get, ("FechaHora", "fecha_hora", "ts_evento"))
        value = next(value for value in candidates if value not in (None, ""))
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", value, re.ASCII
        ):
            local_ts = datetime.fromisoformat(value)
    if local_ts is None:
        return None, None, "bad_time"
    if zone is not None and zone not in ZONES:
        return local_ts, None, "bad_zone"
    utc_ts = local_ts.replace(tzinfo=ZoneInfo(zone or "UTC")).astimezone(UTC)
    return local_ts, utc_ts.replace(tzinfo=None), "ok"


def test_normalize_utc_matches_python_reference(spark, larger_sample_dir):
    expected = {
        (row["payload_id"], *compute_expected_utc(row["payload"], row["tz_name"]))
        for row in pq.read_table(
            f"{larger_sample_dir}/raw_payloads.parquet"
        ).to_pylist()
        if row["table_name"] in ("match", "score", "foul")
    }
    assert sorted_values(normalize_utc(spark, larger_sample_dir)) == sorted(expected)


def test_utc_conversion_handles_dst_invalid_dates_and_unknown_zones(spark):
    timestamps = [
        *("2025-03-09 02:30:00", "2025-11-02T01:30:00.5", "2024-02-29 23:59:59.999999"),
        *(
            "2025-02-29 10:00:00",
            "2025-01-01 24:00:00",
            "2025-01-01 10:00:60",
            "2025-01-01",
        ),
        *(
            "2025-01-01 10:00:00Z",
            "2025-01-01 10:00:00\n",
            "2025-01-01 10:00:00.1234567",
        ),
        *("0000-01-01 00:00:00", 1735725600),
    ]
    valid_zones = [None, "America/New_York", "Asia/Kathmandu", "EST"]
    cases = [
        (json.dumps({"FechaHora": "", "ts_evento": timestamp}), zone)
        for timestamp in timestamps
        for zone in (*valid_zones, "america/new_york", "+02:00", "CST", "")
    ]
    texts, zones = zip(*cases, strict=True)
    converted = sorted_values(
        payloads.times_in_utc(sent(spark, "match", *texts, zones=zones))
    )
    assert [row[1:] for row in converted] == [
        compute_expected_utc(*case) for case in cases
    ]


def test_match_payload_requires_id_and_start_time_in_valid_zone(spark, tmp_path):
    match = {
        "id_Partido": "",
        "id_partido": " 7.9 ",
        "id_Local": 0,
        "id_Visitante": "dos",
    }
    start_time = {"fecha_hora": "2025-10-01T18:00:00"}
    cases = [
        (json.dumps(match | start_time), "America/Guatemala"),
        (json.dumps(match | start_time), "Nowhere/Special"),
        (json.dumps(start_time), None),
        ("[]", None),
    ]
    rows = [
        dict(payload_id=payload_id, table_name="match", payload=text, tz_name=zone)
        for payload_id, (text, zone) in enumerate(cases)
    ]
    conformed_df = conform_match_payloads(
        spark, write_export(tmp_path, raw_payloads=rows * 2)
    )
    assert sorted_values(conformed_df.drop("table_name")) == [
        (0, 7, 0, None, None, datetime(2025, 10, 2), "ok"),
        (1, 7, 0, None, None, None, "rejected"),
        (2, None, None, None, None, datetime(2025, 10, 1, 18), "rejected"),
        (3, None, None, None, None, None, "malformed"),
    ]


def test_numbers_are_rounded_exactly_or_parsed_as_null(spark):
    expected = {
        "2.5": 3,
        "-2.5": -3,
        "2.4999999999999999999999": 2,
        "1e3": 1000,
        "25E-1": 3,
        "1e400": None,
        '"1e3"': None,
        '" +007.50 "': 8,
        '"2,5"': None,
        '"\\u0663"': None,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775807.5": None,
        "-9223372036854775808": -(2**63),
        "1" + "0" * 60: None,
        "true": None,
    }
    scores_df = sent(
        spark, "score", *(f'{{"total_anotaciones": {number}}}' for number in expected)
    )
    assert collect_column(payloads.conform_fact_payloads(scores_df), "measure") == list(
        expected.values()
    )


def test_foul_count_defaults_to_one_only_when_field_is_missing(spark):
    fouls_df = sent(
        spark, "foul", "{}", '{"total_falta": null}', '{"total_falta": 0}', "[]"
    )
    assert collect_column(payloads.conform_fact_payloads(fouls_df), "measure") == [
        1,
        None,
        0,
        None,
    ]


def test_uses_catalog_field_aliases_and_quarantines_raw_invalid_payloads(spark, store):
    texts = (
        '{"no": 1, "title": "", "label": "Owls"}',
        '{"no": 2, "title": 5, "label": "x"}',
        "{",
    )
    conformed_df = payloads.conform_dimension_payloads(
        sent(spark, "club", *texts),
        keys={"club": ["no"]},
        columns={"entity_name": ["title", "label"]},
    )
    stored_df = payloads.store_payloads(store, "clubs", conformed_df)
    assert collect_column(stored_df, "status") == ["ok", "rejected", "malformed"]
    assert collect_column(stored_df, "entity_name") == ["Owls", None, None]
    quarantined_df = store.read(store.snapshot().tables["quarantined_clubs"])
    assert collect_column(quarantined_df, "payload") == list(texts[1:])
