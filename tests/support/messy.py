"""Generate a random export that satisfies only the few constraints the source guarantees.

All data is synthetic, including the malformed payloads. Values are drawn from small pools, so
nulls, ties, name collisions, duplicate keys and orphaned foreign keys are common.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from hoopmart.plans import payloads
from hoopmart.sources.catalog import (
    IMAGE_COLUMNS,
    SOURCE_TABLES,
    TABLE_NAMES,
    SourceTable,
)
from tests.support.tables import Record, lsn, write_export

_NAMES = [
    "Owls",
    "owls",
    "Owls ",
    "Foxes",
    "Bears",
    "Pe\u00f1a",
    "Pen\u0303a",
    "O'Neil",
    "",
]
_LONG_NAMES = ["x" * 121, "\U0001f3c0" * 120, "y" * 81]
# Boundary timestamps used by queries, plus one in the DST gap of the test session's time zone.
_SNAPSHOT_TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 1, 1),
    datetime(2025, 7, 1),
    datetime(2025, 10, 1),
    datetime(2025, 10, 2),
    datetime(2025, 10, 15),
    datetime(2025, 10, 29),
]
_FEED_TIMES = [
    datetime(2025, 11, 1, 0, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 15),
    datetime(2026, 1, 25),
    datetime(2026, 3, 8, 2, 30),
]
_OFFSET_SECONDS = [0, 0, 0, -0.000001, 0.000001, 0.6, 2, 15, 60, 300, 1800, 3600, 86400]

_IDS = {
    "venue_id": [*range(1, 7)],
    "team_id": [-1, *range(11), 2**40],
    "player_id": [*range(16), 2**40],
    "match_id": [-1, *range(40), 2**40],
    "period_id": [-1, 1, 2],
    "id": [-5, *range(400), 2**62],
}
_VALUE_POOLS = {
    **_IDS,
    "home_team_id": _IDS["team_id"],
    "away_team_id": _IDS["team_id"],
    "jersey": [0, 7],
    "age": [19, 30],
    "height": [Decimal("180.99"), Decimal("180.01"), Decimal("1.85"), Decimal("-2.50")],
    "period_no": [-1, 0, 1, 2, 3, 4, 5],
    "points": [1, 1, 2, 2, 2, 3, 3, 0, -2, 2**31 - 1, -(2**31)],
    "foul_count": [1, 1, 2, 0, -1, 2**31 - 1],
}
_ROW_COUNTS = dict(
    venue=6, team=22, player=24, match=70, period=110, score=420, foul=160
)
_JSON_VALUES = [
    *(0, 7, 7, 7, -3, 2.5, -2.5, 2.49, 2**63 - 1, 2**63),
    *("12", " 12 ", "+1.5", "-0.5", "1.", "1e3", "tres", "Ana", " ", ""),
    *(None, True, [1], {"a": 1}),
]
_CACHE_KEYS = [
    "api:v1:",
    "api:v1:a",
    "api:v1:b",
    "API:v1:a",
    " api:v1:a",
    "api:v10:a",
    "x:api:v1:",
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "[]",
    "[{}]",
    "{}",
    '{"id": 1',
    "{} {}",
    "{'id': 1}",
]


class _MessyDataGenerator(random.Random):
    def sometimes_null(self, pool: list) -> Any:
        return None if self.random() < 0.1 else self.choice(pool)

    def near(self, timestamps: list[datetime]) -> datetime:
        return self.choice(timestamps) + timedelta(seconds=self.choice(_OFFSET_SECONDS))

    def value(self, column: str) -> Any:
        if column in ("created_at", "updated_at"):
            return self.near(_SNAPSHOT_TIMES)
        if column == "starts_at":
            return self.sometimes_null([self.near(_SNAPSHOT_TIMES + _FEED_TIMES[2:])])
        return self.sometimes_null(_VALUE_POOLS.get(column, _NAMES + _LONG_NAMES))

    def snapshot(self, table: SourceTable) -> list[Record]:
        rows_by_key, row = {}, None
        for _ in range(_ROW_COUNTS[table.name]):
            if row is None or self.random() < 0.9:
                row = {name: self.value(name) for name in table.columns}
            key = {column: self.choice(_IDS[column]) for column in table.key}
            rows_by_key[tuple(key.values())] = {**row, **key}
        return list(rows_by_key.values())

    def transaction(self, txn_id: int) -> list[Record]:
        commit_ts, changes = self.near(_FEED_TIMES), []
        for _ in range(self.randint(1, 4)):
            table = self.choices(SOURCE_TABLES, weights=[1, 1, 3, 3, 3, 9, 4])[0]
            row_image = {name: self.value(name) for name in table.columns}
            if "id" in row_image and self.random() < 0.6:
                row_image["id"] = self.randrange(25)
            for op in self.choice([[2], [2], [3, 4], [3, 4], [1], [4], [3], [5]]):
                changed_column = self.choice(
                    [*table.columns, self.choice(list(IMAGE_COLUMNS))]
                )
                row_image = {**row_image, changed_column: self.value(changed_column)}
                metadata = {
                    "lsn": lsn(txn_id << 71),
                    "seq": len(changes),
                    "table_name": (
                        table.name if self.random() < 0.98 else table.name.upper()
                    ),
                    "op": op,
                    "commit_ts": commit_ts,
                    "captured_at": self.near([commit_ts, commit_ts, *_FEED_TIMES[2:4]]),
                }
                changes.append({**metadata, **row_image})
        return changes

    def payload(self, payload_id: int) -> Record:
        alias_maps = (
            payloads.DIMENSION_KEYS,
            payloads.DIMENSION_COLUMNS,
            payloads.FACT_COLUMNS,
            payloads.FACT_MEASURES,
        )
        keys = [
            key
            for alias_map in alias_maps
            for aliases in alias_map.values()
            for key in aliases
        ]
        fields = {key: self.choice(_JSON_VALUES) for key in keys if self.random() < 0.7}
        return {
            "payload_id": payload_id,
            "table_name": self.sometimes_null(TABLE_NAMES),
            "payload": (
                json.dumps(fields)
                if self.random() < 0.8
                else self.choice(_MALFORMED_PAYLOADS)
            ),
        }

    def control_entry(self, entry_id: int, process_name: str) -> Record:
        return {
            "id": entry_id,
            "process_name": process_name,
            "last_run_ts": self.choice(_SNAPSHOT_TIMES[2:]),
            "last_lsn": self.sometimes_null(
                [b"", *(lsn(txn_id << 71) for txn_id in (90, 300))]
            ),
            "processed": self.sometimes_null([0, 5]),
            "note": self.sometimes_null(["OK"]),
        }

    def metric(self, metric_id: int) -> Record:
        return {
            "id": metric_id,
            "run_at": self.sometimes_null([self.near(_SNAPSHOT_TIMES[3:5])]),
            "table_name": self.sometimes_null(["score", "Score", "team"]),
            "rows_read": self.sometimes_null([0, 3, 10**12]),
            "rows_applied": self.sometimes_null([0, 3]),
            "status": self.sometimes_null(["OK", "OK", "ERROR", "ERROR", "error"]),
            "message": self.sometimes_null(["", "failed\nagain", "\U0001f3c0" * 801]),
        }

    def cache_entry(self) -> Record:
        return {
            "cache_key": self.choice(_CACHE_KEYS),
            "size_bytes": self.choice([None, 1, 2]),
        }

    def with_repeats(self, rows: list[Record]) -> list[Record]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))


def write_messy_export(folder: Path, seed: int) -> str:
    """Write a random export to `folder`. The rows are deterministic for a given seed."""
    generator = _MessyDataGenerator(seed)
    changes = [
        change for txn_id in range(1, 400) for change in generator.transaction(txn_id)
    ]
    process_names = ["main", "Main", *TABLE_NAMES[1:]] * 2
    return write_export(
        folder,
        **{f"src_{table.name}": generator.snapshot(table) for table in SOURCE_TABLES},
        cdc_changes=generator.with_repeats(changes),
        raw_payloads=generator.with_repeats(
            [generator.payload(payload_id) for payload_id in range(500)]
        ),
        control_log=[
            generator.control_entry(*entry) for entry in enumerate(process_names)
        ],
        cdc_metrics=[
            generator.metric(metric_id)
            for metric_id in generator.sample(range(500), 200)
        ],
        report_cache=[generator.cache_entry() for _ in range(20)],
    )
