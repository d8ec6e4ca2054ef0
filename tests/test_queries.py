"""Tests comparing each built-in query with its reference SQL on messy, sample and empty tables."""

import inspect
import re
from functools import partial

import pytest

from hoopmart.queries import all_queries
from hoopmart.session import run_concurrently
from tests.support.compare import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
# Natural key per surrogate key. Surrogate values are arbitrary, so the SQL can't specify them.
NATURAL_KEYS = {
    "venue_sk": ("venue_id", "venue_name"),
    "team_sk": ("team_id",),
    "player_sk": ("player_id",),
    "match_sk": ("match_id",),
    "surrogate_key": ("natural_key",),
}


def assert_key_mapping_consistent(rows: list[dict]) -> None:
    for surrogate_column, natural_columns in NATURAL_KEYS.items():
        mappings = {
            (
                row.get("dimension_name"),
                row[surrogate_column],
                tuple(map(row.get, natural_columns)),
            )
            for row in rows
            if surrogate_column in row
        }
        assert len(
            {(name, key) for name, key, _ in mappings if key is not None}
        ) == len(mappings)
        assert len({(name, natural_key) for name, _, natural_key in mappings}) == len(
            mappings
        )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, messy_dir, sample_dir, empty_dir, name):
    def check_query(data_dir):
        result_df = QUERIES[name](spark, data_dir)
        rows = assert_matches_sql(result_df, STATEMENTS[name], data_dir)
        assert_key_mapping_consistent(rows)
        return result_df, rows

    checks = (
        partial(check_query, data_dir)
        for data_dir in (messy_dir, sample_dir, empty_dir)
    )
    (messy_df, messy_rows), *_ = run_concurrently(spark, *checks)
    assert messy_rows, "the made-up rows should give every query something to find"
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(messy_df)
    )
