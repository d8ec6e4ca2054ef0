"""Integrity checks for the stored star schema tables.

Unlike a database, Parquet does not enforce key or column constraints on write. They are validated
after loading instead, and every violation count should be 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopmart.operators.constraints import ColumnRules
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.rows import union_all
from hoopmart.sources.store import Snapshot
from hoopmart.sources.table import Table
from hoopmart.warehouse.tables import (
    DIM_MATCH,
    DIM_PLAYER,
    DIM_TEAM,
    DIM_TIME,
    DIM_VENUE,
    FACTS,
    PRIMARY_KEYS,
)

# Not-null and maximum length constraints for the star schema's columns.
COLUMN_RULES = {
    DIM_VENUE: ColumnRules(["venue_sk", "venue_name"], {"venue_name": 120}),
    DIM_TEAM: ColumnRules(["team_sk", "team_name"], {"team_name": 120, "city": 120}),
    DIM_PLAYER: ColumnRules(
        ["player_sk", "first_name"],
        {"first_name": 120, "last_name": 120, "nationality": 80, "current_team": 120},
    ),
    DIM_MATCH: ColumnRules(
        ["match_sk", "starts_at"], {"home_team": 120, "away_team": 120, "venue": 120}
    ),
    **{
        fact.loaded: ColumnRules(
            ["match_sk", "time_sk", "team_sk", fact.measure, "event_ts"]
        )
        for fact in FACTS
    },
}

_REFERENCED_DIMENSIONS = (DIM_MATCH, DIM_TIME, DIM_TEAM, DIM_PLAYER)


def count_constraint_violations(warehouse: Snapshot) -> DataFrame:
    """Return one row per constraint: `table_name`, `rule_name`, `column_names` and `violations`."""
    dfs = {table: warehouse.read(table) for table in PRIMARY_KEYS}
    checks = [
        _count_column_violations(table, dfs[table], rules)
        for table, rules in COLUMN_RULES.items()
    ]
    for table, primary_key in PRIMARY_KEYS.items():
        for key in sorted({(primary_key,), tuple(table.key)} - {()}):
            duplicates_df = dfs[table].groupBy(*key).count().filter("count > 1")
            checks.append(_sum_violations(table, "unique", key, duplicates_df))
    for fact in FACTS:
        for dimension in _REFERENCED_DIMENSIONS:
            key = [PRIMARY_KEYS[dimension]]
            # Pre-aggregate to one row per key to avoid skew in the join.
            counts_df = dfs[fact.loaded].dropna(subset=key).groupBy(*key).count()
            orphans_df = lookup(
                counts_df, Lookup(dfs[dimension], key, "left_anti", may_be_hot=False)
            )
            checks.append(_sum_violations(fact.loaded, "foreign_key", key, orphans_df))
    return union_all(checks)


def _sum_violations(
    table: Table, rule: str, columns: Sequence[str], counts_df: DataFrame
) -> DataFrame:
    return counts_df.selectExpr(
        f"'{table.name}' AS table_name",
        f"'{rule}' AS rule_name",
        f"'{', '.join(columns)}' AS column_names",
        "coalesce(sum(count), 0) AS violations",
    )


def _count_column_violations(
    table: Table, df: DataFrame, rules: ColumnRules
) -> DataFrame:
    """Count violations of a table's not-null and length constraints in a single scan."""
    count_exprs = [
        f"'{rule}', '{column}', count_if({predicate})"
        for rule, column, predicate in rules.tests()
    ]
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"stack({len(count_exprs)}, {', '.join(count_exprs)}) AS (rule_name, column_names, violations)",
    )
