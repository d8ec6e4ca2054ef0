"""Helpers to union, compare, deduplicate and count rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_shuffled(df: DataFrame, small_df: DataFrame) -> DataFrame:
    """Union two DataFrames that may both have been shuffled by the same key.

    Spark 4.1 skips the next shuffle on that key, but may run the union with the partitions of both
    sides, causing a downstream join to fail. Rebalancing the smaller side forces that shuffle.
    """
    return df.unionByName(small_df.hint("rebalance"))


def struct_of(columns: Iterable[str]) -> str:
    """Return SQL for a struct of `columns`. Struct comparison is field by field and null-safe."""
    return f"struct({', '.join(columns)})"


def any_column_differs(columns: Iterable[str], struct_column: str) -> str:
    """Return a SQL predicate testing whether any column differs from its field in `struct_column`.

    The comparison is null-safe.
    """
    predicates = [
        f"{column} IS DISTINCT FROM {struct_column}.{column}" for column in columns
    ]
    return f"({' OR '.join(predicates) or 'false'})"


def get_latest_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`, with nulls sorting first.

    Partial aggregation keeps one row per key per task before the shuffle, so skewed keys are safe.
    """
    latest_row = expr(f"max_by(struct(*), {struct_of(order_by)}) AS last_row")
    return df.groupBy(*key).agg(latest_row).select("last_row.*")


def row_counts(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Return the `row_count` of each named DataFrame, with 0 for empty ones."""
    return union_all(
        df.selectExpr(f"'{name}' AS {label_column}", "count(*) AS row_count")
        for name, df in dfs.items()
    )
