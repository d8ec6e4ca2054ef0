"""Operators that merge a batch into stored rows and return only the rows to write."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.functions.times import timestamp
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.keys import fill_surrogate_keys
from hoopmart.operators.rows import any_column_differs, union_shuffled


def with_stored_row(
    df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the stored row for each key as the struct column `stored`, which is null for new keys."""
    struct_df = stored_df.selectExpr(*key, "struct(*) AS stored")
    return lookup(df, Lookup(struct_df, key, may_be_hot=False))


def merge_type1(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    surrogate_key: str,
    max_key: int,
    *,
    as_of: datetime | None = None,
    tracked: Sequence[str] = (),
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Return the rows to upsert for an SCD Type 1 merge of `incoming_df` into `stored_df`.

    `incoming_df` must have one row per key. Incoming values, including nulls, overwrite stored
    ones. Columns missing from `incoming_df` or listed in `insert_only` keep their stored values.
    `valid_from` is set to `as_of` on insert and when a `tracked` column changes. Unchanged rows
    are omitted, so merging the same batch again returns no rows.

    `stored_df` only needs the rows matching incoming keys. New surrogate keys exceed `max_key`.
    """
    incoming_columns = incoming_df.columns
    update_columns = [
        column for column in incoming_columns if column not in (*key, *insert_only)
    ]

    def build_merge_expr(column: str) -> str:
        if column == "valid_from" and as_of:
            should_reset = f"stored IS NULL OR {any_column_differs(tracked, 'stored')}"
            return f"IF({should_reset}, {timestamp(as_of)}, stored.valid_from)"
        if column in insert_only:
            return f"IF(stored IS NULL, {column}, stored.{column})"
        return column if column in incoming_columns else f"stored.{column}"

    upserts_df = (
        with_stored_row(incoming_df, stored_df, key)
        .filter(f"stored IS NULL OR {any_column_differs(update_columns, 'stored')}")
        .selectExpr(
            *(f"{build_merge_expr(column)} AS {column}" for column in stored_df.columns)
        )
    )
    return fill_surrogate_keys(upserts_df, max_key, key, surrogate_key)


def merge_outcomes(
    before_df: DataFrame,
    after_df: DataFrame,
    key: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Add an `outcome` column to `after_df`: 'inserted', 'updated' or 'unchanged'.

    Only differences in `compare_columns` count as updates.
    """
    outcome = f"""CASE WHEN stored IS NULL THEN 'inserted'
                       WHEN {any_column_differs(compare_columns, "stored")} THEN 'updated'
                       ELSE 'unchanged' END AS outcome"""
    return with_stored_row(after_df, before_df, key).selectExpr(
        *after_df.columns, outcome
    )


def merge_increments(
    stored_df: DataFrame,
    increments_df: DataFrame,
    key: Sequence[str],
    agg_functions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the updated totals for the keys in `increments_df`.

    Columns are summed unless `agg_functions` specifies another aggregate, such as `min` or `max`.
    """
    affected_keys = Lookup(
        increments_df.selectExpr(*key), key, "left_semi", may_be_hot=False
    )
    agg_exprs = (
        expr(f"{(agg_functions or {}).get(column, 'sum')}({column}) AS {column}")
        for column in stored_df.columns
        if column not in key
    )
    return (
        union_shuffled(lookup(stored_df, affected_keys), increments_df)
        .groupBy(*key)
        .agg(*agg_exprs)
    )
