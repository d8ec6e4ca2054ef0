"""Helpers for adding result columns to document DataFrames with arbitrary extra columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

ColumnDeriver = Callable[[Column], Mapping[str, Column]]


def document_key() -> Column:
    """Return a composite key of id and text hash, usable even with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    docs: DataFrame, value: Column, derive: ColumnDeriver
) -> DataFrame:
    """Compute `value` once per row and add the columns that `derive` builds from it."""
    temp_col = unique_column_name(docs, "value")
    return (
        docs.withColumn(temp_col, value)
        .withColumns(dict(derive(col(temp_col))))
        .drop(temp_col)
    )


def with_findings(
    docs: DataFrame, findings: DataFrame, derive: ColumnDeriver
) -> DataFrame:
    """Left join `findings` and add the columns `derive` builds from each match (a struct or null).

    `findings` must have at most one row per `document`, the column holding the `document_key`.
    """
    temp_col = unique_column_name(docs, "finding")
    finding = col(temp_col)
    joined = docs.join(
        findings.select(struct("*").alias(temp_col)),
        document_key() == finding["document"],
        "left",
    )
    return joined.withColumns(dict(derive(finding))).drop(temp_col)
