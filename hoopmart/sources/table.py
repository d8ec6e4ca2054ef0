"""Table definitions and helpers for building and applying partition filters."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoopmart.sources.catalog import Columns
from hoopmart.sources.files import get_column_types

IDS_PER_RANGE = 1 << 22
# Ranges wrap around to cap the number of partitions when IDs are sparse.
_NUM_RANGES = 1 << 12

PartitionFilter = Mapping[str, Collection[str]]
"""Values to match per partition column, as strings. Columns that a table lacks are ignored."""


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a stored table: its schema, optional upsert key and file layout.

    `partition_by` lists non-null columns of dates or simple strings. `range_by` is an ID column
    used to further range-partition the table, which keeps each partition small.
    """

    name: str
    columns: Columns
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    range_by: str | None = None
    sort_by: Sequence[str] = ()

    @classmethod
    def like(
        cls,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        range_by: str | None = None,
    ) -> "Table":
        """Create a table definition with the schema of `df`."""
        return cls(name, get_column_types(df), key, range_by=range_by)

    @property
    def layout(self) -> dict[str, str]:
        """A mapping of each partition column to the SQL expression that computes it."""
        range_exprs = _build_range_partition_exprs(
            [self.range_by] if self.range_by else []
        )
        return {column: column for column in self.partition_by} | range_exprs

    @property
    def key_layout(self) -> dict[str, str]:
        """The subset of `layout` that can be derived from the key columns alone."""
        key_derived = {*self.key, *_build_range_partition_exprs(self.key)}
        return {
            column: expr
            for column, expr in self.layout.items()
            if column in key_derived
        }


def _build_range_partition_exprs(id_columns: Sequence[str]) -> dict[str, str]:
    return {
        f"{column}_range": f"int(pmod(coalesce({column}, 0) DIV {IDS_PER_RANGE}, {_NUM_RANGES}))"
        for column in id_columns
    }


def collect_partition_values(
    df: DataFrame, layout: Mapping[str, str]
) -> PartitionFilter:
    """Collect each partition column's distinct values in `df`, at most one per partition."""
    agg_exprs = [
        f"collect_set(string({expr})) AS {column}" for column, expr in layout.items()
    ]
    return df.selectExpr(*agg_exprs).first().asDict() if agg_exprs else {}


def collect_id_ranges(df: DataFrame, *id_columns: str) -> PartitionFilter:
    """Collect the range partition values for the IDs in `df`."""
    return collect_partition_values(df, _build_range_partition_exprs(id_columns))


def matches_partition_filter(partition: str, filters: PartitionFilter) -> bool:
    """Return whether a `column=value` partition path matches `filters`."""
    parts = (part.partition("=") for part in partition.split("/"))
    return all(
        value in filters[column] for column, _, value in parts if column in filters
    )
