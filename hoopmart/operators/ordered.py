"""Window scans over ordered groups that stay parallel under heavy key skew."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from hoopmart.operators.rows import struct_of
from hoopmart.operators.skew import build_hot_key_predicate
from hoopmart.session import get_shuffle_partitions
from hoopmart.sources.scratch import materialize

_SLICE_COLUMNS = ["slice_group", "slice_no"]
# Slices are hash-partitioned, so several per task are needed to balance the load.
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class _Scan:
    """SQL templates to compute a running value, aggregate a slice and combine preceding slices."""

    running: str
    summary: str
    combined: str
    direction: str = "ASC"
    frame_end: str = "1 PRECEDING"

    def over(
        self,
        expr: str,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        frame_end: str,
    ) -> str:
        ordering = ", ".join(f"{column} {self.direction}" for column in order_by)
        return (
            f"{self.running.format(value=expr)} OVER (PARTITION BY {', '.join(partition_by)} "
            f"ORDER BY {ordering} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        )


_PREVIOUS_VALUE_SCAN = _Scan(
    running="last({value}, true)",
    summary="max_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)",
    combined="coalesce({local}, {carried})",
)
_NEXT_VALUE_SCAN = _Scan(
    running="last({value}, true)",
    summary="min_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)",
    combined="coalesce({local}, {carried})",
    direction="DESC",
)
_RUNNING_SUM_SCAN = _Scan(
    running="sum({value})",
    summary="sum({value})",
    combined="coalesce({local} + {carried}, {local}, {carried})",
    frame_end="CURRENT ROW",
)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `key` and ordered within each group by the unique `order` columns.

    Non-skewed groups use a regular window function, which processes each group in a single task.
    Skewed groups are range-partitioned into slices that are scanned in parallel, then combined
    with a one-row aggregate of the preceding slices. The result is identical to a regular window.

    The `with_` methods take keyword arguments mapping output column names to SQL expressions.
    """

    key: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str],
        keys_like: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Group `df` by `key`, slicing the groups that sampling identifies as skewed.

        `keys_like` is a cheaper DataFrame with the same keys, sampled in place of `df`.
        """
        is_hot = build_hot_key_predicate(df if keys_like is None else keys_like, key)
        if is_hot is None:
            return cls(key, order_by, df, None)
        num_slices = _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
        sliced_df = (
            df.filter(is_hot)
            .repartitionByRange(num_slices, *key, *order_by)
            .selectExpr(
                "*",
                f"{struct_of(key)} AS slice_group",
                "spark_partition_id() AS slice_no",
            )
        )
        # Range boundaries are sampled, so materialize the slices to keep them stable.
        return cls(key, order_by, df.filter(~is_hot), materialize(sliced_df))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply `func` to filter rows or add columns between scans."""
        sliced_df = None if self.sliced is None else func(self.sliced)
        return replace(self, whole=func(self.whole), sliced=sliced_df)

    def with_previous(self, **exprs: str) -> "OrderedGroups":
        """Add the nearest preceding non-null value in the group."""
        return self._scan(_PREVIOUS_VALUE_SCAN, exprs)

    def with_next(self, **exprs: str) -> "OrderedGroups":
        """Add the nearest following non-null value in the group."""
        return self._scan(_NEXT_VALUE_SCAN, exprs)

    def with_running_sum(self, **exprs: str) -> "OrderedGroups":
        """Add the running sum within the group, including the current row."""
        return self._scan(_RUNNING_SUM_SCAN, exprs)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(*_SLICE_COLUMNS))

    def _scan(self, scan: _Scan, exprs: Mapping[str, str]) -> "OrderedGroups":
        window_exprs = [
            f"{scan.over(expr, self.key, self.order, scan.frame_end)} AS {name}"
            for name, expr in exprs.items()
        ]
        sliced_df = None if self.sliced is None else self._scan_slices(scan, exprs)
        return replace(
            self, whole=self.whole.selectExpr("*", *window_exprs), sliced=sliced_df
        )

    def _scan_slices(self, scan: _Scan, exprs: Mapping[str, str]) -> DataFrame:
        agg_exprs, prefix_exprs, result_exprs = [], [], []
        for name, expr in exprs.items():
            agg_expr = scan.summary.format(value=expr, order=struct_of(self.order))
            agg_exprs.append(F.expr(f"{agg_expr} AS {name}"))
            prefix_expr = scan.over(name, ["slice_group"], ["slice_no"], "1 PRECEDING")
            prefix_exprs.append(f"{prefix_expr} AS carried_{name}")
            local_expr = scan.over(expr, _SLICE_COLUMNS, self.order, scan.frame_end)
            result_expr = scan.combined.format(
                local=local_expr, carried=f"carried_{name}"
            )
            result_exprs.append(f"{result_expr} AS {name}")
        # Safe to broadcast: at most one row per slice plus one per hot key, regardless of data size.
        prefix_df = (
            self.sliced.groupBy(*_SLICE_COLUMNS)
            .agg(*agg_exprs)
            .selectExpr(*_SLICE_COLUMNS, *prefix_exprs)
        )
        joined_df = self.sliced.join(broadcast(prefix_df), _SLICE_COLUMNS)
        return joined_df.selectExpr(*self.sliced.columns, *result_exprs)
