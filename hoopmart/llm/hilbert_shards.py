"""Shard a table by Hilbert curve clustering on multiple columns.

Rows with similar values in all clustering columns are close on the curve, so each shard covers a
small bounding box and a filter on any one column can skip most files using min/max statistics.
"""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    expr,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    spark_partition_id,
    when,
)

from hoopmart.llm.documents import unique_column_name
from hoopmart.session import run_concurrently, get_shuffle_partitions
from hoopmart.sources.scratch import materialize, materialized

# `monotonically_increasing_id` stores the row number within a partition in its low bits.
_ROW_BITS = 33


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_breakers: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot` (the contiguous, zero-based position in the shard).

    Each column in `dimensions` (numeric, string or date) is quantized into 2 ** `bits` buckets by
    exact quantiles, with nulls first. Shards are contiguous ranges of the curve whose row counts
    differ by at most one, so a heavily skewed cell is split across shards like any other.

    Rows within a cell are ordered by `tie_breakers`; remaining ties, such as duplicate rows, get
    consecutive positions in arbitrary order. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1 or not 1 <= bits <= 12 or not 0 < bits * len(dimensions) < 63:
        raise ValueError(
            "give at least one shard and dimension, 1 to 12 bits and 62 bits in all"
        )
    spark = rows.sparkSession
    coordinates = run_concurrently(
        spark,
        *(partial(_quantize_by_rank, rows, name, 1 << bits) for name in dimensions),
    )
    sort_cols = ["curve_index", *tie_breakers]
    row_id_col = unique_column_name(rows, "place")
    # Range partition boundaries are sampled, so materialize the sorted rows to keep them stable.
    sorted_df = materialize(
        rows.withColumn("curve_index", hilbert_index(coordinates, bits))
        .repartitionByRange(get_shuffle_partitions(spark), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(row_id_col, monotonically_increasing_id())
    )
    offset, total = _slice_offset_and_total(
        sorted_df, shiftright(row_id_col, _ROW_BITS), lit(1)
    )
    rank = offset + col(row_id_col) % (1 << _ROW_BITS)
    shard = call_function("div", rank * num_shards, lit(max(total, 1)))
    first_rank = call_function("div", shard * total + num_shards - 1, lit(num_shards))
    return sorted_df.withColumns(
        {"shard": shard.cast("int"), "slot": rank - first_rank}
    ).drop(row_id_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    The rows are already stored in curve order, so no shuffle is needed.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert curve index of a cell whose `coordinates` have `bits` bits each.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = range(len(coordinates))
    step_exprs = (
        f"struct({1 << n} AS bit, {axis} AS axis)"
        for n in range(bits)[::-1]
        for axis in axes
    )
    steps = expr(f"array({', '.join(step_exprs)})")

    def invert_or_swap(point: Column, step: Column) -> Column:
        """Invert the first axis's bits below the step's bit, or swap them with the step's axis."""
        first = point[0]
        current = get(point, step["axis"])
        low_mask = step["bit"] - 1
        is_set = current.bitwiseAND(step["bit"]) != 0
        swap_mask = when(is_set, 0).otherwise(
            first.bitwiseXOR(current).bitwiseAND(low_mask)
        )
        xor_masks = [when(is_set, low_mask).otherwise(swap_mask)]
        xor_masks += [
            when(step["axis"] == axis, swap_mask).otherwise(0) for axis in axes[1:]
        ]
        return array(*(point[axis].bitwiseXOR(xor_masks[axis]) for axis in axes))

    def decode_gray_code(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            gray_bit = (get(point, step["axis"]).bitwiseAND(step["bit"]) != 0).cast(
                "long"
            )
            return index * 2 + gray_bit.bitwiseXOR(index % 2)

        return aggregate(steps, lit(0).cast("long"), append_bit)

    return aggregate(
        steps, array(*coordinates).cast("array<int>"), invert_or_swap, decode_gray_code
    )


def _quantize_by_rank(rows: DataFrame, dimension: str, num_buckets: int) -> Column:
    """Return each row's quantile bucket, based on the midrank of its `dimension` value."""
    histogram_df = (
        rows.groupBy(col(dimension).alias("value"))
        .count()
        .repartitionByRange(get_shuffle_partitions(rows.sparkSession), "value")
        .withColumn("slice", spark_partition_id())
    )
    with materialized(histogram_df) as counts_df:
        offset, total = _slice_offset_and_total(counts_df, col("slice"), col("count"))
        cumulative_count = offset + F.sum("count").over(
            Window.partitionBy("slice").orderBy("value")
        )
        bucket = floor(
            (cumulative_count - col("count") / 2) * num_buckets / max(total, 1)
        )
        bucketed_df = counts_df.select("value", bucket.alias("cell")).filter(
            "value IS NOT NULL"
        )
        bucket_mins = sorted(bucketed_df.groupBy("cell").agg(F.min("value")).collect())
    value_type = counts_df.schema["value"].dataType.simpleString()
    lower_bounds = lit([value for _, value in bucket_mins]).cast(f"array<{value_type}>")
    lookup_index = size(F.filter(lower_bounds, lambda bound: bound <= col(dimension)))
    return get(lit([0, *(bucket for bucket, _ in bucket_mins)]), lookup_index)


def _slice_offset_and_total(
    rows: DataFrame, partition_id: Column, weight: Column
) -> tuple[Column, int]:
    """Return the summed weight of preceding partitions (one per task) and the total weight."""
    weights = dict(rows.groupBy(partition_id).agg(F.sum(weight)).collect())
    ordered_weights = (
        weights.get(index, 0) for index in range(max(weights, default=0) + 1)
    )
    prefix_sums = list(accumulate(ordered_weights, initial=0))
    offsets = expr(f"array({', '.join(f'{value}L' for value in prefix_sums)})")
    return get(offsets, partition_id.cast("int")), prefix_sums[-1]
