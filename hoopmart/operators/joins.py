"""Lookup joins that choose a strategy based on input size and key skew."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from hoopmart.operators.skew import build_hot_key_predicates, salted_join
from hoopmart.session import get_shuffle_partitions
from hoopmart.sources.scratch import materialized

# Approximate size ratio of a join's hash table to its source Parquet files.
_DECOMPRESSION_FACTOR = 16
# Per-row hash table overhead, excluding the values.
_ENTRY_BYTES = 48
_TASK_HASH_BYTES = 192 << 20
# A Bloom filter only pays off if the input is this many times larger than the broadcast filter.
_BLOOM_MIN_SIZE_RATIO = 8
_BLOOM_WORD_BYTES = _ENTRY_BYTES + 16


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table with its join keys and join type.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. Set `may_be_hot=False` to skip hot key
    detection when the join key is unique on the left side.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    may_be_hot: bool = field(default=True, kw_only=True)

    @property
    def only_filters(self) -> bool:
        """Whether the lookup filters rows without adding columns."""
        return self.how in ("left_semi", "left_anti")

    @cached_property
    def needed(self) -> DataFrame:
        """The lookup table, pruned to the columns the join needs."""
        return self.table.select(*self.on) if self.only_filters else self.table


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a hash table of `rows` stays under `spark.sql.autoBroadcastJoinThreshold`.

    The size of the inputs decides if it is very small or over the threshold, which holds for any
    plan that only filters, aggregates and looks up. In between the rows are counted, since a few
    megabytes of Parquet can hold millions of them.
    """
    threshold = _get_broadcast_threshold(df)
    input_bytes = _estimate_input_bytes(df)
    if input_bytes > threshold:
        return False
    if input_bytes * _DECOMPRESSION_FACTOR <= threshold:
        return True
    return df.count() * (_ENTRY_BYTES + df._jdf.schema().defaultSize()) <= threshold


def materialize_unless_small(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Materialize `df` for the duration of a `with` block, unless it is known to be small.

    This lets a small result derived from large tables pass the size check in later lookups.
    """
    is_small = _estimate_input_bytes(df) <= _get_broadcast_threshold(df)
    return nullcontext(df) if is_small else materialized(df)


def size_aware_join(
    df: DataFrame, table: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `table` passes the size check, and a shuffle join otherwise.

    By default, Spark estimates a table's size from its columns' share of the compressed files,
    which can lead it to collect millions of keys on the driver.
    """
    right_df = (
        broadcast(table)
        if fits_broadcast(table)
        else _with_shuffle_join_hint(table, df)
    )
    return df.join(right_df, on, how)


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split `df` by a null-safe match against `keys_df`.

    Returns (matched rows, unmatched rows that were not shuffled, unmatched rows shuffled by key).
    """
    aliased_keys = keys_df.selectExpr(
        *(f"{column} AS wanted_{column}" for column in on)
    )
    condition = expr(" AND ".join(f"{column} <=> wanted_{column}" for column in on))
    if fits_broadcast(aliased_keys):
        join = partial(df.join, broadcast(aliased_keys), condition)
        return join("left_semi"), join("left_anti"), df.filter("false")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, on)
    join = partial(
        candidates_df.join, _with_shuffle_join_hint(aliased_keys, df), condition
    )
    return join("left_semi"), unmatched_df, join("left_anti")


def lookup(
    df: DataFrame, *lookups: Lookup, keys_like: DataFrame | None = None
) -> DataFrame:
    """Join each lookup table to `df`, which must contain all the join keys.

    * A lookup table that passes the size check is broadcast.
    * Otherwise, if `df` is small, as in a micro-batch, its keys are broadcast to filter the table
      at scan time, which avoids shuffling the full table.
    * Otherwise both sides are shuffled, and hot keys are salted across all tasks. A semi-join
      first applies a Bloom filter to remove most non-matching rows.

    `keys_like` is a cheaper DataFrame with the same keys, used for hot key detection.
    """
    large_lookups = [spec for spec in lookups if not fits_broadcast(spec.needed)]
    join_columns = sorted({column for spec in large_lookups for column in spec.on})
    is_small = bool(large_lookups) and fits_broadcast(df.select(*join_columns))
    keys = [
        tuple(spec.on) for spec in large_lookups if spec.may_be_hot and not is_small
    ]
    predicates = (
        build_hot_key_predicates(df if keys_like is None else keys_like, keys)
        if keys
        else []
    )
    hot_key_predicates = dict(zip(keys, predicates, strict=True))

    joined_df = df
    for spec in lookups:
        table, on = spec.needed, list(spec.on)
        if spec in large_lookups:
            if is_small:
                table = _broadcast_semi_filter(table, df, on)
            elif spec.how == "left_semi":
                joined_df, _ = split_by_bloom_filter(joined_df, table, on)
            table = _with_shuffle_join_hint(
                table.distinct() if spec.only_filters else table, df
            )
            joined_df = salted_join(
                joined_df, table, on, spec.how, hot_key_predicates.get(tuple(on))
            )
        elif spec.how == "left_semi":
            joined_df = _broadcast_semi_filter(joined_df, table, on)
        else:
            joined_df = joined_df.join(broadcast(table), on, spec.how)
    return joined_df


def _broadcast_semi_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Apply a broadcast semi-join as a filter, since only filters are pushed down to the scan."""
    aliased_keys = keys_df.selectExpr(
        *(f"{column} AS wanted_{column}" for column in on)
    )
    return df.filter(struct(*on).isin(broadcast(aliased_keys)))


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Return whether a Bloom filter can be broadcast and `df` is large enough to justify one."""
    threshold = _get_broadcast_threshold(df)
    return (
        threshold >= _BLOOM_WORD_BYTES
        and _estimate_input_bytes(df) > _BLOOM_MIN_SIZE_RATIO * threshold
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches.

    Each key in `keys_df` sets two bits in a Bloom filter that stays small enough to broadcast
    regardless of key count. If the filter isn't worth building, or the key types differ and would
    hash differently, all rows are returned as possible matches.
    """
    num_words = _get_broadcast_threshold(df) // _BLOOM_WORD_BYTES
    use_filter = should_use_bloom_filter(df) and _estimate_input_bytes(
        df
    ) > 2 * _estimate_input_bytes(keys_df)
    if not use_filter or df.select(*on).dtypes != keys_df.select(*on).dtypes:
        return df, df.filter("false")
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"pmod({key_hash}, {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (52, 58)
    )
    bloom_df = keys_df.groupBy(expr(f"{word_index} AS sieve_word")).agg(
        expr(f"bit_or({mask}) AS sieve")
    )
    might_contain = expr(f"{word_index} = sieve_word AND (sieve | {mask}) = sieve")
    candidates_df = df.join(broadcast(bloom_df), might_contain, "left_semi")
    return candidates_df, df.join(broadcast(bloom_df), might_contain, "left_anti")


def _with_shuffle_join_hint(table: DataFrame, df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if `table` is small enough per task, or else a sort-merge join.

    A hash join avoids sorting `df`, but its hash table can't spill to disk.
    """
    max_bytes = (
        _TASK_HASH_BYTES
        * get_shuffle_partitions(df.sparkSession)
        // _DECOMPRESSION_FACTOR
    )
    use_hash_join = _estimate_input_bytes(table) <= min(
        max_bytes, _estimate_input_bytes(df)
    )
    return table.hint("shuffle_hash" if use_hash_join else "merge")


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum the sizes of the plan's leaves. Spark's own estimate multiplies joined input sizes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size()))
    return sum(int(str(size)) for size in sizes)
