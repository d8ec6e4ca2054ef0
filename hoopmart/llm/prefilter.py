"""Prefilter the large side of a join to reduce shuffle size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum number of 16-byte rows in the filter table, regardless of how many values are inserted.
_BLOOM_FILTER_CELLS = 1 << 22


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, hash_sql: str
) -> DataFrame:
    """Drop most rows of `probe_df` whose hash is absent from `build_df`, keeping all matches.

    `hash_sql` is a SQL expression for a 64-bit hash. The blocked Bloom filter is stored as a table
    that is always small enough to broadcast. Beyond roughly 30 million build-side values, only the
    false positive rate increases.
    """
    cell = expr(f"{hash_sql} & {_BLOOM_FILTER_CELLS - 1} AS cell")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {n}) & 63))" for n in (32, 38, 44)
    )
    bloom_filter = build_df.groupBy(cell).agg(expr(f"bit_or({mask}) AS bits"))
    return (
        probe_df.select("*", cell)
        .join(broadcast(bloom_filter), "cell")
        .filter(f"(({mask}) & ~bits) = 0")
        .drop("cell", "bits")
    )
