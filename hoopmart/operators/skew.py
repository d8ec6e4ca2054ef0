"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, lit, pmod, sequence, when, xxhash64

from hoopmart.session import get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_MIN_HOT_ROWS = 5_000
_MAX_HOT_KEYS = 1_000
_SALTS_PER_TASK = 4


def build_hot_key_predicates(
    df: DataFrame, keys: Sequence[Sequence[str]]
) -> list[Column | None]:
    """Return a predicate per key that matches its hot values, or all None if nothing is hot.

    A value, including null, is hot if its row count exceeds half an average shuffle partition.
    Counts for all keys are estimated from one sampled scan. Any value outside the top 1,000 holds
    under 0.1% of the rows. The predicates only affect partitioning, never a job's results.
    """
    hash_exprs = [f"xxhash64({i}, {', '.join(key)})" for i, key in enumerate(keys)]
    counts_df = (
        df.selectExpr(f"array({', '.join(hash_exprs)}) AS key_hashes")
        .sample(_SAMPLE_FRACTION, seed=0)
        .selectExpr("explode(key_hashes) AS key_hash")
        .rollup("key_hash")
        .count()
        .filter(f"count >= {_MIN_HOT_ROWS * _SAMPLE_FRACTION}")
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS * len(keys) + 1)
    )
    sample_counts = dict(counts_df.collect())
    rows_per_task = (
        sample_counts.pop(None, 0) / len(keys) / get_shuffle_partitions(df.sparkSession)
    )
    hot_hashes = [
        f"{key_hash}L"
        for key_hash, count in sample_counts.items()
        if count > rows_per_task / 2
    ]
    return [
        F.expr(f"{expr} IN ({', '.join(hot_hashes)})") if hot_hashes else None
        for expr in hash_exprs
    ]


def build_hot_key_predicate(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return the hot key predicate for a single key. See `build_hot_key_predicates`."""
    return build_hot_key_predicates(df, [key])[0]


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str, is_hot: Column | None
) -> DataFrame:
    """Join after salting the hot keys in `df` and replicating their `table` rows for each salt.

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    if is_hot is None:
        return df.join(table, list(on), how)
    num_salts = when(
        is_hot, _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("salt", pmod(xxhash64("*"), num_salts).cast("int"))
    replicated_df = table.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")
