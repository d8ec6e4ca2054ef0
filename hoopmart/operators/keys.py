"""Surrogate key generation without a global sort or a sequence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

_NUM_KEY_BUCKETS = 4096


def fill_surrogate_keys(
    df: DataFrame, max_key: int, natural_key: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Fill null `surrogate_key` values with new keys greater than `max_key`.

    Natural keys are hashed into buckets that are numbered in parallel and then interleaved. The
    new keys are positive, unique, nearly contiguous and deterministic across task retries.
    """
    key_sql = ", ".join(natural_key)
    bucket = f"pmod(xxhash64({key_sql}), {_NUM_KEY_BUCKETS})"
    row_number = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {surrogate_key} NULLS FIRST, {key_sql})"
    new_key = expr(
        f"{max_key}L + ({row_number} - 1L) * {_NUM_KEY_BUCKETS} + {bucket} + 1"
    )
    return df.withColumn(surrogate_key, coalesce(surrogate_key, new_key))
