"""Report cache invalidation after a load or a closed match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hoopmart.operators.joins import Lookup, lookup, size_aware_join
from hoopmart.sources.store import Store

# The report service's key format: a namespace, a colon, and the SHA-256 of the report's parameters
# as JSON. The JSON must match exactly, including whitespace, to produce the same hash.
REPORT_PREFIX = "api:v1:"
ROSTER_NAMESPACE = "api:v1:roster_partido"
ROSTER_PARAMETERS = '{"nk_partido_id": %d}'
HISTORY_NAMESPACE = "api:v1:historial_partidos"
HISTORY_PARAMETERS = '{"desde": null, "hasta": null}'

CACHE_LISTING = "report_cache"
STALE_KEYS = "stale_keys"


def cache_key(namespace: str, parameters_expr: str) -> str:
    """Return SQL for a report's cache key, given a SQL expression for its JSON parameters."""
    return f"'{namespace}:' || sha2({parameters_expr}, 256)"


def get_closed_match_cache_keys(closed_matches_df: DataFrame) -> DataFrame:
    """Return each match's roster cache key, plus the unfiltered history key if any match closed."""
    roster_key = cache_key(
        ROSTER_NAMESPACE, f"format_string('{ROSTER_PARAMETERS}', match_id)"
    )
    history_key = cache_key(HISTORY_NAMESPACE, f"'{HISTORY_PARAMETERS}'")
    return (
        closed_matches_df.filter("match_id IS NOT NULL")
        .selectExpr("explode(array(match_id, NULL)) AS match_id")
        .distinct()
        .selectExpr(
            f"IF(match_id IS NULL, {history_key}, {roster_key}) AS cache_key",
            "match_id",
        )
    )


def invalidate_prefix(
    store: Store, listing_df: DataFrame, prefix: str = REPORT_PREFIX
) -> DataFrame:
    """Record keys with the literal `prefix` as stale and remove them from the cache listing."""
    is_stale = col("cache_key").startswith(prefix)
    stale_df = (
        listing_df.filter(is_stale)
        .groupBy("cache_key")
        .agg(expr("count(*) AS listings"), expr("max(size_bytes) AS size_bytes"))
    )
    return _save_invalidation_result(store, stale_df, listing_df.filter(~is_stale))


def invalidate_matches(
    store: Store, listing_df: DataFrame, closed_matches_df: DataFrame
) -> DataFrame:
    """Record the closed matches' keys as stale and remove them from the cache listing."""
    keys_df = get_closed_match_cache_keys(closed_matches_df)
    cached_df = listing_df.selectExpr("cache_key", "true AS was_cached").distinct()
    stale_df = size_aware_join(keys_df, cached_df, "cache_key", "left").fillna(
        {"was_cached": False}
    )
    remaining_df = lookup(listing_df, Lookup(keys_df, ["cache_key"], "left_anti"))
    return _save_invalidation_result(store, stale_df, remaining_df)


def _save_invalidation_result(
    store: Store, stale_df: DataFrame, remaining_df: DataFrame
) -> DataFrame:
    return store.save_all({STALE_KEYS: stale_df, CACHE_LISTING: remaining_df})[
        STALE_KEYS
    ]
