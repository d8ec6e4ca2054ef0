"""Group near-duplicate documents with an exact Jaccard self-join on word shingles.

Documents with identical shingle sets are deduplicated to their lowest id. Sets that share enough
PartEnum signatures become candidate pairs, each of which is fully verified. Frequent signatures,
caused by boilerplate or large near-duplicate groups, are never expanded into pairs. Most sets have
enough other signatures not to need them. The rest are *dense* sets, and `find_dense_set_edges`
finds the edges among those exactly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, row_number, xxhash64

from hoopmart.llm.arrays import lengths_to_offsets, sanitize_text, apply_text_kernel
from hoopmart.llm.crowded_sets import find_dense_set_edges, is_similar
from hoopmart.llm.documents import unique_column_name
from hoopmart.llm.prefilter import bloom_prefilter
from hoopmart.llm.shingle_sets import (
    SimilarityConfig,
    partenum_signatures,
    set_digests,
    shingle_sets,
)
from hoopmart.llm.signature_counts import HOLDER_MASK, count_shared_signatures
from hoopmart.operators.graph import connected_components
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.session import releasing_shuffle_files
from hoopmart.sources.scratch import Materializer, materialize, scratch_space


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    forms one shingle; a null text or one without words has no shingles and matches nothing.
    Shingles are compared by 64-bit hash, and texts are not truncated.

    Rows with the same id share a component. A row with a null id matches nothing and has a null
    component. Other columns are ignored, and empty input gives empty output.
    """
    stats, roots = _compute_stats_and_components(docs, config)
    return stats.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each group from `find_near_duplicate_groups`, unchanged.

    Rows with the same id and text, including nulls, are deduplicated.
    """
    _, roots = _compute_stats_and_components(docs, config)
    temp_col = unique_column_name(docs, "copy")
    canonical_docs = docs.join(
        roots.select(col("doc_id").alias(temp_col)),
        expr(f"doc_id = {temp_col}"),
        "anti",
    )
    dedup_window = Window.partitionBy("doc_id", xxhash64("text")).orderBy("doc_id")
    return (
        canonical_docs.withColumn(temp_col, row_number().over(dedup_window))
        .filter(f"{temp_col} = 1")
        .drop(temp_col)
    )


def _compute_stats_and_components(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    nested_stats = texts.select("doc_id", _measure(config).alias("measure"))
    stats = materialize(nested_stats.select("doc_id", "measure.*"))
    valid_stats = stats.filter("doc_id IS NOT NULL AND n_shingles > 0")
    dedup_keys = ["digest", "n_shingles", "slack"]
    with releasing_shuffle_files(spark), scratch_space(spark) as materialize_temp:
        distinct_sets = materialize_temp(
            valid_stats.groupBy(*dedup_keys).agg(F.min("doc_id").alias("original"))
        )
        duplicate_edges = lookup(
            valid_stats, Lookup(distinct_sets, dedup_keys, "inner")
        ).select("doc_id", "original")
        similarity_edges = _find_similarity_edges(
            texts.filter("doc_id IS NOT NULL"), distinct_sets, config, materialize_temp
        )
        roots = connected_components(
            duplicate_edges.union(similarity_edges).toDF("node", "other")
        )
    return stats, roots.withColumnRenamed("node", "doc_id")


def _find_similarity_edges(
    texts: DataFrame,
    distinct_sets: DataFrame,
    config: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Return id pairs that give the same connected components as all similar pairs of sets."""
    n_shingles = distinct_sets.select(F.sum("n_shingles")).first()[0] or 0
    shared_counts = keep(
        count_shared_signatures(texts.select("text"), n_shingles, config)
    )
    # Any set similar to a given set shares more than `spare` infrequent signatures with it.
    signature_budgets = keep(
        distinct_sets.selectExpr("*", f"digest & {HOLDER_MASK} AS holder")
        .join(shared_counts.filter("holder = other_holder"), "holder", "left")
        .selectExpr(
            "holder",
            "digest",
            "original AS doc_id",
            "slack - coalesce(n_signatures, 0) AS spare",
        )
    )
    other_budgets = signature_budgets.toDF(
        "other_holder", "other_digest", "other_id", "other_spare"
    )
    candidate_pairs = keep(
        shared_counts.filter("holder <> other_holder")
        .join(signature_budgets, "holder")
        .join(other_budgets, "other_holder")
        .filter("greatest(spare, other_spare) BETWEEN 0 AND n_signatures - 1")
    )
    candidate_docs = keep(
        signature_budgets.filter("spare < 0")
        .drop("holder")
        .union(candidate_pairs.select("digest", "doc_id", "spare"))
        .union(candidate_pairs.select("other_digest", "other_id", "other_spare"))
        .distinct()
    )
    candidate_sets = keep(
        bloom_prefilter(texts, candidate_docs, "xxhash64(doc_id)")
        .select("doc_id", _shingle_set(config).alias("set"))
        .select("doc_id", "set.*")
        .dropDuplicates(["doc_id", "digest"])
        .join(candidate_docs, ["doc_id", "digest"])
    )

    def build_join_side(digest_col: str, shingles_col: str) -> DataFrame:
        return bloom_prefilter(
            candidate_sets.select("digest", "shingles").toDF(digest_col, shingles_col),
            candidate_pairs,
            digest_col,
        )

    verified_pairs = (
        candidate_pairs.join(build_join_side("other_digest", "other"), "other_digest")
        .join(build_join_side("digest", "shingles"), "digest")
        .filter(is_similar("shingles", "other", config.percent))
        .select("doc_id", "other_id")
    )
    dense_sets = candidate_sets.filter("spare < 0").select(
        "doc_id", "digest", "shingles"
    )
    return keep(verified_pairs).union(find_dense_set_edges(dense_sets, config, keep))


def _measure(config: SimilarityConfig) -> Column:
    def compute_shingle_stats(texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, config.width)
        _, _, slack = partenum_signatures(shingles, sizes, config.percent)
        columns = [set_digests(shingles, sizes), sizes, slack]
        return pa.StructArray.from_arrays(columns, ["digest", "n_shingles", "slack"])

    return apply_text_kernel(
        compute_shingle_stats, "digest bigint, n_shingles bigint, slack bigint"
    )


def _shingle_set(config: SimilarityConfig) -> Column:
    def compute_shingles_with_digest(texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, config.width)
        shingle_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), shingles.view(np.int64)
        )
        columns = [set_digests(shingles, sizes), shingle_lists]
        return pa.StructArray.from_arrays(columns, ["digest", "shingles"])

    return apply_text_kernel(
        compute_shingles_with_digest, "digest bigint, shingles array<bigint>", once=True
    )
