"""Exact similarity edges for shingle sets that overlap heavily with many others.

These sets form large near-duplicate clusters or are mostly boilerplate. The algorithm avoids
enumerating their pairs:

1. Prefix filtering drops sets whose rarest shingles occur in no other set, as they cannot match.
2. The rest are clustered around leaders. Sets similar to the same leader are connected through it
   and need no pairwise comparison, so a near-duplicate cluster costs one comparison per set.
3. Remaining candidates are compared in tiles (pairs of size-bounded blocks). Each tile emits only
   the edges that merge separate components.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hoopmart.llm.shingle_sets import SimilarityConfig, merge_similar_sets
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.sources.scratch import Materializer

# Per-set overhead added to the shingle count, which bounds the number of sets in a block.
_SET_WEIGHT = 100


def find_dense_set_edges(
    sets_df: DataFrame, config: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Return id pairs that yield the same connected components as all similar pairs would.

    `sets_df` has the columns `doc_id`, `digest` and `shingles`.
    """
    threshold_pct = config.percent
    probed_df = keep(_add_prefix_probes(sets_df, threshold_pct, keep))
    blocks_df = keep(
        _assign_blocks(probed_df, threshold_pct, config.block_shingles, keep)
    )
    return blocks_df.select("doc_id", "label").union(
        keep(_find_tile_edges(blocks_df, threshold_pct, keep))
    )


def is_similar(left: str, right: str, threshold_pct: int) -> str:
    """Build a SQL predicate for whether two distinct-shingle arrays meet the Jaccard threshold."""
    overlap = f"size(array_intersect({left}, {right}))"
    return f"{100 + threshold_pct}L * {overlap} >= {threshold_pct}L * (size({left}) + size({right}))"


def _add_prefix_probes(
    sets_df: DataFrame, threshold_pct: int, keep: Materializer
) -> DataFrame:
    """Drop sets that cannot have a match, and add `probes`, `family` and a `central` score.

    With shingles ordered rarest first, the first one that two similar sets share is a probe of
    both. `family` is the lowest id containing one of the set's mid-frequency shingles, so near
    duplicates share it and boilerplate does not affect it.
    """
    postings_df = sets_df.selectExpr("*", "size(shingles) AS size").selectExpr(
        "digest", "doc_id", "size", "explode(shingles) AS shingle"
    )
    shared_shingles_df = keep(
        postings_df.groupBy("shingle")
        .agg(
            count("*").alias("n_holders"),
            F.min("doc_id").alias("first_holder"),
            F.min("size").alias("smallest"),
        )
        .filter("n_holders > 1")
    )
    shingle_stats = "struct(n_holders, shingle, first_holder, smallest)"
    # A shingle is a probe if enough shared shingles remain from its position onward to reach the
    # required overlap with the smallest set containing it.
    scaled_min_overlap = f"{threshold_pct}L * (size + greatest(s.smallest, {threshold_pct}L * size DIV 100))"
    probes = f"filter(shared, (s, at) -> {100 + threshold_pct}L * (size(shared) - at) >= {scaled_min_overlap})"
    mid_frequency = "filter(shared, s -> s.n_holders BETWEEN median / 2 AND median * 2)"
    return (
        lookup(
            postings_df.drop("doc_id"), Lookup(shared_shingles_df, ["shingle"], "inner")
        )
        .repartition("digest")
        .groupBy("digest", "size")
        .agg(expr(f"sort_array(collect_list({shingle_stats})) AS shared"))
        .selectExpr("*", "shared[int(size(shared) / 2)].n_holders AS median")
        .selectExpr(
            "digest",
            f"{probes}.shingle AS probes",
            f"array_min({mid_frequency}.first_holder) AS family",
            f"aggregate({mid_frequency}, 0L, (total, s) -> total + s.n_holders) / size AS central",
        )
        .filter("size(probes) > 0")
        .join(sets_df, "digest")
    )


def _assign_blocks(
    sets_df: DataFrame, threshold_pct: int, block_shingles: int, keep: Materializer
) -> DataFrame:
    """Assign each set a `label` and a size-bounded `block`.

    The label is the family leader's id if the set is similar to it, otherwise the set's own id.
    A block contains either sets matched to one `leader` or unmatched sets, whose `leader` is null.
    """
    leaders_df = keep(
        sets_df.groupBy("family").agg(
            expr("max_by(struct(doc_id, shingles), struct(central, digest)) AS head")
        )
    )
    matches_leader = is_similar("shingles", "head.shingles", threshold_pct)
    assigned_df = keep(
        lookup(sets_df, Lookup(leaders_df, ["family"], "inner")).selectExpr(
            "* EXCEPT (head, family, central)",
            f"struct(family, IF({matches_leader}, head.doc_id, NULL) AS leader) AS party",
        )
    )
    total_weight = f"sum(size(shingles) + {_SET_WEIGHT})"
    block_counts_df = assigned_df.groupBy("party").agg(
        expr(f"ceil({total_weight} / {block_shingles}) AS n_blocks")
    )
    return lookup(assigned_df, Lookup(block_counts_df, ["party"], "inner")).selectExpr(
        "* EXCEPT (party, n_blocks)",
        "party.leader",
        "coalesce(party.leader, doc_id) AS label",
        "xxhash64(party, pmod(digest, n_blocks)) AS block",
    )


def _find_tile_edges(
    blocks_df: DataFrame, threshold_pct: int, keep: Materializer
) -> DataFrame:
    probes_df = blocks_df.selectExpr(
        "digest", "block", "leader", "explode(probes) AS shingle"
    )
    probe_index_df = keep(
        probes_df.selectExpr(
            "shingle", "block AS other_block", "leader AS other_leader"
        ).distinct()
    )
    tile_assignments_df = (
        lookup(probes_df, Lookup(probe_index_df, ["shingle"], "inner"))
        .filter("(leader = other_leader) IS NOT TRUE")
        .selectExpr("digest", "xxhash64(sort_array(array(block, other_block))) AS tile")
        .distinct()
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        shingle_sets = tile["shingles"].combine_chunks()
        sizes = shingle_sets.value_lengths().to_numpy().astype(int)
        merged_labels = merge_similar_sets(
            labels, shingle_sets.flatten().to_numpy(), sizes, threshold_pct
        )
        return pa.table({"doc_id": labels, "other_id": merged_labels}).filter(
            labels != merged_labels
        )

    return (
        tile_assignments_df.join(blocks_df, "digest")
        .select("tile", "label", "shingles")
        .groupBy("tile")
        .applyInArrow(find_edges, "doc_id bigint, other_id bigint")
    )
