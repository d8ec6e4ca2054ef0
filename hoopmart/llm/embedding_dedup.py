"""Group near-duplicate embeddings using HNSW graphs.

Distinct vectors are hash-partitioned into shards of bounded size, each with its own graph. For each
shard pair, one task queries each graph with the other shard's vectors, widening the beam until
recall against brute force meets the target. Candidates from both searches are verified in double
precision. The task returns counts and a spanning forest rather than all pairs in a cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    first,
    greatest,
    lit,
    pmod,
    size,
)

from hoopmart.llm.hnsw import DEGREE, Hnsw
from hoopmart.operators.graph import connected_components
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.session import get_shuffle_partitions
from hoopmart.sources.scratch import materialize, scratch_space

_INITIAL_BEAM_WIDTH = 16
# Relax the search threshold: graphs use single precision, and a near miss may neighbour a match.
_MARGIN = 0.005
_VALUES_PER_STEP = 1 << 20
_SHARD_SCHEMA = (
    "dimensions int, n_shards int, shard int, ids array<bigint>, digests array<bigint>, "
    "copies array<bigint>, vectors binary, layers array<binary>, clumps array<bigint>"
)


@dataclass(frozen=True)
class VectorSearchConfig:
    """Vectors match at `min_cosine`. The beam widens until `audit_size` queries reach `min_recall`.

    There are at least `min_shards` shards, each with up to about `shard_values` vector elements.
    """

    min_cosine: float = 0.95
    min_recall: float = 0.98
    audit_size: int = 500
    shard_values: int = 1 << 22
    min_shards: int = 4


def find_near_duplicate_vectors(
    df: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    `n_links` counts the other rows it matches directly. `component_id` is the lowest id in its
    connected component, and the row with that id is marked `kept`. All matches meet the threshold.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match, nor do
    vectors of different lengths. Identical vectors are deduplicated before the search, and repeated
    rows count as ordinary duplicates. A row with a null id matches nothing, has a null component
    and is kept. Other columns are ignored.
    """
    is_finite = "coalesce(abs(x) < double('inf'), false)"
    is_valid = f"forall(vector, x -> {is_finite}) AND exists(vector, x -> x <> 0)"
    # Upcast single-precision input only inside the tasks, which halves the size of every shuffle.
    element_type = (
        "float" if dict(df.dtypes)["embedding"] == "array<float>" else "double"
    )
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{element_type}>) AS vector",
    ).selectExpr(
        "*",
        f"IF(vec_id IS NOT NULL AND {is_valid}, xxhash64(vector), NULL) AS digest",
        "xxhash64(0, vector) AS second_digest",
    )
    dedup_keys = ["digest", "second_digest"]
    with scratch_space(df.sparkSession) as materialize_temp:
        distinct_vectors = materialize_temp(
            vectors.filter("digest IS NOT NULL")
            .groupBy(*dedup_keys)
            .agg(
                F.min("vec_id").alias("node"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
            )
        )
        matches = materialize_temp(
            _search_shards(
                materialize_temp(_build_shards(distinct_vectors, config)), config
            )
        )
        roots = connected_components(matches.select("node", "other"))
        match_counts = matches.groupBy("node", "digest").agg(
            F.sum("n_found").alias("n_found")
        )
        vector_results = materialize_temp(
            distinct_vectors.join(match_counts, ["node", "digest"], "left")
            .join(roots, "node", "left")
            .selectExpr(
                *dedup_keys,
                "copies - 1 + coalesce(n_found, 0) AS n_links",
                "coalesce(root, node) AS root",
            )
        )
        return materialize(
            lookup(
                vectors.drop("vector"), Lookup(vector_results, dedup_keys)
            ).selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(root, vec_id) AS component_id",
                "vec_id <=> coalesce(root, vec_id) AS kept",
            )
        )


def _build_shards(distinct_vectors: DataFrame, config: VectorSearchConfig) -> DataFrame:
    """Return one row per shard, containing its vectors and their HNSW graph."""
    with_dimensions = distinct_vectors.withColumn("dimensions", size("vector"))
    required_shards = ceil(F.sum("dimensions") / config.shard_values)
    shard_counts = with_dimensions.groupBy("dimensions").agg(
        greatest(required_shards, lit(config.min_shards)).cast("int").alias("n_shards")
    )

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("second_digest")
        values = table["vector"].combine_chunks().flatten().to_numpy()
        graph = Hnsw.build(
            _l2_normalize(values.reshape(len(table), -1)).astype(np.float32)
        )
        metadata = {
            name: table[name][:1] for name in ("dimensions", "n_shards", "shard")
        }
        payload = {
            "ids": table["node"].to_numpy(),
            "digests": table["digest"].to_numpy(),
            "copies": table["copies"].to_numpy(),
            "vectors": values.tobytes(),
            "layers": [layer.tobytes() for layer in graph.layers],
            "clumps": _cluster_nodes(graph, config.min_cosine),
        }
        return pa.table(metadata | {name: [value] for name, value in payload.items()})

    # Safe to broadcast: one row per vector length, so the row count is at most the maximum length.
    return (
        with_dimensions.join(broadcast(shard_counts), "dimensions")
        .withColumn("shard", pmod("digest", "n_shards").cast("int"))
        .repartition(
            get_shuffle_partitions(distinct_vectors.sparkSession), "dimensions", "shard"
        )
        .groupBy("dimensions", "shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
    )


def _search_shards(shards: DataFrame, config: VectorSearchConfig) -> DataFrame:
    """Return a match count (`n_found`) and connected id (`other`) per shard pair and matched vector."""

    def search_shard_pair(table: pa.Table) -> pa.Table:
        loaded_shards = [
            _Shard.read(table, row) for row in np.argsort(table["shard"].to_numpy())
        ]
        ids, digests, copies = (
            np.concatenate([getattr(shard, name) for shard in loaded_shards])
            for name in ("ids", "digests", "copies")
        )
        match_counts = np.zeros(len(ids), int)
        labels = np.arange(len(ids))
        if len(loaded_shards) == 2 or table["low"][0] == table["high"][0]:
            for left, right in _find_similar_pairs(
                loaded_shards[0], loaded_shards[-1], config
            ):
                right = right + len(ids) - len(loaded_shards[-1].ids)
                np.add.at(match_counts, left, copies[right])
                np.add.at(match_counts, right, copies[left])
                labels = _merge_components(labels, left, right)
        result = {
            "node": ids,
            "digest": digests,
            "n_found": match_counts,
            "other": ids[labels],
        }
        return pa.table(result).filter(match_counts > 0)

    shard_pair_keys = ["dimensions", "low", "high"]
    return (
        shards.selectExpr("*", "explode(sequence(0, n_shards - 1)) AS partner")
        .selectExpr(
            "*", "least(shard, partner) AS low", "greatest(shard, partner) AS high"
        )
        .repartition(get_shuffle_partitions(shards.sparkSession), *shard_pair_keys)
        .groupBy(*shard_pair_keys)
        .applyInArrow(
            search_shard_pair,
            "node bigint, digest bigint, n_found bigint, other bigint",
        )
    )


@dataclass(frozen=True)
class _Shard:
    """An in-memory shard. `clumps` labels clusters connected by graph edges meeting the threshold."""

    ids: np.ndarray
    digests: np.ndarray
    copies: np.ndarray
    clumps: np.ndarray
    vectors: np.ndarray
    graph: Hnsw

    @classmethod
    def read(cls, table: pa.Table, row: int) -> "_Shard":
        names = ("ids", "digests", "copies", "clumps")
        columns = [table[name][row].values.to_numpy() for name in names]
        data = table["vectors"][row].as_buffer()
        shape = len(columns[0]), table["dimensions"][row].as_py()
        vectors = _l2_normalize(
            np.frombuffer(data, f"f{len(data) // math.prod(shape)}").reshape(shape)
        )
        layers = [
            np.frombuffer(layer.as_buffer(), np.int32).reshape(-1, DEGREE)
            for layer in table["layers"][row].values
        ]
        return cls(*columns, vectors, Hnsw(vectors.astype(np.float32), layers))

    def members(self, cluster_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the node indices of each given cluster."""
        order = np.argsort(self.clumps, kind="stable")
        starts, stops = np.searchsorted(
            self.clumps[order], [cluster_ids, cluster_ids + 1]
        )
        return (order[start:stop] for start, stop in zip(starts, stops, strict=True))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and keeps the squares of extreme values finite.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(float), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node in its component, using vectorized union-find."""
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _steps(n_rows: int, values_per_row: int) -> Iterator[slice]:
    batch_size = max(_VALUES_PER_STEP // values_per_row, 1)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def _cluster_nodes(graph: Hnsw, min_cosine: float) -> np.ndarray:
    adjacency = graph.layers[0]
    labels = np.arange(len(graph.vectors))
    for batch in _steps(len(adjacency), DEGREE * graph.vectors.shape[1]):
        rows, columns = np.nonzero(
            graph.cosines(graph.vectors[batch], adjacency[batch]) >= min_cosine
        )
        labels = _merge_components(
            labels, batch.start + rows, adjacency[batch][rows, columns]
        )
    return labels


def _find_similar_pairs(
    left_shard: _Shard, right_shard: _Shard, config: VectorSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each matching node pair between the two shards once, in batches of bounded size.

    Each search hit triggers verification of all pairs between its endpoints' clusters, so a cluster
    is counted in full even when it is much larger than the beam width.
    """
    forward_pairs = _find_candidate_cluster_pairs(left_shard, right_shard, config)
    if left_shard is right_shard:
        non_singletons = np.flatnonzero(np.bincount(left_shard.clumps) > 1)
        candidates = [
            np.sort(forward_pairs[:, forward_pairs[0] != forward_pairs[1]], axis=0),
            [non_singletons, non_singletons],
        ]
    else:
        candidates = [
            forward_pairs,
            _find_candidate_cluster_pairs(right_shard, left_shard, config)[::-1],
        ]
    left_clusters, right_clusters = np.unique(np.hstack(candidates), axis=1)
    pending, n_pending = [], 0
    for left, right in zip(
        left_shard.members(left_clusters),
        right_shard.members(right_clusters),
        strict=True,
    ):
        targets = right_shard.vectors[right].T
        for batch in _steps(len(left), len(right)):
            is_match = left_shard.vectors[left[batch]] @ targets >= config.min_cosine
            if left_shard is right_shard and left[0] == right[0]:
                is_match &= left[batch, None] < right
            rows, columns = np.nonzero(is_match)
            pending.append([left[batch][rows], right[columns]])
            if (n_pending := n_pending + len(rows)) > _VALUES_PER_STEP:
                yield tuple(np.hstack(pending))
                pending, n_pending = [], 0
    if pending:
        yield tuple(np.hstack(pending))


def _find_candidate_cluster_pairs(
    query_shard: _Shard, index_shard: _Shard, config: VectorSearchConfig
) -> np.ndarray:
    beam_width = tune_beam_width(
        index_shard.graph, index_shard.clumps, query_shard.graph.vectors, config
    )
    queries, nodes = index_shard.graph.within(
        query_shard.graph.vectors, config.min_cosine - _MARGIN, beam_width
    )
    return np.unique([query_shard.clumps[queries], index_shard.clumps[nodes]], axis=1)


def tune_beam_width(
    graph: Hnsw,
    cluster_labels: np.ndarray,
    queries: np.ndarray,
    config: VectorSearchConfig,
) -> int:
    """Return the smallest beam width, found by doubling, that meets `min_recall` against brute force.

    Recall is measured on two samples. The first is drawn from the real queries. Since few of those
    may have a neighbour, the second uses graph vectors perturbed to about the similarity threshold.
    """
    base_vectors = graph.vectors[-config.audit_size :]
    noise = _l2_normalize(np.random.default_rng(0).normal(size=base_vectors.shape))
    perturbed = _l2_normalize(
        base_vectors + noise * math.sqrt(max(1 - config.min_cosine**2, 0)) * 0.999
    )
    beam_width = _INITIAL_BEAM_WIDTH
    for sample in (queries[-config.audit_size :], perturbed.astype(np.float32)):
        ground_truth_batches = []
        for batch in _steps(len(sample), len(cluster_labels)):
            rows, nodes = np.nonzero(
                sample[batch] @ graph.vectors.T >= config.min_cosine
            )
            ground_truth_batches.append(
                np.unique(
                    (batch.start + rows) * len(cluster_labels) + cluster_labels[nodes]
                )
            )
        ground_truth = np.concatenate(ground_truth_batches)
        while beam_width < len(cluster_labels):
            rows, nodes = graph.within(sample, config.min_cosine - _MARGIN, beam_width)
            n_found = np.isin(
                ground_truth, rows * len(cluster_labels) + cluster_labels[nodes]
            ).sum()
            if n_found >= config.min_recall * len(ground_truth):
                break
            beam_width *= 2
    return beam_width
