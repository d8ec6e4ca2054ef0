"""Iterative graph algorithms over edge-list DataFrames."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hoopmart.operators.joins import Lookup, fits_broadcast, lookup
from hoopmart.operators.skew import build_hot_key_predicate, salted_join
from hoopmart.sources.scratch import materialize, scratch_space

_STEPS_PER_SWEEP = 8
_MAX_SWEEPS = 50


def connected_components(
    edges_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Map every non-root `node` to its `root`, the minimum ID in its connected component.

    `edges_df` has the columns `node` and `other`. Each `group_columns` group is a separate graph.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, a path of length n takes about log(n)
    iterations, and no node's adjacency list is ever collected in one place.
    """
    node_key = [*group_columns, "node"]

    def build_min_neighbour_lookup(df: DataFrame) -> Lookup:
        return Lookup(
            df.groupBy(*node_key).agg(expr("min(other) AS lowest")), node_key, "inner"
        )

    symmetric_expr = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    with scratch_space(edges_df.sparkSession) as checkpoint:
        # Deduplicate the edges, directing each from its higher node ID to the lower.
        directed_df = checkpoint(
            edges_df.filter("node <> other")
            .selectExpr(
                *group_columns,
                "greatest(node, other) AS node",
                "least(node, other) AS other",
            )
            .distinct()
        )
        while not _is_star_forest(
            symmetric_df := directed_df.selectExpr(*group_columns, symmetric_expr),
            node_key,
        ):
            # Large star: connect each node's higher neighbours to the minimum of it and its neighbours.
            large_star_df = (
                lookup(
                    symmetric_df.filter("other > node"),
                    build_min_neighbour_lookup(symmetric_df),
                )
                .selectExpr(
                    *group_columns, "other AS node", "least(node, lowest) AS other"
                )
                .distinct()
            )
            # Small star: connect each node and its lower neighbours to the minimum among them.
            directed_df = checkpoint(
                lookup(
                    large_star_df,
                    build_min_neighbour_lookup(large_star_df),
                    keys_like=directed_df,
                )
                .selectExpr(
                    *group_columns,
                    "IF(other = lowest, node, other) AS node",
                    "lowest AS other",
                )
                .distinct()
            )
        return materialize(directed_df.withColumnRenamed("other", "root"))


def _is_star_forest(edges_df: DataFrame, node_key: Sequence[str]) -> bool:
    """Return whether every node with a lower-ID neighbour has degree one."""
    degrees_df = edges_df.groupBy(*node_key).agg(
        expr("count(*) > 1 AND min(other) < node AS is_unsettled")
    )
    return degrees_df.filter("is_unsettled").isEmpty()


def propagate_values(
    initial_values_df: DataFrame, edges_df: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve value = (1 - damping) * initial value + damping * weighted mean of neighbour values.

    `initial_values_df` has `node` and `value`. `edges_df` has `node`, `other` and `weight`, and must
    list each edge in both directions and cover every node. Each result is accurate to `tolerance`.

    Uses Richardson iteration with Chebyshev step sizes, which halves the number of steps. Each
    sweep ends with one unaccelerated step, whose residual bounds the remaining error.
    """
    total_weights_df = edges_df.groupBy("node").agg(expr("sum(weight) AS total"))
    neighbour_terms_df = lookup(
        edges_df, Lookup(total_weights_df, ["node"])
    ).selectExpr(
        "node",
        "other",
        f"{damping}D * weight / total AS pull",
        "0D AS base",
        "false AS is_self",
    )
    diagonal_terms_df = initial_values_df.selectExpr(
        "node",
        "node AS other",
        "-1D AS pull",
        f"{1 - damping}D * value AS base",
        "true AS is_self",
    )
    with scratch_space(edges_df.sparkSession) as checkpoint:
        system_df = checkpoint(neighbour_terms_df.unionByName(diagonal_terms_df))
        is_hot_key = (
            None
            if fits_broadcast(system_df)
            else build_hot_key_predicate(system_df, ["other"])
        )
        values_df = initial_values_df
        for _ in range(_MAX_SWEEPS):
            values_df = checkpoint(_sweep(system_df, values_df, damping, is_hot_key))
            max_residual = values_df.selectExpr("coalesce(max(moved), 0)").first()[0]
            if max_residual * damping / (1 - damping) <= tolerance:
                return materialize(values_df.drop("moved"))
    raise ArithmeticError(
        f"the values still move by {max_residual} and can't be brought to {tolerance}"
    )


def _sweep(
    system_df: DataFrame,
    values_df: DataFrame,
    damping: float,
    is_hot_key: Column | None,
) -> DataFrame:
    angles = (
        math.pi * (step + 0.5) / _STEPS_PER_SWEEP for step in range(_STEPS_PER_SWEEP)
    )
    residual = "sum(base + pull * value)"
    for step_size in [*(1 / (1 - damping * math.cos(angle)) for angle in angles), 1.0]:
        neighbour_values_df = values_df.selectExpr("node AS other", "value")
        values_df = (
            salted_join(system_df, neighbour_values_df, ["other"], "inner", is_hot_key)
            .groupBy("node")
            .agg(
                expr(
                    f"sum(IF(is_self, value, 0)) + {step_size!r}D * {residual} AS value"
                ),
                expr(f"abs({residual}) AS moved"),
            )
        )
    return values_df
