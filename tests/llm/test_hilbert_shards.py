"""Tests for Hilbert curve indexing and sharding."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from hoopmart.llm.hilbert_shards import assign_shards, hilbert_index, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_partitioned_df,
    add_conflicting_columns,
)
from tests.support.compare import get_physical_plan, sorted_values

SCHEMA = "doc_id bigint, source string, length double, day date"
DIMENSIONS = ["source", "length", "day"]


def slots_by_shard(sharded):
    slots = defaultdict(list)
    for shard, slot in sorted_values(sharded, "shard", "slot"):
        slots[shard].append(slot)
    return slots


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_each_cell_once_and_consecutive_cells_are_adjacent(
    spark, n_axes, bits
):
    axes = [f"axis_{i}" for i in range(n_axes)]
    schema = ", ".join(f"{axis} int" for axis in axes)
    cells = make_partitioned_df(spark, schema, product(range(1 << bits), repeat=n_axes))
    index = hilbert_index(list(map(col, axes)), bits)
    path = sorted_values(cells.select(index.alias("index"), *axes))
    assert [index for index, *_ in path] == list(range(1 << bits * n_axes))
    for (_, *cell), (_, *next_cell) in pairwise(path):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell, strict=True)) == 1


def test_shards_are_balanced_and_contiguous_with_nulls_ties_and_skew(spark, configure):
    rng = random.Random(1)
    days = [None, *(date(2025, 1, 1) + timedelta(offset) for offset in range(30))]
    sources = [None, "", "a", "it's", "é"]
    lengths = [None, -1.5, 0.0, 7.0, float("inf")]
    rows = [
        (doc_id, *map(rng.choice, (sources, lengths, days))) for doc_id in range(600)
    ]
    rows += [(doc_id, "hot", 1.0, None) for doc_id in range(600, 1_000)] + [
        (None, None, None, None)
    ] * 3
    docs = add_conflicting_columns(make_partitioned_df(spark, SCHEMA, rows)).selectExpr(
        "*", "1 AS shard", "1 AS place"
    )
    sharded = assign_shards(docs, DIMENSIONS, 8, ["doc_id"])

    slots = slots_by_shard(sharded)
    assert list(slots) == list(range(8))
    assert all(
        shard_slots in (list(range(125)), list(range(126)))
        for shard_slots in slots.values()
    )
    assignments = sorted_values(sharded, "shard", "slot", "curve_index", "doc_id")
    assert len(assignments) == len(rows) and [row[2] for row in assignments] == sorted(
        r[2] for r in assignments
    )
    assert_conflicting_columns_preserved(sharded)
    assert "Python" not in get_physical_plan(sharded)

    configure("spark.sql.shuffle.partitions", 3)
    resharded = assign_shards(docs.repartition(5), DIMENSIONS, 8, ["doc_id"])
    assert (
        sorted_values(resharded, "shard", "slot", "curve_index", "doc_id")
        == assignments
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards_leaves_empty_shards(spark, count):
    docs = make_partitioned_df(
        spark, SCHEMA, [(doc_id, None, 1.0, None) for doc_id in range(count)]
    )
    assert (
        list(slots_by_shard(assign_shards(docs, DIMENSIONS, 8)).values())
        == [[0]] * count
    )


def test_shards_enable_data_skipping_on_either_dimension(spark, tmp_path):
    grid = spark.range(4_096).selectExpr("id % 64 AS x", "pow(2, id DIV 64) AS y")
    write_shards(assign_shards(grid, ["x", "y"], 16), str(tmp_path / "shards"))
    for column_index in (0, 1):
        matching_shards = set()
        for file in tmp_path.rglob("*.parquet"):
            statistics = (
                pq.read_metadata(file).row_group(0).column(column_index).statistics
            )
            if statistics.min <= 32 <= statistics.max:
                matching_shards.add(file.parent)
        assert len(matching_shards) == 4
