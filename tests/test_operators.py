"""Tests that compare the generic operators with plain Spark and Python on skewed data."""

import random
import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from hoopmart.operators.audit import apply_audit_timestamps
from hoopmart.operators.changes import AFTER_UPDATE, INSERT, apply_changes
from hoopmart.operators.graph import propagate_values, connected_components
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.keys import fill_surrogate_keys
from hoopmart.operators.merge import merge_type1
from hoopmart.operators.ordered import OrderedGroups
from hoopmart.sources.catalog import SCORE
from hoopmart.sources.feed import changes_of
from hoopmart.sources.files import create_literal_df
from hoopmart.sources.scratch import materialize
from tests.support.compare import get_physical_plan, sorted_values
from tests.support.tables import make_change_batch, make_change

ROWS = 60_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 7 and a sixth have a null key."""
    return materialize(
        spark.range(ROWS).selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 1000 END AS key",
            "IF(id % 5000 < 900, NULL, hash(id) % 5) AS amount",
        )
    )


@pytest.fixture(scope="module")
def labels(spark):
    return materialize(
        spark.range(1, 900, 2).selectExpr("id AS key", "string(id) AS label")
    )


def assert_same_rows(left, right):
    right = right.select(*left.columns)
    assert left.exceptAll(right).union(right.exceptAll(left)).isEmpty()


def make_df(spark, schema, rows):
    return create_literal_df(
        spark, schema, [dict(zip(schema, row, strict=True)) for row in rows]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, labels, as_if_large, how):
    salted = lookup(skewed, Lookup(labels, ["key"], how))
    assert "salt" in get_physical_plan(salted) and "Broadcast" not in get_physical_plan(
        salted
    )
    assert_same_rows(salted, skewed.join(labels, "key", how))


def test_salted_lookup_spreads_hot_key_across_partitions(
    skewed, labels, as_if_large, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined = lookup(skewed, Lookup(labels, ["key"]))
    partition_sizes = joined.groupBy(spark_partition_id()).count()
    assert partition_sizes.selectExpr("max(count)").first()[0] < ROWS / 4


def test_small_input_prefilters_large_lookup_table_before_shuffle(
    skewed, labels, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 50_000)
    lookup_df = skewed.selectExpr("id AS key", "amount")
    joined = lookup(labels, Lookup(lookup_df, ["key"]))
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(joined)
    assert_same_rows(joined, labels.join(lookup_df, "key", "left"))


def test_large_snapshot_joins_by_key_after_applying_changes(
    spark, labels, as_if_large, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    columns = ("binary('a') AS lsn", "int(id) AS seq", f"{INSERT} AS op", "id AS key")
    changes = materialize(spark.range(800, 1000).selectExpr(*columns, "'new' AS label"))
    live = apply_changes(labels, changes.filter("key IS NOT NULL"), ["key"]).filter(
        "NOT is_deleted"
    )
    keys_df = materialize(spark.range(2000).selectExpr("id AS key"))
    joined = keys_df.join(live.select("key", "label"), "key", "left")
    expected = dict.fromkeys(range(2000)) | {key: str(key) for key in range(1, 800, 2)}
    assert dict(joined.collect()) == expected | dict.fromkeys(range(800, 1000), "new")
    assert re.search(r"Exchange .*\n.*Union", get_physical_plan(joined))


def test_ordered_group_scans_match_window_functions(skewed):
    groups = OrderedGroups.of(skewed, ["key"], ["id"])
    max_slice_size = (
        groups.sliced.groupBy("slice_no").count().selectExpr("max(count)").first()[0]
    )
    assert max_slice_size < ROWS / 20

    scanned = groups.with_running_sum(total="amount").with_previous(before="amount")
    over = "OVER (PARTITION BY key ORDER BY id {} ROWS BETWEEN UNBOUNDED PRECEDING AND {})".format
    expected = skewed.selectExpr(
        "*",
        f"sum(amount) {over('ASC', 'CURRENT ROW')} AS total",
        f"last(amount, true) {over('ASC', '1 PRECEDING')} AS before",
        f"last(amount, true) {over('DESC', '1 PRECEDING')} AS after",
    )
    assert_same_rows(
        materialize(scanned.with_next(after="amount").rows()), materialize(expected)
    )


def test_generated_surrogate_keys_are_new_unique_and_deterministic(spark):
    df = spark.range(1, 20_001).selectExpr("id", "IF(id <= 50, id * 3, NULL) AS sk")
    sk_by_id = dict(sorted_values(fill_surrogate_keys(df, 300, ["id"], "sk")))
    assert all(sk_by_id[key] == key * 3 for key in range(1, 51))
    assert min(sk_by_id[key] for key in range(51, 20_001)) > 300
    assert len(set(sk_by_id.values())) == 20_000
    rerun_df = fill_surrogate_keys(df.repartition(3), 300, ["id"], "sk")
    assert dict(sorted_values(rerun_df)) == sk_by_id


def test_merge_returns_only_changed_rows_and_resets_valid_from_for_tracked_columns(
    spark,
):
    old = datetime(2025, 1, 1)
    now = datetime(2025, 2, 1)
    schema = {"id": "int", "name": "string", "age": "int"}
    target_schema = {
        "sk": "bigint",
        **schema,
        "code": "string",
        "valid_from": "timestamp_ntz",
    }
    target = make_df(
        spark, target_schema, [(key, key, "a", 20, "kept", old) for key in (1, 2, 3)]
    )
    source = make_df(
        spark, schema, [(1, "a", 20), (2, "a", 21), (3, None, 20), (4, None, None)]
    )
    merged = merge_type1(target, source, ["id"], "sk", 3, as_of=now, tracked=["name"])
    assert sorted_values(
        merged, "id", "least(sk, 4)", "name", "age", "code", "valid_from"
    ) == [
        (2, 2, "a", 21, "kept", old),
        (3, 3, None, 20, "kept", now),
        (4, 4, None, None, None, now),
    ]


def test_missing_audit_columns_default_to_run_timestamp(spark):
    run_at, first_ts, second_ts = (
        datetime(2025, 11, 1, 0, minute) for minute in (0, 1, 2)
    )
    df = make_df(spark, {"id": "bigint", "points": "int"}, [(1, 2), (2, 2)])
    changes = make_change_batch(
        spark,
        make_change(1, AFTER_UPDATE, SCORE, 3, 1, 1, 1, 1),
        make_change(2, INSERT, SCORE, 3, 1, 1, 1, None),
        make_change(2, INSERT, SCORE, 2, 1, 1, 1, 2, seq=2),
    )
    assert sorted_values(
        apply_audit_timestamps(df, changes_of(changes, SCORE), ["id"], run_at)
    ) == [
        (1, 2, run_at, run_at),
        (2, 2, run_at, second_ts),
        (3, None, first_ts, second_ts),
    ]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((50, leaf) for leaf in range(10, 40)),
        (5, 5),
    ]
    roots = connected_components(
        make_df(spark, {"node": "bigint", "other": "bigint"}, edges)
    )
    assert dict(sorted_values(roots)) == {
        **dict.fromkeys(range(101, 300), 100),
        **dict.fromkeys([*range(11, 40), 50], 10),
    }


def test_propagate_values_converges_to_linear_system_solution(spark):
    rng = np.random.default_rng(5)
    weights = np.triu(rng.integers(0, 4, (12, 12)), 1) + np.eye(12, k=1, dtype=int)
    weights += weights.T
    initial = rng.random(12)
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in np.argwhere(weights)]
    propagated = propagate_values(
        make_df(
            spark, {"node": "int", "value": "double"}, list(enumerate(initial.tolist()))
        ),
        make_df(spark, {"node": "int", "other": "int", "weight": "int"}, edges),
        damping=0.5,
        tolerance=1e-9,
    )
    exact = np.linalg.solve(
        np.eye(12) - 0.5 * weights / weights.sum(1, keepdims=True), 0.5 * initial
    )
    assert [value for _, value in sorted_values(propagated)] == pytest.approx(
        exact, abs=1e-9
    )
