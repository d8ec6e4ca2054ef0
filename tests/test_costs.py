"""Tests for the read and shuffle volume of jobs, measured with Spark task metrics."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest

from hoopmart.operators.changes import AFTER_UPDATE, INSERT
from hoopmart.operators.rows import union_all
from hoopmart.plans.load import run_load
from hoopmart.plans.payload_load import build_typed_facts
from hoopmart.plans.payloads import times_in_utc
from hoopmart.sources.catalog import MATCH, PERIOD, SCORE, TEAM
from hoopmart.sources.files import create_empty_df
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.sources.store import Store
from hoopmart.sources.table import IDS_PER_RANGE
from hoopmart.streaming.early_facts import EarlyFactBuffer
from hoopmart.streaming.live_scorers import LiveScorers
from hoopmart.streaming.live_scores import LiveScores
from hoopmart.streaming.replicator import Replicator
from hoopmart.warehouse.facts import get_current_facts
from hoopmart.warehouse.tables import SCORES
from tests.support.compare import get_physical_plan, sorted_values
from tests.support.league import LOADED_AT, ROWS, source_rows
from tests.support.tables import make_change_batch, make_change, write_export

MINUTES_PER_TIME_WINDOW = 40 * 24 * 60
TWENTY_DAYS_IN_MINUTES = 20 * 24 * 60


def get_broadcast_metric_ids(plan):
    """Yield the accumulator ID of the output row count for each broadcast in a plan."""
    if plan["nodeName"] == "BroadcastExchange":
        row_metrics = (
            m for m in plan["metrics"] if m["name"] == "number of output rows"
        )
        yield from (m["accumulatorId"] for m in row_metrics)
    for child in plan["children"]:
        yield from get_broadcast_metric_ids(child)


@contextmanager
def counted_rows(spark, log_dir):
    """Count the rows `read`, `written`, `shuffled` and `broadcast` inside the block.

    The yielded counter is populated from the Spark event log when the block exits.
    """
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    totals = Counter()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    metric_ids = set()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if plan := event.get("sparkPlanInfo"):
            metric_ids.update(get_broadcast_metric_ids(plan))
        updates = event.get("accumUpdates", ())
        totals["broadcast"] += sum(
            count for metric_id, count in updates if metric_id in metric_ids
        )
        if metrics := event.get("Task Metrics"):
            totals["read"] += metrics["Input Metrics"]["Records Read"]
            totals["written"] += metrics["Output Metrics"]["Records Written"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


def make_time_window_data(index):
    """Yield inserts for a match and its periods and scores, backdated by `index` * 40 days.

    Each time window uses its own ID ranges.
    """
    minute = (20 - index) * MINUTES_PER_TIME_WINDOW
    base_id = (20 - index) * IDS_PER_RANGE
    starts_at = datetime(2025, 1, 1) + timedelta(minutes=minute)
    yield make_change(minute, INSERT, MATCH, base_id, starts_at, 10, 10, None)
    for i in range(1, 301):
        yield make_change(minute + i, INSERT, PERIOD, base_id, i, 1, 10)
        yield make_change(
            minute + i, INSERT, SCORE, base_id + i, base_id, None, i, 2, seq=2
        )


@pytest.mark.parametrize(
    "job_class", [Replicator, EarlyFactBuffer, LiveScorers, LiveScores]
)
def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, job_class):
    now = 20 * MINUTES_PER_TIME_WINDOW + TWENTY_DAYS_IN_MINUTES
    base_id = 20 * IDS_PER_RANGE
    batch = [
        make_change(now, INSERT, SCORE, base_id + 900, base_id, 100, 1, 3),
        make_change(now + 1, AFTER_UPDATE, PERIOD, base_id, 2, 4, 10),
        make_change(
            now - TWENTY_DAYS_IN_MINUTES + 7,
            AFTER_UPDATE,
            SCORE,
            base_id + 5,
            base_id,
            None,
            5,
            1,
            seq=3,
        ),
    ]

    def count_rows_read(num_windows):
        job = job_class(Store(spark, str(tmp_path / f"{num_windows}_eras")))
        history = [make_change(1, INSERT, TEAM, 10, "Owls", None, None)]
        history += [
            change for i in range(num_windows) for change in make_time_window_data(i)
        ]
        job.apply(job.narrow(make_change_batch(spark, *history)))
        with counted_rows(spark, tmp_path / f"log_of_{num_windows}") as row_counts:
            job.apply(job.narrow(make_change_batch(spark, *batch)))
        return row_counts["read"]

    assert 0 < count_rows_read(10) <= 1.1 * count_rows_read(1)


def test_full_load_shuffles_facts_at_most_three_times(
    spark, store, tmp_path, as_if_large
):
    tables = {f"src_{table.name}": source_rows(table) for table in ROWS}
    tables["src_score"] = [
        {**source_rows(SCORE)[i % 3], "id": i} for i in range(30_000)
    ]
    source = ScoreboardFolder(spark, write_export(tmp_path / "export", **tables))
    with counted_rows(spark, tmp_path / "log") as row_counts:
        run_load(source, store, LOADED_AT)
    assert 30_000 <= row_counts["shuffled"] < 3.1 * 30_000


def test_fact_payloads_are_parsed_once_for_values_and_timestamps(spark, messy_dir):
    payloads = ScoreboardFolder(spark, messy_dir).payloads()
    typed_facts = build_typed_facts(payloads)
    assert get_physical_plan(typed_facts).count("from_json") == 1
    utc_times = times_in_utc(payloads.filter("table_name <> 'match'"))
    assert sorted_values(typed_facts, "payload_id", "own_ts") == sorted_values(
        utc_times, "payload_id", "utc_ts"
    )


def test_joining_current_facts_by_id_shuffles_them_once(
    spark, store, tmp_path, as_if_large
):
    def make_scores_df(count):
        df = spark.range(count).selectExpr("id", "DATE '2025-01-01' AS match_month")
        dated_df = df.selectExpr("*", "match_month AS event_month")
        return union_all([dated_df, create_empty_df(spark, SCORES.pending.columns)])

    with store.transaction() as transaction:
        transaction.append(SCORES.loaded, make_scores_df(10_000))
        transaction.append(SCORES.pending, make_scores_df(1))
    with counted_rows(spark, tmp_path / "log") as row_counts:
        joined = get_current_facts(store.snapshot(), SCORES).join(spark.range(2), "id")
        assert sorted_values(joined, "id", "status") == [(0, "pending"), (1, "loaded")]
    assert row_counts["shuffled"] < 1.1 * 10_000
