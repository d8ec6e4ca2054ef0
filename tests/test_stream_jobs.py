"""Test the smaller streaming jobs with out-of-order input, duplicates and per-batch restarts."""

import os
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from hoopmart.functions.times import utc_now
from hoopmart.operators.changes import INSERT
from hoopmart.queries import streams
from hoopmart.sources.catalog import MATCH, SCORE
from hoopmart.sources.feed import stream_changes
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.sources.store import Store
from hoopmart.streaming.archive import ChangeArchive
from hoopmart.streaming.early_facts import (
    RELEASED_FACTS,
    WAITING_FACTS,
    EarlyFactBuffer,
)
from hoopmart.streaming.live_scorers import LiveScorers
from hoopmart.streaming.live_scores import LiveScores
from hoopmart.streaming.match_close import MatchCloser
from hoopmart.streaming.monitors import LagMonitor, PassMonitor
from tests.support.compare import assert_matches_sql, sorted_values
from tests.support.tables import make_change_batch, make_change, deliver

JOBS = {
    ChangeArchive: (
        ChangeArchive.changes,
        "SELECT DISTINCT * EXCLUDE (lsn) FROM cdc_changes",
    ),
    EarlyFactBuffer: (EarlyFactBuffer.waits, streams.STREAM_RETRY_EARLY_FACTS_SQL),
    LagMonitor: (LagMonitor.lags, streams.STREAM_REPLICATION_LAG_SQL),
    LiveScorers: (LiveScorers.totals, streams.STREAM_TOP_SCORERS_SQL),
    LiveScores: (LiveScores.scoreboard, streams.STREAM_LIVE_SCORES_SQL),
    MatchCloser: (MatchCloser.sessions, streams.STREAM_MATCH_CLOSE_SQL),
    PassMonitor: (PassMonitor.metrics, streams.STREAM_REPLICATION_METRICS_SQL),
}


def feed(job, *changes):
    job.apply(job.narrow(make_change_batch(job.store.spark, *changes)))


def make_score_insert(minute, match_id):
    return make_change(minute, INSERT, SCORE, minute, match_id, 100, 1, 2)


@pytest.mark.parametrize("job_class", JOBS, ids=lambda job_class: job_class.name)
def test_result_is_independent_of_ordering_batching_and_restarts(
    spark, messy_dir, store, as_if_large, tmp_path, job_class
):
    changes = pq.read_table(f"{messy_dir}/cdc_changes.parquet").to_pylist()
    random.Random(4).shuffle(changes)
    for batch in (changes[:500], changes[400:1000], changes[:100] + changes[1000:]):
        deliver(tmp_path / "feed", *batch)
        job = job_class(Store(spark, store.root))
        job.seed(ScoreboardFolder(spark, messy_dir))
        job.drain(stream_changes(spark, str(tmp_path / "feed")))
    get_result, sql = JOBS[job_class]
    assert_matches_sql(get_result(job), sql, messy_dir)


def test_running_and_restarted_streams_read_files_regardless_of_mtime(
    spark, store, tmp_path
):
    archive = ChangeArchive(store)
    feed_dir = tmp_path / "feed"

    def restore_backdated_file(minute):
        deliver(tmp_path / "backup", make_score_insert(minute, 1))
        (file,) = (tmp_path / "backup").iterdir()
        os.utime(file, (0, 0))
        file.rename(feed_dir / f"restored_{minute}.parquet")

    deliver(feed_dir, make_score_insert(3, 1))
    query = archive.start(stream_changes(spark, str(feed_dir)), every="0 seconds")
    try:
        query.processAllAvailable()
        restore_backdated_file(2)
        query.processAllAvailable()
        assert archive.changes().count() == 2
    finally:
        query.stop()
    restore_backdated_file(1)
    archive.drain(stream_changes(spark, str(feed_dir)))
    assert sorted_values(archive.changes(), "id") == [(1,), (2,), (3,)]


def test_buffered_fact_is_released_once(store):
    buffer = EarlyFactBuffer(store)
    match = make_change(9, INSERT, MATCH, 4, datetime(2025, 11, 5), 10, 20, 1)
    feed(buffer, make_score_insert(1, 4))
    assert (store.read(WAITING_FACTS).count(), store.read(RELEASED_FACTS).count()) == (
        1,
        0,
    )
    feed(buffer, match)
    released_partitions = store.snapshot().partitions(RELEASED_FACTS)
    feed(buffer, make_score_insert(1, 4), match)
    assert store.snapshot().partitions(RELEASED_FACTS) == released_partitions
    waits = sorted_values(buffer.waits(), "status", "released_at")
    assert waits == [("retried", match["captured_at"])]


def test_match_closes_when_watermark_advances_and_again_when_late_event_merges_sessions(
    store,
):
    closer = MatchCloser(store)

    def get_close_times():
        time_of_day = "substr(string(closes_at), 12, 5)"
        return sorted_values(closer.closed_matches(), "match_id", time_of_day)

    feed(closer, make_score_insert(0, 1), make_score_insert(30, 1))
    assert get_close_times() == []
    feed(closer, make_score_insert(80, 1), make_score_insert(200, 2))
    assert get_close_times() == [(1, "01:00"), (1, "01:50")]
    feed(closer, make_score_insert(55, 1))
    assert sorted_values(closer.sessions(), "match_id", "changes") == [(1, 4), (2, 1)]
    feed_ended_at = utc_now()
    closer.close_all()
    assert sorted_values(closer.closed_matches(since=feed_ended_at), "match_id") == [
        (2,)
    ]
    assert get_close_times() == [(1, "01:00"), (1, "01:50"), (1, "01:50"), (2, "03:50")]
