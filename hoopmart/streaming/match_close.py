"""Detect when a match becomes inactive so that its cached reports can be invalidated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window

from hoopmart.functions.times import (
    TimestampLike,
    timestamp,
    to_datetime,
    utc_now,
    within,
)
from hoopmart.operators.changes import IS_WRITE
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.rows import union_all
from hoopmart.session import run_concurrently
from hoopmart.sources.catalog import FOUL, SCORE
from hoopmart.sources.feed import in_tables_sql
from hoopmart.sources.scratch import materialized
from hoopmart.sources.store import Transaction
from hoopmart.sources.table import Table
from hoopmart.streaming.archive import append_new_changes
from hoopmart.streaming.job import StreamJob
from hoopmart.warehouse.tables import change_log

SESSION_GAP = "30 minutes"

_ACTIVITY_COLUMNS = {
    "lsn": "binary",
    "seq": "int",
    "match_id": "bigint",
    "commit_ts": "timestamp_ntz",
}
_ACTIVITY_LOG = change_log("match_activity", _ACTIVITY_COLUMNS)
SESSIONS = Table(
    "match_sessions",
    {
        "match_id": "bigint",
        "first_commit": "timestamp_ntz",
        "last_commit": "timestamp_ntz",
        "changes": "bigint",
        "closes_at": "timestamp_ntz",
    },
    key=["match_id", "first_commit"],
    range_by="match_id",
)
CLOSED_MATCHES = Table(
    "closed_matches",
    {
        "match_id": "bigint",
        "closes_at": "timestamp_ntz",
        "announced_at": "timestamp_ntz",
    },
)

_WATERMARK_KEY = "closed_until"
_INITIAL_WATERMARK = "0001-01-01"


class MatchCloser(StreamJob):
    """Groups each match's score and foul changes into sessions that close after an inactivity gap.

    The latest commit timestamp seen is the watermark. A session is emitted to `closed_matches` when
    the watermark passes its end, and re-emitted if a late change updates it afterwards.
    """

    name = "match_close"

    def narrow(self, changes: DataFrame) -> DataFrame:
        plays = changes.filter(
            f"{in_tables_sql([SCORE, FOUL])} AND {IS_WRITE} AND match_id IS NOT NULL"
        )
        return plays.selectExpr(*_ACTIVITY_COLUMNS, "table_name", "op", "captured_at")

    def apply(self, batch: DataFrame) -> None:
        """Merge new changes into the sessions and emit the sessions that have closed."""
        with self.store.transaction() as transaction:
            new_changes = append_new_changes(transaction, _ACTIVITY_LOG, batch)
            stored_sessions = transaction.read(SESSIONS)
            merged = _merge_sessions(
                transaction.read_for(SESSIONS, new_changes), new_changes
            )
            with materialized(merged) as changed_sessions:
                upserts = changed_sessions.filter("NOT is_absorbed")
                run_concurrently(
                    transaction.spark,
                    lambda: transaction.replace_keys(
                        SESSIONS, changed_sessions, upserts
                    ),
                    lambda: _advance_watermark(
                        transaction, stored_sessions, changed_sessions
                    ),
                )

    def close_all(self) -> None:
        """Emit all sessions that are still open. Call this only once the feed has ended."""
        with self.store.transaction() as transaction:
            watermark = timestamp(
                transaction.notes.get(_WATERMARK_KEY, _INITIAL_WATERMARK)
            )
            open_sessions = transaction.read(SESSIONS).filter(
                f"closes_at >= {watermark}"
            )
            closed = _emit_closed_sessions(transaction, open_sessions)
            if new_watermark := closed.selectExpr(
                "max(closes_at) + INTERVAL 1 SECOND"
            ).first()[0]:
                transaction.notes[_WATERMARK_KEY] = new_watermark.isoformat()

    def sessions(self) -> DataFrame:
        """Return all sessions, open or closed."""
        return self.store.read(SESSIONS)

    def closed_matches(self, since: TimestampLike | None = None) -> DataFrame:
        """Return close events for cache invalidation, optionally those emitted `since` a time."""
        return self.store.read(CLOSED_MATCHES).filter(
            within("announced_at", since, None)
        )


def _merge_sessions(stored_sessions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the sessions the changes create, extend or merge, and the stored ones they absorb.

    Changes are pre-aggregated into gap-sized tumbling windows, which cannot span two sessions.
    The window functions therefore see at most two such rows per hour, however busy a match is.
    """
    buckets = changes.groupBy("match_id", window("commit_ts", SESSION_GAP)).agg(
        expr("min(commit_ts) AS first_commit"),
        expr("max(commit_ts) AS last_commit"),
        expr("count(*) AS changes"),
    )
    existing = lookup(
        stored_sessions, Lookup(changes.select("match_id"), ["match_id"], "left_semi")
    )
    intervals = union_all(
        [
            buckets.selectExpr("* EXCEPT (window)", "false AS is_stored"),
            existing.selectExpr("* EXCEPT (closes_at)", "true AS is_stored"),
        ]
    )
    match_window = "PARTITION BY match_id ORDER BY first_commit, is_stored DESC"
    prev_max_commit = f"max(last_commit) OVER ({match_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_session_start = (
        f"(first_commit <= {prev_max_commit} + INTERVAL {SESSION_GAP}) IS NOT TRUE"
    )
    session_window = "OVER (PARTITION BY match_id, session_no)"
    return (
        intervals.selectExpr("*", f"{is_session_start} AS is_first")
        .selectExpr("*", f"count_if(is_first) OVER ({match_window}) AS session_no")
        .selectExpr(
            "match_id",
            "first_commit",
            f"max(last_commit) {session_window} AS last_commit",
            f"sum(changes) {session_window} AS changes",
            f"max(last_commit) {session_window} + INTERVAL {SESSION_GAP} AS closes_at",
            "NOT is_first AS is_absorbed",
            f"(is_first OR is_stored) AND NOT bool_and(is_stored) {session_window} AS is_changed",
        )
        .filter("is_changed")
        .drop("is_changed")
    )


def _emit_closed_sessions(transaction: Transaction, sessions: DataFrame) -> DataFrame:
    close_events = sessions.selectExpr("*", f"{timestamp(utc_now())} AS announced_at")
    return transaction.append(CLOSED_MATCHES, close_events)


def _advance_watermark(
    transaction: Transaction, stored_sessions: DataFrame, changed_sessions: DataFrame
) -> None:
    """Advance the watermark, emit newly closed sessions, and re-emit closed ones that changed."""
    latest_commit = changed_sessions.selectExpr("max(last_commit)").first()[0]
    if latest_commit is None:
        return
    old_watermark = to_datetime(
        transaction.notes.get(_WATERMARK_KEY, _INITIAL_WATERMARK)
    )
    new_watermark = max(old_watermark, latest_commit)
    exclude_changed = Lookup(
        changed_sessions, SESSIONS.key, "left_anti", may_be_hot=False
    )
    previously_open = lookup(
        stored_sessions.filter(f"closes_at >= {timestamp(old_watermark)}"),
        exclude_changed,
    )
    candidates = union_all(
        [previously_open, changed_sessions.filter("NOT is_absorbed")]
    )
    _emit_closed_sessions(
        transaction, candidates.filter(f"closes_at < {timestamp(new_watermark)}")
    )
    transaction.notes[_WATERMARK_KEY] = new_watermark.isoformat()
