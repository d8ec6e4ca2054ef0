"""Command-line interface for running warehouse jobs manually or from a scheduler."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopmart.functions.times import to_datetime, utc_now
from hoopmart.plans import cache, maintenance, reports, warehouse_status
from hoopmart.plans.extract import DEFAULT_LOOKBACK_DAYS, LoadMode
from hoopmart.plans.integrity import count_constraint_violations
from hoopmart.plans.load import run_load
from hoopmart.plans.payload_load import load_payloads
from hoopmart.plans.publish import STAR_TABLE_NAMES, publish_tables
from hoopmart.plans.reconcile import reconcile
from hoopmart.plans.repair import repair
from hoopmart.plans.serving import ReportTables
from hoopmart.queries import all_queries
from hoopmart.session import build_session
from hoopmart.sources.catalog import (
    CACHE_COLUMNS,
    PAYLOAD_COLUMNS,
    TABLE_NAMES,
    resolve_source_tables,
)
from hoopmart.sources.feed import stream_changes
from hoopmart.sources.files import create_literal_df, read_parquet
from hoopmart.sources.jdbc import Database
from hoopmart.sources.scoreboard import ScoreboardFolder
from hoopmart.sources.scoreboard_database import ScoreboardDatabase
from hoopmart.sources.store import Snapshot, Store
from hoopmart.streaming.archive import ChangeArchive
from hoopmart.streaming.early_facts import EarlyFactBuffer
from hoopmart.streaming.job import PASS_INTERVAL, StreamJob
from hoopmart.streaming.live_scorers import LiveScorers
from hoopmart.streaming.live_scores import LiveScores
from hoopmart.streaming.match_close import MatchCloser
from hoopmart.streaming.monitors import LagMonitor, PassMonitor
from hoopmart.streaming.polling import ChangeFeedPoller
from hoopmart.streaming.replicator import Replicator
from hoopmart.warehouse.control import (
    LAG_ALERT_SECONDS,
    POLL_INTERVAL_SECONDS,
    reset_checkpoint,
)
from hoopmart.warehouse.deletes import DeletePolicy

EXIT_CHECKS_FAILED = 1
"""Exit code for a job that ran to completion but whose checks failed."""

_STREAM_JOBS = {
    job.name: job
    for job in (
        ChangeArchive,
        EarlyFactBuffer,
        LagMonitor,
        LiveScorers,
        LiveScores,
        MatchCloser,
        PassMonitor,
    )
}
_COMMITS_PER_DAY = 24 * 60 * 60 // POLL_INTERVAL_SECONDS
# Read database credentials from environment variables to keep them out of process listings.
_CREDENTIAL_ENV_VARS = {"user": "HOOPMART_DB_USER", "password": "HOOPMART_DB_PASSWORD"}

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hoopmart").setLevel(options.log_level)
    spark = SparkSession.getActiveSession() or build_session(
        f"hoopmart {options.command}"
    )
    return options.run(spark, options) or 0


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load changed source rows, then refresh the report tables if --reports is set."""
    source = _source(spark, options)
    warehouse = Store(spark, options.warehouse)
    option_names = ("mode", "start", "end", "lookback_days", "tables")
    load_kwargs = {name: getattr(options, name) for name in option_names}
    if report_tables := _build_report_tables(warehouse, options):
        report_tables.load(source, options.run_at, **load_kwargs)
    else:
        run_load(source, warehouse, options.run_at, **load_kwargs)


def _load_payloads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load loosely typed client payloads into the warehouse."""
    payloads_df = read_parquet(spark, PAYLOAD_COLUMNS, options.payloads)
    load_payloads(payloads_df, Store(spark, options.warehouse), options.run_at)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare all tables with the source by value and repair the rows that differ."""
    _load_existing_snapshot(spark, options.warehouse)
    source = _source(spark, options)
    warehouse = Store(spark, options.warehouse)
    for table, row_count in repair(
        source, warehouse, options.run_at, _deletes(options)
    ).items():
        print(f"{table}: {row_count} rows repaired")


def _reset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reset table checkpoints so polling restarts from the oldest change the source retains."""
    _load_existing_snapshot(spark, options.warehouse)
    for table in resolve_source_tables(options.tables):
        reset_checkpoint(Store(spark, options.warehouse), table)


def _replicate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replicate changes into the warehouse from a directory of incoming change files."""
    _consume_change_feed(spark, _build_replicator(spark, options), options)


def _poll(spark: SparkSession, options: argparse.Namespace) -> int | None:
    """Replicate changes into the warehouse by polling each table from its checkpoint."""
    poller = ChangeFeedPoller(
        _build_replicator(spark, options), _source(spark, options)
    )
    if not options.once:
        return poller.start(options.every).awaitTermination()
    return (
        EXIT_CHECKS_FAILED
        if any(result.status != "OK" for result in poller.poll())
        else None
    )


def _run_stream_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the other streaming jobs, such as live scores or the lag monitor."""
    job = _STREAM_JOBS[options.job](Store(spark, options.state))
    if options.source:
        job.seed(_source(spark, options))
    _consume_change_feed(spark, job, options)


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> int | None:
    """Compare source and warehouse row counts, record them, and fail on any mismatch."""
    snapshot = _load_existing_snapshot(spark, options.warehouse)
    result_store = Store(spark, options.results)
    result_df = reconcile(
        _source(spark, options), snapshot, result_store, options.run_at
    )
    result_df.show()
    return EXIT_CHECKS_FAILED if result_df.first().mismatch_total else None


def _check(spark: SparkSession, options: argparse.Namespace) -> int | None:
    """Validate the star schema's key and column constraints, and fail on any violation."""
    counts_df = count_constraint_violations(
        _load_existing_snapshot(spark, options.warehouse)
    )
    failed_checks = counts_df.filter("violations > 0").collect()
    for table, rule, columns, violations in failed_checks:
        print(f"{table} ({columns}): {violations} rows break {rule}")
    return EXIT_CHECKS_FAILED if failed_checks else None


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show replication progress per table and the missing dependencies of pending facts."""
    snapshot = _load_existing_snapshot(spark, options.warehouse)
    warehouse_status.compute_pass_totals(snapshot).show(truncate=False)
    warehouse_status.summarize_pending_facts(snapshot).show(truncate=False)


def _alerts(spark: SparkSession, options: argparse.Namespace) -> int | None:
    """Fail if replication of any table is stalled, failing or lagging."""
    snapshot = _load_existing_snapshot(spark, options.warehouse)
    alerts_df = warehouse_status.find_replication_alerts(
        snapshot, options.run_at, options.silence
    )
    alerts = alerts_df.collect()
    for table, last_pass, alert in alerts:
        print(f"{table} is {alert}; its last pass was at {last_pass}")
    return EXIT_CHECKS_FAILED if alerts else None


def _refresh_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh any stale tables among the four reports and two KPIs."""
    _load_existing_snapshot(spark, options.warehouse)
    report_tables = ReportTables(
        Store(spark, options.warehouse), Store(spark, options.reports)
    )
    report_tables.refresh(options.run_at)


def _invalidate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split a report cache listing into stale keys and entries that are still valid."""
    store = Store(spark, options.results)
    listing_df = read_parquet(spark, CACHE_COLUMNS, options.listing)
    if options.matches:
        match_rows = [{"match_id": match_id} for match_id in options.matches]
        cache.invalidate_matches(
            store,
            listing_df,
            create_literal_df(spark, {"match_id": "bigint"}, match_rows),
        )
    elif options.closed_in:
        closer = MatchCloser(Store(spark, options.closed_in))
        cache.invalidate_matches(
            store, listing_df, closer.closed_matches(options.since)
        )
    else:
        cache.invalidate_prefix(store, listing_df, options.prefix)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert changed rows from star schema tables into a relational database."""
    _load_existing_snapshot(spark, options.warehouse)
    warehouse = Store(spark, options.warehouse)
    database = _database(spark, options.database)
    publish_tables(
        warehouse, database, options.tables, options.schema, whole=options.whole
    )


def _maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Link facts to late-arriving players and compact small files left by replication passes."""
    store = Store(spark, options.warehouse)
    if set(STAR_TABLE_NAMES).issubset(
        _load_existing_snapshot(spark, options.warehouse).tables
    ):
        maintenance.link_late_players(store)
        if options.repair_team_names:
            maintenance.repair_team_names(store)
    maintenance.compact_tables(store)


def _list_unused_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the directories superseded by later commits, for a cleanup job to remove."""
    for path in Store(spark, options.warehouse).unused_folders(options.keep_commits):
        print(path)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over the tables in a directory, including report views if it is a warehouse."""
    snapshot = _load_existing_snapshot(spark, options.warehouse)
    snapshot.register_views()
    if set(STAR_TABLE_NAMES).issubset(snapshot.tables):
        reports.register_views(snapshot, options.run_at)
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over an export directory."""
    _write_or_show(all_queries()[options.name](spark, options.data), options)


def _database(spark: SparkSession, url: str) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, url, credentials)


def _source(
    spark: SparkSession, options: argparse.Namespace
) -> ScoreboardFolder | ScoreboardDatabase:
    if options.source.startswith("jdbc:"):
        return ScoreboardDatabase(
            _database(spark, options.source), options.source_schema
        )
    return ScoreboardFolder(spark, options.source)


def _load_existing_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """Load the snapshot at `root`.

    Exits if it has no tables, so a mistyped path is not mistaken for an empty warehouse.
    """
    snapshot = Store(spark, root).snapshot()
    if not snapshot.tables:
        raise SystemExit(f"there are no tables in {root}")
    return snapshot


def _deletes(options: argparse.Namespace) -> DeletePolicy:
    return DeletePolicy(options.deleted_teams, options.deleted_facts)


def _build_report_tables(
    warehouse: Store, options: argparse.Namespace
) -> ReportTables | None:
    if not options.reports:
        return None
    report_tables = ReportTables(warehouse, Store(warehouse.spark, options.reports))
    if options.listing:
        report_tables.adopt_cache_listing(
            read_parquet(warehouse.spark, CACHE_COLUMNS, options.listing)
        )
    return report_tables


def _build_replicator(spark: SparkSession, options: argparse.Namespace) -> Replicator:
    warehouse = Store(spark, options.warehouse)
    report_tables = _build_report_tables(warehouse, options)
    return Replicator(
        warehouse, options.tables, _deletes(options), follower=report_tables
    )


def _consume_change_feed(
    spark: SparkSession, job: StreamJob, options: argparse.Namespace
) -> None:
    changes_df = stream_changes(spark, options.feed, options.max_files)
    job.start(changes_df, None if options.once else options.every).awaitTermination()


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("hoopmart", description=__doc__)
    parser.add_argument(
        "--log-level", choices=["DEBUG", "INFO", "WARNING"], default="INFO"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, handler: Command, *arg_adders: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_args in arg_adders:
            add_args(subparser)
        return subparser

    write_args = (_add_warehouse_args, _add_table_args, _add_report_args)
    add = add_command(
        "load", _load, _add_source_args, *write_args, _add_run_at_args
    ).add_argument
    add("--mode", choices=[mode.value for mode in LoadMode], default=LoadMode.WATERMARK)
    add(
        "--from", dest="start", type=to_datetime, help="backfill from this date or time"
    )
    add("--to", dest="end", type=to_datetime, help="backfill up to this date or time")
    add("--lookback-days", type=int, default=DEFAULT_LOOKBACK_DAYS)

    add = add_command(
        "load-payloads", _load_payloads, _add_warehouse_args, _add_run_at_args
    ).add_argument
    add("--payloads", required=True, help="Parquet with the rows as they were sent")

    add_command(
        "replicate",
        _replicate,
        _add_feed_args,
        *write_args,
        _add_delete_policy_args,
        _add_trigger_args,
    )
    add_command(
        "poll",
        _poll,
        _add_source_args,
        *write_args,
        _add_delete_policy_args,
        _add_trigger_args,
    )
    add_command(
        "repair",
        _repair,
        _add_source_args,
        _add_warehouse_args,
        _add_delete_policy_args,
        _add_run_at_args,
    )

    add = add_command("reset", _reset, _add_warehouse_args).add_argument
    add("--tables", required=True, nargs="+", choices=TABLE_NAMES)

    follow_parser = add_command(
        "follow", _run_stream_job, _add_feed_args, _add_trigger_args
    )
    follow_parser.add_argument("job", choices=list(_STREAM_JOBS))
    follow_parser.add_argument(
        "--state", required=True, help="the folder of the job's tables"
    )
    _add_source_args(follow_parser, required=False)

    add = add_command(
        "reconcile", _reconcile, _add_source_args, _add_warehouse_args, _add_run_at_args
    ).add_argument
    add("--results", required=True, help="the folder in which outcomes are recorded")

    add_command("check", _check, _add_warehouse_args)
    add_command("status", _status, _add_warehouse_args)

    add = add_command(
        "alerts", _alerts, _add_warehouse_args, _add_run_at_args
    ).add_argument
    add(
        "--silence",
        type=int,
        default=LAG_ALERT_SECONDS,
        help="the seconds allowed without a pass",
    )

    add = add_command(
        "refresh-reports", _refresh_reports, _add_warehouse_args, _add_run_at_args
    ).add_argument
    add("--reports", required=True, help="the folder of the report tables")

    invalidate_parser = add_command("invalidate", _invalidate)
    invalidate_parser.add_argument(
        "--listing", required=True, help="Parquet that lists the cache's keys"
    )
    invalidate_parser.add_argument(
        "--results", required=True, help="the folder for both outcomes"
    )
    invalidate_parser.add_argument(
        "--since", type=to_datetime, help="skip matches found closed earlier"
    )
    add = invalidate_parser.add_mutually_exclusive_group().add_argument
    add(
        "--prefix",
        default=cache.REPORT_PREFIX,
        help="drop every key that starts with this",
    )
    add(
        "--matches",
        type=int,
        nargs="+",
        metavar="ID",
        help="drop the reports of these matches",
    )
    add(
        "--closed-in",
        metavar="STATE",
        help="drop those of the matches that match_close found",
    )

    add = add_command("publish", _publish, _add_warehouse_args).add_argument
    add("--database", required=True, help="a JDBC address")
    add("--schema", help="the schema in which to put the tables")
    add("--tables", required=True, nargs="+", choices=STAR_TABLE_NAMES)
    add(
        "--whole",
        action="store_true",
        help="send all rows, as for a database that was emptied",
    )

    add = add_command("maintain", _maintain, _add_warehouse_args).add_argument
    add(
        "--repair-team-names",
        action="store_true",
        help="also give matches their teams' new names",
    )

    add = add_command("unused", _list_unused_paths, _add_warehouse_args).add_argument
    add(
        "--keep-commits",
        type=int,
        default=_COMMITS_PER_DAY,
        help="default: a day of passes",
    )

    add_command(
        "sql", _sql, _add_warehouse_args, _add_run_at_args, _add_output_args
    ).add_argument("statement")

    add = add_command("query", _query, _add_output_args).add_argument
    add(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add("--data", required=True, help="the exported folder")
    return parser


def _add_source_args(command: argparse.ArgumentParser, required: bool = True) -> None:
    command.add_argument(
        "--source", required=required, help="an exported folder or a JDBC address"
    )
    command.add_argument(
        "--source-schema", default="dbo", help="the schema in that database"
    )


def _add_feed_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--feed", required=True, help="the folder in which change files arrive"
    )
    command.add_argument(
        "--max-files", type=int, help="the most files to take in one pass"
    )


def _add_warehouse_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )


def _add_table_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--tables", nargs="+", choices=TABLE_NAMES, default=TABLE_NAMES
    )


def _add_report_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--reports", help="the folder of the report tables to keep up to date"
    )
    command.add_argument(
        "--listing", help="Parquet that lists the keys of the report cache"
    )


def _add_run_at_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--run-at", type=to_datetime, default=utc_now(), help="default: now, UTC"
    )


def _add_delete_policy_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--deleted-teams", choices=["ignore", "deactivate"], default="ignore"
    )
    command.add_argument(
        "--deleted-facts", choices=["ignore", "zero"], default="ignore"
    )


def _add_trigger_args(command: argparse.ArgumentParser) -> None:
    add = command.add_mutually_exclusive_group().add_argument
    add(
        "--every",
        default=PASS_INTERVAL,
        help="the time between passes (default: %(default)s)",
    )
    add("--once", action="store_true", help="work off what is there, and end")


def _add_output_args(command: argparse.ArgumentParser) -> None:
    add = command.add_mutually_exclusive_group().add_argument
    add("--output", help="write all rows as Parquet to this new folder")
    add("--show", type=int, default=20, metavar="ROWS", help="print this many rows")
