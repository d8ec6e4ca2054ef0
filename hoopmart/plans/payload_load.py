"""Load loosely typed client payloads into the star schema."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopmart.functions.times import TimestampLike, to_datetime
from hoopmart.operators.rows import get_latest_by_key, union_all
from hoopmart.plans import payloads as mapping
from hoopmart.session import run_concurrently
from hoopmart.sources.catalog import MATCH, PLAYER, TEAM, VENUE, SourceTable
from hoopmart.sources.feed import in_tables_sql
from hoopmart.sources.scratch import scratch_space
from hoopmart.sources.store import Store, Transaction
from hoopmart.sources.table import Table
from hoopmart.warehouse import dimensions
from hoopmart.warehouse.facts import extract_changed_keys, resolve_and_upsert_facts
from hoopmart.warehouse.tables import ALL_TABLES, DIM_MATCH, DIM_PLAYER, DIM_TEAM, FACTS

QUARANTINED_PAYLOADS = Table(
    "quarantined_payloads",
    {
        "payload_id": "bigint",
        "table_name": "string",
        "status": "string",
        "payload": "string",
    },
    key=["payload_id"],
    range_by="payload_id",
)

_FramesByTable = Mapping[SourceTable, DataFrame]


def load_payloads(payloads: DataFrame, warehouse: Store, run_at: TimestampLike) -> None:
    """Apply one batch of payloads to the warehouse in a single commit, dimensions before facts.

    For each key, the valid payload with the highest id is applied, and its nulls overwrite stored
    values. A fact's own team and timestamp take precedence over those of its period and match,
    including on later retries. Invalid payloads are quarantined unmodified. Reapplying a batch is
    idempotent.
    """
    columns = {**mapping.DIMENSION_COLUMNS, "team_id": ["id_Equipo"]}
    with scratch_space(warehouse.spark) as materialize:
        conformed = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                mapping.conform_dimension_payloads(payloads, columns=columns)
            ),
            lambda: materialize(mapping.conform_match_payloads(payloads)),
            lambda: materialize(build_typed_facts(payloads)),
        )
        latest = _get_latest_valid_rows(*conformed)
        staged = run_concurrently(
            warehouse.spark, *(partial(materialize, df) for df in latest.values())
        )
        updates = dict(zip(latest, staged, strict=True))
        invalid_payloads = union_all(conformed).filter("status <> 'ok'")

        def apply_batch(transaction: Transaction) -> None:
            transaction.create(*ALL_TABLES)
            run_concurrently(
                warehouse.spark,
                partial(_merge_dimensions, transaction, updates, to_datetime(run_at)),
                partial(transaction.upsert, QUARANTINED_PAYLOADS, invalid_payloads),
            )
            keys = extract_changed_keys(
                {table: updates[table] for table in (TEAM, PLAYER, MATCH)}
            )
            resolve_and_upsert_facts(
                transaction, {fact: updates[fact.source] for fact in FACTS}, keys
            )

        warehouse.update(apply_batch)


def build_typed_facts(payloads: DataFrame) -> DataFrame:
    """Conform facts with `own_ts` in UTC, rejecting any whose measure overflows a 32-bit int."""
    status = "IF(status = 'ok' AND measure IS NULL, 'rejected', status)"
    return (
        mapping.conform_fact_payloads(payloads, with_time=True)
        .withColumn("measure", expr("try_cast(measure AS int)"))
        .withColumn("status", expr(status))
    )


def _get_latest_valid_rows(
    entities: DataFrame, matches: DataFrame, facts: DataFrame
) -> _FramesByTable:
    """Return the latest valid payload for each key, mapped to its source table's schema."""

    def select_latest(
        df: DataFrame, table: SourceTable, key: str, *columns: str
    ) -> DataFrame:
        valid_rows = df.filter(f"status = 'ok' AND {in_tables_sql([table])}").drop(
            "payload"
        )
        return get_latest_by_key(valid_rows, [key], ["payload_id"]).selectExpr(
            f"{key} AS {table.key[0]}", *columns
        )

    select_latest_entities = partial(select_latest, entities)
    return {
        VENUE: select_latest_entities(
            VENUE, "natural_key", "entity_name AS venue_name"
        ),
        TEAM: select_latest_entities(
            TEAM, "natural_key", "entity_name AS team_name", "city"
        ),
        PLAYER: select_latest_entities(
            PLAYER,
            "natural_key",
            "entity_name AS first_name",
            "last_name",
            "try_cast(jersey AS int) AS jersey",
            "try_cast(age AS int) AS age",
            "try_cast(height_cm AS int) AS height",
            "nationality",
            "team_id",
        ),
        MATCH: select_latest(matches, MATCH, *MATCH.fields),
        **{
            fact.source: select_latest(
                facts,
                fact.source,
                "id",
                "match_id",
                "player_id",
                "period_ref AS period_id",
                f"measure AS {fact.measure}",
                "team_id AS own_team_id",
                "own_ts",
            )
            for fact in FACTS
        },
    }


def _merge_dimensions(
    transaction: Transaction, sent: _FramesByTable, run_at: datetime
) -> None:
    merge = partial(dimensions.merge_dimension, transaction, as_of=run_at)
    fact_times = (sent[fact.source].selectExpr("own_ts AS starts_at") for fact in FACTS)
    times = union_all([sent[MATCH], *fact_times])
    run_concurrently(
        transaction.spark,
        partial(dimensions.merge_venues, transaction, sent[VENUE], latest=sent[VENUE]),
        partial(merge, DIM_TEAM, dimensions.conform_teams(sent[TEAM])),
        partial(dimensions.extend_time_dimension, transaction, times),
    )
    teams = transaction.read(DIM_TEAM)
    venues = dimensions.get_current_venues(transaction)
    players = dimensions.conform_players(sent[PLAYER], teams, require_team=False)
    run_concurrently(
        transaction.spark,
        partial(merge, DIM_PLAYER, players),
        partial(
            merge, DIM_MATCH, dimensions.conform_matches(sent[MATCH], teams, venues)
        ),
    )
