"""Apply the changes from one replication pass to the warehouse tables."""

from collections.abc import Callable, Container, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from hoopmart.operators.changes import IS_UPSERT
from hoopmart.operators.joins import Lookup, lookup
from hoopmart.operators.rows import union_all
from hoopmart.session import in_background, run_concurrently
from hoopmart.sources.catalog import MATCH, PERIOD, PLAYER, TEAM, VENUE, SourceTable
from hoopmart.sources.feed import in_tables_sql, filter_valid_changes
from hoopmart.sources.scratch import Materializer, materialized, scratch_space
from hoopmart.sources.store import Snapshot, Transaction
from hoopmart.warehouse.deletes import DeletePolicy
from hoopmart.warehouse.dimensions import (
    conform_matches,
    conform_players,
    conform_teams,
    get_current_venues,
    extend_time_dimension,
    merge_dimension,
    merge_venues,
)
from hoopmart.warehouse.facts import (
    ChangedKeys,
    Context,
    build_candidates_by_fact,
    store_facts,
    zero_deleted_stored_facts,
)
from hoopmart.warehouse.tables import (
    CHANGED_KEY_COLUMNS,
    DIM_MATCH,
    DIM_PLAYER,
    DIM_TEAM,
    FACT_SOURCES,
    FACTS,
    DEFERRED_CHANGES,
    DEFERRED_KEYS,
    PERIODS,
    UNRESOLVED_NAME_TABLES,
    Dimension,
    Fact,
)

# Tables in a stage depend only on earlier stages, so they are written concurrently.
# Facts are written after the last stage.
_DIMENSION_STAGES = ((VENUE, TEAM), (PLAYER, MATCH, PERIOD))

# Changes to these tables can release a pending fact or resolve a loaded fact's team or player.
_FACT_DEPENDENCIES = (TEAM, PLAYER, MATCH, PERIOD)

# Name columns that players and matches resolve by lookup, mapped to their join keys.
_PLAYER_NAME_LOOKUP_KEYS = {"current_team": "team_id"}
_MATCH_NAME_LOOKUP_KEYS = {
    "home_team": "home_team_id",
    "away_team": "away_team_id",
    "venue": "venue_id",
}

_RowsByFact = Mapping[Fact, DataFrame]


@dataclass(frozen=True)
class ChangeSet:
    """A pass's changes, their `compute_latest_row_versions` output, and the changed table names."""

    changes: DataFrame
    states: DataFrame
    changed: Container[str]
    run_at: datetime
    deletes: DeletePolicy

    def bears_on(self, snapshot: Snapshot, table: SourceTable) -> bool:
        """Return whether the table changed or may have rows affected by an upstream change."""
        if table in FACT_SOURCES:
            return self._has_any(table, *_FACT_DEPENDENCIES)
        if table in UNRESOLVED_NAME_TABLES and snapshot.is_written(
            UNRESOLVED_NAME_TABLES[table]
        ):
            return self._has_any(table, TEAM, VENUE)
        return self._has_any(table)

    def apply(
        self, transaction: Transaction, tables: Sequence[SourceTable]
    ) -> dict[SourceTable, BaseException]:
        """Write the tables in dependency order and return any errors by table.

        A failed table's writes are rolled back without blocking the other tables.
        """
        writers = {
            VENUE: self._apply_venues,
            TEAM: self._apply_teams,
            PLAYER: self._apply_players,
            MATCH: self._apply_matches,
            PERIOD: self._apply_periods,
        }
        facts = [fact for fact in FACTS if fact.source in tables]
        errors = {}
        with scratch_space(transaction.spark) as materialize:
            # Candidate facts don't depend on the dimension writes, so build them in parallel.
            build_candidates = partial(
                self._gather_plays, transaction, facts, materialize
            )
            with in_background(transaction.spark, build_candidates) as (plays,):
                for stage in _DIMENSION_STAGES:
                    tasks = {
                        table: writers[table] for table in stage if table in tables
                    }
                    errors |= transaction.attempt_each(tasks)
            if not facts:
                return errors

            def load_context() -> Context:
                all_plays = union_all(plays.result().values())
                return Context.of_warehouse(
                    transaction, all_plays, materialize, with_unscheduled=True
                )

            # Passing both as futures propagates their exceptions to the dependent tables.
            with in_background(transaction.spark, load_context) as (context,):
                tasks = {
                    fact.source: partial(self._apply_facts, fact, plays, context)
                    for fact in facts
                }
                return errors | transaction.attempt_each(tasks)

    def hold(self, transaction: Transaction, table: SourceTable) -> None:
        """Persist a failed table's changes and changed dependency keys for retry."""
        transaction.replace(
            DEFERRED_CHANGES[table], self.changes.filter(in_tables_sql([table]))
        )
        if table in DEFERRED_KEYS:
            keys = self._changed_keys(transaction, [table]).distinct()
            transaction.replace(DEFERRED_KEYS[table], keys)

    def _has_any(self, *tables: SourceTable) -> bool:
        return any(table.name in self.changed for table in tables)

    def _changed_keys(
        self, snapshot: Snapshot, tables: Sequence[SourceTable]
    ) -> DataFrame:
        """Return the team, player, match and period keys whose facts need reprocessing."""
        changed = self.states.filter(
            f"has_image AND {in_tables_sql(_FACT_DEPENDENCIES)}"
        )
        deferred_keys = (snapshot.read(DEFERRED_KEYS[table]) for table in tables)
        return union_all([changed.selectExpr(*CHANGED_KEY_COLUMNS), *deferred_keys])

    def _images(self, table: SourceTable) -> DataFrame:
        """Return the table's new row images, with `is_deleted` if its deletes are applied."""
        images = self.states.filter(f"has_image AND {in_tables_sql([table])}")
        delete_flag = ["is_deleted"] if self.deletes.honours(table) else []
        return images.selectExpr(*table.fields, *delete_flag)

    def _deleted(self, table: SourceTable) -> DataFrame:
        return self.states.filter(f"is_deleted AND {in_tables_sql([table])}")

    def _apply_venues(self, transaction: Transaction) -> None:
        upserts = filter_valid_changes(self.changes, VENUE).filter(IS_UPSERT)
        merge_venues(transaction, upserts, latest=self._images(VENUE))

    def _apply_teams(self, transaction: Transaction) -> None:
        teams = self._images(TEAM)
        if self.deletes.honours(TEAM):
            tombstones = self._deleted(TEAM).filter("NOT has_image")
            tombstone_filter = Lookup(
                tombstones, TEAM.key, "left_semi", may_be_hot=False
            )
            deleted = lookup(transaction.read(DIM_TEAM), tombstone_filter).selectExpr(
                "*", "true AS is_deleted"
            )
            teams = union_all([teams, deleted])
        merge_dimension(transaction, DIM_TEAM, conform_teams(teams), self.run_at)

    def _apply_players(self, transaction: Transaction) -> None:
        conform = partial(
            conform_players, teams=transaction.read(DIM_TEAM), require_team=False
        )
        self._merge_named(
            transaction, PLAYER, DIM_PLAYER, conform, _PLAYER_NAME_LOOKUP_KEYS
        )

    def _apply_matches(self, transaction: Transaction) -> None:
        teams = transaction.read(DIM_TEAM)
        venues = get_current_venues(transaction)
        conform = partial(conform_matches, teams=teams, venues=venues)
        upserts = self.changes.filter(f"{in_tables_sql([MATCH])} AND {IS_UPSERT}")
        run_concurrently(
            transaction.spark,
            lambda: self._merge_named(
                transaction, MATCH, DIM_MATCH, conform, _MATCH_NAME_LOOKUP_KEYS
            ),
            lambda: extend_time_dimension(transaction, upserts),
        )

    def _merge_named(
        self,
        transaction: Transaction,
        table: SourceTable,
        dimension: Dimension,
        conform: Callable[..., DataFrame],
        lookup_keys: Mapping[str, str],
    ) -> None:
        """Merge incoming row images, plus earlier ones for which a missing name now resolves."""
        incoming = self._images(table)
        exclude_superseded = Lookup(incoming, table.key, "left_anti", may_be_hot=False)
        images = union_all(
            [
                incoming,
                lookup(
                    transaction.read(UNRESOLVED_NAME_TABLES[table]), exclude_superseded
                ),
            ]
        )
        missing_exprs = (
            f"int({name} IS NULL AND image.{key} IS NOT NULL)"
            for name, key in lookup_keys.items()
        )
        conformed = conform(
            images.selectExpr("*", "struct(*) AS image"), carried=["image"]
        )
        with materialized(
            conformed.selectExpr("*", f"{' + '.join(missing_exprs)} AS missing")
        ) as rows:
            needs_merge = "image.names_missing IS DISTINCT FROM missing"
            updates = rows.filter(needs_merge).drop("image", "missing")
            unresolved = rows.filter("missing > 0").selectExpr(
                *(f"image.{field}" for field in table.fields),
                "missing AS names_missing",
            )
            run_concurrently(
                transaction.spark,
                partial(merge_dimension, transaction, dimension, updates, self.run_at),
                partial(transaction.replace, UNRESOLVED_NAME_TABLES[table], unresolved),
            )

    def _apply_periods(self, transaction: Transaction) -> None:
        transaction.upsert(PERIODS, self._images(PERIOD))

    def _gather_plays(
        self, snapshot: Snapshot, facts: Sequence[Fact], keep: Materializer
    ) -> _RowsByFact:
        """Return changed scores and fouls, plus stored ones affected by dependency changes."""
        deferred_tables = [
            fact.source
            for fact in facts
            if snapshot.is_written(DEFERRED_KEYS[fact.source])
        ]
        changed_keys = None
        if deferred_tables or (facts and self._has_any(*_FACT_DEPENDENCIES)):
            changed_keys = ChangedKeys.of(
                keep(self._changed_keys(snapshot, deferred_tables)), snapshot
            )
        incoming = {fact: self._images(fact.source) for fact in facts}
        return build_candidates_by_fact(snapshot, incoming, changed_keys, keep)

    def _apply_facts(
        self,
        fact: Fact,
        plays: Future[_RowsByFact],
        context: Future[Context],
        transaction: Transaction,
    ) -> None:
        store_facts(transaction, fact, plays.result()[fact], context.result())
        if self.deletes.honours(fact.source):
            zero_deleted_stored_facts(transaction, fact, self._deleted(fact.source))
