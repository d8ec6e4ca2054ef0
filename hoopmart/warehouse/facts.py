"""Resolve dimension keys for scores and fouls and route them to loaded, pending or rejected."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hoopmart.functions.times import truncate_to_month, time_key
from hoopmart.operators.joins import (
    Lookup,
    should_use_bloom_filter,
    lookup,
    materialize_unless_small,
    split_by_bloom_filter,
    size_aware_join,
)
from hoopmart.operators.rows import get_latest_by_key, union_all
from hoopmart.session import run_concurrently
from hoopmart.sources.catalog import SourceTable
from hoopmart.sources.files import create_empty_df
from hoopmart.sources.scratch import Materializer, materialized, scratch_space
from hoopmart.sources.store import Snapshot, Transaction
from hoopmart.sources.table import (
    PartitionFilter,
    collect_id_ranges,
    collect_partition_values,
)
from hoopmart.warehouse.plays import (
    PERIOD_KEY,
    conform_plays,
    deduplicate_periods,
    zero_deleted_measures,
)
from hoopmart.warehouse.tables import (
    CHANGED_KEY_COLUMNS,
    DIM_MATCH,
    DIM_PLAYER,
    DIM_TEAM,
    FACTS,
    EXPLICIT_VALUE_COLUMNS,
    PERIODS,
    REJECTED_MATCH,
    Fact,
)

# Plays with the same lookup key resolve to the same match, team and period. The struct makes the
# join null-safe.
_LOOKUP_KEY_COLUMNS = "match_id, period_id, own_team_id"
_LOOKUP_KEY_STRUCT = f"struct({_LOOKUP_KEY_COLUMNS}) AS place"
_MATCH_COLUMNS = ("match_id", "match_sk", "starts_at", "match_month")
# A reprocessed fact is only rewritten if one of these fields changes.
_RESOLUTION_STRUCT = (
    "struct(team_id, player_sk, period_no, is_home_fallback, {reason} AS reason)"
)
# Sentinel join key for "no period". A collision with a real id only causes extra reprocessing.
_NO_PERIOD = "-1L"
# Excludes team and player keys, which never join on match_id but would still be broadcast.
_HAS_MATCH = "match_id IS NOT NULL"
_IS_LOADED = "reason IS NULL"
_IS_PENDING = "reason <> 'no_measure'"
_IS_REJECTED = "reason = 'no_measure'"
_IS_UNLINKED = "player_sk IS NULL AND player_id IS NOT NULL"


@dataclass(frozen=True)
class Context:
    """Lookup tables for plays: resolved lookup keys (`places`) and player keys (`players`).

    Periods, matches and teams are joined to the distinct lookup keys once for both scores and
    fouls. The plays are then shuffled at most by lookup key, by player and for the write.
    """

    places: DataFrame
    players: DataFrame

    @classmethod
    def of_source(
        cls,
        snapshot: Snapshot,
        plays: DataFrame,
        periods: DataFrame,
        matches: DataFrame,
        keep: Materializer,
    ) -> "Context":
        """Build a batch load context from all source periods and matches, loaded or not."""
        home_team_lookup = Lookup(
            matches.selectExpr("match_id", "home_team_id"), ["match_id"]
        )
        match_key_lookup = Lookup(
            snapshot.read(DIM_MATCH).select(*_MATCH_COLUMNS), ["match_id"]
        )
        resolved_keys = _resolve_lookup_keys(
            snapshot, plays, periods, [home_team_lookup, match_key_lookup], keep
        )
        return cls(resolved_keys, snapshot.read(DIM_PLAYER))

    @classmethod
    def of_warehouse(
        cls,
        snapshot: Snapshot,
        plays: DataFrame,
        keep: Materializer,
        *,
        with_unscheduled: bool = False,
    ) -> "Context":
        """Build a context from warehouse tables, reading only the id ranges the plays reference.

        `with_unscheduled` also looks up home teams from matches that have no start time.
        """
        id_ranges = collect_id_ranges(plays, "match_id", "player_id")
        matches = snapshot.read(DIM_MATCH, id_ranges).select(
            *_MATCH_COLUMNS, "home_team_id"
        )
        if with_unscheduled and snapshot.partitions(REJECTED_MATCH, id_ranges):
            unscheduled = snapshot.read(REJECTED_MATCH, id_ranges).select(
                "match_id", "home_team_id"
            )
            missing_match_filter = Lookup(
                matches, ["match_id"], "left_anti", may_be_hot=False
            )
            matches = union_all([matches, lookup(unscheduled, missing_match_filter)])
        periods = snapshot.read(PERIODS, id_ranges)
        match_lookups = [Lookup(matches, ["match_id"])]
        resolved_keys = _resolve_lookup_keys(
            snapshot, plays, periods, match_lookups, keep
        )
        return cls(resolved_keys, snapshot.read(DIM_PLAYER, id_ranges))


def _resolve_lookup_keys(
    snapshot: Snapshot,
    plays: DataFrame,
    periods: DataFrame,
    match_lookups: list[Lookup],
    keep: Materializer,
) -> DataFrame:
    period_teams = deduplicate_periods(periods).withColumnRenamed(
        "team_id", "side_team_id"
    )
    team_key_lookup = Lookup(
        snapshot.read(DIM_TEAM).select("team_id", "team_sk"), ["team_id"]
    )
    with materialize_unless_small(
        plays.select(*PERIOD_KEY, "own_team_id").distinct()
    ) as lookup_keys:
        keys_with_team = lookup(
            lookup_keys, Lookup(period_teams, PERIOD_KEY), *match_lookups
        ).selectExpr(
            _LOOKUP_KEY_STRUCT,
            "coalesce(own_team_id, side_team_id, home_team_id) AS team_id",
            "period_rows IS NULL AS is_home_fallback",
            "period_no",
            *_MATCH_COLUMNS[1:],
        )
        return keep(lookup(keys_with_team, team_key_lookup))


@dataclass(frozen=True)
class ChangedKeys:
    """Keys of new or changed teams, players, matches and periods that may affect stored facts.

    `keys` has the `CHANGED_KEY_COLUMNS`, and `months` selects the fact partitions of its matches.
    """

    keys: DataFrame
    months: PartitionFilter

    @classmethod
    def of(cls, keys: DataFrame, snapshot: Snapshot) -> "ChangedKeys":
        """Build from `keys`, finding the month partitions that may contain their loaded facts."""
        match_keys = keys.filter(_HAS_MATCH)
        match_filter = Lookup(match_keys, ["match_id"], "left_semi", may_be_hot=False)
        return cls(
            keys,
            build_month_filter(
                lookup(snapshot.read_for(DIM_MATCH, match_keys), match_filter)
            ),
        )

    def waiting(self, snapshot: Snapshot, fact: Fact) -> DataFrame:
        """Return pending facts for the changed teams and matches. May contain duplicates."""
        pending = snapshot.read(fact.pending)
        team_keys = self.keys.filter("table_name = 'team'")
        return union_all(
            lookup(pending, Lookup(keys, [join_key], "left_semi"))
            for keys, join_key in (
                (team_keys, "team_id"),
                (self.keys.filter(_HAS_MATCH), "match_id"),
            )
        )

    def affected(self, snapshot: Snapshot, fact: Fact, keep: Materializer) -> DataFrame:
        """Return loaded facts whose team, period number or player key may change.

        Includes facts in the changed periods, facts with no period in the affected matches, and
        facts with a late-arriving player. Facts superseded by a deferred correction are excluded.
        """
        period_key_sql = f"IF(table_name = 'period', period_id, {_NO_PERIOD})"
        period_keys = self.keys.filter(_HAS_MATCH).selectExpr(
            "match_id", f"explode(array({period_key_sql}, {_NO_PERIOD})) AS slot"
        )
        loaded = snapshot.read(fact.loaded, self.months).selectExpr(
            "*", f"IF(is_home_fallback, {_NO_PERIOD}, period_id) AS slot"
        )
        period_facts = lookup(
            loaded, Lookup(period_keys, ["match_id", "slot"], "left_semi")
        )
        unlinked = find_unlinked_facts(
            snapshot, fact, self.keys.filter("table_name = 'player'"), keep
        )
        pending_ids = snapshot.read(fact.pending).select("id")
        return size_aware_join(
            union_all([period_facts, unlinked]), pending_ids, "id", "left_anti"
        )


def extract_changed_keys(rows_by_table: Mapping[SourceTable, DataFrame]) -> DataFrame:
    """Extract team, player, match and period keys in the schema used by `ChangedKeys`."""
    key_dfs = [
        df.selectExpr(f"'{table.name}' AS table_name", *table.key)
        for table, df in rows_by_table.items()
    ]
    return union_all(
        [create_empty_df(key_dfs[0].sparkSession, CHANGED_KEY_COLUMNS), *key_dfs]
    )


def build_month_filter(matches: DataFrame) -> PartitionFilter:
    """Build a filter for the month partitions that contain the facts of these matches."""
    return collect_partition_values(matches, {"match_month": "match_month"})


def find_unlinked_facts(
    snapshot: Snapshot, fact: Fact, players: DataFrame, keep: Materializer
) -> DataFrame:
    """Return facts that reference one of `players` but were loaded before that player arrived.

    The fact ids are materialized to avoid sending the players to the driver on every use.
    """
    fact_ids = keep(
        lookup(
            snapshot.read(fact.unlinked), Lookup(players, ["player_id"], "left_semi")
        )
    )
    id_filter = Lookup(fact_ids, ["id"], "left_semi", may_be_hot=False)
    return lookup(
        snapshot.read_for(fact.loaded, fact_ids).filter("player_sk IS NULL"), id_filter
    )


def build_candidate_plays(
    fact: Fact, incoming: DataFrame, *stored_dfs: DataFrame
) -> DataFrame:
    """Combine incoming rows (one per id) with stored facts to reprocess, deduplicated by id.

    Pass loaded facts before pending ones: later DataFrames take precedence, and `incoming`
    overrides them all. Incoming rows flagged `is_deleted` get a measure of 0. If present,
    `own_team_id` and `own_ts` override the values derived from the period and match.
    """
    if "is_deleted" in incoming.columns:
        incoming = zero_deleted_measures(incoming, fact)
    override_exprs = [
        name if name in incoming.columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in EXPLICIT_VALUE_COLUMNS.items()
    ]
    if not stored_dfs:
        return conform_plays(incoming, fact, *override_exprs)
    versions = [
        conform_plays(incoming, fact, *override_exprs, f"{len(stored_dfs)} AS rank")
    ]
    for rank, stored in enumerate(stored_dfs):
        resolution_sql = _RESOLUTION_STRUCT.format(
            reason="reason" if "reason" in stored.columns else "string(NULL)"
        )
        extra_exprs = (
            *EXPLICIT_VALUE_COLUMNS,
            f"{rank} AS rank",
            f"{resolution_sql} AS old_outcome",
        )
        versions.append(conform_plays(stored, fact, *extra_exprs))
    return get_latest_by_key(union_all(versions), ["id"], ["rank"])


def build_candidates_by_fact(
    snapshot: Snapshot,
    incoming: Mapping[Fact, DataFrame],
    changed_keys: ChangedKeys | None,
    keep: Materializer,
) -> dict[Fact, DataFrame]:
    """Build candidate plays per fact type from incoming rows and facts affected by `changed_keys`."""
    finders = (
        (partial(changed_keys.affected, keep=keep), changed_keys.waiting)
        if changed_keys
        else ()
    )

    def build_candidates(fact: Fact) -> DataFrame:
        stored_dfs = (find(snapshot, fact) for find in finders)
        return keep(build_candidate_plays(fact, incoming[fact], *stored_dfs))

    candidates = run_concurrently(
        snapshot.spark, *(partial(build_candidates, fact) for fact in incoming)
    )
    return dict(zip(incoming, candidates, strict=True))


def store_facts(
    transaction: Transaction,
    fact: Fact,
    plays: DataFrame,
    context: Context,
    *,
    defer: bool = False,
) -> None:
    """Upsert each candidate play by id into exactly one of the loaded, pending and rejected tables.

    `plays` comes from `build_candidate_plays`. A reprocessed fact is only rewritten if its team,
    player, period number or status changed. With `defer`, a correction that can't be loaded is
    stored separately, and the loaded version stays in the fact table until it can be replaced.
    """
    predicates = {
        fact.loaded: _IS_LOADED,
        fact.pending: _IS_PENDING,
        fact.rejected: _IS_REJECTED,
        fact.unlinked: f"{_IS_LOADED} AND {_IS_UNLINKED}",
    }
    if not any(map(transaction.is_written, predicates)) and should_use_bloom_filter(
        plays
    ):
        _load_initial_facts(transaction, fact, plays, context)
        return
    with materialized(_resolve_facts(fact, plays, context)) as resolved:
        rows_by_table = {
            table: resolved.filter(predicate) for table, predicate in predicates.items()
        }
        keys_to_replace = {fact.loaded: rows_by_table[fact.loaded]} if defer else {}
        writes = (
            partial(
                transaction.replace_keys,
                table,
                keys_to_replace.get(table, resolved),
                rows,
            )
            for table, rows in rows_by_table.items()
        )
        run_concurrently(transaction.spark, *writes)


def _load_initial_facts(
    transaction: Transaction, fact: Fact, plays: DataFrame, context: Context
) -> None:
    """Run the initial load, writing valid facts directly since there are no rows to replace.

    The few pending and rejected plays are filtered out and resolved separately, which is cheaper
    than materializing all facts in scratch space.
    """

    def write_loaded() -> None:
        transaction.replace(
            fact.loaded, _resolve_facts(fact, plays, context).filter(_IS_LOADED)
        )
        transaction.replace(
            fact.unlinked, transaction.read(fact.loaded).filter(_IS_UNLINKED)
        )

    def write_pending_and_rejected(keep: Materializer) -> None:
        unmatched_keys = keep(
            context.places.filter("match_sk IS NULL OR team_sk IS NULL").select("place")
        )
        keyed_plays = plays.selectExpr("*", _LOOKUP_KEY_STRUCT)
        maybe_unmatched, _ = split_by_bloom_filter(
            keyed_plays.filter("measure IS NOT NULL"), unmatched_keys, ["place"]
        )
        candidates = keep(maybe_unmatched.union(keyed_plays.filter("measure IS NULL")))
        candidate_keys, _ = split_by_bloom_filter(context.places, candidates, ["place"])
        resolved = _resolve_facts(
            fact, candidates.drop("place"), Context(candidate_keys, context.players)
        )
        unloadable = keep(resolved.filter(f"NOT {_IS_LOADED}"))
        transaction.replace(fact.pending, unloadable.filter(_IS_PENDING))
        transaction.replace(fact.rejected, unloadable.filter(_IS_REJECTED))

    with scratch_space(transaction.spark) as materialize:
        run_concurrently(
            transaction.spark,
            write_loaded,
            partial(write_pending_and_rejected, materialize),
        )


def resolve_and_upsert_facts(
    transaction: Transaction, incoming: Mapping[Fact, DataFrame], keys: DataFrame
) -> None:
    """Upsert facts resolved against the warehouse, and reprocess those affected by `keys`."""
    with scratch_space(transaction.spark) as materialize:
        changed_keys = ChangedKeys.of(materialize(keys), transaction)
        plays = build_candidates_by_fact(
            transaction, incoming, changed_keys, materialize
        )
        context = Context.of_warehouse(
            transaction, union_all(plays.values()), materialize
        )
        writes = (
            partial(store_facts, transaction, *fact_and_plays, context)
            for fact_and_plays in plays.items()
        )
        run_concurrently(transaction.spark, *writes)


def zero_deleted_stored_facts(
    transaction: Transaction, fact: Fact, deleted: DataFrame
) -> None:
    """Set the measure to 0 in the loaded and pending versions of each deleted `id`."""
    id_ranges = collect_id_ranges(deleted, "id")
    deleted_filter = Lookup(deleted, ["id"], "left_semi", may_be_hot=False)
    for table in (fact.loaded, fact.pending):
        if transaction.partitions(table, id_ranges):
            nonzero = transaction.read(table, id_ranges).filter(f"{fact.measure} <> 0")
            zeroed = lookup(nonzero, deleted_filter).withColumn(fact.measure, lit(0))
            transaction.upsert(table, zeroed)


def _resolve_facts(fact: Fact, plays: DataFrame, context: Context) -> DataFrame:
    """Return the fact rows to write, with dimension keys and a `reason` if they can't be loaded."""
    # Keep shuffled rows narrow: carry the key columns only in the struct, and join the wide
    # lookup table last.
    resolved = (
        lookup(
            plays.selectExpr(f"* EXCEPT ({_LOOKUP_KEY_COLUMNS})", _LOOKUP_KEY_STRUCT),
            Lookup(context.players.select("player_id", "player_sk"), ["player_id"]),
            Lookup(context.places, ["place"]),
        )
        .selectExpr("*", "place.*", "coalesce(own_ts, starts_at) AS event_ts")
        .selectExpr(
            "*",
            f"{time_key('event_ts')} AS time_sk",
            f"{truncate_to_month('event_ts')} AS event_month",
            f"measure AS {fact.measure}",
            f"string(NULL) AS {fact.type_column}",
            """CASE WHEN measure IS NULL THEN 'no_measure'
                    WHEN match_sk IS NULL THEN 'no_match'
                    WHEN team_sk IS NULL THEN 'no_team' END AS reason""",
        )
    )
    if "old_outcome" in plays.columns:
        resolution_sql = _RESOLUTION_STRUCT.format(reason="reason")
        resolved = resolved.filter(f"old_outcome IS DISTINCT FROM {resolution_sql}")
    return resolved.selectExpr(*fact.loaded.columns, "reason")


def get_current_facts(snapshot: Snapshot, fact: Fact) -> DataFrame:
    """Return the latest version of each fact with its `status`: 'loaded', 'pending' or 'rejected'."""
    unloadable = union_all(
        snapshot.read(table).selectExpr("*", f"'{status}' AS status")
        for status, table in (("pending", fact.pending), ("rejected", fact.rejected))
    )
    loaded = snapshot.read(fact.loaded).selectExpr("*", "'loaded' AS status")
    unloadable_ids = (
        unloadable.select("id").distinct().selectExpr("id", "true AS is_parked")
    )
    # Union before joining so that a downstream join on id needs no second shuffle.
    versions = size_aware_join(
        union_all([loaded, unloadable]), unloadable_ids, "id", "left"
    )
    return versions.filter("is_parked IS NULL OR status <> 'loaded'").drop("is_parked")


def get_current_plays(snapshot: Snapshot) -> DataFrame:
    """Return the latest version of each score and foul with its team, period number and status."""
    return union_all(
        conform_plays(
            get_current_facts(snapshot, fact), fact, "team_id", "period_no", "status"
        )
        for fact in FACTS
    )
