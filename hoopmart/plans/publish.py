"""Publish star schema tables to a relational reporting database."""

import hashlib
from collections.abc import Iterable
from functools import partial

from hoopmart.sources.jdbc import Database
from hoopmart.sources.store import Store, Transaction
from hoopmart.warehouse.tables import PRIMARY_KEYS

STAR_TABLE_NAMES = tuple(table.name for table in PRIMARY_KEYS)


def publish_tables(
    warehouse: Store,
    database: Database,
    table_names: Iterable[str],
    schema: str | None = None,
    *,
    whole: bool = False,
) -> None:
    """Upsert the named tables by primary key, dimensions first, creating any that are missing.

    Unless `whole` is set, only partitions written since the last publish to that target are sent.
    """
    requested = set(table_names)
    snapshot = warehouse.snapshot()
    if unknown := requested.difference(STAR_TABLE_NAMES):
        raise ValueError(f"not tables of the star: {', '.join(sorted(unknown))}")

    def save_checkpoint(checkpoint_key: str, transaction: Transaction) -> None:
        transaction.notes[checkpoint_key] = snapshot.version

    for table, primary_key in PRIMARY_KEYS.items():
        if table.name in requested:
            target = f"{schema}.{table.name}" if schema else table.name
            # The JDBC URL may contain a password, so store only its hash.
            checkpoint_key = f"published {target} to {hashlib.sha256(database.url.encode()).hexdigest()}"
            published = warehouse.snapshot(
                0 if whole else snapshot.notes.get(checkpoint_key, 0)
            )
            database.upsert(
                target, snapshot.written_since(published, table), [primary_key]
            )
            warehouse.update(partial(save_checkpoint, checkpoint_key))
