"""The commit pointer: a small versioned manifest that lists the current Parquet folders."""

import json
import uuid
from dataclasses import dataclass, field, fields
from typing import Any

from hoopmart.sources.files import FileSystem
from hoopmart.sources.table import Table

Partitions = dict[str, list[str]]
"""Maps each partition of a table to the IDs of the writes that contain its rows."""

_POINTER_FILE = "pointer.json"


@dataclass
class Pointer:
    """Manifest of all tables at one version, plus the job metadata (`notes`) committed with it."""

    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict, compare=False)
    partitions: dict[str, Partitions] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def copy(self) -> "Pointer":
        """Return a shallow copy whose tables and notes can be set without affecting this one."""
        return Pointer(
            self.version, dict(self.tables), dict(self.partitions), dict(self.notes)
        )


class CommitLog:
    """The commit history of a store. The highest version is the current one."""

    def __init__(self, fs: FileSystem, folder: str) -> None:
        self._files = fs
        self._folder = folder
        self._known_version = 0

    def newest_version(self) -> int:
        """Find the latest version by exponential search.

        Listing years of commits made at 15-second intervals would be slow.
        """
        version, stride = self._known_version, 1
        while stride:
            if self._files.exists(f"{self._path(version + stride)}/{_POINTER_FILE}"):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._known_version = version
        return version

    def read(self, version: int) -> Pointer:
        """Read the pointer for a version. Version 0 is the empty store."""
        if not version:
            return Pointer()
        manifest = json.loads(
            self._files.read_text(f"{self._path(version)}/{_POINTER_FILE}")
        )
        tables = {table["name"]: Table(**table) for table in manifest["tables"]}
        return Pointer(version, tables, manifest["partitions"], manifest["notes"])

    def publish(self, pointer: Pointer) -> bool:
        """Atomically commit a pointer. Return False if another writer committed that version."""
        manifest = {
            "writer": uuid.uuid4().hex,
            "tables": [
                {attr.name: getattr(table, attr.name) for attr in fields(Table)}
                for table in pointer.tables.values()
            ],
            "partitions": pointer.partitions,
            "notes": pointer.notes,
        }
        return self._files.claim(
            self._path(pointer.version), _POINTER_FILE, json.dumps(manifest)
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}"
