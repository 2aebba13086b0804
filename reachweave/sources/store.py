"""Parquet tables with atomic, incremental multi-table commits.

A commit writes only new or changed rows to new part directories, then lists all current parts in
a versioned manifest. Readers use the latest manifest, so a commit is atomic across its tables and
partial writes from an interrupted run are never visible.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachweave.plans.concurrency import run_concurrently
from reachweave.plans.joins import fits_broadcast, lookup
from reachweave.plans.workspace import Sized, Workspace, aggregate
from reachweave.sources.files import FileSystem, ScratchFolder

# When a table exceeds this many parts, its newest parts are compacted into one.
MAX_PARTS = 16

# If set, a job deletes the parts it has itself written and compacted once they are this many versions old.
KEEP_VERSIONS_SETTING = "spark.reachweave.keepVersions"

# Bloom filters skip whole row groups, so tables that are read by key use small row groups.
_ROW_GROUP_BYTES = 4 << 20


@dataclass(frozen=True)
class Table:
    """A table definition. Committed rows are upserted on `keys`, or appended if there are none.

    Each column takes its latest value unless `merge` gives a SQL aggregate for it, such as a sum.
    A key is treated as deleted if its merged row fails the `alive` predicate.

    The `read_by` columns support lookups without a full table scan: files are sorted by the first
    column and have Bloom filters on the others.
    """

    schema: str
    keys: Sequence[str] = ()
    merge: Mapping[str, str] = field(default_factory=dict)
    alive: str = "true"
    read_by: Sequence[str] = ()


class _Part(NamedTuple):
    folder: str
    rows: int


class Store:
    """A directory of tables with a single writer. `notes` holds small commit metadata values."""

    def __init__(self, spark: SparkSession, path: str, tables: Mapping[str, Table]):
        self._spark = spark
        self._root = path.rstrip("/")
        self._tables = tables
        self._files = FileSystem(spark, path)
        self._writer = Workspace(spark)
        self._own_folders: dict[str, tuple[ScratchFolder, int]] = {}
        self.version = self._last_version()
        manifest = (
            json.loads(self._files.read_text(self._manifest(self.version)))
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._parts = {
            name: [_Part(*part) for part in manifest.get("parts", {}).get(name, [])]
            for name in tables
        }

    def table(self, name: str) -> DataFrame:
        """Return a snapshot of a table that is unaffected by later commits."""
        return self.read(name, Workspace(self._spark)).df

    def read(self, name: str, workspace: Workspace) -> Sized:
        """Like `table`, with a size estimate for planning. For small deltas, only changed keys are shuffled."""
        table = self._tables[name]
        parts = self._parts[name]

        def scan_parts(selected_parts: Sequence[_Part]) -> Sized:
            return Sized(
                self._scan(table, selected_parts),
                sum(part.rows for part in selected_parts),
                workspace,
                is_scan=True,
            )

        def merge_by_key(rows: Sized) -> Sized:
            return Sized(_merge(table, rows.df), rows.rows, workspace)

        if not table.keys or len(parts) <= 1:
            snapshot = scan_parts(parts)
        else:
            base = scan_parts(parts[:1])
            deltas = scan_parts(parts[1:])
            changed_keys = deltas.select(*table.keys)
            if 4 * deltas.rows < base.rows and fits_broadcast(changed_keys):
                matched = lookup(base, changed_keys, table.keys, "semi").at_most(
                    deltas.rows
                )
                unchanged = lookup(base, changed_keys, table.keys, "anti")
                snapshot = replace(
                    unchanged.union(merge_by_key(matched.union(deltas))), is_scan=True
                )
            else:
                snapshot = merge_by_key(scan_parts(parts))
        return snapshot.where(table.alive).select(
            *StructType.fromDDL(table.schema).names
        )

    def commit(self, changes: Mapping[str, DataFrame], **notes: Any) -> dict[str, int]:
        """Append or upsert rows, at most one per key, and return the row count written to each table.

        A commit with no rows and unchanged `notes` is a no-op.
        """
        part_dirs = {
            name: ScratchFolder(self._spark, f"{self._root}/{name}", "part")
            for name in changes
        }
        try:
            write_tasks = [
                partial(self._write, name, rows, part_dirs[name])
                for name, rows in changes.items()
            ]
            new_parts = dict(zip(changes, run_concurrently(self._spark, *write_tasks)))
            parts = dict(self._parts)
            for name, part in new_parts.items():
                if part.rows:
                    parts[name] = self._fold(name, [*parts[name], part])
                    part_dirs.pop(name).keep()
        finally:
            for unused_dir in part_dirs.values():
                unused_dir.close()
        notes = {**self.notes, **notes}
        if parts != self._parts or notes != self.notes:
            self._files.write_text(
                self._manifest(self.version + 1),
                json.dumps({"notes": notes, "parts": parts}),
            )
            self.version, self.notes, self._parts = self.version + 1, notes, parts
            self._expire()
        return {name: part.rows for name, part in new_parts.items()}

    def _write(self, name: str, rows: DataFrame, part_dir: ScratchFolder) -> _Part:
        table = self._tables[name]
        schema = StructType.fromDDL(table.schema)
        cast_exprs = [
            f"cast({column.name} AS {column.dataType.simpleString()})"
            for column in schema
        ]
        versioned_rows = rows.selectExpr(
            *cast_exprs, f"{self.version + 1}L AS _version"
        )
        options = {}
        if table.read_by:
            versioned_rows = versioned_rows.sortWithinPartitions(*table.read_by)
            options = {
                f"parquet.bloom.filter.enabled#{column}": "true"
                for column in table.read_by[1:]
            }
            options |= {
                "parquet.block.size": str(_ROW_GROUP_BYTES),
                "parquet.bloom.filter.adaptive.enabled": "true",
            }
        path = part_dir.new_path()
        part = _Part(
            path.removeprefix(f"{self._root}/"),
            self._writer.write(versioned_rows, path, options)["rows"],
        )
        if part.rows:
            self._own_folders[part.folder] = part_dir, self.version + 1
        return part

    def _expire(self) -> None:
        """Delete this run's unreferenced parts once they pass the configured retention.

        Parts from earlier runs are never deleted, as they may have other readers.
        """
        retained_versions = self._spark.conf.get(KEEP_VERSIONS_SETTING, None)
        referenced_paths = {
            part.folder for parts in self._parts.values() for part in parts
        }
        for part_path, (part_dir, last_referenced_version) in list(
            self._own_folders.items()
        ):
            if part_path in referenced_paths:
                self._own_folders[part_path] = part_dir, self.version
            elif retained_versions is None:
                del self._own_folders[part_path]
            elif last_referenced_version <= self.version - int(retained_versions):
                del self._own_folders[part_path]
                part_dir.close()

    def _fold(self, name: str, parts: list[_Part]) -> list[_Part]:
        """Compact the newest parts, stopping at the first that is over twice their combined size.

        Each row is therefore rewritten only a logarithmic number of times as its table grows.
        """
        if len(parts) <= MAX_PARTS:
            return parts
        start = len(parts) - 2
        while start and parts[start - 1].rows <= 2 * sum(
            part.rows for part in parts[start:]
        ):
            start -= 1
        table = self._tables[name]
        rows = _merge(table, self._scan(table, parts[start:]))
        part_dir = ScratchFolder(self._spark, f"{self._root}/{name}", "part")
        compacted_part = self._write(
            name, rows if start else rows.where(table.alive), part_dir
        )
        part_dir.keep()
        return [*parts[:start], compacted_part]

    def _scan(self, table: Table, parts: Sequence[_Part]) -> DataFrame:
        reader = self._spark.read.schema(f"{table.schema}, _version bigint")
        return reader.parquet(*(f"{self._root}/{part.folder}" for part in parts))

    def _manifest(self, version: int) -> str:
        return f"{self._root}/_commits/{version:012d}.json"

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _merge(table: Table, rows: DataFrame) -> DataFrame:
    if not table.keys:
        return rows
    value_columns = [name for name in rows.columns if name not in table.keys]
    merge_exprs = [
        f"{table.merge.get(name, f'max_by({name}, _version)')} AS {name}"
        for name in value_columns
    ]
    return aggregate(rows, table.keys, *merge_exprs)
