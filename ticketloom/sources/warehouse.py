"""Warehouse storage for Parquet tables, reports, exports and documents under one root directory."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketloom.operators.keyed import latest_per_key, find_new_rows
from ticketloom.scratch import observe_metrics, parquet_writer, new_scratch_path
from ticketloom.sources import files
from ticketloom.sources.commits import Commit, CommitFolder, CommitKind
from ticketloom.sources.tables import INPUT_TABLES, Table, TableFolder


class WriteResult(NamedTuple):
    """A write's rows, read back from storage, and the number written (0 if the token was already committed)."""

    rows: DataFrame
    count: int


def _cluster_by_key(table: Table, df: DataFrame) -> DataFrame:
    """Sort by key so that each file covers a narrow key range, enabling data skipping on min/max statistics."""
    return df.orderBy(*(table.key or table.columns[:2]))


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root``, layered over an optional read-only ``base`` directory.

    Base tables are read in place and never copied or modified. Writes that would create duplicates on
    retry accept an idempotency ``token``; a second write with the same token is a no-op. A DataFrame read
    from the warehouse is a snapshot and is unaffected by later writes.

    Compaction is tiered: every ``writes_per_merge`` commits in a tier are compacted into one in the next. This
    keeps the number of directories per read low, and a small write never rewrites the whole table.
    """

    spark: SparkSession
    root: str
    base: TableFolder | None = None
    writes_per_merge: int = 16
    _measured: dict[str, tuple[dict, dict]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, base: TableFolder | None = None
    ) -> Warehouse:
        """Create or reopen a warehouse. Its base is persisted, and a different one is rejected as IDs could collide."""
        requested_base = (
            {"path": files.qualify_path(spark, base.path), "only": base.only}
            if base
            else {}
        )
        metadata_folder = CommitFolder(spark, os.path.join(root, "base"))
        if not metadata_folder.last():
            metadata_folder.write_json(requested_base)
        stored_base = metadata_folder.read_json()
        if requested_base and requested_base["path"] != stored_base.get("path"):
            raise ValueError(
                f"The warehouse at {root} was not started from {requested_base['path']}."
            )
        return cls(
            spark, root, TableFolder(spark, **stored_base) if stored_base else None
        )

    @classmethod
    def trial(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Create a warehouse in scratch space with the tables in ``data_dir`` as its base."""
        if not files.exists(spark, data_dir):
            raise FileNotFoundError(f"There is no folder {data_dir}.")
        return cls(
            spark, new_scratch_path(spark, "warehouse"), TableFolder(spark, data_dir)
        )

    def folder(self, namespace: str, name: str) -> CommitFolder:
        return CommitFolder(self.spark, os.path.join(self.root, namespace, name))

    def has(self, table: Table) -> bool:
        return bool(
            self.folder("tables", table.name).last()
            or (self.base and self.base.has(table))
        )

    def __getitem__(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. A missing input table raises; any other missing table is empty."""
        if table in INPUT_TABLES and not self.has(table):
            raise FileNotFoundError(
                f"Neither the warehouse at {self.root} nor its base has {table.name}."
            )
        live_commits = self.folder("tables", table.name).live()
        is_overwritten = bool(live_commits) and live_commits[0].kind == "replace"
        include_base = not is_overwritten and self.base and self.base.has(table)
        return self._combined(
            table, live_commits, self.base[table] if include_base else None
        )

    def last_written(self, table: Table) -> DataFrame:
        """Return the rows of the table's latest commit, or an empty DataFrame if it has no commits."""
        last_commit = self.folder("tables", table.name).last()
        return (
            self._scan(table, last_commit.path)
            if last_commit
            else table.empty(self.spark)
        )

    def derive(
        self, table: Table, build_fn: Callable[[Warehouse], DataFrame], *sources: Table
    ) -> WriteResult:
        """Overwrite a table with the result of ``build_fn`` and record its source versions for :meth:`is_current`."""
        source_versions = self._versions(*sources)
        write_result = self.replace(table, build_fn(self))
        self.folder("tables", f"{table.name}_sources").write_json(
            source_versions | self._versions(table)
        )
        return write_result

    def mark_current(self, table: Table, *sources: Table) -> None:
        """Mark the table as up to date with its sources. Only their sole writer can guarantee this."""
        self.folder("tables", f"{table.name}_sources").write_json(
            self._versions(table, *sources)
        )

    def is_current(self, table: Table, *sources: Table) -> bool:
        """Return whether the table was derived from ``sources`` and neither it nor they have been written since."""
        return self.folder(
            "tables", f"{table.name}_sources"
        ).read_json() == self._versions(table, *sources)

    def measured(self, table: Table) -> dict[str, int | None]:
        """Return the table's mutable statistics cache, which jobs populate so that later jobs can skip a scan.

        The cache is in-memory only and is invalidated by any write to the table. Call this before reading the table.
        """
        version = self._versions(table)
        cache_entry = self._measured.get(table.name)
        if not cache_entry or cache_entry[0] != version:
            cache_entry = self._measured[table.name] = version, {}
        return cache_entry[1]

    def replace(
        self, table: Table, df: DataFrame, token: str | None = None
    ) -> WriteResult:
        return self._write(table, df, "replace", token)

    def truncate(self, table: Table) -> None:
        """Empty the table by committing only its schema."""
        self.folder("tables", table.name).write_json(table.schema.jsonValue())

    def append(
        self, table: Table, df: DataFrame, token: str | None = None
    ) -> WriteResult:
        return self._write(table, df, "append", token)

    def insert_missing(
        self, table: Table, df: DataFrame, key_filter: Column | None = None
    ) -> WriteResult:
        """Append rows with new keys, leaving existing rows unchanged. ``df`` must have one row per key.

        ``key_filter`` is a key predicate used to skip existing files. Every row of ``df`` must satisfy it.
        """
        existing_df = (
            self[table] if key_filter is None else self[table].filter(key_filter)
        )
        return self.append(table, find_new_rows(df, existing_df, table.key))

    def upsert(
        self, table: Table, df: DataFrame, token: str | None = None
    ) -> WriteResult:
        """Insert or overwrite whole rows, one per key. Only ``df`` is written (merge-on-read)."""
        return self._write(table, df, "upsert", token)

    def compact(self, table: Table) -> None:
        """Rewrite the table as a single commit so that it can be read in one scan."""
        self.replace(table, _cluster_by_key(table, self[table]))

    def write_report(self, name: str, df: DataFrame) -> WriteResult:
        """Persist a report that is, or may become, too large to log."""
        df, observation = observe_metrics(df)
        path = self.folder("reports", name).write(parquet_writer(df))
        return WriteResult(
            self.spark.read.schema(df.schema).parquet(path), observation.get["rows"]
        )

    def report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folder("reports", name).newest())

    def superseded(self) -> list[str]:
        """List commit directories whose data files are no longer read and can be expired by a storage retention policy."""
        pattern = os.path.join(
            self.root, "{tables,reports,exports,documents,models}", "*"
        )
        folders = [
            CommitFolder(self.spark, path)
            for path in files.matching(self.spark, pattern)
        ]
        return [
            commit.path
            for folder in folders
            for commit in sorted({*folder.commits()} - {*folder.live()})
        ]

    def _versions(self, *tables: Table) -> dict[str, int | None]:
        return {
            table.name: (last_commit := self.folder("tables", table.name).last())
            and last_commit.number
            for table in tables
        }

    def _write(
        self, table: Table, df: DataFrame, kind: CommitKind, token: str | None = None
    ) -> WriteResult:
        folder = self.folder("tables", table.name)
        if token is not None and (path := folder.find(token)):
            return WriteResult(self._scan(table, path), 0)
        if kind != "replace":
            self._merge_small_writes(table)
        df, observation = observe_metrics(table.conform(df))
        path = folder.write(parquet_writer(df), kind, token)
        return WriteResult(self._scan(table, path), observation.get["rows"])

    def _merge_small_writes(self, table: Table) -> None:
        folder = self.folder("tables", table.name)
        while True:
            recent_commits = [
                commit
                for commit in folder.live()[-self.writes_per_merge :]
                if commit.kind != "replace"
            ]
            if (
                len(recent_commits) < self.writes_per_merge
                or recent_commits[0].span > recent_commits[-1].span
            ):
                return
            kind = (
                "upsert"
                if any(commit.kind == "upsert" for commit in recent_commits)
                else "append"
            )
            compacted_df = _cluster_by_key(table, self._combined(table, recent_commits))
            folder.write(
                parquet_writer(compacted_df),
                kind,
                None,
                1 + sum(commit.span for commit in recent_commits),
            )

    def _combined(
        self, table: Table, commits: list[Commit], base_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge consecutive commits into one DataFrame, on top of ``base_df`` if given."""
        append_paths = [
            commit.path
            for commit in takewhile(lambda commit: commit.kind != "upsert", commits)
        ]
        upsert_paths = [commit.path for commit in commits[len(append_paths) :]]
        df = self._scan(table, *append_paths)
        if base_df is not None:
            df = base_df.unionByName(df) if append_paths else base_df
        if not upsert_paths:
            return df

        updates_df = self._scan(table, *upsert_paths)
        unchanged_df = find_new_rows(df, updates_df, table.key)
        if len(upsert_paths) > 1:
            updates_df = updates_df.withColumn("written_to", col("_metadata.file_path"))
            updates_df = latest_per_key(updates_df, table.key, ["written_to"]).drop(
                "written_to"
            )
        return unchanged_df.unionByName(updates_df).select(table.columns)

    def _scan(self, table: Table, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(table.ddl).parquet(*paths)
            if paths
            else table.empty(self.spark)
        )
