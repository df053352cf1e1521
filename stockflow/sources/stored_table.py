"""A partitioned Parquet table with exactly-once writes, for jobs that merge into their output.

Each change writes the affected partitions to a new folder, then publishes a small commit file
recording the change ID and the live folder of every partition. Readers see the previous version
until the commit file is renamed into place, so a job can fail at any point and be safely rerun.
Concurrent writers are not supported.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.errors import ConfigurationError, InputError
from stockflow.operators.relational import empty_table, union_all
from stockflow.schemas import to_ddl
from stockflow.sources import filesystem

MONTH_PARTITION_EXPR = "coalesce(year(date) * 100 + month(date), 0)"


class ChangeId(NamedTuple):
    """Idempotency key for a change. A ``source`` sends changes in ``sequence`` order and may replay any of them."""

    source: str
    sequence: int = 0


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version."""

    partitioning: str
    version: int = 0
    folders: Mapping[str, str] = field(default_factory=dict)
    applied: Mapping[str, int] = field(default_factory=dict)

    def live(self, path: str) -> dict[int, str]:
        """Map each partition to its live folder under the table ``path``."""
        return {
            int(part): filesystem.join_path(path, "data", name, f"part={part}")
            for part, name in self.folders.items()
        }


class VersionedTable:
    """A versioned table at ``path`` with the given schema, partitioned by an integer SQL expression."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partitioning: str,
    ):
        self._spark = spark
        self._path = path
        self._columns = columns
        self._own_folders: set[str] = set()
        self._commit = _read_latest_commit(spark, path) or Commit(partitioning)
        if self._commit.partitioning != partitioning:
            raise ConfigurationError(
                f"{path} is partitioned by {self._commit.partitioning}, not by {partitioning}"
            )

    @property
    def version(self) -> int:
        """The number of committed changes."""
        return self._commit.version

    @property
    def partitions(self) -> set[int]:
        """The non-empty partitions."""
        return set(map(int, self._commit.folders))

    def has_applied(self, change: ChangeId) -> bool:
        """Return whether the change has already been committed."""
        if change.source in self._commit.applied:
            return self._commit.applied[change.source] >= change.sequence
        return filesystem.exists(self._spark, self._receipt(change))

    def partitions_of(self, rows: DataFrame) -> set[int] | None:
        """Return the partitions of ``rows``. If the table is empty, skip the scan and return None (all partitions)."""
        if not self.partitions:
            return None
        return {
            row[0]
            for row in rows.selectExpr(self._commit.partitioning).distinct().collect()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (default: all)."""
        live_folders = self._commit.live(self._path)
        paths = [
            path
            for part, path in live_folders.items()
            if partitions is None or part in partitions
        ]
        if not paths:
            return empty_table(self._spark, self._columns)
        return self._spark.read.schema(to_ddl(self._columns)).parquet(*paths)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        change: ChangeId | None = None,
    ) -> None:
        """Upsert ``rows``, rewriting only the affected partitions.

        ``combine`` receives the union of existing and new rows in those partitions and reduces it to
        one row per key. ``change`` may be omitted if the merge is idempotent.
        """
        affected_partitions = self.partitions_of(rows)
        self.replace(
            combine(union_all([self.read(affected_partitions), rows])),
            affected_partitions,
            change,
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
        change: ChangeId | None = None,
    ) -> None:
        """Overwrite the given partitions (default: all) with ``rows``, unless ``change`` was already applied."""
        if change and self.has_applied(change):
            return
        previous = self._commit
        folder = f"{previous.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        target = filesystem.join_path(self._path, "data", folder)
        rows.select(
            *self._columns, F.expr(previous.partitioning).alias("part")
        ).write.partitionBy("part").parquet(target)
        names = filesystem.list_names(self._spark, target)
        written = {
            name.removeprefix("part="): folder
            for name in names
            if name.startswith("part=")
        }
        retained = (
            {}
            if partitions is None
            else {p: f for p, f in previous.folders.items() if int(p) not in partitions}
        )
        if conflicts := written.keys() & retained.keys():
            raise ValueError(
                f"rows belong to partitions that are not being replaced: {sorted(conflicts)}"
            )
        # A commit records only its own change ID, so persist the previous one as a marker file.
        for applied_change in previous.applied.items():
            filesystem.write_text_file(
                self._spark, self._receipt(ChangeId(*applied_change)), ""
            )
        self._publish(
            Commit(
                previous.partitioning,
                previous.version + 1,
                retained | written,
                dict([change] if change else []),
            )
        )
        self._own_folders.update(
            filesystem.join_path(target, f"part={part}") for part in written
        )
        self._remove_own_folders(
            keep={
                *previous.live(self._path).values(),
                *self._commit.live(self._path).values(),
            }
        )

    def _receipt(self, change: ChangeId) -> str:
        source_hash = hashlib.sha256(change.source.encode()).hexdigest()
        return filesystem.join_path(
            self._path, "applied", f"{source_hash}-{change.sequence}"
        )

    def _publish(self, commit: Commit) -> None:
        commit_path = filesystem.join_path(
            self._path, "commits", f"{commit.version:010d}.json"
        )
        temp_path = f"{commit_path}.{uuid.uuid4().hex}.draft"
        filesystem.write_text_file(self._spark, temp_path, json.dumps(asdict(commit)))
        if not filesystem.rename_if_free(self._spark, temp_path, commit_path):
            raise ConfigurationError(f"another writer has changed {self._path}")
        self._commit = commit

    def _remove_own_folders(self, keep: set[str]) -> None:
        """Delete superseded folders created by this writer. Readers of the previous version are unaffected."""
        for folder in self._own_folders - keep:
            fs, hadoop_path = filesystem.resolve_hadoop_path(self._spark, folder)
            fs.delete(hadoop_path, True)
        self._own_folders &= keep


def find_orphan_folders(spark: SparkSession, path: str) -> list[str]:
    """List unreferenced partition folders of the table at ``path``, or of the tables directly under it.

    A writer cleans up only its own folders, so each run can leave superseded versions for
    a retention job to delete. Call this only when no writer is active.
    """
    if commit := _read_latest_commit(spark, path):
        return _find_table_orphan_folders(spark, path, commit)
    tables = (
        filesystem.join_path(path, name) for name in filesystem.list_names(spark, path)
    )
    commits = {
        table: commit
        for table in tables
        if (commit := _read_latest_commit(spark, table))
    }
    if not commits:
        raise InputError(f"{path} holds no stored table")
    return [
        folder
        for table, commit in commits.items()
        for folder in _find_table_orphan_folders(spark, table, commit)
    ]


def _find_table_orphan_folders(
    spark: SparkSession, path: str, commit: Commit
) -> list[str]:
    data_dir = filesystem.join_path(path, "data")
    existing_folders = [
        filesystem.join_path(data_dir, folder, name)
        for folder in filesystem.list_names(spark, data_dir)
        for name in filesystem.list_names(spark, filesystem.join_path(data_dir, folder))
        if name.startswith("part=")
    ]
    return sorted(set(existing_folders) - set(commit.live(path).values()))


def _read_latest_commit(spark: SparkSession, path: str) -> Commit | None:
    commits_dir = filesystem.join_path(path, "commits")
    names = [
        name
        for name in filesystem.list_names(spark, commits_dir)
        if name.endswith(".json")
    ]
    if not names:
        return None
    metadata = json.loads(
        filesystem.read_text_file(spark, filesystem.join_path(commits_dir, names[-1]))
    )
    return Commit(
        metadata["partitioning"],
        metadata["version"],
        metadata["folders"],
        metadata["applied"],
    )
