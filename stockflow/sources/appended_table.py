"""A merge-on-read table with one row per key, where updates append only the changed rows."""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.relational import union_all
from stockflow.sources.stored_table import ChangeId, VersionedTable

RUNS_PER_LEVEL = 7


class MergeOnReadTable:
    """A table that appends each change as an LSM-style run and merges the runs on read.

    ``combine_fn`` reduces rows to one per key and must give the same result on partially reduced input.
    Compaction is tiered: every 8th change compacts the latest runs into one, every 64th compacts those,
    and so on. This keeps the run count low and rewrites a row only once per eightfold growth.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        combine_fn: Callable[[DataFrame], DataFrame],
    ):
        self.runs = VersionedTable(spark, path, {**columns, "run": "int"}, "run")
        self._combine = combine_fn

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return one row per key. ``key_filter`` is applied first, so only the selected keys are merged."""
        rows = key_filter(self.unresolved())
        return self._combine(rows) if len(self.runs.partitions) > 1 else rows

    def unresolved(self) -> DataFrame:
        """Return the unmerged rows of all runs, for callers that do their own aggregation."""
        return self.runs.read().drop("run")

    def add(
        self, rows: DataFrame, change_id: ChangeId | None = None, combined: bool = False
    ) -> None:
        """Append rows unless ``change_id`` was already applied. The ID may be omitted if the append is idempotent.

        Set ``combined`` if the input already has one row per key, to skip the shuffle when no compaction is due.
        """
        existing_runs = self.runs.partitions
        run_id = next(
            candidate for candidate in count() if candidate not in existing_runs
        )
        runs_to_compact = set(range(run_id - run_id % RUNS_PER_LEVEL))
        rows = union_all([self.runs.read(runs_to_compact).drop("run"), rows])
        merged_df = rows if combined and not runs_to_compact else self._combine(rows)
        self.runs.replace(
            merged_df.withColumn("run", F.lit(run_id)),
            {*runs_to_compact, run_id},
            change_id,
        )

    def reset(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have one row per key."""
        self.runs.replace(rows.withColumn("run", F.lit(0)))
