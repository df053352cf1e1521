"""Streaming feed reader and base class for jobs with exactly-once semantics."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.errors import InputError
from stockflow.schemas import (
    REQUIRED_INPUT_COLUMNS,
    RAW_COLUMNS,
    FEEDS_WITHOUT_ROW_NO,
    to_ddl,
)
from stockflow.sources import filesystem
from stockflow.sources.appended_table import MergeOnReadTable
from stockflow.sources.files import CSV_DIALECT, read_csv_headers
from stockflow.sources.stored_table import ChangeId, VersionedTable


def read_feed(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet", **options
) -> DataFrame:
    """Stream a raw feed's existing and new files from a folder, using the feed's declared schema.

    If ``path`` is a single file, it is replayed. ``options``, such as ``maxFilesPerTrigger``, are passed to Spark.
    CSV files must match the first file's header and have one complete record per line, or the batch fails.
    """
    row_no_schema = {} if table in FEEDS_WITHOUT_ROW_NO else {"row_no": "bigint"}
    columns = {
        **row_no_schema,
        **dict.fromkeys(RAW_COLUMNS[table], "string"),
        "received_at": "timestamp",
    }
    # The file source accepts only directories and globs, so bracket a file path's last character to make it a glob.
    source = (
        re.sub(r".$", r"[\g<0>]", path) if filesystem.is_file(spark, path) else path
    )
    if file_format == "parquet":
        return spark.readStream.load(source, file_format, to_ddl(columns), **options)
    if file_format != "csv":
        raise InputError(
            f"cannot stream {path}: only Parquet and CSV feeds can be streamed"
        )
    header = next(iter(read_csv_headers(spark, path).values()), tuple(columns))
    if missing_columns := [
        name
        for name in (*row_no_schema, *REQUIRED_INPUT_COLUMNS.get(table, ()))
        if name not in header
    ]:
        raise InputError(
            f"cannot stream {path}: its header lacks {', '.join(missing_columns)}"
        )
    strict_options = {
        **CSV_DIALECT,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "columnPruning": False,
    }
    raw_stream = spark.readStream.load(
        source,
        "csv",
        to_ddl(dict.fromkeys(header, "string")),
        **strict_options,
        **options,
    )
    column_exprs = {
        name: F.col(name) if name in header else F.lit(None) for name in columns
    }
    return raw_stream.select(
        *(expr.cast(columns[name]).alias(name) for name, expr in column_exprs.items())
    )


class StreamJob(ABC):
    """Base class for jobs that merge micro-batches into tables under ``folder``; ``table`` holds the result.

    Spark replays an interrupted batch with the same batch ID, and each table applies an ID only once.
    Restarting a job on the same folder therefore neither loses nor duplicates rows.
    """

    table: VersionedTable | MergeOnReadTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame, change: ChangeId) -> None:
        """Merge one micro-batch of raw rows into the tables."""

    def read(self) -> DataFrame:
        """Read the current result table."""
        return self.table.read()

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume from the checkpoint. ``trigger`` takes Spark trigger options, such as ``processingTime``."""
        writer = stream.writeStream.foreachBatch(
            lambda batch, batch_id: self.apply(batch, ChangeId("stream", batch_id))
        )
        writer = writer.option(
            "checkpointLocation", filesystem.join_path(self.folder, "progress")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available files, stop, and return the result table."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def _stored(
        self, name: str, columns: Mapping[str, str], partitioning: str
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, filesystem.join_path(self.folder, name), columns, partitioning
        )

    def _appended(
        self,
        name: str,
        columns: Mapping[str, str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark, filesystem.join_path(self.folder, name), columns, combine
        )
