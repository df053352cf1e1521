"""Locate and read the raw feeds in a directory by table name."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.errors import InputError
from stockflow.schemas import REQUIRED_INPUT_COLUMNS, RAW_COLUMNS, FEEDS_WITHOUT_ROW_NO
from stockflow.session import run_concurrently
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources import filesystem
from stockflow.sources.files import read_csv_table, read_json_table

FORMATS = ("parquet", "csv", "json")


class RawFolder(dict[str, DataFrame]):
    """A lazily loaded mapping of a directory's ``<name>.parquet``, ``<name>.csv`` or ``<name>.json`` tables.

    ``row_no`` is the tiebreaker for deduplicating rows with the same key. For text files without
    that column, it is generated from the record order.
    """

    def __init__(
        self, spark: SparkSession, raw_dir: str, settings: Settings = DEFAULTS
    ):
        super().__init__()
        self.spark = spark
        self.folder = raw_dir
        self._line_breaks = settings.csv_line_breaks

    def locate(self, name: str) -> str | None:
        """Return a table's path, or None if it doesn't exist."""
        paths = (
            filesystem.join_path(self.folder, f"{name}.{suffix}") for suffix in FORMATS
        )
        return next(
            (path for path in paths if filesystem.exists(self.spark, path)), None
        )

    def path_of(self, name: str) -> str:
        """Return a table's path, or raise ``InputError`` if it doesn't exist."""
        if path := self.locate(name):
            return path
        raise InputError(f"missing in {self.folder}: table {name}")

    def __contains__(self, name: str) -> bool:
        return super().__contains__(name) or self.locate(name) is not None

    def __missing__(self, name: str) -> DataFrame:
        path = self.path_of(name)
        self[name] = (
            self.spark.read.parquet(path)
            if path.endswith(".parquet")
            else self._read_text(name, path)
        )
        return self[name]

    def _read_text(self, name: str, path: str) -> DataFrame:
        if path.endswith(".json"):
            df = read_json_table(
                self.spark, path, RAW_COLUMNS[name], order_column="row_no"
            )
        else:
            df = read_csv_table(
                self.spark,
                path,
                order_column=None if name in FEEDS_WITHOUT_ROW_NO else "row_no",
                columns=RAW_COLUMNS[name],
                keys=REQUIRED_INPUT_COLUMNS.get(name, ()),
                line_breaks=self._line_breaks,
            )
        df = df.select(
            *(
                column
                for column in ("row_no", *RAW_COLUMNS[name])
                if column in df.columns
            )
        )
        has_source_row_no = ("row_no", "string") in df.dtypes
        return (
            df.withColumn("row_no", F.col("row_no").cast("bigint"))
            if has_source_row_no
            else df
        )


def load_raw_inputs(
    spark: SparkSession,
    raw_dir: str,
    settings: Settings = DEFAULTS,
    required: Iterable[str] = REQUIRED_INPUT_COLUMNS,
) -> RawFolder:
    """Open the required feeds (default: the six load inputs). Report all missing tables and key columns at once."""
    raw_tables = RawFolder(spark, raw_dir, settings)

    def find_missing_inputs(name: str) -> list[str]:
        if raw_tables.locate(name) is None:
            return [f"table {name}"]
        return [
            f"column {name}.{col}"
            for col in REQUIRED_INPUT_COLUMNS[name]
            if col not in raw_tables[name].columns
        ]

    missing_by_feed = run_concurrently(spark, find_missing_inputs, required)
    if missing := [item for items in missing_by_feed.values() for item in items]:
        raise InputError(f"missing in {raw_dir}: {', '.join(missing)}")
    return raw_tables
