"""Persisted tables that are updated by upserts from uploaded files.

For each key, the file with the highest id takes precedence, so upserts are idempotent and order-independent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.cleaning import dedup_by_key, with_optional_columns
from stockflow.plans.facts.sales import daily_sales
from stockflow.schemas import SERIES_DAY_KEYS, SERIES_DAY_COLUMNS
from stockflow.sources.appended_table import MergeOnReadTable
from stockflow.sources.scratch import staged
from stockflow.sources.stored_table import MONTH_PARTITION_EXPR, VersionedTable

_FILE_ID_SCHEMA = {"file_id": "bigint"}


class DailySalesTotals:
    """Units sold per series and day. A store's restatement rewrites only the affected month partitions."""

    def __init__(self, spark: SparkSession, path: str):
        columns = {
            **SERIES_DAY_COLUMNS,
            "units_sold": "double",
            "original_units": "double",
            **_FILE_ID_SCHEMA,
        }
        self.table = VersionedTable(spark, path, columns, MONTH_PARTITION_EXPR)

    def load(self, sales_df: DataFrame) -> None:
        """Overwrite the table with daily totals computed from typed sales rows."""
        totals_df = daily_sales(sales_df).withColumn(
            "original_units", F.col("units_sold")
        )
        self.table.replace(with_optional_columns(totals_df, _FILE_ID_SCHEMA))

    def restate(self, records_df: DataFrame) -> None:
        """Upsert records from complete sales files. A file's sum for a key becomes that key's total."""
        valid_df = records_df.filter("date IS NOT NULL AND units_sold IS NOT NULL")
        with staged(
            valid_df.groupBy(*SERIES_DAY_KEYS, "file_id").agg(
                F.sum("units_sold").alias("units_sold")
            )
        ) as updates_df:
            self.table.merge(updates_df, self._latest_statement)

    @staticmethod
    def _latest_statement(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_DAY_KEYS).agg(
            F.ifnull(F.max_by("units_sold", "file_id"), F.max("original_units")).alias(
                "units_sold"
            ),
            F.max("original_units").alias("original_units"),
            F.max("file_id").alias("file_id"),
        )


class ProductList:
    """Product table with one row per SKU, upserted from product files."""

    def __init__(self, spark: SparkSession, path: str):
        numeric_columns = dict.fromkeys(
            ("price", "cost", "shelf_life_days", "moq_units"), "double"
        )
        columns = {
            "sku_id": "string",
            "category": "string",
            **numeric_columns,
            **_FILE_ID_SCHEMA,
            "status": "string",
        }
        self.table = MergeOnReadTable(spark, path, columns, self._latest_record)

    def load(self, catalog_df: DataFrame) -> None:
        """Overwrite the table from a cleaned catalog with one row per SKU."""
        self.table.reset(
            with_optional_columns(catalog_df, _FILE_ID_SCHEMA).withColumn(
                "status", F.lit("kept")
            )
        )

    def upsert(self, records_df: DataFrame) -> None:
        """Upsert records from complete product files. A file's first record for a SKU replaces the entire row."""
        self.table.add(
            dedup_by_key(records_df, ["sku_id", "file_id"], "record_no").drop(
                "record_no"
            )
        )

    @staticmethod
    def _latest_record(df: DataFrame) -> DataFrame:
        in_catalog = F.bool_or(F.col("status").isin("kept", "updated"))
        status = (
            F.when(F.count("file_id") == 0, "kept")
            .when(in_catalog, "updated")
            .otherwise("inserted")
        )
        # Nulls sort first inside a struct, so any file's record overrides a row with no file_id.
        return dedup_by_key(df, ["sku_id"], F.struct("file_id"), "last", status=status)
