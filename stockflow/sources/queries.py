"""Queries that read uploaded files from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.files import write_table
from stockflow.sources.scratch import new_scratch_path
from stockflow.sources.uploads import (
    parse_product_files,
    parse_sales_files,
    read_uploads,
)


def read_sales_files(
    spark: SparkSession, data_dir: str, rejects_path: str | None = None
) -> DataFrame:
    """Parse sales uploads into typed records, writing out the ID and rejection reason of each unreadable file."""
    records_df, rejected_df = parse_sales_files(
        read_uploads(spark, data_dir, "sales_files")
    )
    write_table(
        rejected_df, rejects_path or new_scratch_path(spark, "rejected-sales-files")
    )
    return records_df


def read_product_files(
    spark: SparkSession, data_dir: str, rejects_path: str | None = None
) -> DataFrame:
    """Parse product uploads into typed records, writing out the ID and rejection reason of each unreadable file."""
    records_df, rejected_df = parse_product_files(
        read_uploads(spark, data_dir, "product_files")
    )
    write_table(
        rejected_df, rejects_path or new_scratch_path(spark, "rejected-product-files")
    )
    return records_df
