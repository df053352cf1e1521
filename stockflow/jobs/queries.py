"""Queries that run a job on a data folder and return the stored result. Output defaults to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.jobs.analysis import run_analysis
from stockflow.jobs.upserts import DailySalesTotals, ProductList
from stockflow.plans.warehouse import MaterializedWarehouse, Warehouse
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.scratch import new_scratch_path
from stockflow.sources.uploads import (
    parse_product_files,
    parse_sales_files,
    read_uploads,
)


def merge_sales_restatements(
    spark: SparkSession,
    data_dir: str,
    table_folder: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the stores' restatement files into the daily sales totals and return the updated table."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    totals = DailySalesTotals(
        spark, table_folder or new_scratch_path(spark, "daily-sales")
    )
    totals.load(warehouse.sales_rows)
    totals.restate(
        parse_sales_files(read_uploads(spark, data_dir, "sales_files")).records
    )
    return totals.table.read()


def upsert_product_catalog(
    spark: SparkSession,
    data_dir: str,
    table_folder: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the product files into the product catalog by SKU and return the updated table."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    products = ProductList(spark, table_folder or new_scratch_path(spark, "products"))
    products.load(warehouse.catalog)
    products.upsert(
        parse_product_files(read_uploads(spark, data_dir, "product_files")).records
    )
    return products.table.read()
