"""Streaming queries that process all available feed files in a data folder and return the result table.

Pass the ``state_folder`` of a previous run to process only the files that have arrived since.
"""

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans.cleaning.tables import normalize_dates
from stockflow.plans.warehouse import Warehouse
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.raw import RawFolder
from stockflow.sources.scratch import checkpoint, new_scratch_path
from stockflow.streaming.base import read_feed
from stockflow.streaming.orders import PurchaseOrders
from stockflow.streaming.sales import (
    SoldOutSales,
    StoreDailySales,
    union_sales_and_snapshots,
)
from stockflow.streaming.stock import CurrentStock, ReorderAlerts


def _read_normalized_feed(
    spark: SparkSession, data_dir: str, table: str, settings: Settings
) -> DataFrame:
    path = RawFolder(spark, data_dir).path_of(table)
    return normalize_dates(
        read_feed(spark, path, table, path.rpartition(".")[2]), table, settings
    )


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    state_folder: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Return running daily units and revenue per store, attributing late rows to their event date."""
    catalog = Warehouse.open(spark, data_dir, settings).catalog
    job = StoreDailySales(
        spark, state_folder or new_scratch_path(spark, "store-daily-sales"), catalog
    )
    return job.catch_up(_read_normalized_feed(spark, data_dir, "sales_daily", settings))


def stream_current_stock(
    spark: SparkSession,
    data_dir: str,
    state_folder: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current stock per series, accounting for late snapshots and recounts."""
    job = CurrentStock(spark, state_folder or new_scratch_path(spark, "current-stock"))
    return job.catch_up(
        _read_normalized_feed(spark, data_dir, "inventory_daily", settings)
    )


def stream_purchase_orders(
    spark: SparkSession,
    data_dir: str,
    state_folder: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Return deduplicated purchase orders with the number of times each was received."""
    job = PurchaseOrders(
        spark, state_folder or new_scratch_path(spark, "purchase-orders")
    )
    return job.catch_up(
        _read_normalized_feed(spark, data_dir, "purchase_orders", settings)
    ).drop("row_no")


def stream_reorder_alerts(
    spark: SparkSession,
    data_dir: str,
    state_folder: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an open alert for every series whose stock is below its reorder point."""
    inputs = checkpoint(Warehouse.open(spark, data_dir, settings).replenishment_inputs)
    job = ReorderAlerts(
        spark, state_folder or new_scratch_path(spark, "reorder-alerts"), inputs
    )
    job.reassess()
    return job.catch_up(
        _read_normalized_feed(spark, data_dir, "inventory_daily", settings)
    )


def stream_sold_out_sales(
    spark: SparkSession,
    data_dir: str,
    state_folder: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sales and unmet demand for days with zero closing stock."""
    job = SoldOutSales(spark, state_folder or new_scratch_path(spark, "sold-out-sales"))
    sales, snapshots = (
        _read_normalized_feed(spark, data_dir, table, settings)
        for table in ("sales_daily", "inventory_daily")
    )
    return job.catch_up(union_sales_and_snapshots(sales, snapshots))
