"""Queries that build and inspect the daily fact tables for a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.period import EMPTY_PERIOD
from stockflow.plans.facts import inventory, sales
from stockflow.plans.warehouse import Warehouse
from stockflow.schemas import SERIES_DAY_KEYS
from stockflow.settings import DEFAULTS, Settings


def fact_sales(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the gap-filled daily sales fact table with revenue, margin, calendar flags and an outlier flag."""
    return Warehouse.open(spark, data_dir, settings).fact_sales


def fact_sales_corrected(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sales fact table with re-sent rows deduplicated and missing days filled with zero sales."""
    return Warehouse.open(
        spark, data_dir, replace(settings, count_repeats_once=True, gaps_as_zero=True)
    ).fact_sales


def fact_inventory(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the gap-filled daily inventory fact table with forward-filled stock, a stockout flag and days of cover."""
    return Warehouse.open(spark, data_dir, settings).fact_inventory


def daily_stock_snapshots(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest stock snapshot per series and day, with the snapshot count before deduplication."""
    snapshots = Warehouse.open(spark, data_dir, settings).stock_rows
    latest = inventory.last_daily_snapshot(
        snapshots, snapshot_count=F.count("*")
    ).filter("date IS NOT NULL")
    return latest.select(*SERIES_DAY_KEYS, "row_no", "on_hand_close", "snapshot_count")


def rolling_days_of_cover(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return days of cover for each date, based on trailing demand (four weeks by default)."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return inventory.rolling_days_of_cover(
        warehouse.stock, warehouse.sales_rows, settings.cover_days
    )
