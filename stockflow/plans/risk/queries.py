"""Inventory risk and stockout queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans.risk import overstock, segments, stockouts, transfers
from stockflow.plans.warehouse import Warehouse
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.files import write_table
from stockflow.sources.scratch import checkpoint, new_scratch_path


def inventory_risk(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each daily stock row as stockout risk, overstock risk or healthy, with a recommended action."""
    warehouse = Warehouse.open(spark, data_dir, settings).prepare(
        "replenishment_inputs", "stock"
    )
    return segments.inventory_risk(
        warehouse.stock, warehouse.replenishment_inputs, settings.overstock_days
    )


def risk_segment_counts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the daily stock rows in each risk segment."""
    return segments.count_risk_segments(
        inventory_risk(spark, data_dir, settings=settings)
    )


def top_stockout_risk(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten stockout-risk rows with the lowest on-hand stock."""
    return segments.top_stockout_risk(
        inventory_risk(spark, data_dir, settings=settings)
    )


def top_overstock_risk(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten overstock rows with the most days on hand."""
    return segments.top_overstock_risk(
        inventory_risk(spark, data_dir, settings=settings)
    )


def current_risk_monitor(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each series' current risk segment and how long it has been in that segment."""
    return segments.get_current_risk(inventory_risk(spark, data_dir, settings=settings))


def approx_cover_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate percentiles of days of cover per category and overall."""
    return segments.approx_cover_quantiles(
        Warehouse.open(spark, data_dir, settings).fact_inventory
    )


def stockout_investigation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report lost sales, demand volatility and next steps for the top two categories by stockout rate."""
    warehouse = Warehouse.open(spark, data_dir, settings).prepare(
        "planning_demand", "daily_stock"
    )
    return stockouts.build_investigation_table(
        warehouse.daily_stock, warehouse.planning_demand
    )


def store_stockout_contribution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count stockout days per store in each of the top two categories by stockout rate."""
    return stockouts.store_contribution(
        Warehouse.open(spark, data_dir, settings).daily_stock
    )


def top_stores_per_category(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the three stores with the most stockout days in each of the top two categories by stockout rate."""
    return stockouts.top_stores_per_category(
        store_stockout_contribution(spark, data_dir, settings=settings)
    )


def top_stockout_stores(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten stores with the most stockout days across the top two categories by stockout rate."""
    return stockouts.top_stockout_stores(
        store_stockout_contribution(spark, data_dir, settings=settings)
    )


def stockout_concentration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank stores by their share of stockout days across all categories."""
    return stockouts.stockout_concentration(
        Warehouse.open(spark, data_dir, settings).daily_stock
    )


def stockout_episodes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group consecutive stockout days into episodes, with their duration and estimated lost sales."""
    warehouse = Warehouse.open(spark, data_dir, settings).prepare(
        "planning_demand", "stock"
    )
    return stockouts.stockout_episodes(warehouse.stock, warehouse.planning_demand)


def stock_transfer_plan(
    spark: SparkSession,
    data_dir: str,
    transfers_path: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Return today's transfer allocation per series and write the store-to-store shipments to a table."""
    warehouse = Warehouse.open(spark, data_dir, settings).prepare(
        "replenishment_inputs", "stock_today"
    )
    risk_today = segments.inventory_risk(
        warehouse.stock_today, warehouse.replenishment_inputs, settings.overstock_days
    )
    allocation = checkpoint(
        transfers.allocate_transfers(risk_today, settings.overstock_days)
    )
    write_table(
        transfers.store_to_store_transfers(allocation),
        transfers_path or new_scratch_path(spark, "transfers"),
    )
    return allocation.drop("queue_no", "queue_start")


def dead_stock(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return stock that has not sold for eight weeks (by default), with its value at cost."""
    warehouse = Warehouse.open(spark, data_dir, settings).prepare(
        "stock_today", "sales_rows", "catalog"
    )
    return overstock.dead_stock(
        warehouse.stock_today,
        warehouse.sales_rows,
        warehouse.catalog,
        settings.demand_days,
    )


def expiry_risk(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return stock that is not expected to sell within its shelf life, with its write-off cost."""
    warehouse = Warehouse.open(spark, data_dir, settings).prepare(
        "stock_today", "planning_demand", "catalog"
    )
    return overstock.expiry_risk(
        warehouse.stock_today, warehouse.planning_demand, warehouse.catalog
    )
