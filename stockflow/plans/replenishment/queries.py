"""Replenishment planning queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans.replenishment import impact, open_orders, replay, safety_stock
from stockflow.plans.warehouse import Warehouse
from stockflow.schemas import SERIES_KEYS
from stockflow.settings import DEFAULTS, Settings


def replenishment_inputs(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return demand, lead time, service level, safety stock, reorder point and order quantity per series."""
    return Warehouse.open(spark, data_dir, settings).replenishment_inputs


def series_lead_times(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the planning lead time, underlying orders and fallback use for each series with sales."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    series = (
        warehouse.sales_rows.filter("date IS NOT NULL").select(*SERIES_KEYS).distinct()
    )
    return safety_stock.series_lead_times(
        series, warehouse.orders, settings.default_lead_time
    )


def policy_backtest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate the policy over the last 30 days and compare its stockouts and stock levels with actuals."""
    return replay.policy_backtest(
        Warehouse.open(spark, data_dir, settings).prepare(
            "sales_period", "stock_period"
        )
    )


def planner_service_levels(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute safety stock and reorder points using the planners' per-series service level overrides."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return safety_stock.planner_service_levels(
        warehouse.replenishment_inputs, warehouse.planning_settings, settings
    )


def lead_time_safety_stock(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute safety stock that also accounts for lead time variability."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return safety_stock.lead_time_safety_stock(
        warehouse.replenishment_inputs, warehouse.orders
    )


def service_level_backtest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest six service level targets over the last four weeks, reporting achieved service and required stock."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return safety_stock.service_level_backtest(
        warehouse.sales, warehouse.orders, settings=settings
    )


def stockouts_awaiting_delivery(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each series' stockout days with and without an open order."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return open_orders.stockouts_awaiting_delivery(
        warehouse.daily_stock, warehouse.orders, warehouse.stock.period
    )
