"""Order fulfilment, delivery performance and stock projection queries over a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import date_literal
from stockflow.plans.supply import fulfilment, projection
from stockflow.plans.warehouse import Warehouse
from stockflow.schemas import SERIES_KEYS
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.files import write_table
from stockflow.sources.scratch import checkpoint, new_scratch_path


def _as_of_date(warehouse: Warehouse) -> Column:
    return (
        date_literal(warehouse.stock_period.end)
        if warehouse.stock_period
        else F.lit(None).cast("date")
    )


def _build_fulfilment(warehouse: Warehouse) -> DataFrame:
    validated = fulfilment.validate_receipts(
        warehouse.receipts, warehouse.orders, _as_of_date(warehouse)
    )
    return fulfilment.order_fulfilment(
        warehouse.orders, validated, _as_of_date(warehouse)
    )


def order_fulfilment(
    spark: SparkSession,
    data_dir: str,
    quarantine_path: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each order's received quantity and status, and write invalid receipts to a quarantine table."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    validated = checkpoint(
        fulfilment.validate_receipts(
            warehouse.receipts, warehouse.orders, _as_of_date(warehouse)
        )
    )
    write_table(
        validated.filter("reason IS NOT NULL"),
        quarantine_path or new_scratch_path(spark, "unusable-receipts"),
    )
    return fulfilment.order_fulfilment(
        warehouse.orders, validated, _as_of_date(warehouse)
    )


def supplier_delivery_performance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare planned and actual deliveries per series and compute the corrected lead time and reorder point."""
    warehouse = Warehouse.open(spark, data_dir, settings).prepare(
        "replenishment_inputs", "stock_period"
    )
    orders = checkpoint(_build_fulfilment(warehouse))
    return fulfilment.delivery_performance(
        orders, warehouse.replenishment_inputs, _as_of_date(warehouse), settings
    )


def stock_projection(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project stock per series for 30 days (by default), including pending deliveries, and flag when to expedite."""
    warehouse = Warehouse.open(spark, data_dir, settings).prepare(
        "planning_demand", "stock_today"
    )
    stock = warehouse.planning_demand.join(warehouse.stock_today, list(SERIES_KEYS))
    return projection.stock_projection(
        stock,
        _build_fulfilment(warehouse),
        _as_of_date(warehouse),
        settings.impact_days,
    )
