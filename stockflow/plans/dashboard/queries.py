"""Queries that build the planning dashboard's datasets from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans.dashboard import kpis, tabs, turnover
from stockflow.plans.forecast.backtest import forecast_backtest
from stockflow.plans.replenishment.inputs import cycle_order_qty, compute_demand_stats
from stockflow.plans.risk.segments import inventory_risk
from stockflow.plans.warehouse import Warehouse
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.files import write_table
from stockflow.sources.scratch import new_scratch_path


def _build_extract(warehouse: Warehouse) -> DataFrame:
    warehouse.with_history().prepare("planning_demand", "stock", "catalog")
    return kpis.dashboard_extract(
        warehouse.sales,
        warehouse.stock,
        warehouse.catalog,
        warehouse.trailing_demand,
        warehouse.planning_demand,
    )


def dashboard_extract(
    spark: SparkSession,
    data_dir: str,
    extract_path: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return the dashboard extract of daily sales, daily stock and planning demand."""
    extract = _build_extract(Warehouse.open(spark, data_dir, settings))
    return write_table(
        extract, extract_path or new_scratch_path(spark, "dashboard-extract")
    )


def fill_rate(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the share of demand that was met, by week and region."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return kpis.weekly_fill_rate(_build_extract(warehouse), warehouse.stores)


def kpi_rollup(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up sales, stockouts, lost units, fill rate and order quantity by store, SKU, category and overall."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    extract = _build_extract(warehouse)
    demand = compute_demand_stats(warehouse.sales, settings.demand_days)
    return kpis.kpi_rollup(extract, cycle_order_qty(demand, settings.cycle_days))


def lost_sales_proxy_check(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare lost sales estimated from average demand with those derived from recorded true demand."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return kpis.lost_sales_proxy_check(_build_extract(warehouse), warehouse.sales_rows)


def inventory_turnover(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return annual inventory turns and gross margin return on inventory (GMROI) per product category."""
    warehouse = Warehouse.open(spark, data_dir, settings).prepare(
        "sales", "stock", "catalog"
    )
    return turnover.inventory_turnover(
        warehouse.sales, warehouse.stock, warehouse.catalog
    )
