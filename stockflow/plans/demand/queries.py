"""Queries that profile demand from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators.relational import union_all
from stockflow.plans.demand import classes, profile
from stockflow.plans.facts.sales import enrich_calendar
from stockflow.plans.warehouse import Warehouse
from stockflow.settings import DEFAULTS, Settings


def daily_demand_trend(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total units sold per day across the chain."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    # Skip per-series gap filling: the source rows plus one placeholder row per day give the same totals.
    padded_sales = union_all(
        [warehouse.sales_rows, warehouse.require_sales_period().dates(spark)]
    )
    return profile.daily_demand_trend(padded_sales).filter("date IS NOT NULL")


def weekly_seasonality(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return mean daily units per series for each day of the week."""
    return profile.weekly_seasonality(
        Warehouse.open(spark, data_dir, settings).daily_units
    )


def promo_holiday_demand(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare mean demand on promotion days and holidays with other days."""
    return profile.demand_by_flag(Warehouse.open(spark, data_dir, settings).daily_units)


def top_skus(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten SKUs by revenue and the top ten by units sold."""
    return profile.top_skus(Warehouse.open(spark, data_dir, settings).fact_sales)


def sku_promo_uplift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each SKU's promotional sales uplift and its stockout rates on promotion and regular days."""
    warehouse = Warehouse.open(spark, data_dir, settings).prepare(
        "daily_units", "daily_stock"
    )
    daily_stock = enrich_calendar(
        warehouse.daily_stock, warehouse.calendar, warehouse.stock.period
    )
    return profile.sku_promo_uplift(warehouse.daily_units, daily_stock)


def approx_selling_assortment(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return approximate distinct counts of SKUs and series with sales, per week and overall."""
    return profile.approx_selling_assortment(
        Warehouse.open(spark, data_dir, settings).sales_rows
    )


def abc_xyz_classes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each SKU by revenue share (ABC) and weekly demand variability (XYZ)."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return classes.abc_xyz_classes(warehouse.fact_sales, warehouse.sales.period)
