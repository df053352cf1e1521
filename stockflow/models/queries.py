"""Queries that train a model on a data directory and return its results."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.models import demand
from stockflow.models.robust_regression import fit_least_absolute_error
from stockflow.models.stockout_probability import stockout_probabilities
from stockflow.models.weekday_clusters import (
    cluster_weekday_profiles,
    compute_weekday_profiles,
)
from stockflow.plans.facts.sales import CALENDAR_FEATURES
from stockflow.plans.forecast.backtest import time_split
from stockflow.plans.warehouse import Warehouse
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.scratch import new_scratch_path


def robust_demand_regression(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the pooled demand model by minimizing absolute error, which is also its evaluation metric."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    train_df, _ = time_split(
        warehouse.daily_units, warehouse.sales.period, settings.horizon_days
    )
    slope_names = {
        "day_of_week": "weekday_slope",
        "promo_flag": "promo_slope",
        "holiday_flag": "holiday_slope",
    }
    return fit_least_absolute_error(
        train_df, CALENDAR_FEATURES, "units_sold"
    ).withColumnsRenamed(slope_names)


def weekday_shape_clusters(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group series into four clusters by weekday profile, so that each cluster can share weekday factors."""
    return cluster_weekday_profiles(
        compute_weekday_profiles(
            Warehouse.open(spark, data_dir, settings).sales.daily_rows()
        )
    )


def learned_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and save a model of level, weekday, promotion and holiday effects, and forecast the last 28 days."""
    warehouse = Warehouse.open(spark, data_dir, settings).prepare(
        "sales", "calendar", "catalog", "stores"
    )
    output_dir = model_dir or new_scratch_path(spark, "sales-model")
    tables = warehouse.sales, warehouse.calendar, warehouse.catalog, warehouse.stores
    return demand.learned_demand_forecast(*tables, output_dir, settings.horizon_days)


def true_demand_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate true demand on stockout days in the last four weeks."""
    warehouse = Warehouse.open(spark, data_dir, settings).prepare(
        "sales_and_true_demand", "stock", "calendar", "catalog"
    )
    output_dir = model_dir or new_scratch_path(spark, "true-demand-model")
    tables = (
        warehouse.sales_and_true_demand,
        warehouse.stock,
        warehouse.calendar,
        warehouse.catalog,
    )
    return demand.true_demand_estimates(*tables, output_dir, settings.horizon_days)


def stockout_probability_model(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each in-stock series' probability of a stockout within a week, as of a week before the last day."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return stockout_probabilities(
        warehouse.stock, warehouse.sales_rows, warehouse.feed("purchase_orders")
    )
