"""Queries that forecast sales from a data directory and evaluate the forecasts."""

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans.forecast import backtest, baselines, experiments, scores
from stockflow.plans.warehouse import Warehouse
from stockflow.settings import DEFAULTS, Settings
from stockflow.sources.files import write_table
from stockflow.sources.scratch import new_scratch_path


def forecast_backtest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest a seasonal naive model and a regression pooled over all series on the last 28 days."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return backtest.forecast_backtest(
        warehouse.daily_units, warehouse.sales.period, settings
    )


def demand_regression_fit(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the pooled regression and save its coefficients so that scoring does not require refitting."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    train, _ = backtest.time_split(
        warehouse.daily_units, warehouse.sales.period, settings.horizon_days
    )
    coefficients = backtest.model_to_coefficients(backtest.fit_demand_regression(train))
    return write_table(
        coefficients, model_path or new_scratch_path(spark, "demand-regression")
    )


def forecast_scorecard(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return WAPE and bias for both backtest models."""
    return scores.forecast_scorecard(
        forecast_backtest(spark, data_dir, settings=settings)
    )


def category_scorecard(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the regression's WAPE, MAPE and bias per category."""
    return scores.category_scorecard(
        forecast_backtest(spark, data_dir, settings=settings)
    )


def actual_vs_forecast(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total actual and forecast units for each holdout day."""
    return scores.actual_vs_forecast(
        forecast_backtest(spark, data_dir, settings=settings)
    )


def forecast_error_histogram(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a histogram of the regression's forecast errors with 40 equal-width bins."""
    return scores.error_histogram(
        scores.regression_errors(forecast_backtest(spark, data_dir, settings=settings))
    )


def forecast_error_density(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a smoothed density estimate of the regression's forecast errors."""
    return scores.error_density(
        scores.regression_errors(forecast_backtest(spark, data_dir, settings=settings))
    )


def series_forecast_accuracy(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-series metrics for the regression, seasonal naive and the trailing mean used in planning."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return baselines.series_forecast_accuracy(
        warehouse.sales, warehouse.calendar, settings
    )


def forecast_next_28_days(
    spark: SparkSession,
    data_dir: str,
    forecast_path: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each series for the four weeks after the last sales date and write the result as a table."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    forecasts = baselines.forecast_ahead(warehouse.sales, warehouse.calendar, settings)
    return write_table(forecasts, forecast_path or new_scratch_path(spark, "forecast"))


def smoothed_demand_level(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each series' exponentially smoothed demand level and best smoothing weight."""
    return baselines.smoothed_demand_level(
        Warehouse.open(spark, data_dir, settings).sales
    )


def series_regression_forecast(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest a separate regression for each series on the last 28 days."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return backtest.series_regression_forecast(
        warehouse.daily_units, warehouse.sales.period, settings.horizon_days
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Repeat the backtest at earlier cutoffs to check whether forecast accuracy is stable."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return experiments.rolling_origin_backtest(
        warehouse.daily_units, warehouse.sales.period, settings=settings
    )


def promo_feature_experiment(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much the promotion and holiday flags improve the regression."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return experiments.promo_feature_experiment(
        warehouse.daily_units, warehouse.sales.period, horizon=settings.horizon_days
    )
