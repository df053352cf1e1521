"""Per-series baseline forecasts: seasonal naive, trailing mean and exponential smoothing."""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.arrays import array_mean, fill_nulls_with_zero
from stockflow.functions.numeric import zero_below
from stockflow.operators.timelines import Timelines
from stockflow.plans.facts.sales import enrich_calendar
from stockflow.plans.forecast.backtest import (
    EPSILON,
    fit_demand_regression,
    predict_demand,
)
from stockflow.plans.forecast.scores import METRICS, score_models
from stockflow.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from stockflow.settings import DEFAULTS, Settings

SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def series_forecast_accuracy(
    sales: Timelines, calendar: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute per-series holdout metrics for the regression, seasonal naive and the trailing mean used in planning."""
    train_period = sales.period.without_last(settings.horizon_days)
    holdout = (
        sales.with_attributes(
            baseline=array_mean(
                sales.during("units_sold", train_period.last(settings.demand_days))
            )
        )
        .with_measures(last_season=sales.lagged("units_sold", settings.season_days))
        .over(sales.period.last(settings.horizon_days))
    )
    models = {
        "regression": F.col("forecast_reg"),
        "naive_history": F.zeroifnull("last_season"),
        "baseline": F.col("baseline"),
    }
    scores = score_models(
        _with_regression_forecast(holdout, sales.over(train_period), calendar),
        models,
        SERIES_KEYS,
    )
    cleaned_metrics = {
        name: F.when(F.abs(name) < EPSILON, 0.0).otherwise(F.col(name))
        for name in METRICS
    }
    return scores.withColumns(cleaned_metrics).withColumnRenamed(
        "scored_rows", "scored_days"
    )


def forecast_ahead(
    sales: Timelines, calendar: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute naive, baseline and regression forecasts per series beyond the last sales date, using all history."""
    season_days = settings.season_days
    horizon = settings.horizon_days
    last_season = fill_nulls_with_zero(
        sales.during(
            "units_sold", sales.period.following(season_days).shifted(-season_days)
        )
    )
    series = sales.frame.select(
        *SERIES_KEYS,
        F.slice(
            F.flatten(F.array_repeat(last_season, ceil(horizon / season_days))),
            1,
            horizon,
        ).alias("forecast_naive"),
        array_mean(
            sales.during("units_sold", sales.period.last(settings.demand_days))
        ).alias("forecast_baseline"),
    )
    future = Timelines(
        series,
        SERIES_KEYS,
        sales.period.following(horizon),
        measures=("forecast_naive",),
    )
    forecasts = _with_regression_forecast(future, sales, calendar)
    return forecasts.select(
        *SERIES_DAY_KEYS, "forecast_naive", "forecast_baseline", "forecast_reg"
    )


def smoothed_demand_level(
    sales: Timelines, weights: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Compute each series' exponentially smoothed demand level.

    Selects the weight that minimizes the one-day-ahead squared error, breaking ties by the smallest weight.
    Spark would interpret this recurrence element by element, so it is vectorized in NumPy across
    all weights and all series in a batch.
    """
    alphas = np.sort(weights)

    def smooth_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first_day, *later_days = np.nan_to_num(
                np.stack(batch.pop("units_sold").to_list(), axis=1)
            )
            levels = np.tile(first_day, (len(alphas), 1))
            sse = np.zeros_like(levels)
            for units in later_days:
                errors = units - levels
                sse += errors**2
                levels += alphas[:, None] * errors
            best_alpha_idx = (sse <= sse.min(axis=0) * (1 + EPSILON)).argmax(axis=0)
            best_fit_idx = best_alpha_idx, np.arange(len(best_alpha_idx))
            yield batch.assign(
                alpha=alphas[best_alpha_idx],
                squared_error=sse[best_fit_idx],
                demand_level=levels[best_fit_idx],
            )

    output_schema = "store_id string, sku_id string, alpha double, squared_error double, demand_level double"
    smoothed = sales.frame.select(*SERIES_KEYS, "units_sold").mapInPandas(
        smooth_batches, output_schema
    )
    return smoothed.withColumn("demand_level", zero_below("demand_level", EPSILON))


def _with_regression_forecast(
    target: Timelines, history: Timelines, calendar: DataFrame
) -> DataFrame:
    """Return the daily rows of ``target`` with forecasts from a pooled regression fitted on ``history``."""
    model = fit_demand_regression(
        enrich_calendar(history.daily_rows(), calendar, history.period)
    )
    return predict_demand(
        enrich_calendar(target.daily_rows(), calendar, target.period), model
    )
