"""Brute-force reference implementations of the statistics, for tables that fit in memory."""

from datetime import timedelta

import numpy as np
import pandas as pd

SERIES_KEYS = ["store_id", "sku_id"]
FEATURES = ["day_of_week", "promo_flag", "holiday_flag"]


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    slopes = np.linalg.pinv(x - x.mean(axis=0), rcond=1e-10) @ (y - y.mean())
    return np.append(y.mean() - x.mean(axis=0) @ slopes, slopes)


def regression_forecast(
    train: pd.DataFrame, forecast_days: pd.DataFrame, features=FEATURES
) -> np.ndarray:
    train = train.dropna(subset="units_sold")
    if train.empty:
        return np.full(len(forecast_days), np.nan)
    intercept, *slopes = least_squares(
        train[features].to_numpy(float), train.units_sold.to_numpy()
    )
    return np.maximum(intercept + forecast_days[features].to_numpy(float) @ slopes, 0)


def split(
    fact: pd.DataFrame, holdout_days: int = 28
) -> tuple[pd.DataFrame, pd.DataFrame]:
    fact = fact.sort_values("date")
    is_holdout = (
        fact.date > fact.date.max() - timedelta(holdout_days)
        if len(fact)
        else fact.date.notna()
    )
    return fact[~is_holdout], fact[is_holdout]


def backtest(fact: pd.DataFrame, features=FEATURES) -> pd.DataFrame:
    train, holdout = split(fact)
    naive = holdout.groupby(SERIES_KEYS).units_sold.shift(7)
    return holdout.assign(
        forecast_naive=naive, forecast_reg=regression_forecast(train, holdout, features)
    )


def compute_scores(
    actual: pd.Series, forecast: pd.Series
) -> tuple[int, float, float | None, float]:
    """Return the scored row count, WAPE, MAPE and bias."""
    error = forecast - actual
    total_units = max(actual.sum(), 1)
    mape = (error.abs() / actual.where(actual != 0)).mean()
    return (
        actual.count(),
        error.abs().sum() / total_units,
        None if np.isnan(mape) else mape,
        error.sum() / total_units,
    )


def scorecard(forecasts: pd.DataFrame) -> list[tuple]:
    models = {
        "naive": forecasts.forecast_naive.fillna(0),
        "regression": forecasts.forecast_reg,
    }
    scores = {
        model: compute_scores(forecasts.units_sold, forecast)
        for model, forecast in models.items()
    }
    return [
        (model, row_count, np.round(wape, 3), np.round(bias, 3))
        for model, (row_count, wape, _, bias) in scores.items()
    ]


def kernel_density(values: np.ndarray, num_points: int) -> list[tuple]:
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), num_points)
    density = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    return list(
        zip(range(1, num_points + 1), grid, np.where(density < 1e-12, 0, density))
    )
