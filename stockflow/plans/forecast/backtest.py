"""Holdout backtests for the seasonal naive model and regressions on calendar features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.numeric import zero_below
from stockflow.operators.period import Period
from stockflow.operators.regression import fit_least_squares, prediction
from stockflow.operators.relational import join_summary
from stockflow.plans.facts.sales import CALENDAR_FEATURES
from stockflow.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from stockflow.settings import DEFAULTS, Settings

# Floating-point tolerance: smaller results are treated as 0.
EPSILON = 1e-9


def time_split(
    fact_sales: DataFrame, period: Period, horizon: int = DEFAULTS.horizon_days
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and holdout sets, holding out the period's last ``horizon`` days."""
    return fact_sales.filter(period.without_last(horizon).holds()), fact_sales.filter(
        period.last(horizon).holds()
    )


def seasonal_naive(
    df: DataFrame,
    season_days: int = DEFAULTS.season_days,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add ``forecast_naive``: units sold one season earlier, or null during the first season of ``df``.

    The input must have no date gaps.
    """
    return df.withColumn(
        "forecast_naive",
        F.lag("units_sold", season_days).over(Window.partitionBy(*by).orderBy("date")),
    )


def fit_demand_regression(train: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Regress units sold on the numeric weekday and the promotion and holiday flags, pooled or per group."""
    return fit_least_squares(train, CALENDAR_FEATURES, "units_sold", by)


def model_to_coefficients(model: DataFrame) -> DataFrame:
    """Unpivot a pooled model into its storage format of one row per term."""
    terms = model.select("fit.*", "training_rows").unpivot(
        "training_rows", None, "term", "coefficient"
    )
    return terms.select("term", "coefficient", "training_rows")


def model_from_coefficients(coefficients: DataFrame) -> DataFrame:
    """Rebuild a pooled model from a stored coefficient table."""
    terms = ("intercept", *CALENDAR_FEATURES)
    fit = F.struct(
        *(
            F.max(F.when(F.col("term") == term, F.col("coefficient"))).alias(term)
            for term in terms
        )
    )
    return coefficients.agg(
        F.max("training_rows").alias("training_rows"), fit.alias("fit")
    )


def with_clipped_forecast(df: DataFrame) -> DataFrame:
    """Replace each row's ``fit`` coefficients with the prediction ``forecast_reg``, floored at 0."""
    return df.withColumn(
        "forecast_reg", zero_below(prediction(CALENDAR_FEATURES))
    ).drop("fit")


def predict_demand(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``forecast_reg`` from a pooled model; null if the model had no training rows."""
    return with_clipped_forecast(df.withColumn("fit", model.select("fit").scalar()))


def forecast_backtest(
    fact_sales: DataFrame,
    period: Period,
    settings: Settings = DEFAULTS,
    use_history: bool = False,
) -> DataFrame:
    """Return the holdout rows with seasonal naive and regression forecasts.

    The naive model uses only holdout data, so its forecast is null for the first season, unless
    ``use_history`` is set to include data from before the cutoff.
    """
    train, holdout = time_split(fact_sales, period, settings.horizon_days)
    if use_history:
        _, holdout = time_split(
            seasonal_naive(fact_sales, settings.season_days),
            period,
            settings.horizon_days,
        )
    else:
        holdout = seasonal_naive(holdout, settings.season_days)
    forecasts = predict_demand(holdout, fit_demand_regression(train))
    return forecasts.select(
        *SERIES_DAY_KEYS, "units_sold", "forecast_naive", "forecast_reg"
    )


def series_regression_forecast(
    fact_sales: DataFrame, period: Period, horizon: int = DEFAULTS.horizon_days
) -> DataFrame:
    """Forecast the holdout rows with one regression per series; null for series without training rows."""
    train, holdout = time_split(fact_sales, period, horizon)
    return with_clipped_forecast(
        join_summary(holdout, fit_demand_regression(train, SERIES_KEYS), SERIES_KEYS)
    ).select(
        *SERIES_DAY_KEYS,
        "units_sold",
        F.zeroifnull("training_rows").alias("training_days"),
        zero_below("forecast_reg", EPSILON).alias("forecast"),
    )
