"""Backtest experiments. Each fits all its regressions in one pass and scores them in another."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.accuracy import bias, wape
from stockflow.functions.columns import date_literal
from stockflow.functions.numeric import round_half_even
from stockflow.operators.period import Period
from stockflow.operators.regression import fit_least_squares
from stockflow.plans.facts.sales import CALENDAR_FEATURES
from stockflow.plans.forecast.backtest import (
    with_clipped_forecast,
    seasonal_naive,
    time_split,
)
from stockflow.plans.forecast.scores import forecast_scorecard
from stockflow.schemas import SERIES_KEYS
from stockflow.settings import DEFAULTS, Settings

FEATURE_SETS = {
    "weekday": ("day_of_week",),
    "weekday_promo": ("day_of_week", "promo_flag"),
    "weekday_holiday": ("day_of_week", "holiday_flag"),
    "all": CALENDAR_FEATURES,
}


def rolling_origin_backtest(
    fact_sales: DataFrame,
    period: Period,
    min_training_days: int = 56,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the forecast scorecard for each fold with at least ``min_training_days`` of history.

    Fold 1 uses the standard backtest cutoff; each further fold moves the cutoff back by one horizon.
    """
    horizon = settings.horizon_days
    last_day = date_literal(period.end)
    fold = F.col("fold")
    rows = fact_sales.withColumn(
        "fold", (F.datediff(last_day, "date") / horizon).cast("int") + 1
    )
    # A fold's holdout days are training data for all lower-numbered folds.
    train_aggregates = _training_cells(rows.filter(fold > 1), "fold").withColumn(
        "fold", F.explode(F.sequence(F.lit(1), fold - 1))
    )
    return (
        rows.filter(fold <= (period.days - min_training_days) // horizon)
        .transform(seasonal_naive, settings.season_days, by=[*SERIES_KEYS, "fold"])
        .transform(_fit_predict, train_aggregates, "fold")
        .transform(forecast_scorecard, ["fold"])
        .select(
            "fold",
            "model",
            F.date_sub(last_day, fold * horizon).alias("cutoff"),
            "scored_rows",
            "wape",
            "bias",
        )
    )


def promo_feature_experiment(
    fact_sales: DataFrame,
    period: Period,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    horizon: int = DEFAULTS.horizon_days,
) -> DataFrame:
    """Score the regression with each feature set, on the full holdout set and on its promotion days."""
    train, holdout = time_split(fact_sales, period, horizon)
    units = F.col("units_sold")
    promo_units = F.col("promo_units")
    forecast = F.col("forecast_reg")
    has_promotions = F.count(promo_units) > 0
    return (
        holdout.withColumn("promo_units", F.when(F.col("promo_flag") != 0, units))
        .transform(_expand_feature_sets, feature_sets)
        .transform(
            _fit_predict,
            _expand_feature_sets(_training_cells(train), feature_sets),
            "feature_set",
        )
        .groupBy("feature_set")
        .agg(
            round_half_even(wape(units, forecast)).alias("wape"),
            round_half_even(bias(units, forecast)).alias("bias"),
            F.when(has_promotions, round_half_even(wape(promo_units, forecast))).alias(
                "promo_wape"
            ),
            F.when(has_promotions, round_half_even(bias(promo_units, forecast))).alias(
                "promo_bias"
            ),
        )
    )


def _expand_feature_sets(
    df: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate each row per feature set, zeroing excluded features, since a constant gets a zero coefficient."""

    def mask_feature(feature: str) -> Column:
        sets_with_feature = [
            name for name, features in feature_sets.items() if feature in features
        ]
        return F.when(
            F.col("feature_set").isin(sets_with_feature), F.col(feature)
        ).otherwise(0)

    exploded = df.withColumn("feature_set", F.explode(F.lit(list(feature_sets))))
    return exploded.withColumns(
        {feature: mask_feature(feature) for feature in CALENDAR_FEATURES}
    )


def _training_cells(train: DataFrame, *by: str) -> DataFrame:
    """Pre-aggregate training rows by feature values so that replicating them per variant is cheap."""
    grouped = train.groupBy(*by, *CALENDAR_FEATURES)
    return grouped.agg(
        F.count("units_sold").alias("days"), F.sum("units_sold").alias("units")
    )


def _fit_predict(
    rows: DataFrame, train_aggregates: DataFrame, variant: str
) -> DataFrame:
    """Fit one model per variant on ``train_aggregates`` and forecast each row with its variant's model.

    There are only a few models, so they are passed as a single map through a scalar subquery.
    """
    models = fit_least_squares(
        train_aggregates, CALENDAR_FEATURES, "units", [variant], row_count="days"
    )
    fits_by_variant = models.agg(
        F.map_from_entries(F.collect_list(F.struct(variant, "fit")))
    )
    return with_clipped_forecast(
        rows.withColumn("fit", F.try_element_at(fits_by_variant.scalar(), variant))
    )
