"""Sales forecasting and true demand estimation for stockout days, using the factor model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.numeric import round_half_even, zero_below
from stockflow.functions.parsing import MISSING_ID, MISSING_LABEL
from stockflow.models.factors import FactorModel
from stockflow.operators.timelines import Timelines
from stockflow.plans.facts.sales import enrich_calendar
from stockflow.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from stockflow.settings import DEFAULTS

TRUE_DEMAND_FACTORS = {
    "category_events": ("category", "promotion", "holiday"),
    "store_weekdays": ("store_id", "weekday"),
    "series_weekdays": (*SERIES_KEYS, "weekday"),
}
SALES_FACTORS = {
    "store_size_weekdays": ("store_size", "weekday"),
    **TRUE_DEMAND_FACTORS,
}

# The median minimizes absolute error, and for count data it lies about this far below the mean.
MEAN_MEDIAN_OFFSET = 1 / 6


def learned_demand_forecast(
    sales: Timelines,
    calendar_df: DataFrame,
    catalog_df: DataFrame,
    stores_df: DataFrame,
    model_dir: str,
    horizon_days: int = DEFAULTS.horizon_days,
) -> DataFrame:
    """Train and save a model with the last ``horizon_days`` held out, then forecast the holdout period."""
    enriched_sales = (
        _with_category(sales, catalog_df)
        .look_up(stores_df.select("store_id", "store_size"), ["store_id"])
        .with_attributes(store_size=F.ifnull("store_size", F.lit(MISSING_ID)))
    )
    scored_df = _train_and_score(
        FactorModel(model_dir, SALES_FACTORS),
        enriched_sales,
        "units_sold",
        calendar_df,
        horizon_days,
    )
    forecast = round_half_even(zero_below(F.col("expected_units") - MEAN_MEDIAN_OFFSET))
    return scored_df.select(*SERIES_DAY_KEYS, "units_sold", forecast.alias("forecast"))


def true_demand_estimates(
    sales: Timelines,
    stock: Timelines,
    calendar_df: DataFrame,
    catalog_df: DataFrame,
    model_dir: str,
    horizon_days: int = DEFAULTS.horizon_days,
) -> DataFrame:
    """Estimate demand on stockout days in the last ``horizon_days``, training on earlier ``true_demand_units``.

    ``sales`` must contain both that measure and ``units_sold``, which is a lower bound on the estimate.
    """
    enriched_sales = _with_category(sales.join(stock.only("on_hand_units")), catalog_df)
    model = FactorModel(model_dir, TRUE_DEMAND_FACTORS)
    scored_df = _train_and_score(
        model, enriched_sales, "true_demand_units", calendar_df, horizon_days
    )
    stockouts_df = scored_df.filter("on_hand_units = 0 AND units_sold IS NOT NULL")
    estimate = F.greatest(round_half_even("expected_units"), "units_sold")
    return stockouts_df.select(
        *SERIES_DAY_KEYS,
        "units_sold",
        "true_demand_units",
        estimate.alias("estimated_demand")
    )


def _with_category(series: Timelines, catalog_df: DataFrame) -> Timelines:
    enriched_series = series.look_up(
        catalog_df.select("sku_id", "category"), ["sku_id"]
    )
    return enriched_series.with_attributes(
        category=F.ifnull("category", F.lit(MISSING_LABEL))
    )


def _train_and_score(
    model: FactorModel,
    series: Timelines,
    target: str,
    calendar_df: DataFrame,
    horizon_days: int,
) -> DataFrame:
    period = series.period
    daily_df = enrich_calendar(series.checkpointed().daily_rows(), calendar_df, period)
    model.train(daily_df, target, cutoff=period.without_last(horizon_days).end)
    return model.predict(daily_df.filter(period.last(horizon_days).holds()))
