"""Accuracy metrics for backtest forecasts. Days without an actual value are not scored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.accuracy import bias, mape, wape
from stockflow.functions.numeric import round_half_even, total
from stockflow.operators.distribution import Distribution
from stockflow.operators.ranking import running_totals
from stockflow.plans.groupings import sku_prefix_category

METRICS = {"wape": wape, "mape": mape, "bias": bias}


def score_models(
    df: DataFrame, models: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``scored_rows``, ``wape``, ``mape`` and ``bias`` per group and model in a single pass.

    ``models`` maps each model name to its forecast of ``units_sold``.
    """
    actual = F.col("units_sold")
    model_metrics = (
        F.struct(
            F.lit(name),
            F.count(actual),
            *(metric_fn(actual, forecast) for metric_fn in METRICS.values())
        )
        for name, forecast in models.items()
    )
    scored = df.groupBy(*by).agg(F.array(*model_metrics).alias("models"))
    return scored.select(
        *by, F.inline("models").alias("model", "scored_rows", *METRICS)
    )


def forecast_scorecard(backtest: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute WAPE and bias for both models, overall or per group. A null naive forecast counts as 0."""
    models = {
        "naive": F.zeroifnull("forecast_naive"),
        "regression": F.col("forecast_reg"),
    }
    return (
        score_models(backtest, models, by)
        .withColumns({name: round_half_even(name) for name in METRICS})
        .drop("mape")
    )


def category_scorecard(backtest: DataFrame) -> DataFrame:
    """Compute the regression's metrics per category, ranked by ascending WAPE."""
    return (
        score_models(
            sku_prefix_category(backtest),
            {"regression": F.col("forecast_reg")},
            ["category"],
        )
        .select("category", *(round_half_even(name).alias(name) for name in METRICS))
        .transform(running_totals, ["wape", "category"], rank=F.lit(1))
        .withColumn("rank", F.col("rank").cast("int"))
        .orderBy("rank")
    )


def actual_vs_forecast(backtest: DataFrame) -> DataFrame:
    """Sum actual and forecast units across all series for each holdout day."""
    return backtest.groupBy("date").agg(
        total("units_sold").alias("actual"),
        total("forecast_naive").alias("naive"),
        total("forecast_reg").alias("reg"),
    )


def regression_errors(backtest: DataFrame) -> Distribution:
    """Return the distribution of regression errors (forecast minus actual) over rows where both are non-null."""
    return Distribution(backtest, F.col("forecast_reg") - F.col("units_sold"))


def error_histogram(errors: Distribution, bins: int = 40) -> DataFrame:
    """Count the errors in each of ``bins`` equal-width bins."""
    return errors.histogram(bins).withColumnRenamed("value_count", "error_count")


def error_density(errors: Distribution, points: int = 200) -> DataFrame:
    """Return a smoothed density estimate of the errors."""
    return errors.density(points).withColumnRenamed("value", "error")
