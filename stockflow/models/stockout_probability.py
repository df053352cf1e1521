"""Logistic regression model for the probability that an in-stock series stocks out within a week.

Each example is one series on one day, with point-in-time features. To avoid leakage, training uses only
examples whose label is known by the scoring date. Examples are ``spacing_days`` apart: one week by
default, so that every day falls in exactly one label window.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.arrays import array_mean
from stockflow.functions.columns import date_literal, alias_columns
from stockflow.functions.parsing import as_date
from stockflow.operators.timelines import Timelines
from stockflow.plans.cleaning.tables import clean_purchase_orders
from stockflow.plans.facts.sales import build_sales_timelines
from stockflow.schemas import SERIES_KEYS
from stockflow.sources.scratch import checkpoint

HORIZON_DAYS = 7
DEMAND_LOOKBACK_DAYS = 28
HISTORY_LOOKBACK_DAYS = 56
# Clip the log stock-to-demand ratio at this magnitude, beyond which the outcome is almost certain.
LOG_COVER_LIMIT = 2.0


def stockout_probabilities(
    stock: Timelines,
    sales_df: DataFrame,
    raw_orders: DataFrame,
    spacing_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Score the series that are in stock a week before the period ends, including the actual ``ran_out`` label."""
    scoring_date = stock.period.end - timedelta(HORIZON_DAYS)
    scoring_date_lit = date_literal(scoring_date)
    # Filter out later orders before deduplicating, or one could replace an earlier order with the same id.
    orders = clean_purchase_orders(
        raw_orders.filter(as_date("order_date") <= scoring_date_lit)
    )
    features = _build_features()
    snapshots = checkpoint(
        build_examples_at_intervals(stock, sales_df, orders, scoring_date, spacing_days)
    )
    examples = snapshots.select("*", *alias_columns(features))
    probability = _fit_probability_model(
        examples.filter(F.col("date") <= F.date_sub(scoring_date_lit, HORIZON_DAYS)),
        list(features),
    )
    scoring_examples = examples.filter(F.col("date") == scoring_date_lit)
    return scoring_examples.select(
        *SERIES_KEYS, "on_hand_units", "ran_out", probability.alias("probability")
    )


def build_examples_at_intervals(
    stock: Timelines,
    sales_df: DataFrame,
    orders: DataFrame,
    end_date: date,
    spacing_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build a labeled snapshot of each in-stock series on ``end_date`` and every ``spacing_days`` before it."""
    period, day_index = stock.period, F.col("today")
    placed_orders = orders.filter(
        (F.col("order_qty") > 0) & (F.col("order_date") <= date_literal(end_date))
    ).select(
        *SERIES_KEYS,
        F.greatest(period.position_of("order_date"), F.lit(0)).alias("placed"),
        period.position_of("expected_receipt_date").alias("due"),
    )
    # Of each day's orders due after the period, only the earliest due matters. This bounds the array size per series.
    orders_by_series = (
        placed_orders.filter("due > placed")
        .groupBy(*SERIES_KEYS, "placed", F.least("due", F.lit(period.days)))
        .agg(F.min("due").alias("due"))
        .groupBy(*SERIES_KEYS)
        .agg(F.collect_list(F.struct("placed", "due")).alias("orders"))
    )
    series = stock.join(build_sales_timelines(sales_df, period)).look_up(
        orders_by_series
    )

    def trailing_window(measure: str, days: int) -> Column:
        return F.slice(
            measure,
            F.greatest(day_index + 2 - days, F.lit(1)),
            F.least(day_index + 1, F.lit(days)),
        )

    end_index = (end_date - period.start).days
    snapshot_indices = F.sequence(
        F.lit(end_index), F.lit(min(end_index, 0)), F.lit(-spacing_days)
    )
    open_orders = F.filter(
        "orders",
        lambda order: (order["placed"] <= day_index) & (order["due"] > day_index),
    )
    stock_history = trailing_window("on_hand_units", HISTORY_LOOKBACK_DAYS)
    return (
        series.frame.withColumn("today", F.explode(snapshot_indices))
        .filter(F.get("on_hand_units", day_index) > 0)
        .select(
            *SERIES_KEYS,
            period.date_at(day_index).alias("date"),
            F.get("on_hand_units", day_index).alias("on_hand_units"),
            F.greatest(
                array_mean(
                    F.array_compact(trailing_window("units_sold", DEMAND_LOOKBACK_DAYS))
                ),
                F.lit(0.0),
            ).alias("demand"),
            (F.array_min(open_orders["due"]) - day_index).alias("days_to_delivery"),
            (
                1 - F.size(F.array_remove(stock_history, 0.0)) / F.size(stock_history)
            ).alias("stockout_rate"),
            F.array_contains(F.slice("on_hand_units", day_index + 2, HORIZON_DAYS), 0.0)
            .cast("int")
            .alias("ran_out"),
        )
    )


def _build_features() -> dict[str, Column]:
    horizon = F.lit(HORIZON_DAYS)
    days_to_delivery = F.col("days_to_delivery")

    def log_cover(days: Column) -> Column:
        ratio = (F.col("on_hand_units") + 0.5) / (days * F.col("demand") + 0.5)
        return F.greatest(
            F.least(F.ln(ratio), F.lit(LOG_COVER_LIMIT)), F.lit(-LOG_COVER_LIMIT)
        )

    return {
        "cover_of_horizon": log_cover(horizon),
        "cover_until_delivery": log_cover(F.least(days_to_delivery - 1, horizon)),
        "delivery_in_horizon": F.when(days_to_delivery <= horizon, 1.0).otherwise(0.0),
        "past_stockouts": F.sqrt("stockout_rate"),
        "volume": F.log1p("demand"),
    }


def _fit_probability_model(training_df: DataFrame, features: list[str]) -> Column:
    """Fit the model and return its probability expression, or the smoothed base rate if a class is missing."""
    example_count, positive_count = training_df.agg(
        F.count("*"), F.count_if(F.col("ran_out") == 1)
    ).first()
    if positive_count in (0, example_count):
        return F.lit((positive_count + 1) / (example_count + 2))
    assembled_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        training_df
    )
    model = LogisticRegression(labelCol="ran_out", regParam=1e-4).fit(assembled_df)
    # Round the coefficients to remove floating-point noise caused by summation order.
    terms = (
        F.col(name) * round(weight, 4)
        for name, weight in zip(features, model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, start=F.lit(round(model.intercept, 4)))))
