"""Stockout analysis by category, store and episode, with lost sales estimates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import date_literal, alias_columns
from stockflow.functions.numeric import round_half_even, total, weighted_std_dev
from stockflow.operators.ranking import running_totals, top_n, top_n_per_group
from stockflow.operators.timelines import Timelines
from stockflow.plans.groupings import sku_prefix_category
from stockflow.schemas import SERIES_KEYS
from stockflow.sources.scratch import checkpoint

# The follow-up notes attached to every investigated category.
PLAYBOOK = {
    "key_issue_observed": "This category is out of stock more often than the others.",
    "hypothesis_1": "Its buffers are too thin for how much its demand swings.",
    "validation_experiment_1": "Run service_level_backtest and compare achieved with target levels.",
    "hypothesis_2": "Promotions empty its shelves because orders follow average demand.",
    "validation_experiment_2": "Run sku_promo_uplift and promo_feature_experiment for its SKUs.",
    "evidence_used": "The figures in this row, top_stores_per_category and top_stockout_stores.",
}


def lost_sales_proxy(df: DataFrame) -> DataFrame:
    """Add ``lost_sales_units``: average daily demand on stockout days, otherwise 0."""
    lost_sales = F.when(
        F.col("stockout_flag") == 1, F.col("avg_daily_demand")
    ).otherwise(0.0)
    return df.withColumn("lost_sales_units", lost_sales)


def top_stockout_categories(categories: DataFrame, n: int = 2) -> DataFrame:
    """Return the ``n`` rows with the highest ``stockout_rate``, breaking ties by ``category``."""
    return categories.orderBy(F.desc("stockout_rate"), "category").limit(n)


def category_stockout_metrics(
    daily_stock: DataFrame, inputs: DataFrame, n: int = 2
) -> DataFrame:
    """Return the top ``n`` categories by stockout rate, with their lost sales and demand volatility.

    Volatility is the weighted standard deviation of average demand across a category's series, not over time.
    """
    demand = F.col("avg_daily_demand")
    metrics = {
        "stockout_rate": F.sum("stockout_days") / F.sum("days"),
        "lost_sales_proxy_units": total(F.col("stockout_days") * demand),
        "demand_volatility": weighted_std_dev(demand, F.col("days")),
    }
    return (
        _count_stockout_days(daily_stock, *SERIES_KEYS)
        .join(
            inputs.select(*SERIES_KEYS, "avg_daily_demand"), list(SERIES_KEYS), "left"
        )
        .groupBy("category")
        .agg(*alias_columns(metrics))
        .transform(top_stockout_categories, n)
        .withColumns({name: round_half_even(name) for name in metrics})
    )


def build_investigation_table(
    daily_stock: DataFrame, inputs: DataFrame, playbook: Mapping[str, str] = PLAYBOOK
) -> DataFrame:
    """Return metrics for the top two categories by stockout rate, with the playbook notes as literal columns."""
    note_columns = {name: F.lit(note) for name, note in playbook.items()}
    return category_stockout_metrics(daily_stock, inputs).withColumns(note_columns)


def store_contribution(daily_stock: DataFrame, n: int = 2) -> DataFrame:
    """Count stockout days per store in the top ``n`` categories by stockout rate, highest first in each category."""
    store_counts = checkpoint(_count_stockout_days(daily_stock, "store_id"))
    rates = store_counts.groupBy("category").agg(
        (F.sum("stockout_days") / F.sum("days")).alias("stockout_rate")
    )
    # The broadcast side has at most n rows.
    contribution = store_counts.join(
        F.broadcast(top_stockout_categories(rates, n)), "category", "left_semi"
    )
    return contribution.drop("days").orderBy(
        "category", F.desc("stockout_days"), "store_id"
    )


def top_stores_per_category(contribution: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` stores with the most stockout days in each category."""
    top_stores = top_n_per_group(
        contribution, n, ["category"], [F.desc("stockout_days"), "store_id"]
    )
    return top_stores.select("category", "rank", "store_id", "stockout_days")


def top_stockout_stores(contribution: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` stores with the most stockout days across the given categories."""
    store_totals = contribution.groupBy("store_id").agg(
        F.sum("stockout_days").alias("stockout_days")
    )
    return top_n(store_totals, n, [F.desc("stockout_days"), "store_id"])


def stockout_concentration(daily_stock: DataFrame) -> DataFrame:
    """Rank all stores by stockout days, with their individual and cumulative share of the total."""
    days = F.col("stockout_days")
    ranked = (
        daily_stock.groupBy("store_id")
        .agg(
            F.sum("stockout_flag").alias("stockout_days"),
            F.avg("stockout_flag").alias("stockout_rate"),
        )
        .transform(
            running_totals, [days.desc(), "store_id"], rank=F.lit(1), days_so_far=days
        )
    )
    shares = {
        "share": F.try_divide(days, "all_days"),
        "cumulative_share": F.try_divide("days_so_far", "all_days"),
    }
    with_total = ranked.withColumn("all_days", ranked.agg(F.sum(days)).scalar())
    return with_total.withColumns(shares).drop("days_so_far", "all_days")


def stockout_episodes(stock: Timelines, inputs: DataFrame) -> DataFrame:
    """Group consecutive stockout days into episodes and estimate their lost sales.

    ``before_first_reading`` flags episodes that start before any stock reading, where zero stock is only assumed.
    """
    first_index = (
        F.nullifzero(
            F.array_position(F.transform("on_hand_close", F.isnotnull), True)
        ).cast("int")
        - 1
    )
    return (
        stock.with_attributes(first_reading=stock.period.date_at(first_index))
        .look_up(inputs.select(*SERIES_KEYS, "avg_daily_demand"))
        .runs("on_hand_units", lambda units: units == 0)
        .select(
            *SERIES_KEYS,
            "start_date",
            "end_date",
            F.col("run_days").alias("stockout_days"),
            (F.col("run_days") * F.col("avg_daily_demand")).alias("lost_sales_units"),
            (F.col("end_date") == date_literal(stock.period.end)).alias("still_open"),
            (
                F.isnull("first_reading")
                | (F.col("start_date") < F.col("first_reading"))
            ).alias("before_first_reading"),
        )
    )


def _count_stockout_days(daily_stock: DataFrame, *by: str) -> DataFrame:
    """Count ``stockout_days`` and total ``days``, grouped by category and the ``by`` columns."""
    grouped = sku_prefix_category(daily_stock).groupBy("category", *by)
    return grouped.agg(
        F.sum("stockout_flag").alias("stockout_days"), F.count("*").alias("days")
    )
