"""Demand profiling: trend, weekly seasonality, promotion and holiday uplift, and top SKUs.

Days with no source row for a series have null units and are excluded from all means.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.numeric import round_half_even, total
from stockflow.operators.ranking import top_n_per_group
from stockflow.operators.relational import create_literal_df, union_all
from stockflow.plans.groupings import TOTAL, also_in_total, week_start
from stockflow.schemas import SERIES_KEYS
from stockflow.sources.scratch import checkpoint

FLAG_COLUMNS = ("promo_flag", "holiday_flag")
# Theta sketches keep the 2^14 smallest hashes: exact up to that cardinality, within about 0.8% beyond it.
SKETCH_BITS = 14


def daily_demand_trend(fact_sales: DataFrame) -> DataFrame:
    """Return total units sold per day across all series, sorted by date."""
    return (
        fact_sales.groupBy("date")
        .agg(total("units_sold").alias("units_sold"))
        .orderBy("date")
    )


def weekly_seasonality(fact_sales: DataFrame) -> DataFrame:
    """Return mean daily units per series for each day of the week."""
    return _compute_means(_aggregate_totals(fact_sales, "day_of_week"), "day_of_week")


def demand_by_flag(
    fact_sales: DataFrame, flags: Sequence[str] = FLAG_COLUMNS
) -> DataFrame:
    """Return mean daily units per flag and value, with the uplift ratio against the baseline where the flag is 0."""
    return _compute_uplifts(_aggregate_totals(fact_sales, *flags), flags)


def calendar_profile(fact_sales: DataFrame) -> dict[str, DataFrame]:
    """Return the trend, seasonality and uplift reports keyed by name, from a single scan of the fact table."""
    daily_totals = checkpoint(
        _aggregate_totals(fact_sales, "date", "day_of_week", *FLAG_COLUMNS)
    )
    return {
        "daily_demand_trend": daily_demand_trend(daily_totals),
        "weekly_seasonality": _compute_means(daily_totals, "day_of_week"),
        "promo_holiday_demand": _compute_uplifts(daily_totals, FLAG_COLUMNS),
    }


def _aggregate_totals(fact_sales: DataFrame, *keys: str) -> DataFrame:
    return fact_sales.groupBy(*keys).agg(
        F.count("units_sold").alias("days"), F.sum("units_sold").alias("units_sold")
    )


def _compute_means(totals: DataFrame, *keys: str) -> DataFrame:
    mean = F.try_divide(F.sum("units_sold"), F.sum("days"))
    return totals.groupBy(*keys).agg(
        F.sum("days").alias("observed_rows"), mean.alias("avg_units")
    )


def _compute_uplifts(totals: DataFrame, flags: Sequence[str]) -> DataFrame:
    baseline_mean = F.max(F.when(F.col("flag_value") == 0, F.col("avg_units"))).over(
        Window.partitionBy("flag")
    )
    by_flag = totals.unpivot(["days", "units_sold"], list(flags), "flag", "flag_value")
    return _compute_means(by_flag, "flag", "flag_value").withColumn(
        "uplift_ratio", F.try_divide("avg_units", baseline_mean)
    )


def top_skus(
    fact_sales: DataFrame, n: int = 10, by: Sequence[str] = ("revenue", "units")
) -> DataFrame:
    """Return the top ``n`` SKUs across all stores for each measure in ``by``."""
    sku_totals = fact_sales.groupBy("sku_id").agg(
        round_half_even(total("units_sold")).alias("units"),
        round_half_even(total("revenue")).alias("revenue"),
    )
    candidates = sku_totals.unpivot(sku_totals.columns, list(by), "ranked_by", "score")
    top_ranked = top_n_per_group(
        candidates, n, ["ranked_by"], [F.desc("score"), "sku_id"]
    )
    return top_ranked.select("ranked_by", "rank", "sku_id", "units", "revenue")


def sku_promo_uplift(fact_sales: DataFrame, daily_stock: DataFrame) -> DataFrame:
    """Compare each SKU's mean units and stockout rate on promotion and regular days. Both inputs need ``promo_flag``."""
    on_promotion = F.col("promo_flag") != 0

    def build_conditional_means(column: str, suffix: str) -> list[Column]:
        conditions = {"promo": on_promotion, "regular": ~on_promotion}
        return [
            F.avg(F.when(cond, F.col(column))).alias(f"{prefix}_{suffix}")
            for prefix, cond in conditions.items()
        ]

    stockout_rates = daily_stock.groupBy("sku_id").agg(
        *build_conditional_means("stockout_flag", "stockout_rate")
    )
    return (
        fact_sales.groupBy("sku_id")
        .agg(*build_conditional_means("units_sold", "avg_units"))
        .withColumn(
            "uplift_ratio", F.try_divide("promo_avg_units", "regular_avg_units")
        )
        .join(stockout_rates, "sku_id", "left")
    )


def approx_selling_assortment(sales_rows: DataFrame) -> DataFrame:
    """Return approximate distinct counts of SKUs and series with sales, per week and for the whole period.

    Only one sketch per task and week is shuffled, and the total is their union. A theta sketch
    depends only on the set of values, so duplicates and row order never change an estimate.
    """
    distinct_keys = {"sku_count": ["sku_id"], "series_count": SERIES_KEYS}
    sketches = (
        F.theta_sketch_agg(F.xxhash64(*keys), SKETCH_BITS).alias(name)
        for name, keys in distinct_keys.items()
    )
    weekly_sketches = (
        sales_rows.filter("units_sold > 0")
        .groupBy(week_start().alias("week"))
        .agg(F.count("date").alias("selling_rows"), *sketches)
        .filter("selling_rows > 0")
        .withColumn("period", F.col("week").cast("string"))
    )
    total_placeholder = create_literal_df(
        sales_rows.sparkSession, {"period": F.lit(TOTAL)}
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in distinct_keys
    )
    period_sketches = union_all(
        [also_in_total(weekly_sketches, "period"), total_placeholder]
    )
    return period_sketches.groupBy("period").agg(
        total("selling_rows").alias("selling_rows"), *estimates
    )
