"""Alternative safety stock calculations and a service level backtest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.arrays import rolling_sums
from stockflow.functions.numeric import round_up, total
from stockflow.operators.relational import create_literal_df, union_all
from stockflow.operators.timelines import Timelines
from stockflow.plans.replenishment.inputs import (
    compute_demand_stats,
    compute_median_lead_times,
    median_lead_time,
    reorder_point,
    safety_stock,
    service_z_score,
)
from stockflow.plans.replenishment.policy import policy_levels
from stockflow.schemas import SERIES_KEYS
from stockflow.settings import DEFAULTS, Settings

TESTED_SERVICE_LEVELS = (0.94, 0.95, 0.96, 0.97, 0.99, 0.999)


def with_lead_time_stats(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the count and sample standard deviation of non-null order lead times per series, defaulting to 0."""
    stats = orders.groupBy(*SERIES_KEYS).agg(
        F.count("lead_time_days").alias("order_count"),
        F.stddev_samp("lead_time_days").alias("lead_time_std_dev"),
    )
    return df.join(stats, list(SERIES_KEYS), "left").fillna(
        {"order_count": 0, "lead_time_std_dev": 0.0}
    )


def series_lead_times(
    series: DataFrame, orders: DataFrame, default: float = DEFAULTS.default_lead_time
) -> DataFrame:
    """Return each series' planning lead time, its order statistics and whether a fallback was used."""
    lead_times = with_lead_time_stats(
        median_lead_time(series, compute_median_lead_times(orders), default), orders
    )
    return lead_times.select(
        *SERIES_KEYS, "order_count", "lead_time_days", "lead_time_std_dev", "source"
    )


def lead_time_safety_stock(inputs: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute safety stock and reorder point, accounting for both demand and lead time variability."""
    lead_time_std_dev = F.col("lead_time_std_dev")
    demand_term = F.col("lead_time_days") * F.pow("demand_std_dev", 2)
    lead_time_term = F.pow(F.col("avg_daily_demand") * lead_time_std_dev, 2)
    combined_safety_stock = F.when(
        lead_time_std_dev > 0, F.col("z") * F.sqrt(demand_term + lead_time_term)
    )
    return (
        with_lead_time_stats(inputs, orders)
        .transform(service_z_score)
        .transform(safety_stock, into="demand_only_safety_stock")
        .withColumn(
            "safety_stock",
            F.greatest(combined_safety_stock, "demand_only_safety_stock"),
        )
        .transform(reorder_point, into="rop")
        .select(
            *SERIES_KEYS,
            "lead_time_std_dev",
            "demand_only_safety_stock",
            "safety_stock",
            "rop"
        )
    )


def planner_service_levels(
    inputs: DataFrame, planning_settings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute safety stock and reorder point at the planner's service level, falling back to the category target."""
    return (
        inputs.join(
            planning_settings.select(*SERIES_KEYS, "planner_service_level"),
            list(SERIES_KEYS),
            "left",
        )
        .withColumn("overridden", F.isnotnull("planner_service_level"))
        .transform(
            policy_levels,
            F.coalesce("planner_service_level", "service_level_target"),
            settings,
        )
        .select(*SERIES_KEYS, "overridden", "service_level", "z", "safety_stock", "rop")
    )


def service_level_backtest(
    sales: Timelines,
    orders: DataFrame,
    levels: Sequence[float] = TESTED_SERVICE_LEVELS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure, per service level, how often the reorder point covered lead-time demand in the holdout period.

    Reorder points use only pre-holdout sales and are evaluated on every rolling window of lead-time
    length. Series whose lead time does not fit the horizon are excluded.
    """
    horizon = settings.horizon_days
    lead_time = F.col("lead_time_days")
    exploded_levels = F.explode(F.lit(list(levels)))
    with_holdout = sales.with_attributes(
        held_out=sales.during("units_sold", sales.period.last(horizon))
    )
    covered = F.filter("demands", lambda units: units <= F.col("reorder_point"))
    results = (
        compute_demand_stats(
            with_holdout.over(sales.period.without_last(horizon)), settings.demand_days
        )
        .transform(
            median_lead_time,
            compute_median_lead_times(orders),
            settings.default_lead_time,
        )
        .withColumn("lead_time_days", round_up(lead_time))
        .filter(lead_time.between(1, horizon))
        .withColumn("demands", rolling_sums("held_out", lead_time.cast("int")))
        .withColumn("level", exploded_levels)
        .transform(service_z_score, "level")
        .transform(safety_stock)
        .transform(reorder_point)
        .select(
            "service_level",
            "safety_stock",
            F.size("demands").alias("windows"),
            F.size(covered).alias("covered"),
        )
    )
    all_levels = create_literal_df(
        sales.frame.sparkSession, {"service_level": exploded_levels}
    )
    return (
        union_all([results, all_levels])
        .groupBy("service_level")
        .agg(
            total("windows").alias("window_count"),
            total("covered").alias("covered_count"),
            F.try_divide(F.sum("covered"), F.sum("windows")).alias("achieved_level"),
            total("safety_stock").alias("total_safety_stock"),
        )
    )
