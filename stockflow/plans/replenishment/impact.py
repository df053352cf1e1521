"""Estimated policy impact, assuming it eliminates stockouts for every series below its reorder point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.numeric import round_half_even, total
from stockflow.schemas import SERIES_KEYS
from stockflow.settings import DEFAULTS, Settings

# Maps each summary metric label to the column it sums.
IMPACT_SUMMARY_METRICS = {
    "Stockout Days Avoided": "stockout_days_avoided",
    "Lost Units Avoided (Base)": "lost_units_avoided_base",
    "Lost Units Avoided (Best)": "lost_units_avoided_best",
    "Lost Units Avoided (Worst)": "lost_units_avoided_worst",
    "Lost Sales Value ₹ (Base)": "lost_sales_value_base",
    "Lost Sales Value ₹ (Best)": "lost_sales_value_best",
    "Lost Sales Value ₹ (Worst)": "lost_sales_value_worst",
    "Inventory Value Change ₹": "inventory_value_change",
}


def stockout_days_avoided(
    policy: DataFrame, days: int = DEFAULTS.impact_days
) -> DataFrame:
    """Flag series below their reorder point and credit each with ``days`` avoided stockout days."""
    stockout_flag = F.when(F.col("on_hand_units") < F.col("rop"), 1).otherwise(0)
    return policy.withColumns(
        {
            "baseline_stockout_flag": stockout_flag,
            "stockout_days_avoided": stockout_flag * days,
        }
    )


def lost_sales_scenarios(
    policy: DataFrame,
    best: float = DEFAULTS.best_case_factor,
    worst: float = DEFAULTS.worst_case_factor,
) -> DataFrame:
    """Add the lost units and sales value avoided for flagged series: lead time demand, scaled per scenario."""
    lead_time_demand = F.col("avg_daily_demand") * F.col("lead_time_days")
    base_units = F.when(
        F.col("baseline_stockout_flag") == 1, lead_time_demand
    ).otherwise(0.0)
    scenarios = {
        "base": base_units,
        "best": base_units * best,
        "worst": base_units * worst,
    }
    return policy.withColumns(
        {
            f"lost_units_avoided_{scenario}": units
            for scenario, units in scenarios.items()
        }
        | {
            f"lost_sales_value_{scenario}": units * F.col("unit_price")
            for scenario, units in scenarios.items()
        }
    )


def inventory_value_change(policy: DataFrame) -> DataFrame:
    """Add the inventory value at unit cost before and after the order arrives, and the difference."""
    on_hand = F.col("on_hand_units")
    unit_cost = F.col("unit_cost")
    before = on_hand * unit_cost
    after = (on_hand + F.col("recommended_order_qty")) * unit_cost
    return policy.withColumns(
        {
            "inventory_value_before": before,
            "inventory_value_after": after,
            "inventory_value_change": after - before,
        }
    )


def series_impact(policy: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the policy impact per series, also valuing the order at true cost (``unit_cost_by_rate``) if present."""
    impact = (
        policy.transform(stockout_days_avoided, settings.impact_days)
        .transform(
            lost_sales_scenarios, settings.best_case_factor, settings.worst_case_factor
        )
        .transform(inventory_value_change)
    )
    if "unit_cost_by_rate" in policy.columns:
        true_order_cost = F.col("recommended_order_qty") * F.col("unit_cost_by_rate")
        impact = impact.withColumn("inventory_value_change_by_rate", true_order_cost)
    return impact.select(
        *SERIES_KEYS, *(name for name in impact.columns if name not in policy.columns)
    )


def impact_summary(policy: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate the policy impact across all series into rows of ``metric`` and ``value``."""
    totals = (
        total(column).alias(metric) for metric, column in IMPACT_SUMMARY_METRICS.items()
    )
    summary = (
        series_impact(policy, settings)
        .agg(*totals)
        .unpivot([], None, "metric", "value")
    )
    return summary.withColumn("value", round_half_even("value"))
