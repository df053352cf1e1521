"""Headline measures for the four dashboard tabs, chain-wide and per category.

Each measure aggregates one row per series, so ratios are computed as ratios of sums at every level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.accuracy import bias, normalize_error_by_actuals
from stockflow.functions.numeric import total
from stockflow.plans.dashboard.kpis import aggregate_by_series
from stockflow.plans.groupings import also_in_total
from stockflow.plans.risk.segments import HEALTHY, OVERSTOCK_RISK, STOCKOUT_RISK
from stockflow.schemas import SERIES_KEYS


def compute_tab_measures(
    extract: DataFrame,
    backtest: DataFrame,
    current_risk: DataFrame,
    priced_plan: DataFrame,
) -> DataFrame:
    """Return measures in long format: ``tab``, ``category`` ('TOTAL' for the chain), ``measure`` and ``value``.

    Every source is reduced to one row per series before joining to avoid double counting.
    """
    risk = current_risk.select(
        *SERIES_KEYS, "on_hand_units", "avg_daily_demand", "risk_segment"
    )
    orders = priced_plan.select(
        *SERIES_KEYS,
        "lead_time_days",
        "safety_stock",
        "rop",
        "recommended_order_qty",
        "unit_price",
        "unit_cost_by_rate"
    )
    measures_by_tab = {
        "summary": _summary_measures(),
        "forecast_explorer": _forecast_explorer_measures(),
        "risk_monitor": _risk_monitor_measures(),
        "order_planner": _order_planner_measures(),
    }
    measure_structs = (
        F.struct(F.lit(tab), F.lit(name), value.cast("double"))
        for tab, measures in measures_by_tab.items()
        for name, value in measures.items()
    )
    return (
        aggregate_by_series(extract)
        .join(_aggregate_forecast_errors(backtest), list(SERIES_KEYS), "left")
        .join(risk, list(SERIES_KEYS), "left")
        .join(orders, list(SERIES_KEYS), "left")
        .transform(also_in_total, "category")
        .groupBy("category")
        .agg(F.array(*measure_structs).alias("measures"))
        .select("category", F.inline("measures").alias("tab", "measure", "value"))
        .select("tab", "category", "measure", "value")
    )


def _aggregate_forecast_errors(backtest: DataFrame) -> DataFrame:
    actual = F.col("units_sold")
    abs_error = F.abs(actual - F.col("forecast_reg"))
    return (
        backtest.filter(F.isnotnull(actual))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum(actual).alias("actual_units"),
            F.sum("forecast_reg").alias("forecast_units"),
            F.sum(abs_error).alias("absolute_error"),
            F.sum(F.try_divide(abs_error, actual)).alias("relative_error"),
            F.count_if(actual != 0).alias("selling_days"),
            F.sum(F.abs(actual - F.zeroifnull("forecast_naive"))).alias("naive_error"),
        )
    )


def _summary_measures() -> dict[str, Column]:
    units_sold = total("units_sold")
    lost_units = total("lost_sales_units")
    return {
        "series": F.count("*"),
        "units_sold": units_sold,
        "revenue": total("revenue"),
        "lost_sales_units": lost_units,
        "lost_sales_value": total(F.col("lost_sales_units") * F.col("unit_price")),
        "fill_rate": F.try_divide(units_sold, units_sold + lost_units),
        "stockout_rate": F.try_divide(F.sum("stockout_days"), F.sum("stock_days")),
    }


def _forecast_explorer_measures() -> dict[str, Column]:
    actual = F.col("actual_units")
    return {
        "actual_units": total(actual),
        "forecast_units": total("forecast_units"),
        "wape": normalize_error_by_actuals(F.col("absolute_error"), actual),
        "mape": F.try_divide(F.sum("relative_error"), F.sum("selling_days")),
        "bias": bias(actual, F.col("forecast_units")),
        "naive_wape": normalize_error_by_actuals(F.col("naive_error"), actual),
    }


def _risk_monitor_measures() -> dict[str, Column]:
    on_hand = F.col("on_hand_units")
    segment = F.col("risk_segment")
    return {
        "on_hand_units": total(on_hand),
        "days_on_hand": F.try_divide(F.sum(on_hand), F.sum("avg_daily_demand")),
        "series_out_of_stock": F.count_if(on_hand == 0),
        "series_at_stockout_risk": F.count_if(segment == STOCKOUT_RISK),
        "series_at_overstock_risk": F.count_if(segment == OVERSTOCK_RISK),
        "series_healthy": F.count_if(segment == HEALTHY),
    }


def _order_planner_measures() -> dict[str, Column]:
    order_qty = F.col("recommended_order_qty").cast("double")
    return {
        "series_below_reorder_point": F.count_if(F.col("on_hand_units") < F.col("rop")),
        "series_to_order": F.count_if(order_qty > 0),
        "order_units": total(order_qty),
        "order_value_at_cost": total(order_qty * F.col("unit_cost_by_rate")),
        "safety_stock_units": total("safety_stock"),
        "mean_lead_time_days": F.avg("lead_time_days"),
    }
