"""Simulation of the order policy on historical demand, to check whether it would have prevented stockouts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.arrays import array_mean, array_sum
from stockflow.functions.columns import date_literal
from stockflow.functions.numeric import round_up, zero_below
from stockflow.operators.period import EMPTY_PERIOD, Period
from stockflow.operators.timelines import Timelines
from stockflow.plans.facts.inventory import get_closing_stock, build_stock_timelines
from stockflow.plans.facts.sales import build_recent_sales_timelines
from stockflow.plans.replenishment.inputs import (
    compute_median_lead_times,
    replenishment_inputs,
)
from stockflow.plans.replenishment.policy import order_plan
from stockflow.plans.warehouse import Warehouse
from stockflow.schemas import SERIES_KEYS

# Use true demand where it is recorded, falling back to units sold.
DAILY_DEMAND_EXPR = "sum(coalesce(true_demand_units, units_sold))"


def policy_backtest(warehouse: Warehouse) -> DataFrame:
    """Simulate the last ``impact_days`` of sales with an order plan built only from earlier data."""
    days = warehouse.settings.impact_days
    backtest_period = Period(
        warehouse.require_sales_period().end - timedelta(days - 1), days
    )
    demand = Timelines.from_rows(
        warehouse.sales_rows, SERIES_KEYS, backtest_period, demand=DAILY_DEMAND_EXPR
    )
    stock = build_stock_timelines(
        warehouse.stock_rows, backtest_period.spanning(warehouse.require_stock_period())
    )
    return simulate_policy(
        plan_as_of(warehouse, backtest_period.start - timedelta(1)), demand, stock
    )


def plan_as_of(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Build a point-in-time order plan, excluding sales, snapshots and orders dated after ``cutoff``."""

    def filter_to_cutoff(df: DataFrame, date_column: str = "date") -> DataFrame:
        return df.filter(
            F.isnull(date_column) | (F.col(date_column) <= date_literal(cutoff))
        )

    sales = filter_to_cutoff(warehouse.sales_rows)
    snapshots = filter_to_cutoff(warehouse.stock_rows)
    window = (Period.observed(sales) or EMPTY_PERIOD).last(
        warehouse.settings.demand_days
    )
    orders = (
        filter_to_cutoff(warehouse.orders, "order_date")
        if "order_date" in warehouse.orders.columns
        else warehouse.orders
    )
    inputs = replenishment_inputs(
        build_recent_sales_timelines(sales, window),
        compute_median_lead_times(orders),
        warehouse.catalog,
        warehouse.settings,
    )
    # Before the first dated snapshot, stock is unknown rather than zero, so drop all stock rows.
    stock = get_closing_stock(snapshots, cutoff).filter(
        F.lit(warehouse.require_stock_period().start <= cutoff)
    )
    return order_plan(inputs, stock, warehouse.settings)


def simulate_policy(plan: DataFrame, demand: Timelines, stock: Timelines) -> DataFrame:
    """Simulate an order plan against daily ``demand`` and compare the result with the actual ``stock``.

    The initial order is placed at the end of the day before the simulation starts. Each day, due orders
    are received and demand is filled from available stock. A series whose inventory position (on hand
    plus on order) is below the reorder point then reorders to its order-up-to level.
    """
    days = demand.period.days
    lead_time = F.least(
        F.greatest(round_up("lead_time_days"), F.lit(1)), F.lit(days + 1)
    ).cast("int")

    def simulate_day(state: Column, raw_demand: Column) -> Column:
        demand_units = F.greatest(raw_demand, F.lit(0.0))
        received_units = F.zeroifnull(
            F.get(state["orders"], F.size(state["orders"]) - lead_time)
        )
        balance = F.element_at(state["closings"], -1) + received_units - demand_units
        inventory_position = zero_below(balance) + (
            state["undelivered"] - received_units
        )
        shortfall = zero_below(F.rint(F.col("order_up_to_level") - inventory_position))
        order_qty = F.when(inventory_position < F.col("rop"), shortfall).otherwise(0.0)
        return F.struct(
            F.concat(state["closings"], F.array(zero_below(balance))).alias("closings"),
            F.concat(state["orders"], F.array(order_qty)).alias("orders"),
            (state["undelivered"] - received_units + order_qty).alias("undelivered"),
            (state["lost"] + zero_below(-balance)).alias("lost"),
        )

    def count_stockout_days(stock_levels: Column) -> Column:
        return F.size(F.filter(stock_levels, lambda units: units == 0))

    initial_order_qty = F.col("recommended_order_qty")
    initial_state = F.struct(
        F.array(zero_below("opening")),
        F.array(initial_order_qty),
        initial_order_qty,
        F.lit(0.0),
    )
    initial_state = initial_state.cast(
        "struct<closings: array<double>, orders: array<double>, undelivered: double, lost: double>"
    )
    series = demand.join(stock.only("on_hand_units")).look_up(
        plan.withColumnRenamed("on_hand_units", "opening")
    )
    closing_stock = F.slice("outcome.closings", 2, days)
    return (
        series.frame.filter("opening IS NOT NULL")
        .withColumn("outcome", F.aggregate("demand", initial_state, simulate_day))
        .select(
            *SERIES_KEYS,
            array_sum(F.transform("demand", lambda units: zero_below(units))).alias(
                "demand_units"
            ),
            F.col("outcome.lost").alias("lost_units"),
            array_sum("outcome.orders").alias("ordered_units"),
            count_stockout_days(closing_stock).alias("stockout_days"),
            array_mean(closing_stock).alias("avg_stock"),
            count_stockout_days(F.col("on_hand_units")).alias("actual_stockout_days"),
            array_mean("on_hand_units").alias("actual_avg_stock"),
        )
    )
