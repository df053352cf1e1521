"""Open purchase orders: already placed, with a positive quantity, and not yet due."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import date_literal
from stockflow.functions.numeric import total, round_to_bigint, zero_below
from stockflow.operators.period import Period
from stockflow.operators.relational import union_all
from stockflow.schemas import SERIES_KEYS


def orders_net_of_open_orders(
    plan: DataFrame, orders: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute order quantities for series whose inventory position (on hand + on order) is below the reorder point."""
    as_of = date_literal(as_of_date)
    is_open = (
        (F.col("order_qty") > 0)
        & (F.col("order_date") <= as_of)
        & (as_of < F.col("expected_receipt_date"))
    )
    on_order = (
        orders.filter(is_open)
        .groupBy(*SERIES_KEYS)
        .agg(F.sum("order_qty").alias("on_order_units"))
    )
    shortfall = zero_below(F.col("order_up_to_level") - F.col("inventory_position"))
    return (
        plan.join(on_order, list(SERIES_KEYS), "left")
        .fillna({"on_order_units": 0.0})
        .withColumn(
            "inventory_position", F.col("on_hand_units") + F.col("on_order_units")
        )
        .filter("inventory_position < rop")
        .withColumn("order_qty", round_to_bigint(shortfall))
        .select(
            *SERIES_KEYS,
            "on_hand_units",
            "on_order_units",
            "inventory_position",
            "rop",
            "order_qty"
        )
    )


def stockouts_awaiting_delivery(
    daily_stock: DataFrame, orders: DataFrame, period: Period
) -> DataFrame:
    """Count each series' stockout days with and without an open order.

    To avoid a range join, stockouts and orders are unioned and scanned with a date-ordered window.
    A day has an open order if the running maximum due date is after it, and an order counts toward
    ``orders_involved`` if the next stockout precedes its due date. Orders are first clipped to the
    period and pre-aggregated by order date and due date, which bounds the rows per series.
    """
    start_date = F.greatest("order_date", date_literal(period.start))
    due_date = F.least("expected_receipt_date", F.date_add(date_literal(period.end), 1))
    order_intervals = (
        orders.filter("order_qty > 0 AND order_date < expected_receipt_date")
        .groupBy(*SERIES_KEYS, start_date.alias("date"), due_date.alias("due"))
        .agg(F.count("*").alias("orders"))
        .filter("date < due")
    )
    stockouts = daily_stock.filter("stockout_flag = 1").select(
        *SERIES_KEYS, "date", F.col("date").alias("stockout")
    )

    series_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        "date", F.asc_nulls_first("stockout")
    )
    latest_due = F.max("due").over(series_window)
    next_stockout = F.expr("lead(stockout) IGNORE NULLS").over(series_window)
    stockout_days = F.count("stockout")
    awaiting_days = F.count_if(F.col("stockout") < F.col("latest_due"))
    return (
        union_all([order_intervals, stockouts])
        .withColumns({"latest_due": latest_due, "next_stockout": next_stockout})
        .groupBy(*SERIES_KEYS)
        .agg(
            stockout_days.alias("stockout_days"),
            awaiting_days.alias("awaiting_days"),
            (stockout_days - awaiting_days).alias("unordered_days"),
            total(F.when(F.col("next_stockout") < F.col("due"), F.col("orders"))).alias(
                "orders_involved"
            ),
        )
        .filter("stockout_days > 0")
    )
