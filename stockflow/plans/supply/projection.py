"""Daily stock projection based on average demand and expected deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.numeric import round_half_even, zero_below
from stockflow.schemas import SERIES_KEYS
from stockflow.settings import DEFAULTS


def stock_projection(
    current_stock: DataFrame,
    fulfilment: DataFrame,
    as_of_date: Column,
    horizon_days: int = DEFAULTS.impact_days,
) -> DataFrame:
    """Project daily receipts, closing stock and lost sales per series from ``on_hand_units`` and ``avg_daily_demand``.

    Only open orders due after ``as_of_date`` are included, since overdue orders may never arrive. Unmet
    demand is not backordered. ``expedite`` flags days with lost sales when an order is due on a later day.
    """
    days_until_due = F.datediff("expected_receipt_date", as_of_date)
    # Group all orders due beyond the horizon into one extra day to bound the map size per series.
    scheduled_receipts = (
        fulfilment.filter(
            (F.col("status") == "open")
            & (F.col("order_date") <= as_of_date)
            & (days_until_due > 0)
        )
        .groupBy(
            *SERIES_KEYS, F.least(days_until_due, F.lit(horizon_days + 1)).alias("day")
        )
        .agg(F.sum("outstanding_qty").alias("units"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "units"))).alias("due"),
            F.max("day").alias("last_due"),
        )
    )

    def make_state(incoming: Column, stock: Column, lost: Column) -> Column:
        return F.struct(
            incoming.alias("incoming_units"),
            stock.alias("projected_units"),
            lost.alias("lost_units"),
        )

    def append_next_day(acc: Column, day: Column) -> Column:
        incoming = F.zeroifnull(F.try_element_at("due", day))
        balance = (
            F.element_at(acc, -1)["projected_units"]
            + incoming
            - zero_below("avg_daily_demand")
        )
        return F.concat(
            acc,
            F.array(
                make_state(
                    incoming,
                    round_half_even(zero_below(balance)),
                    round_half_even(zero_below(-balance)),
                )
            ),
        )

    initial = F.array(make_state(F.lit(0.0), zero_below("on_hand_units"), F.lit(0.0)))
    initial = initial.cast(
        "array<struct<incoming_units: double, projected_units: double, lost_units: double>>"
    )
    daily_states = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon_days)), initial, append_next_day
    )
    return (
        current_stock.join(scheduled_receipts, list(SERIES_KEYS), "left")
        .select(
            *SERIES_KEYS,
            "last_due",
            F.posexplode_outer(daily_states).alias("day", "closing")
        )
        .filter("day > 0")
        .withColumn(
            "expedite",
            (F.col("closing.lost_units") > 0)
            & (F.zeroifnull("last_due") > F.col("day")),
        )
        .select(
            F.date_add(as_of_date, F.col("day")).alias("date"),
            *SERIES_KEYS,
            "closing.*",
            "expedite"
        )
    )
