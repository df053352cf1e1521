"""Daily inventory fact table: forward-filled stock levels, stockout flags and days of cover."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.arrays import array_sum
from stockflow.functions.columns import date_literal
from stockflow.functions.numeric import round_half_even
from stockflow.operators import fortnights
from stockflow.operators.cleaning import dedup_by_key
from stockflow.operators.period import Period
from stockflow.operators.timelines import Timelines, forward_fill
from stockflow.operators.validation import require_columns
from stockflow.plans.facts.sales import DAILY_UNITS_EXPR
from stockflow.schemas import (
    CURATED_COLUMNS,
    FACT_INVENTORY,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from stockflow.settings import DEFAULTS
from stockflow.sources.scratch import checkpoint

# Use the day's latest snapshot, even if its value is null.
DAILY_READING_EXPR = "max_by(on_hand_close, row_no)"
# Nearly every series has a reading within RECENT_DAYS. The rest are broadcast unless they exceed MAX_STALE_SERIES.
RECENT_DAYS = 7
MAX_STALE_SERIES = 500_000


def last_daily_snapshot(stock_rows: DataFrame, **measures: Column) -> DataFrame:
    """Return the latest snapshot per series and date, even if its value is null."""
    partitioned = fortnights.spread(stock_rows, SERIES_KEYS)
    return dedup_by_key(
        partitioned, [*SERIES_DAY_KEYS, "fortnight"], "row_no", keep="last", **measures
    ).drop("fortnight")


def build_stock_timelines(
    stock_rows: DataFrame,
    period: Period | None,
    together: bool = False,
    **measures: str,
) -> Timelines:
    """Build timelines of daily ``on_hand_close`` readings, forward-filled ``on_hand_units`` and any extra measures.

    Stock is 0 before the first reading, so a series with no parseable dates has 0 on every day.
    """
    measures = {"on_hand_close": DAILY_READING_EXPR, **measures}
    readings = Timelines.from_rows(
        stock_rows,
        SERIES_KEYS,
        period,
        keep_undated=True,
        together=together,
        **measures,
    )
    return forward_fill(readings, "on_hand_close", into="on_hand_units")


def flag_stockouts(df: DataFrame) -> DataFrame:
    """Add ``stockout_flag``: 1 when stock is exactly 0. Negative stock is a booking error, not a stockout."""
    return df.withColumn("stockout_flag", (F.col("on_hand_units") == 0).cast("int"))


def daily_stock(stock: Timelines) -> DataFrame:
    """Return one row per series and day with ``on_hand_units`` and ``stockout_flag``."""
    return flag_stockouts(stock.daily_rows("on_hand_units"))


def get_closing_stock(stock_rows: DataFrame, as_of_date: date) -> DataFrame:
    """Return the last day of ``daily_stock`` with each series' ``first_stocked`` date.

    Avoids building timelines by deduplicating snapshots and then reducing each fortnight to two values.
    """
    first_positive = F.array_min(
        F.transform("readings", lambda units, index: F.when(units > 0, index))
    )
    fortnight_stats = fortnights.pack(
        stock_rows, SERIES_KEYS, readings=DAILY_READING_EXPR
    ).withColumns(
        {
            "last": F.try_element_at(F.array_compact("readings"), F.lit(-1)),
            "first": fortnights.date_at(first_positive),
        }
    )
    closing_stock = fortnight_stats.groupBy(*SERIES_KEYS).agg(
        F.zeroifnull(
            F.max_by("last", F.when(F.isnotnull("last"), F.col("fortnight")))
        ).alias("on_hand_units"),
        F.min("first").alias("first_stocked"),
    )
    return flag_stockouts(
        closing_stock.select(date_literal(as_of_date).alias("date"), "*")
    )


def prune_snapshots(
    stock_rows: DataFrame, series: DataFrame, period: Period
) -> DataFrame:
    """Drop old snapshots not needed to compute the given series' ``on_hand_units`` at the end of the feed's period.

    A reading supersedes all earlier days, so older rows are kept only for stale series, which have no recent
    reading after deduplication. If there are too many stale series to broadcast, all rows are kept.
    """
    is_recent = period.last(RECENT_DAYS).holds()
    packed = fortnights.pack(
        stock_rows.filter(is_recent), SERIES_KEYS, readings=DAILY_READING_EXPR
    )
    recent_readings = packed.filter(F.exists("readings", F.isnotnull))
    stale_series = checkpoint(
        series.select(*SERIES_KEYS)
        .join(recent_readings, list(SERIES_KEYS), "left_anti")
        .distinct()
    )
    if stale_series.count() > MAX_STALE_SERIES:
        return stock_rows
    flagged = stock_rows.join(
        F.broadcast(stale_series.withColumn("_silent", F.lit(True))),
        list(SERIES_KEYS),
        "left",
    )
    return flagged.filter(is_recent | F.col("_silent")).select(stock_rows.columns)


def trailing_avg_demand(sales_rows: DataFrame, window: Period) -> DataFrame:
    """Compute ``avg_daily_demand_4w`` as each series' mean units per sales row in the window."""
    require_columns(sales_rows, ["units_sold"], "sales_daily")
    mean_units = F.avg(F.zeroifnull("units_sold"))
    return (
        sales_rows.filter(window.holds())
        .groupBy(*SERIES_KEYS)
        .agg(mean_units.alias("avg_daily_demand_4w"))
    )


def trailing_avg_demand_from_totals(
    sales: Timelines, days: int = DEFAULTS.cover_days
) -> DataFrame:
    """Compute ``avg_daily_demand_4w`` over the last ``days`` days from timelines of ``units_sold`` and ``row_count``."""
    mean_units = F.try_divide(array_sum("units_sold"), array_sum("row_count"))
    return sales.over(sales.period.last(days)).frame.select(
        *SERIES_KEYS, mean_units.alias("avg_daily_demand_4w")
    )


def days_of_cover(df: DataFrame) -> DataFrame:
    """Add ``days_of_cover``: stock divided by ``avg_daily_demand_4w``, or 0 if demand is null or not positive."""
    demand = F.col("avg_daily_demand_4w")
    return df.withColumn(
        "days_of_cover",
        F.when(demand > 0, round_half_even(F.col("on_hand_units") / demand)).otherwise(
            0.0
        ),
    )


def fact_inventory(stock: Timelines, trailing_demand: DataFrame) -> DataFrame:
    """Build the curated inventory fact table. Days of cover uses one trailing demand value per series for all dates."""
    return days_of_cover(daily_stock(stock.look_up(trailing_demand))).select(
        *CURATED_COLUMNS[FACT_INVENTORY]
    )


def rolling_days_of_cover(
    stock: Timelines, sales_rows: DataFrame, days: int = DEFAULTS.cover_days
) -> DataFrame:
    """Compute point-in-time days of cover from demand over the ``days`` days ending on each date."""
    period_with_lookback = stock.period.spanning(stock.period.shifted(1 - days))
    sales = Timelines.from_rows(
        sales_rows,
        SERIES_KEYS,
        period_with_lookback,
        units=DAILY_UNITS_EXPR,
        row_counts="count(*)",
    )
    return (
        stock.join(sales.trailing_sums(days))
        .daily_rows("on_hand_units", "units", "row_counts")
        .select(
            *SERIES_DAY_KEYS,
            "on_hand_units",
            F.try_divide("units", "row_counts").alias("avg_daily_demand_4w"),
        )
        .transform(days_of_cover)
    )
