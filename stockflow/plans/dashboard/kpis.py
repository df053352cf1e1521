"""Join sales, stock and planning demand without double counting, and compute KPIs from the result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.numeric import total, zero_below
from stockflow.functions.parsing import MISSING_ID
from stockflow.operators.timelines import Timelines
from stockflow.plans.facts.inventory import days_of_cover, flag_stockouts
from stockflow.plans.facts.sales import revenue_and_margin, with_prices
from stockflow.plans.groupings import sku_prefix_category, week_start
from stockflow.plans.risk.stockouts import lost_sales_proxy
from stockflow.schemas import SERIES_KEYS, SERIES_DAY_KEYS

DASHBOARD_EXTRACT_COLUMNS = (
    *SERIES_DAY_KEYS,
    "category",
    "units_sold",
    "revenue",
    "on_hand_units",
    "stockout_flag",
    "days_of_cover",
    "avg_daily_demand",
    "lost_sales_units",
)


def dashboard_extract(
    sales: Timelines,
    stock: Timelines,
    catalog: DataFrame,
    trailing_demand: DataFrame,
    planning_demand: DataFrame,
) -> DataFrame:
    """Full outer join the sales and stock facts into one row per series and day, with nulls for the missing side.

    The join runs on one row per series, so the daily rows are never shuffled.
    """
    period = sales.period.spanning(stock.period)
    enriched_sales = sales.look_up(
        planning_demand.select(*SERIES_KEYS, "avg_daily_demand")
    ).with_attributes(sells=F.lit(True))
    series = with_prices(
        enriched_sales.over(period).join(stock.look_up(trailing_demand), "full"),
        catalog,
    )
    in_stock_fact = F.isnotnull("on_hand_units")
    in_sales_fact = F.col("sells") & sales.period.holds()
    return (
        series.daily_rows("units_sold", "on_hand_units")
        .filter(in_stock_fact | in_sales_fact)
        .transform(sku_prefix_category)
        .transform(revenue_and_margin)
        .transform(flag_stockouts)
        .transform(days_of_cover)
        .withColumn("days_of_cover", F.when(in_stock_fact, F.col("days_of_cover")))
        .transform(lost_sales_proxy)
        .select(*DASHBOARD_EXTRACT_COLUMNS)
    )


def with_fill_rate(totals: DataFrame) -> DataFrame:
    """Add ``fill_rate``, the share of demand that was met, or null if there was no demand."""
    return totals.withColumn(
        "fill_rate",
        F.try_divide("units_sold", F.col("units_sold") + F.col("lost_sales_units")),
    )


def weekly_fill_rate(extract: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the fill rate by week and region. Unmatched stores are grouped under region 'NAN'."""
    unit_sums = _sum_columns("units_sold", "lost_sales_units")
    return (
        extract.groupBy("store_id", week_start().alias("week_start"))
        .agg(*unit_sums)
        .join(stores.select("store_id", "region"), "store_id", "left")
        .fillna({"region": MISSING_ID})
        .groupBy("week_start", "region")
        .agg(*unit_sums)
        .transform(with_fill_rate)
    )


def aggregate_by_series(extract: DataFrame) -> DataFrame:
    """Aggregate the daily extract to one row of totals per series."""
    return extract.groupBy(*SERIES_KEYS, "category").agg(
        *_sum_columns("units_sold", "lost_sales_units", "revenue"),
        total("stockout_flag").alias("stockout_days"),
        F.count("stockout_flag").alias("stock_days"),
    )


def kpi_rollup(extract: DataFrame, order_quantities: DataFrame) -> DataFrame:
    """Roll up sales, stockouts, lost units, order quantity and fill rate by store, SKU, category and overall."""
    measure_cols = [
        "units_sold",
        "revenue",
        "stockout_days",
        "lost_sales_units",
        "recommended_order_qty",
    ]
    levels = [
        F.col("store_id").alias("store"),
        F.col("sku_id").alias("sku"),
        "category",
        F.lit("ALL").alias("total"),
    ]
    return (
        aggregate_by_series(extract)
        .join(
            order_quantities.select(*SERIES_KEYS, "recommended_order_qty"),
            list(SERIES_KEYS),
            "left",
        )
        .unpivot(measure_cols, levels, "level", "member")
        .groupBy("level", "member")
        .agg(F.count("*").alias("series_count"), *_sum_columns(*measure_cols))
        .transform(with_fill_rate)
    )


def lost_sales_proxy_check(extract: DataFrame, sales_rows: DataFrame) -> DataFrame:
    """Compare lost units and fill rate per category between the average-demand proxy and recorded true demand."""
    proxy = with_fill_rate(
        extract.groupBy("category").agg(*_sum_columns("units_sold", "lost_sales_units"))
    )
    true_demand = F.when(
        F.isnotnull("date") & F.isnotnull("units_sold"), F.col("true_demand_units")
    )
    actuals = (
        sku_prefix_category(sales_rows)
        .groupBy("category")
        .agg(
            F.sum(true_demand).alias("wanted"),
            F.sum(zero_below(true_demand - F.col("units_sold"))).alias("missed"),
        )
    )
    return proxy.join(actuals, "category", "left").select(
        "category",
        F.col("lost_sales_units").alias("proxy_lost_units"),
        F.col("fill_rate").alias("proxy_fill_rate"),
        F.zeroifnull("wanted").alias("true_demand_units"),
        F.zeroifnull("missed").alias("true_lost_units"),
        (1 - F.try_divide("missed", "wanted")).alias("true_fill_rate"),
    )


def _sum_columns(*names: str) -> list[Column]:
    return [total(name).alias(name) for name in names]
