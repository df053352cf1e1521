"""Daily sales fact table: one row per series and day, with revenue, margin, calendar and outlier columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.arrays import fill_nulls_with_zero
from stockflow.functions.columns import date_literal
from stockflow.functions.numeric import round_half_even
from stockflow.operators import fortnights
from stockflow.operators.cleaning import with_optional_columns
from stockflow.operators.period import Period
from stockflow.operators.relational import union_all
from stockflow.operators.timelines import Timelines, flag_outliers_iqr
from stockflow.schemas import CURATED_COLUMNS, FACT_SALES, SERIES_KEYS, SERIES_DAY_KEYS
from stockflow.settings import DEFAULTS, Settings

CALENDAR_FEATURES = ("day_of_week", "promo_flag", "holiday_flag")

# Null units count as 0: a row with unparseable units still shows that the series reported that day.
DAILY_UNITS_EXPR = "sum(zeroifnull(units_sold))"


def deduplicate_sales(sales_rows: DataFrame) -> DataFrame:
    """Drop duplicate sales rows, comparing all columns."""
    return fortnights.spread(sales_rows, SERIES_KEYS).distinct().drop("fortnight")


def daily_sales(sales_rows: DataFrame) -> DataFrame:
    """Sum units sold per series and reported date. Duplicate rows are included."""
    return (
        sales_rows.filter("date IS NOT NULL")
        .groupBy(*SERIES_DAY_KEYS)
        .agg(F.expr(DAILY_UNITS_EXPR).alias("units_sold"))
    )


def build_sales_timelines(
    sales_rows: DataFrame,
    period: Period | None,
    gaps_as_zero: bool = False,
    together: bool = False,
    **measures: str
) -> Timelines:
    """Build daily timelines of ``units_sold`` and ``measures`` for every series with a dated row.

    Days without rows are null; ``gaps_as_zero`` fills them with 0 for ``units_sold``.
    """
    rows = with_optional_columns(sales_rows, {"units_sold": "double"})
    sales = Timelines.from_rows(
        rows,
        SERIES_KEYS,
        period,
        together=together,
        units_sold=DAILY_UNITS_EXPR,
        **measures
    )
    return (
        sales.with_measures(units_sold=fill_nulls_with_zero("units_sold"))
        if gaps_as_zero
        else sales
    )


def build_recent_sales_timelines(
    sales_rows: DataFrame, window: Period, together: bool = False
) -> Timelines:
    """Build timelines for a trailing window, reducing older rows to one placeholder per series before the shuffle."""
    day_before_start = F.date_sub(date_literal(window.start), 1)
    if not together and fortnights.is_large(sales_rows):
        # This path shuffles rows before collecting them into arrays, so deduplicate the placeholders separately.
        placeholders = (
            sales_rows.filter(F.col("date") <= day_before_start)
            .select(*SERIES_KEYS)
            .distinct()
            .withColumn("date", day_before_start)
        )
        rows = union_all(
            [sales_rows.filter(F.col("date") > day_before_start), placeholders]
        )
    else:
        rows = sales_rows.withColumn(
            "date", F.when(F.isnotnull("date"), F.greatest("date", day_before_start))
        )
    return build_sales_timelines(rows, window, together=together)


def enrich_calendar(df: DataFrame, calendar: DataFrame, period: Period) -> DataFrame:
    """Join the weekday, promotion and holiday features for dates in ``period``, filling missing values with 0."""
    period_calendar = with_optional_columns(
        calendar, dict.fromkeys(CALENDAR_FEATURES, "int")
    ).filter(period.holds())
    # Safe to broadcast: the cleaned calendar has one row per date, so at most period.days rows remain.
    return df.join(
        F.broadcast(period_calendar.select("date", *CALENDAR_FEATURES)), "date", "left"
    ).fillna(0, CALENDAR_FEATURES)


def with_prices(sales: Timelines, catalog: DataFrame) -> Timelines:
    """Add ``price`` and ``cost`` to each series, skipping any column missing from the catalog."""
    price_columns = [name for name in ("price", "cost") if name in catalog.columns]
    return sales.look_up(catalog.select("sku_id", *price_columns), ["sku_id"])


def revenue_and_margin(df: DataFrame) -> DataFrame:
    """Add ``revenue`` and ``margin_proxy``.

    A null price or cost counts as 0. A measure is 0 if a price or cost column it needs is missing.
    """
    units = F.col("units_sold")
    price = F.zeroifnull("price")
    cost = F.zeroifnull("cost")
    has_price = "price" in df.columns
    has_cost = "cost" in df.columns
    return df.withColumns(
        {
            "revenue": round_half_even(units * price) if has_price else F.lit(0.0),
            "margin_proxy": (
                round_half_even(units * (price - cost))
                if has_price and has_cost
                else F.lit(0.0)
            ),
        }
    )


def fact_sales(
    sales: Timelines,
    calendar: DataFrame,
    catalog: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the curated sales fact table. Outliers are flagged but remain in all downstream statistics."""
    return (
        flag_outliers_iqr(
            with_prices(sales, catalog), "units_sold", settings.outlier_iqr_factor
        )
        .transform(revenue_and_margin)
        .transform(enrich_calendar, calendar, sales.period)
        .select(*CURATED_COLUMNS[FACT_SALES])
    )
