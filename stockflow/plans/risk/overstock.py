"""Dead stock and expiry risk detection.

Risk segmentation misses both cases: it measures overstock in days of demand, so stock with no demand
is classified as healthy, and it ignores shelf life.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.schemas import SERIES_KEYS
from stockflow.settings import DEFAULTS


def dead_stock(
    stock_today: DataFrame,
    sales_rows: DataFrame,
    catalog: DataFrame,
    min_idle_days: int = DEFAULTS.demand_days,
) -> DataFrame:
    """Return in-stock series with no sales for at least ``min_idle_days``, with their stock valued at cost.

    For series that have never sold, idle days are counted from ``first_stocked``.
    """
    last_sale = F.max(F.when(F.col("units_sold") > 0, F.col("date")))
    return (
        stock_today.filter("on_hand_units > 0")
        .join(
            sales_rows.groupBy(*SERIES_KEYS).agg(last_sale.alias("last_sale_date")),
            list(SERIES_KEYS),
            "left",
        )
        .withColumn(
            "idle_days",
            F.datediff("date", F.coalesce("last_sale_date", "first_stocked")),
        )
        .filter(F.col("idle_days") >= min_idle_days)
        .join(catalog.select("sku_id", "cost"), "sku_id", "left")
        .withColumn("stock_value", F.col("on_hand_units") * F.col("cost"))
        .select(
            *SERIES_KEYS, "on_hand_units", "last_sale_date", "idle_days", "stock_value"
        )
    )


def expiry_risk(
    stock_today: DataFrame, inputs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return series whose stock exceeds demand over one shelf life, with the excess units and their value at cost.

    Stock age is unknown and assumed to be 0, so the excess is a lower bound on the units that will expire.
    """
    sellable_units = F.greatest("avg_daily_demand", F.lit(0.0)) * F.col(
        "shelf_life_days"
    )
    return (
        stock_today.join(
            inputs.select(*SERIES_KEYS, "avg_daily_demand"), list(SERIES_KEYS), "left"
        )
        .join(
            catalog.filter("shelf_life_days > 0").select(
                "sku_id", "shelf_life_days", "cost"
            ),
            "sku_id",
        )
        .withColumn("expiring_units", F.col("on_hand_units") - sellable_units)
        .filter("expiring_units > 0")
        .withColumn("expiring_value", F.col("expiring_units") * F.col("cost"))
        .select(
            *SERIES_KEYS,
            "on_hand_units",
            "avg_daily_demand",
            "shelf_life_days",
            "expiring_units",
            "expiring_value"
        )
    )
