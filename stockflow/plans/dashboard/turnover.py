"""Inventory turnover, a measure of capital efficiency that trades off against fill rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.arrays import array_mean, array_sum
from stockflow.functions.numeric import total
from stockflow.functions.parsing import MISSING_LABEL
from stockflow.operators.relational import union_all
from stockflow.operators.timelines import Timelines

DAYS_PER_YEAR = 365


def inventory_turnover(
    sales: Timelines, stock: Timelines, catalog: DataFrame
) -> DataFrame:
    """Compute annual inventory turns and gross margin return on inventory (GMROI) per product category.

    Every SKU in sales or stock is included, under 'unknown' if missing from the catalog. Turns use only SKUs
    with a cost, and margin measures also require a price; excluded SKUs are counted separately. Negative stock
    is a booking error and is clamped to 0.
    """
    avg_on_hand = array_mean(
        F.transform("on_hand_units", lambda units: F.greatest(units, F.lit(0.0)))
    )
    series = union_all(
        [
            sales.frame.select("sku_id", array_sum("units_sold").alias("sold")),
            stock.frame.select("sku_id", avg_on_hand.alias("held")),
        ]
    )
    units_sold = F.col("sold")
    cost = F.col("cost")
    years = sales.period.days / DAYS_PER_YEAR
    margin = units_sold * (F.col("price") - cost)
    stock_value = F.col("held") * cost
    return (
        series.groupBy("sku_id")
        .agg(total("sold").alias("sold"), total("held").alias("held"))
        .join(catalog, "sku_id", "left")
        .groupBy(F.ifnull("category", F.lit(MISSING_LABEL)).alias("category"))
        .agg(
            F.count("*").alias("sku_count"),
            F.sum(units_sold * cost).alias("cost_of_sales"),
            F.sum(margin).alias("gross_margin"),
            F.sum(stock_value).alias("avg_stock_value"),
            F.try_divide(F.sum(units_sold * cost), F.sum(stock_value) * years).alias(
                "annual_turns"
            ),
            F.try_divide(
                F.sum(margin), F.sum(F.when(F.isnotnull(margin), stock_value)) * years
            ).alias("margin_return"),
            F.count_if(F.isnull(cost)).alias("skus_without_cost"),
            F.count_if(F.isnull(margin)).alias("skus_without_margin"),
        )
    )
