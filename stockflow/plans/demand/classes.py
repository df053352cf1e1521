"""ABC-XYZ classification of SKUs by revenue contribution and demand variability.

Planners can give AX items a high service level at low cost, while CZ items are candidates for delisting.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import date_literal
from stockflow.functions.numeric import round_half_even, total, round_to_bigint
from stockflow.operators.period import Period
from stockflow.operators.ranking import running_totals

# Exclusive upper bounds on the cumulative revenue share of higher-ranked SKUs. The first match applies, else C.
ABC_THRESHOLDS = {"A": 0.8, "B": 0.95}
# Exclusive upper bounds on the coefficient of variation of weekly units. The first match applies, else Z.
XYZ_THRESHOLDS = {"X": 0.25, "Y": 0.5}


def abc_xyz_classes(fact_sales: DataFrame, period: Period) -> DataFrame:
    """Return each SKU's revenue, rank, cumulative revenue share, demand variability, and ABC and XYZ classes.

    Shares are computed from revenue in integer thousandths, so they don't depend on summation order.
    A SKU whose refunds exceed its sales has a zero share.
    """
    scaled_revenue = F.greatest(round_to_bigint(F.col("revenue") * 1000), F.lit(0))
    ranked = running_totals(
        _aggregate_sku_demand(fact_sales, period),
        [F.desc("revenue"), "sku_id"],
        rank=F.lit(1),
        so_far=scaled_revenue,
    )
    grand_total = ranked.agg(F.sum(scaled_revenue)).scalar()
    return ranked.withColumn("overall", grand_total).select(
        "sku_id",
        "revenue",
        "rank",
        F.try_divide("so_far", "overall").alias("cumulative_share"),
        _classify_by_threshold(
            F.try_divide(F.col("so_far") - scaled_revenue, "overall"),
            ABC_THRESHOLDS,
            "C",
        ).alias("abc_class"),
        "weekly_variation",
        _classify_by_threshold(F.col("weekly_variation"), XYZ_THRESHOLDS, "Z").alias(
            "xyz_class"
        ),
    )


def _aggregate_sku_demand(fact_sales: DataFrame, period: Period) -> DataFrame:
    """Compute each SKU's revenue, and its demand coefficient of variation over full weeks back from the period end."""
    weeks_ago = F.floor(F.datediff(date_literal(period.end), "date") / 7)
    weekly_units = F.when(F.col("weeks_ago") < period.days // 7, F.col("units"))
    weekly_cv = F.when(
        F.avg(weekly_units) > 0,
        round_half_even(F.stddev_pop(weekly_units) / F.avg(weekly_units)),
    )
    return (
        fact_sales.groupBy("sku_id", weeks_ago.alias("weeks_ago"))
        .agg(total("units_sold").alias("units"), total("revenue").alias("revenue"))
        .groupBy("sku_id")
        .agg(
            round_half_even(F.sum("revenue")).alias("revenue"),
            weekly_cv.alias("weekly_variation"),
        )
    )


def _classify_by_threshold(
    value: Column, thresholds: Mapping[str, float], default: str
) -> Column:
    return F.coalesce(
        *(F.when(value < threshold, label) for label, threshold in thresholds.items()),
        F.lit(default)
    )
