"""Inventory risk segmentation (stockout risk, overstock risk or healthy) and recommended actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import lookup_value
from stockflow.functions.numeric import round_half_even
from stockflow.operators.ranking import top_n
from stockflow.operators.relational import join_summary
from stockflow.operators.timelines import Timelines
from stockflow.plans.groupings import also_in_total, sku_prefix_category
from stockflow.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from stockflow.settings import DEFAULTS

STOCKOUT_RISK = "Stockout Risk"
OVERSTOCK_RISK = "Overstock Risk"
HEALTHY = "Healthy"

# Recommended planner action for each risk segment.
ACTIONS = {
    STOCKOUT_RISK: "Replenish / Expedite",
    OVERSTOCK_RISK: "Transfer / Discount / Reduce Reorder",
    HEALTHY: "Maintain",
}

_PLANNING_COLUMNS = ("avg_daily_demand", "lead_time_days")

COVER_PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000


def inventory_exposure(stock: DataFrame | Timelines, inputs: DataFrame) -> DataFrame:
    """Join daily stock to planning inputs and add days on hand (``doh``) and lead-time demand (``lt_demand``).

    ``doh`` is null when there is no demand. Timelines are joined once per series, before being
    exploded into daily rows.
    """
    planning_inputs = inputs.select(*SERIES_KEYS, *_PLANNING_COLUMNS)
    if isinstance(stock, Timelines):
        daily_stock = stock.look_up(planning_inputs).daily_rows("on_hand_units")
    else:
        daily_stock = join_summary(stock, planning_inputs, SERIES_KEYS)
    return daily_stock.select(
        *SERIES_DAY_KEYS, "on_hand_units", *_PLANNING_COLUMNS
    ).withColumns(
        {
            "doh": round_half_even(F.try_divide("on_hand_units", "avg_daily_demand")),
            "lt_demand": F.col("avg_daily_demand") * F.col("lead_time_days"),
        }
    )


def risk_segments(
    df: DataFrame, overstock_days: float = DEFAULTS.overstock_days
) -> DataFrame:
    """Add ``risk_segment``. Null comparisons never match, so stock with no demand is classified as healthy."""
    segment = (
        F.when(F.col("on_hand_units") < F.col("lt_demand"), STOCKOUT_RISK)
        .when(F.col("doh") > overstock_days, OVERSTOCK_RISK)
        .otherwise(HEALTHY)
    )
    return df.withColumn("risk_segment", segment)


def risk_actions(df: DataFrame) -> DataFrame:
    """Add the ``recommended_action`` for each row's risk segment."""
    return df.withColumn("recommended_action", lookup_value("risk_segment", ACTIONS))


def inventory_risk(
    stock: DataFrame | Timelines,
    inputs: DataFrame,
    overstock_days: float = DEFAULTS.overstock_days,
) -> DataFrame:
    """Add exposure, risk segment and action to each stock row. Pass the latest day's stock for a current snapshot."""
    return (
        inventory_exposure(stock, inputs)
        .transform(risk_segments, overstock_days)
        .transform(risk_actions)
    )


def count_risk_segments(risk: DataFrame) -> DataFrame:
    """Count the rows in each risk segment present in the data, sorted by count descending."""
    return (
        risk.groupBy("risk_segment")
        .agg(F.count("*").alias("row_count"))
        .orderBy(F.desc("row_count"))
    )


def top_stockout_risk(risk: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` stockout-risk rows with the lowest on-hand stock."""
    at_risk = risk.filter(F.col("risk_segment") == STOCKOUT_RISK).drop("doh")
    return top_n(at_risk, n, ["on_hand_units", *SERIES_KEYS, "date"])


def top_overstock_risk(risk: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` overstock rows with the most days on hand."""
    overstocked = risk.filter(F.col("risk_segment") == OVERSTOCK_RISK).drop(
        "lead_time_days", "lt_demand"
    )
    return top_n(overstocked, n, [F.desc("doh"), *SERIES_KEYS, "date"])


def get_current_risk(risk: DataFrame) -> DataFrame:
    """Return the latest risk row per series, with the current segment's start date and the previous segment.

    ``risk`` must have no date gaps. The current segment starts the day after the latest date in any
    other segment, so the rows do not need to be sorted.
    """

    def last_seen(segment: str) -> Column:
        last_date = F.max(F.when(F.col("risk_segment") == segment, F.col("date")))
        return F.struct(last_date.alias("date"), F.lit(segment).alias("segment"))

    series = risk.groupBy(*SERIES_KEYS).agg(
        *(
            F.max_by(name, "date").alias(name)
            for name in ("on_hand_units", "avg_daily_demand", "doh", "lt_demand")
        ),
        F.min("date").alias("first_date"),
        F.sort_array(F.array(*map(last_seen, ACTIONS)), asc=False).alias(
            "latest_first"
        ),
    )
    current = F.get("latest_first", 0)
    previous = F.get("latest_first", 1)
    segment_start = F.coalesce(F.date_add(previous["date"], 1), "first_date")
    history_columns = {
        "segment_since": segment_start,
        "days_in_segment": F.datediff(current["date"], segment_start) + 1,
        "previous_segment": F.when(F.isnotnull(previous["date"]), previous["segment"]),
    }
    current_risk = risk_actions(series.withColumn("risk_segment", current["segment"]))
    return current_risk.withColumns(history_columns).drop("first_date", "latest_first")


def approx_cover_quantiles(fact_inventory: DataFrame) -> DataFrame:
    """Compute approximate percentiles of days of cover per category and overall, using mergeable sketches."""
    percentiles = F.percentile_approx(
        "days_of_cover", list(COVER_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        also_in_total(sku_prefix_category(fact_inventory), "category")
        .groupBy("category")
        .agg(F.count("*").alias("row_count"), percentiles.alias("estimates"))
        .withColumns(
            {name: F.get("estimates", i) for i, name in enumerate(COVER_PERCENTILES)}
        )
        .drop("estimates")
    )
