"""Stock transfers from overstocked stores to stores at risk of a stockout.

For each SKU, senders and receivers form separate queues sorted by quantity descending, and running
totals assign each store a contiguous range of units. Each overlap between a sender's range and a
receiver's range is a transfer. Running totals are distributed across tasks, so a SKU carried by
nearly every store does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.numeric import total
from stockflow.functions.parsing import MISSING_ID
from stockflow.operators.ranking import running_totals
from stockflow.plans.risk.segments import HEALTHY, OVERSTOCK_RISK
from stockflow.schemas import SERIES_KEYS
from stockflow.settings import DEFAULTS
from stockflow.sources.scratch import checkpoint

GIVE = "give"
RECEIVE = "receive"


def allocate_transfers(
    risk_today: DataFrame, overstock_days: float = DEFAULTS.overstock_days
) -> DataFrame:
    """Allocate the units each series sends or receives, based on a single-day risk snapshot.

    Senders retain ``overstock_days`` of demand, and receivers are replenished up to their lead-time
    demand. ``queue_no`` is the series' position in its queue and ``queue_start`` is its starting unit offset.
    """
    limit = F.col("limit_units")
    queued = running_totals(
        # Checkpoint because the sort scans its input twice, first to sample it for range partitioning.
        checkpoint(_find_transfer_candidates(risk_today, overstock_days)),
        order=[limit.desc(), "store_id"],
        by=["sku_id", "role"],
        queue_no=F.lit(1),
        queue_end=limit,
    )
    total_surplus, total_shortfall = (
        total(F.when(F.col("role") == role, limit)) for role in (GIVE, RECEIVE)
    )
    sku_totals = queued.groupBy("sku_id").agg(
        F.least(total_surplus, total_shortfall).alias("sku_moved_units")
    )
    return (
        queued.join(sku_totals.filter("sku_moved_units > 0"), "sku_id")
        .withColumn("queue_start", F.col("queue_end") - limit)
        .withColumn(
            "moved_units",
            F.greatest(
                F.least("queue_end", "sku_moved_units") - F.col("queue_start"), F.lit(0)
            ),
        )
        .select(
            *SERIES_KEYS,
            "role",
            "limit_units",
            "moved_units",
            "sku_moved_units",
            "queue_no",
            "queue_start",
        )
    )


def store_to_store_transfers(allocation: DataFrame) -> DataFrame:
    """Convert an allocation into shipments, producing fewer shipments than there are series moving stock.

    Each range start begins a shipment. Running counts of sender and receiver range starts give the
    queue positions of the source and destination stores at that offset.
    """
    allocated = allocation.filter("moved_units > 0")
    side_filters = {"from": F.col("role") == GIVE, "to": F.col("role") == RECEIVE}
    range_starts = running_totals(
        allocated.select("sku_id", "queue_start", "role"),
        order=["queue_start", "role"],
        by=["sku_id"],
        from_no=side_filters["from"],
        to_no=side_filters["to"],
    )
    for side, condition in side_filters.items():
        queue = allocated.filter(condition).select(
            "sku_id",
            F.col("queue_no").alias(f"{side}_no"),
            F.col("store_id").alias(f"{side}_store_id"),
            (F.col("queue_start") + F.col("moved_units")).alias(f"{side}_end"),
        )
        range_starts = range_starts.join(queue, ["sku_id", f"{side}_no"])
    units = F.least("from_end", "to_end") - F.col("queue_start")
    return range_starts.select(
        "sku_id", "from_store_id", "to_store_id", units.alias("units")
    ).filter("units > 0")


def _find_transfer_candidates(
    risk_today: DataFrame, overstock_days: float
) -> DataFrame:
    """Return ``role`` and ``limit_units`` for series with non-missing IDs that can transfer at least one unit."""
    on_hand = F.col("on_hand_units")
    segment = F.col("risk_segment")
    surplus = F.floor(on_hand - F.col("avg_daily_demand") * overstock_days)
    shortfall = F.ceil(F.col("lt_demand") - on_hand)
    return (
        risk_today.filter(
            (F.col("store_id") != MISSING_ID)
            & (F.col("sku_id") != MISSING_ID)
            & (segment != HEALTHY)
        )
        .select(
            *SERIES_KEYS,
            F.when(segment == OVERSTOCK_RISK, GIVE).otherwise(RECEIVE).alias("role"),
            F.when(segment == OVERSTOCK_RISK, surplus)
            .otherwise(shortfall)
            .alias("limit_units"),
        )
        .filter("limit_units > 0")
    )
