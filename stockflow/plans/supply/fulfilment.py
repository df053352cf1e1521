"""Reconciliation of goods receipts with purchase orders, and delivery performance per series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.numeric import zero_below
from stockflow.functions.parsing import MISSING_ID
from stockflow.operators.quantiles import Quantiles
from stockflow.plans.replenishment.policy import policy_levels
from stockflow.schemas import SERIES_KEYS
from stockflow.settings import DEFAULTS, Settings


def validate_receipts(
    receipts: DataFrame, orders: DataFrame, as_of_date: Column
) -> DataFrame:
    """Add a rejection ``reason`` to each receipt, or null if the receipt is valid.

    Duplicates of a receipt ID are rejected after the first occurrence, even if that first row is invalid.
    """
    duplicate_ids = (
        receipts.filter(F.col("receipt_id") != MISSING_ID)
        .groupBy("receipt_id")
        .agg(F.min("row_no").alias("_first"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    known_orders = orders.filter(F.col("po_id") != MISSING_ID).select(
        "po_id", F.lit(True).alias("_ordered")
    )
    reason = (
        F.when(F.col("row_no") > F.col("_first"), "repeats an earlier receipt id")
        .when(F.col("po_id") == MISSING_ID, "names no order")
        .when(F.isnull("_ordered"), "names an unknown order")
        .when(
            F.isnull("received_qty") | (F.col("received_qty") <= 0),
            "has no positive quantity",
        )
        .when(F.isnull("received_date"), "has no readable date")
        .when(
            ~(F.col("received_date") <= as_of_date).eqNullSafe(True),
            "is dated after the last stock day",
        )
    )
    # Missing IDs can skew the join keys. Spark only splits skewed partitions if both sides directly follow a shuffle.
    joined = receipts.join(duplicate_ids.hint("rebalance"), "receipt_id", "left")
    joined = joined.join(known_orders.hint("rebalance"), "po_id", "left")
    return joined.select(*receipts.columns, reason.alias("reason"))


def order_fulfilment(
    orders: DataFrame, validated_receipts: DataFrame, as_of_date: Column
) -> DataFrame:
    """Return each order with its received and outstanding quantities and status (complete, overdue or open).

    Orders without a positive quantity have status 'unknown'. Receipts are pre-aggregated by order and
    date, so each window partition has at most one row per day.
    """
    order_qty = F.when(F.col("order_qty") > 0, F.col("order_qty"))
    received_qty = F.zeroifnull("received_qty")
    daily_receipts = (
        validated_receipts.filter("reason IS NULL")
        .groupBy("po_id", "received_date")
        .agg(F.count("*").alias("receipts"), F.sum("received_qty").alias("units"))
        .withColumn(
            "so_far",
            F.sum("units").over(Window.partitionBy("po_id").orderBy("received_date")),
        )
    )
    receipt_totals = (
        daily_receipts.join(orders.select("po_id", "order_qty"), "po_id")
        .groupBy("po_id")
        .agg(
            F.sum("receipts").alias("receipt_count"),
            F.max("so_far").alias("received_qty"),
            F.min("received_date").alias("first_receipt_date"),
            F.min(F.when(F.col("so_far") >= order_qty, F.col("received_date"))).alias(
                "completed_date"
            ),
        )
    )
    status = (
        F.when(F.isnull(order_qty), "unknown")
        .when(F.isnotnull("completed_date"), "complete")
        .when(F.col("expected_receipt_date") < as_of_date, "overdue")
        .otherwise("open")
    )
    return orders.join(receipt_totals, "po_id", "left").select(
        "po_id",
        *SERIES_KEYS,
        "order_date",
        "expected_receipt_date",
        "order_qty",
        F.zeroifnull("receipt_count").alias("receipt_count"),
        received_qty.alias("received_qty"),
        "first_receipt_date",
        "completed_date",
        zero_below(order_qty - received_qty).alias("outstanding_qty"),
        status.alias("status"),
    )


def delivery_performance(
    fulfilment: DataFrame,
    inputs: DataFrame,
    as_of_date: Column,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the on-time in-full (OTIF) rate, fill rate and mean delay of each series' due orders.

    The reorder point is recalculated from the median actual lead time. Series with no receipts fall
    back to their planned lead time.
    """
    expected_date = F.col("expected_receipt_date")
    first_receipt_date = F.col("first_receipt_date")
    is_due = (F.col("order_qty") > 0) & expected_date.between(
        F.col("order_date"), as_of_date
    )
    otif_flag = (
        (F.col("completed_date") <= expected_date).eqNullSafe(True).cast("double")
    )
    lead_time = F.datediff(first_receipt_date, "order_date")
    orders = fulfilment.withColumn("days_taken", F.when(lead_time >= 0, lead_time))
    outstanding_qty, order_qty = (
        F.sum(F.when(is_due, F.col(name))) for name in ("outstanding_qty", "order_qty")
    )
    stats = orders.groupBy(*SERIES_KEYS).agg(
        F.count_if(is_due).alias("due_orders"),
        F.avg(F.when(is_due, otif_flag)).alias("on_time_in_full_rate"),
        (1 - outstanding_qty / order_qty).alias("quantity_fill_rate"),
        F.avg(F.when(is_due, F.datediff(first_receipt_date, expected_date))).alias(
            "mean_delay_days"
        ),
        F.count("days_taken").alias("measured_orders"),
        F.stddev_samp("days_taken").alias("spread"),
    )
    actual_col = "actual_lead_time_days"
    planned_col = "planned_lead_time_days"
    return (
        stats.join(
            Quantiles(orders, "days_taken").per_group(SERIES_KEYS, **{actual_col: 0.5}),
            list(SERIES_KEYS),
            "left",
        )
        .join(
            inputs.withColumnRenamed("lead_time_days", planned_col),
            list(SERIES_KEYS),
            "full",
        )
        .fillna(0, ["due_orders", "measured_orders"])
        .withColumn("lead_time_days", F.coalesce(actual_col, planned_col))
        .transform(policy_levels, settings=settings)
        .select(
            *stats.drop("spread").columns,
            actual_col,
            F.zeroifnull("spread").alias("actual_lead_time_std_dev"),
            planned_col,
            F.col("lead_time_days").alias("corrected_lead_time_days"),
            F.col("rop").alias("corrected_rop"),
        )
    )
