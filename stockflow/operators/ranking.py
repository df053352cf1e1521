"""Top-N rankings and running totals that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import ColumnOrName
from stockflow.sources.scratch import checkpoint

Ordering = Sequence[ColumnOrName]


def top_n(df: DataFrame, n: int, order: Ordering) -> DataFrame:
    """Return the top ``n`` rows with ``rank`` as the first column. Each task emits at most ``n`` rows."""
    # The window is unpartitioned, but it only runs on the rows left after the limit.
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias("rank"), "*")


def top_n_per_group(
    df: DataFrame, n: int, by: Sequence[str], order: Ordering
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def running_totals(
    df: DataFrame, order: Ordering, by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Add the running sum of each integer measure within each group, including the current row.

    ``order`` must be unique within a group, and ``by`` must not be null. Rows are evenly
    range-partitioned, so a large group spans many tasks. Each partition is summed independently
    and then offset by the group's total from preceding partitions.
    """
    measures_df = df.withColumns(
        {name: measure.cast("bigint") for name, measure in measures.items()}
    )
    # Range boundaries are sampled, so checkpoint to give both branches of the plan the same partitions.
    partitioned_df = checkpoint(
        measures_df.repartitionByRange(*by, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy(*by, "_slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *by,
            "_slice",
            *(
                F.sum(name).over(offset_window).alias(f"_before_{name}")
                for name in measures
            ),
        )
        .dropna(how="all", subset=[f"_before_{name}" for name in measures])
    )

    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        (F.sum(name).over(running_window) + F.zeroifnull(f"_before_{name}")).alias(name)
        for name in measures
    )
    # Only a group continued from an earlier partition has an offset, so at most one row per partition is broadcast.
    return partitioned_df.join(F.broadcast(offsets), [*by, "_slice"], "left").select(
        *df.columns, *totals
    )
