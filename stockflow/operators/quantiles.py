"""Exact quantiles for columns of any cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each log-scale bucket (``_slice``) has a relative width of about 1 / SLICE_PRECISION.
SLICE_PRECISION = 4096


class Quantiles:
    """Linearly interpolated quantiles of ``value_col``, ignoring nulls, with frequency weights from ``weight_col``.

    Spark's ``percentile`` holds all distinct values of a group in one task. Here rows are first counted
    in narrow value buckets, and only the few buckets that contain a target rank are then sorted.
    """

    def __init__(self, df: DataFrame, value_col: str, weight_col: str | None = None):
        value = F.col(value_col).cast("double")
        weight = F.col(weight_col) if weight_col else F.lit(1)
        bucket = F.signum(value) * F.rint(F.log1p(F.abs(value)) * SLICE_PRECISION)
        columns = {"_value": value, "_weight": weight.cast("bigint"), "_slice": bucket}
        self._rows = df.filter(F.isnotnull(value)).withColumns(columns)

    def overall(self, *fractions: float) -> list[float | None]:
        """Return the quantiles over all rows. Each is None if there are no values."""
        return list(
            self.per_group(
                [], **{f"q{i}": fraction for i, fraction in enumerate(fractions)}
            ).first()
        )

    def per_group(self, by: Sequence[str], **fractions: float) -> DataFrame:
        """Return one row per group that has values, with a column per named quantile. ``by`` must not be null."""
        positions = {
            name: (F.col("_size") - 1) * float(fraction)
            for name, fraction in fractions.items()
        }
        ranks = F.array(
            *(
                round_func(position)
                for position in positions.values()
                for round_func in (F.floor, F.ceil)
            )
        )
        group_window = Window.partitionBy(*by)
        offset = F.col("_before")
        count = F.col("_count")

        value_counts = self._rows.groupBy(*by, "_slice", "_value").agg(
            F.sum("_weight").alias("_count")
        )
        bucket_counts = value_counts.groupBy(*by, "_slice").agg(
            F.sum(count).alias("_count")
        )
        bucket_offsets = bucket_counts.withColumns(
            {
                "_before": F.sum(count).over(group_window.orderBy("_slice")) - count,
                "_size": F.sum(count).over(group_window),
            }
        )
        target_buckets = bucket_offsets.filter(
            F.exists(ranks, lambda rank: (offset <= rank) & (rank < offset + count))
        )
        running_count = F.sum(count).over(
            Window.partitionBy(*by, "_slice").orderBy("_value")
        )
        ranked = value_counts.join(
            target_buckets.drop("_count"), [*by, "_slice"]
        ).withColumn("_through", offset + running_count)

        def value_at(rank: Column) -> Column:
            return F.min(F.when(F.col("_through") > rank, F.col("_value")))

        def interpolate(position: Column) -> Column:
            low = value_at(F.floor(position))
            high = value_at(F.ceil(position))
            return low + (high - low) * F.max(position % 1)

        return ranked.groupBy(*by).agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
