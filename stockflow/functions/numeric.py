"""Rounding, clamping and aggregation of doubles, for cases where the closest built-in behaves differently."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.columns import ColumnOrName, as_column


def round_half_even(value: ColumnOrName, decimals: int = 3) -> Column:
    """Scale, round half to even and scale back. ``round`` and ``bround`` break ties differently."""
    scale = 10.0**decimals
    # Adding zero turns -0.0 into 0.0.
    return F.rint(as_column(value) * scale) / scale + 0.0


def round_to_bigint(value: ColumnOrName) -> Column:
    """Round half to even and cast to bigint, returning null on overflow."""
    return F.rint(value).try_cast("bigint")


def round_up(value: ColumnOrName) -> Column:
    """Return the ceiling as a double. The built-in ``ceil`` returns a bigint and saturates on overflow."""
    nearest = F.rint(value)
    return nearest + (nearest < as_column(value)).cast("double")


def zero_below(value: ColumnOrName, threshold: float = 0.0) -> Column:
    """Replace values below ``threshold`` with 0. Nulls are preserved, whereas ``greatest`` would turn them into 0."""
    value = as_column(value)
    return F.when(value < threshold, 0.0).otherwise(value)


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.zeroifnull(F.sum(value))


def weighted_std_dev(value: Column, weight: Column) -> Column:
    """Compute the frequency-weighted sample standard deviation, or null for fewer than two observations."""
    total_weight = F.sum(F.when(F.isnotnull(value), weight))
    sum_squared_diffs = (
        F.sum(weight * value * value) - F.pow(F.sum(weight * value), 2) / total_weight
    )
    # If all values are equal, the difference is only floating-point error, which the square root would amplify.
    corrected_sum = F.when(F.min(value) == F.max(value), 0.0).otherwise(
        zero_below(sum_squared_diffs)
    )
    return F.sqrt(F.try_divide(corrected_sum, total_weight - 1))
