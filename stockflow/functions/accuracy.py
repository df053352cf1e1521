"""Aggregate forecast accuracy metrics. All are ratios and ignore rows with a null actual."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.numeric import total


def wape(actual: Column, forecast: Column) -> Column:
    """Compute weighted absolute percentage error: total absolute error / max(total actuals, 1)."""
    return normalize_error_by_actuals(F.abs(actual - forecast), actual)


def bias(actual: Column, forecast: Column) -> Column:
    """Compute forecast bias: total signed error / max(total actuals, 1). Positive means over-forecast."""
    return normalize_error_by_actuals(forecast - actual, actual)


def mape(actual: Column, forecast: Column) -> Column:
    """Compute mean absolute percentage error over rows with a nonzero actual, or null if there are none."""
    return F.avg(F.try_divide(F.abs(actual - forecast), actual))


def normalize_error_by_actuals(error: Column, actual: Column) -> Column:
    """Divide total error by total actual units, clamping the denominator to at least 1."""
    return total(error) / F.greatest(F.sum(actual), F.lit(1.0))
