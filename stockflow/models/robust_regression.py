"""Least absolute error (L1) regression, which is robust to outliers in the target.

Spark aggregates the rows to one point per feature combination and residual band. The best fit to
those points gives a lower bound on the optimal error, and the next pass evaluates that fit on all
rows. Bands are narrowest near zero residual, so the error and the bound converge within a few passes.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.errors import ConvergenceError
from stockflow.functions.columns import double_literal
from stockflow.operators.relational import create_literal_df
from stockflow.sources.scratch import checkpoint

RELATIVE_GAP = 1e-4
ABSOLUTE_GAP = 1e-7
MAX_PASSES = 30
MAX_SOLVER_STEPS = 200
# Bands widen geometrically, so their number grows only with the logarithm of the largest residual.
BANDS_PER_DOUBLING = 8


def fit_least_absolute_error(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return the fit as one row: ``training_rows``, ``intercept``, a slope named after each feature and ``mean_absolute_error``.

    Intended for features with few distinct combinations, such as calendar features. Null targets are skipped.
    """
    counts_df = checkpoint(
        df.filter(F.isnotnull(target)).groupBy(*features, target).count()
    )
    coefficients = np.zeros(1 + len(features))
    best_coefficients = [None] * len(coefficients)
    best_error = None
    row_count = 0
    for _ in range(MAX_PASSES):
        points = np.array(
            _aggregate_residual_bands(
                counts_df, features, target, coefficients
            ).collect(),
            float,
        )
        if not len(points):
            break
        design_matrix = points[:, :-2]
        residuals = points[:, -2]
        weights = points[:, -1]
        row_count = int(weights.sum())
        error = weights @ np.abs(residuals) / row_count
        if best_error is None or error < best_error:
            best_coefficients = coefficients
            best_error = error
        correction, lower_bound = _fit_weighted_median_regression(
            design_matrix, residuals, weights / row_count
        )
        if best_error - lower_bound <= RELATIVE_GAP * lower_bound + ABSOLUTE_GAP:
            break
        coefficients = coefficients + correction
    else:
        raise ConvergenceError(
            f"the least absolute error was not reached in {MAX_PASSES} passes"
        )
    result_columns = dict(
        zip(
            ["intercept", *features, "mean_absolute_error"],
            map(double_literal, [*best_coefficients, best_error]),
        )
    )
    return create_literal_df(
        df.sparkSession,
        {"training_rows": F.lit(row_count).cast("bigint"), **result_columns},
    )


def _aggregate_residual_bands(
    counts_df: DataFrame, features: Sequence[str], target: str, coefficients: np.ndarray
) -> DataFrame:
    """Compute the mean residual and row count per band. Bands never mix signs, so absolute error is preserved."""
    intercept, *slopes = coefficients.tolist()
    residual = F.col(target) - sum(
        (F.col(name) * slope for name, slope in zip(features, slopes)), F.lit(intercept)
    )
    band = F.signum(residual) * F.ceil(
        F.log2(F.abs(residual) / ABSOLUTE_GAP + 1) * BANDS_PER_DOUBLING
    )
    return (
        counts_df.groupBy(*features, band)
        .agg(
            (F.sum(residual * F.col("count")) / F.sum("count")).alias("mean"),
            F.sum("count").alias("weight"),
        )
        .select(F.lit(1).alias("constant"), *features, "mean", "weight")
    )


def _fit_weighted_median_regression(
    design_matrix: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the coefficients that minimize weighted absolute error, and a lower bound on that error.

    Uses affine scaling on the dual linear program, with a step size of 2/3 to guarantee convergence.
    """
    feature_scales = np.abs(design_matrix).max(axis=0).clip(min=1)
    design_matrix = design_matrix / feature_scales
    dual = np.zeros(len(targets))
    for _ in range(MAX_SOLVER_STEPS):
        slack = weights - np.abs(dual)
        coefficients = np.linalg.lstsq(
            design_matrix * slack[:, None], targets * slack, rcond=None
        )[0]
        residuals = targets - design_matrix @ coefficients
        error = weights @ np.abs(residuals)
        lower_bound = dual @ residuals
        if error - lower_bound <= (RELATIVE_GAP * error + ABSOLUTE_GAP) / 100:
            return coefficients / feature_scales, lower_bound
        direction = slack**2 * residuals
        dual += (
            2
            / 3
            * direction
            / np.maximum(
                direction / (weights - dual), -direction / (weights + dual)
            ).max()
        )
    raise ConvergenceError(
        f"the weighted median fit did not settle in {MAX_SOLVER_STEPS} steps"
    )
