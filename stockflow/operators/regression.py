"""Least squares regression as a single-pass aggregation, fitting one global model or one per group.

MLlib fits one model per job. With up to three features the normal equations have a closed form,
so here the fit stays in the query plan. When features are constant or collinear, the result is the
minimum-norm solution, which has the smallest sum of squared slopes.

Column names follow the algebra: ``s01`` is the sum of feature 0 times feature 1, the normal
equations are ``a * slopes = b``, and ``c`` is the adjugate of the symmetric matrix ``a``.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.numeric import total

MAX_FEATURES = 3
# A variance or determinant this small relative to its terms is treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12
_FEATURE_INDICES = range(MAX_FEATURES)
_FEATURE_PAIRS = list(combinations_with_replacement(_FEATURE_INDICES, 2))


def fit_least_squares(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    by: Sequence[str] = (),
    row_count: str | None = None,
) -> DataFrame:
    """Regress ``target`` on the features and an intercept, per group. Rows with a null target are skipped.

    Returns ``by``, ``training_rows`` and ``fit``: a struct of ``intercept`` and one slope per
    feature, all null if there are no training rows. A pre-aggregated input row may represent
    ``row_count`` observations with identical features, with ``target`` holding their sum.
    """
    if len(features) > MAX_FEATURES:
        raise ValueError(
            f"at most {MAX_FEATURES} features can be fitted, not {len(features)}"
        )
    x = [F.col(name).cast("double") for name in features] + [F.lit(0.0)] * (
        MAX_FEATURES - len(features)
    )
    y = F.col(target)
    weight = F.when(F.isnotnull(y), F.col(row_count) if row_count else 1)
    weighted_x = [weight * feature for feature in x]
    sums = df.groupBy(*by).agg(
        total(weight).alias("n"),
        F.sum(y).alias("sy"),
        *(F.sum(weighted_x[i]).alias(f"s{i}") for i in _FEATURE_INDICES),
        *(F.sum(x[i] * y).alias(f"s{i}y") for i in _FEATURE_INDICES),
        *(F.sum(weighted_x[i] * x[j]).alias(f"s{i}{j}") for i, j in _FEATURE_PAIRS),
    )
    intercept = F.expr(
        "try_divide(sy - (slopes[0] * s0 + slopes[1] * s1 + slopes[2] * s2), n)"
    )
    fit = F.struct(
        intercept.alias("intercept"),
        *(F.get("slopes", i).alias(name) for i, name in enumerate(features)),
    )
    return _solve_normal_equations(_build_normal_equations(sums)).select(
        *by, F.col("n").alias("training_rows"), fit.alias("fit")
    )


def prediction(features: Sequence[str]) -> Column:
    """Predict each row's target from its features and the coefficients in its ``fit`` column."""
    return sum(
        (F.col(f"fit.{name}") * F.col(name) for name in features),
        start=F.col("fit.intercept"),
    )


def _build_normal_equations(sums: DataFrame) -> DataFrame:
    """Add ``a`` and ``b``, mean-centered and scaled by n so that integer values stay exact."""
    variance_flags = (
        f"n * s{i}{i} - s{i} * s{i} > {_ROUNDING_TOLERANCE} * n * s{i}{i} AS varies{i}"
        for i in _FEATURE_INDICES
    )
    return sums.selectExpr("*", *variance_flags).selectExpr(
        "*",
        *(
            f"if(varies{i} AND varies{j}, n * s{i}{j} - s{i} * s{j}, 0) AS a{i}{j}"
            for i, j in _FEATURE_PAIRS
        ),
        *(f"if(varies{i}, n * s{i}y - s{i} * sy, 0) AS b{i}" for i in _FEATURE_INDICES),
    )


def _solve_normal_equations(equations: DataFrame) -> DataFrame:
    """Add ``slopes``: the pseudo-inverse of ``a`` applied to ``b``.

    By the Cayley-Hamilton theorem that is ``c b / det(a)`` at rank 3,
    ``(trace(a) b - a b) / trace(c)`` at rank 2 and ``b / trace(a)`` at rank 1.
    """
    adjugate = equations.selectExpr(
        "*",
        "a11 * a22 - a12 * a12 AS c00",
        "a12 * a02 - a01 * a22 AS c01",
        "a01 * a12 - a11 * a02 AS c02",
        "a22 * a00 - a02 * a02 AS c11",
        "a02 * a01 - a12 * a00 AS c12",
        "a00 * a11 - a01 * a01 AS c22",
    )
    invariants = adjugate.selectExpr(
        "*",
        "a00 * c00 + a01 * c01 + a02 * c02 AS det",
        "c00 + c11 + c22 AS trace_c",
        "a00 + a11 + a22 AS trace_a",
    )
    slopes = f"""CASE
        WHEN det > {_ROUNDING_TOLERANCE} * a00 * a11 * a22 THEN array(
            (c00 * b0 + c01 * b1 + c02 * b2) / det,
            (c01 * b0 + c11 * b1 + c12 * b2) / det,
            (c02 * b0 + c12 * b1 + c22 * b2) / det)
        WHEN trace_c > {_ROUNDING_TOLERANCE} * (a00 * a11 + a00 * a22 + a11 * a22) THEN array(
            ((a11 * b0 - a01 * b1) + (a22 * b0 - a02 * b2)) / trace_c,
            ((a00 * b1 - a01 * b0) + (a22 * b1 - a12 * b2)) / trace_c,
            ((a00 * b2 - a02 * b0) + (a11 * b2 - a12 * b1)) / trace_c)
        WHEN trace_a > 0 THEN array(b0 / trace_a, b1 / trace_a, b2 / trace_a)
        WHEN n > 0 THEN array(0D, 0D, 0D)
    END"""
    return invariants.withColumn("slopes", F.expr(slopes))
