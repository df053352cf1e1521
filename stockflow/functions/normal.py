"""Standard normal quantile function (inverse CDF), which Spark SQL does not provide."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.columns import ColumnOrName, as_column, reused

# Numerator and denominator coefficients, highest power first, of the rational approximations in
# Wichura (1988), "Algorithm AS 241: The Percentage Points of the Normal Distribution".
_CENTRAL_COEFFICIENTS = (
    (
        2.5090809287301226727e3,
        3.3430575583588128105e4,
        6.7265770927008700853e4,
        4.5921953931549871457e4,
        1.3731693765509461125e4,
        1.9715909503065514427e3,
        1.3314166789178437745e2,
        3.3871328727963666080e0,
    ),
    (
        5.2264952788528545610e3,
        2.8729085735721942674e4,
        3.9307895800092710610e4,
        2.1213794301586595867e4,
        5.3941960214247511077e3,
        6.8718700749205790830e2,
        4.2313330701600911252e1,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        7.7454501427834140764e-4,
        2.2723844989269184583e-2,
        2.4178072517745061177e-1,
        1.2704582524523683826e0,
        3.6478483247632046050e0,
        5.7694972214606914055e0,
        4.6303378461565452959e0,
        1.4234371107496835773e0,
    ),
    (
        1.0507500716444168432e-9,
        5.4759380849953449460e-4,
        1.5198666563616457197e-2,
        1.4810397642748007459e-1,
        6.8976733498510000455e-1,
        1.6763848301838038494e0,
        2.0531916266377588219e0,
        1.0,
    ),
)


@reused
def normal_quantile(probability: ColumnOrName) -> Column:
    """Return the z-score to double precision, or null for a probability outside [1e-10, 1 - 1e-10]."""
    probability = as_column(probability)
    centered_prob = probability - 0.5
    tail_prob = F.least(probability, 1 - probability)
    central_z = _evaluate_rational(
        centered_prob, _CENTRAL_COEFFICIENTS, 0.180625 - centered_prob * centered_prob
    )
    tail_z = _evaluate_rational(
        F.signum(centered_prob), _TAIL_COEFFICIENTS, F.sqrt(-F.ln(tail_prob)) - 1.6
    )
    return F.when(F.abs(centered_prob) <= 0.425, central_z).when(
        tail_prob >= 1e-10, tail_z
    )


def _evaluate_rational(
    factor: Column, coefficients: Sequence[Sequence[float]], x: Column
) -> Column:
    numerator, denominator = (
        F.aggregate(F.lit(list(coeffs)), F.lit(0.0), lambda acc, coeff: acc * x + coeff)
        for coeffs in coefficients
    )
    return factor * numerator / denominator
