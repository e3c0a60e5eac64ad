"""Z-scores for a sample's skewness and kurtosis.

The formulas follow D'Agostino, Belanger and D'Agostino (1990), "A suggestion for using
powerful and informative tests of normality". They require at least 8 values, and ``n`` must be a
double because its powers overflow a long.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    cbrt,
    hypot,
    lit,
    log1p,
    signum,
    sqrt,
    try_divide,
)


def skewness_score(skewness: Column, n: Column) -> Column:
    """Return D'Agostino's z-score for the population skewness of ``n`` values."""
    standardized = skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    # The paper's beta2 - 3 and W^2 - 1, rearranged to avoid precision loss for very large n.
    beta2_minus_3 = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = 2 * beta2_minus_3 / (sqrt(4 + 2 * beta2_minus_3) + 2)
    asinh_term = signum(standardized) * asinh(
        F.abs(standardized) * sqrt(w2_minus_1 / 2)
    )
    return asinh_term / sqrt(log1p(w2_minus_1) / 2)


def kurtosis_score(excess_kurtosis: Column, n: Column) -> Column:
    """Return the Anscombe-Glynn z-score for the population excess kurtosis of ``n`` values."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    standardized = (excess_kurtosis + 6 / (n + 1)) / sqrt(variance)
    third_moment = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    inverse = 2 / third_moment
    dof = 6 + 4 * inverse * (inverse + hypot(inverse, lit(1.0)))
    cube_root = cbrt(try_divide(1 - 2 / dof, 1 + standardized * sqrt(2 / (dof - 4))))
    cube_root_variance = 2 / (9 * dof)
    return (1 - cube_root_variance - cube_root) / sqrt(cube_root_variance)
