"""Tail probabilities for p-values.

Spark SQL has no special functions, but Spark bundles Apache Commons Math, which can be called via
``reflect``. This is accurate far into the tails and needs no Python worker. It is intended for
small aggregated results containing test statistics.
"""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName, as_column

# Above this, the normal approximation beats computing the t-distribution in double precision.
_NORMAL_APPROX_DOF_THRESHOLD = 1e8


def normal_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / 2**0.5)


def student_t_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of a t-statistic with ``dof`` degrees of freedom."""
    t, dof = as_column(t), as_column(dof)
    exact_p_value = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )
    return F.when(dof > _NORMAL_APPROX_DOF_THRESHOLD, normal_p_value(t)).otherwise(
        exact_p_value
    )


def chi_square_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail p-value of a chi-square statistic with ``dof`` degrees of freedom."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", as_column(dof) / 2, as_column(statistic) / 2
    )


def normal_critical_value(alpha: float) -> float:
    """Return the two-sided standard normal critical value at significance level ``alpha``."""
    return NormalDist().inv_cdf(1 - alpha / 2)


def student_t_critical_value(alpha: float, dof: ColumnOrName) -> Column:
    """Approximate the two-sided Student's t critical value, to within 0.1% for ``dof >= 5``.

    The series is formula 26.7.5 of Abramowitz and Stegun's Handbook of Mathematical Functions.
    """
    z = normal_critical_value(alpha)
    terms = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]
    return z + sum(
        term * F.pow(dof, -power) for power, term in enumerate(terms, start=1)
    )


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    result = F.reflect(java_class, F.lit(method), *double_args).cast("double")
    all_non_null = sum(double_args[1:], double_args[0]).isNotNull()
    return F.when(all_non_null, result)
