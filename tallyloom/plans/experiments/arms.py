"""Aggregations and statistical tests for comparing the control and treatment arms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import exact_mean, ratio
from tallyloom.functions.tails import student_t_p_value

CONTROL, TREATMENT = ARMS = ["control", "treatment"]
EVEN_SPLIT = {CONTROL: 0.5, TREATMENT: 0.5}
ALPHA = 0.05


def aggregate_by_arm(
    units: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Compute ``users`` and each aggregate, pivoted into ``control_*`` and ``treatment_*`` columns.

    Returns one row per group, or exactly one row if ``by`` is empty. An empty arm has 0 users and
    null aggregates.
    """
    aggregates = {"users": F.count("*"), **aggregates}
    per_arm = units.groupBy(*by, "variant").agg(
        *(a.alias(name) for name, a in aggregates.items())
    )
    pivot_columns = [
        F.expr(f"max(if(variant = '{arm}', {name}, NULL)) AS {arm}_{name}")
        for arm in ARMS
        for name in aggregates
    ]
    return (
        per_arm.groupBy(*by)
        .agg(*pivot_columns)
        .fillna(0, [f"{arm}_users" for arm in ARMS])
    )


def treatment_effect(name: str) -> Column:
    """Return treatment minus control for an aggregate from ``aggregate_by_arm``."""
    return F.expr(f"{TREATMENT}_{name} - {CONTROL}_{name}")


def sum_over_arms(template: str) -> Column:
    """Sum a SQL expression over both arms, substituting each arm's name for ``{arm}``."""
    return F.expr(" + ".join(f"({template.format(arm=arm)})" for arm in ARMS))


def rate_difference_variance() -> Column:
    """Return the unpooled variance of the difference in ``rate`` between the arms."""
    return sum_over_arms("try_divide({arm}_rate * (1 - {arm}_rate), {arm}_users)")


def variance(column: str) -> Column:
    """Aggregate the sample variance, forced to 0 for constant values to avoid rounding error."""
    return F.expr(f"var_samp({column}) * if(min({column}) = max({column}), 0, 1)")


def welch_test(units: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Run Welch's t-test on the difference in means for each group.

    The test statistics are null if an arm has fewer than two units or both have zero variance.
    """
    arm_stats = aggregate_by_arm(
        units, by, mean=exact_mean(column), variance=variance(column)
    )
    variance_of_mean = "try_divide({arm}_variance, {arm}_users)"
    difference_variance = sum_over_arms(variance_of_mean)
    dof_denominator = sum_over_arms(
        f"try_divide(pow({variance_of_mean}, 2), {{arm}}_users - 1)"
    )
    return arm_stats.select(
        *by,
        *(f"{arm}_{name}" for name in ("users", "mean") for arm in ARMS),
        treatment_effect("mean").alias("difference"),
        ratio(treatment_effect("mean"), F.sqrt(difference_variance)).alias("t"),
        ratio(difference_variance**2, dof_denominator).alias("degrees_of_freedom"),
    ).withColumn("p_value", student_t_p_value("t", "degrees_of_freedom"))
