"""Daily experiment monitoring. Units and conversions are attributed to the assignment date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import zero_if_null, ratio
from tallyloom.functions.periods import day_of
from tallyloom.plans.experiments.arms import (
    ALPHA,
    ARMS,
    treatment_effect,
    rate_difference_variance,
    aggregate_by_arm,
)


def cumulative_conversion(units: DataFrame) -> DataFrame:
    """Compute each arm's cumulative users, conversions and conversion rate by day.

    These metrics are descriptive only and should not be used for early stopping.
    """
    daily = units.groupBy(
        "variant", day_of("assigned_at").alias("assignment_date")
    ).agg(F.count("*").alias("new_users"), F.count_if("converted").alias("conversions"))
    cumulative_window = Window.partitionBy("variant").orderBy("assignment_date")
    return daily.select(
        "variant",
        "assignment_date",
        "new_users",
        F.sum("new_users").over(cumulative_window).alias("cumulative_users"),
        F.sum("conversions").over(cumulative_window).alias("cumulative_conversions"),
    ).withColumn("cumulative_rate", ratio("cumulative_conversions", "cumulative_users"))


def sequential_test(
    units: DataFrame, effect_variance: float = 0.0004, alpha: float = ALPHA
) -> DataFrame:
    """Compute an always-valid p-value for the conversion difference, safe to check repeatedly.

    This is the mixture sequential probability ratio test (Johari, Koomen, Pekelis and Walsh, 2017).
    ``effect_variance`` is the square of the effect size to which the test is most sensitive.
    """
    units_with_date = units.withColumn("assignment_date", day_of("assigned_at"))
    daily = aggregate_by_arm(
        units_with_date, ["assignment_date"], conversions=F.count_if("converted")
    )
    cumulative_window = Window.orderBy("assignment_date")
    cumulative = daily.withColumns(
        {
            name: zero_if_null(F.sum(name).over(cumulative_window))
            for name in daily.columns[1:]
        }
    ).withColumns(
        {f"{arm}_rate": ratio(f"{arm}_conversions", f"{arm}_users") for arm in ARMS}
    )

    sampling_variance = rate_difference_variance()
    total_variance = sampling_variance + effect_variance
    # Use the inverse likelihood ratio, which underflows to 0 where the ratio would overflow.
    exponent = ratio(
        effect_variance * treatment_effect("rate") ** 2,
        2 * sampling_variance * total_variance,
    )
    inverse_likelihood_ratio = F.sqrt(ratio(total_variance, sampling_variance)) * F.exp(
        -exponent
    )
    return cumulative.select(
        "assignment_date",
        *(f"{arm}_users" for arm in ARMS),
        treatment_effect("rate").alias("difference"),
        F.min(F.least(inverse_likelihood_ratio, F.lit(1.0)))
        .over(cumulative_window)
        .alias("always_valid_p"),
    ).withColumn("can_stop", F.col("always_valid_p") < alpha)
