"""Hypothesis tests for the difference between the control and treatment arms.

``units`` has one row per user, with their ``variant`` and outcomes. Each test aggregates it to
summary statistics per arm, so only the final formula runs in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import exact_mean, zero_if_null, ratio, sum_or_zero
from tallyloom.functions.tails import (
    chi_square_p_value,
    normal_critical_value,
    normal_p_value,
)
from tallyloom.operators.ordered import fold_ordered, total
from tallyloom.operators.quantiles import quantile, rank_values
from tallyloom.plans.experiments.arms import (
    ALPHA,
    ARMS,
    treatment_effect,
    rate_difference_variance,
    aggregate_by_arm,
    sum_over_arms,
    variance,
    welch_test,
)
from tallyloom.sources.scratch import store

# Relative tolerance: a variance below this fraction of its terms is floating-point error.
_EPSILON = 1e-12


def conversion_test(units: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run a two-proportion z-test on ``converted``, with a Wald interval and a ``verdict``.

    The test uses the pooled variance and the interval uses the unpooled variance. Neither applies
    a continuity correction.
    """
    conversions = F.count_if("converted")
    arm_stats = aggregate_by_arm(
        units, conversions=conversions, rate=ratio(conversions, F.count("*"))
    )
    pooled_rate = ratio(
        sum_over_arms("{arm}_conversions"), sum_over_arms("{arm}_users")
    )
    pooled_se = F.sqrt(
        pooled_rate * (1 - pooled_rate) * sum_over_arms("try_divide(1, {arm}_users)")
    )
    unpooled_se = F.sqrt(rate_difference_variance())
    difference = treatment_effect("rate")
    margin = normal_critical_value(alpha) * unpooled_se
    direction = F.when(difference > 0, "better").otherwise("worse")
    return (
        arm_stats.fillna(0, [f"{arm}_conversions" for arm in ARMS])
        .withColumns({"difference": difference, "z": ratio(difference, pooled_se)})
        .withColumn("p_value", normal_p_value("z"))
        .withColumns({"ci_low": difference - margin, "ci_high": difference + margin})
        .withColumn("verdict", F.when(F.col("p_value") < alpha, direction))
        .fillna("inconclusive", "verdict")
    )


def rank_test(units: DataFrame, column: str) -> DataFrame:
    """Run a Mann-Whitney U test with tie correction and no continuity correction.

    ``u`` counts the treatment-control pairs in which the treatment value is greater, with ties
    counted as 0.5. It is computed from a running total over distinct values, avoiding a cross join.
    """
    value_counts = fold_ordered(
        store(aggregate_by_arm(units, [column])),
        keys=[],
        order=[column],
        before={"beaten": total("control_users")},
    )
    sums = value_counts.agg(
        *(sum_or_zero(f"{arm}_users").alias(f"{arm}_users") for arm in ARMS),
        F.expr("sum(treatment_users * (beaten + control_users / 2)) AS wins"),
        F.expr("sum(pow(control_users + treatment_users, 3)) AS tie_cubes"),
    )
    num_pairs = F.expr("nullif(double(control_users) * treatment_users, 0)")
    num_users = sum_over_arms("double({arm}_users)")
    u_variance = ratio(
        num_pairs * (num_users**3 - F.col("tie_cubes")),
        12 * num_users * (num_users - 1),
    )
    return sums.select(
        *(f"{arm}_users" for arm in ARMS),
        F.when(num_pairs.isNotNull(), F.col("wins")).alias("u"),
        ratio("wins", num_pairs).alias("superiority"),
        ratio(F.col("wins") - num_pairs / 2, F.sqrt(u_variance)).alias("z"),
    ).withColumn("p_value", normal_p_value("z"))


def independence_test(units: DataFrame, column: str) -> DataFrame:
    """Run Pearson's chi-square test of variant against a category, without Yates' correction."""
    arm_sizes = {
        f"{arm}_size": F.sum(f"{arm}_users").over(Window.partitionBy()) for arm in ARMS
    }
    contingency_table = (
        aggregate_by_arm(units, [column])
        .withColumns(arm_sizes)
        .withColumn("share", sum_over_arms("{arm}_users") / sum_over_arms("{arm}_size"))
    )
    chi_square_term = (
        "try_divide(pow({arm}_users - share * {arm}_size, 2), share * {arm}_size)"
    )
    summary = contingency_table.agg(
        sum_or_zero(sum_over_arms("{arm}_users")).alias("users"),
        F.when(F.count("*") > 1, F.sum(sum_over_arms(chi_square_term))).alias(
            "chi_square"
        ),
        F.count("*").cast("int").alias("categories"),
    )
    degrees_of_freedom = F.expr("if(chi_square IS NULL, NULL, categories - 1)")
    return summary.select(
        "users",
        "chi_square",
        degrees_of_freedom.alias("degrees_of_freedom"),
        chi_square_p_value("chi_square", degrees_of_freedom).alias("p_value"),
        F.sqrt(ratio("chi_square", "users")).alias("cramers_v"),
    )


def ratio_test(units: DataFrame, numerator: str, denominator: str) -> DataFrame:
    """Run a z-test on a ratio of sums, such as clicks per view, using the delta method variance.

    Treating events as independent trials would underestimate the variance, as rates vary by user.
    """
    arm_stats = aggregate_by_arm(
        units,
        ratio=ratio(F.sum(numerator), F.sum(denominator)),
        **_moments(denominator, numerator),
    )
    control_variance, treatment_variance = (
        ratio(
            _residual_variance(arm, slope=f"{arm}_ratio"),
            F.expr(f"{arm}_users * pow({arm}_mean_x, 2)"),
        )
        for arm in ARMS
    )
    summary = arm_stats.select(
        *(f"{arm}_{name}" for name in ("users", "ratio") for arm in ARMS),
        treatment_effect("ratio").alias("difference"),
        F.sqrt(control_variance + treatment_variance).alias("std_error"),
    )
    return _with_z_test(summary, "difference")


def cuped_test(units: DataFrame, column: str, covariate: str) -> DataFrame:
    """Run a z-test on the difference in means, adjusted for a pre-experiment covariate (CUPED).

    The adjusted value is ``column - theta * covariate``, with the slope ``theta`` fitted over both
    arms (Deng, Xu, Kohavi and Walker, 2013). It is computed in one pass from per-arm moments.
    """

    def sum_cross_products(moment: str, mean_col: str) -> Column:
        """Sum the within-arm and between-arm cross products around the overall means."""
        within_arms = sum_over_arms(
            f"coalesce({{arm}}_{moment} * ({{arm}}_users - 1), 0)"
        )
        weight = ratio(F.lit(1), sum_over_arms("try_divide(1, {arm}_users)"))
        return within_arms + zero_if_null(
            weight * treatment_effect("mean_x") * treatment_effect(mean_col)
        )

    theta = zero_if_null(
        ratio(
            sum_cross_products("covariance", "mean_y"),
            sum_cross_products("variance_x", "mean_x"),
        )
    )
    arm_stats = aggregate_by_arm(units, **_moments(covariate, column)).withColumn(
        "theta", theta
    )
    control_variance, treatment_variance = (
        ratio(_residual_variance(arm, "theta"), f"{arm}_users") for arm in ARMS
    )
    summary = arm_stats.select(
        "theta",
        treatment_effect("mean_y").alias("raw_difference"),
        (
            treatment_effect("mean_y") - F.col("theta") * treatment_effect("mean_x")
        ).alias("adjusted_difference"),
        F.sqrt(control_variance + treatment_variance).alias("std_error"),
    )
    return _with_z_test(summary, "adjusted_difference")


def segment_effects(
    units: DataFrame, profiles: DataFrame, by: str, column: str, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test per value of a profile column, with Benjamini-Hochberg adjusted p-values.

    Units with a null value or no profile form one null segment. Segments that can't be tested are
    excluded from the adjustment.
    """
    results = welch_test(
        units.join(profiles.select("user_id", by), "user_id", "left"), column, [by]
    )
    p_rank = F.count("p_value").over(Window.orderBy("p_value"))
    scaled_p = F.col("p_value") * ratio(
        F.count("p_value").over(Window.partitionBy()), p_rank
    )
    adjusted_p = F.min("scaled").over(Window.orderBy(F.desc_nulls_first("p_value")))
    return (
        results.withColumn("scaled", scaled_p)
        .withColumn("adjusted_p", adjusted_p)
        .select(
            by,
            *(f"{arm}_users" for arm in ARMS),
            "difference",
            "t",
            "p_value",
            "adjusted_p",
        )
        .withColumn("significant", F.col("adjusted_p") < alpha)
    )


def quantile_effects(
    units: DataFrame, column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return each arm's exact quantile and their ``difference`` for each probability ``q``."""
    quantiles = F.array(*map(quantile, probabilities)).alias("found")
    arm_quantiles = (
        rank_values(units, column, ["variant"]).groupBy("variant").agg(quantiles)
    )
    pivoted = arm_quantiles.agg(
        *(F.expr(f"max(if(variant = '{arm}', found, NULL)) AS {arm}") for arm in ARMS)
    )
    return (
        pivoted.select("*", F.posexplode(F.lit(list(probabilities))).alias("at", "q"))
        .select("q", *(F.get(arm, "at").alias(f"{arm}_{column}") for arm in ARMS))
        .withColumn("difference", treatment_effect(column))
    )


def _moments(x: str, y: str) -> dict[str, Column]:
    return {
        "mean_x": F.when(F.min(x) == F.max(x), F.min(x).cast("double")).otherwise(
            exact_mean(x)
        ),
        "mean_y": exact_mean(y),
        "variance_x": variance(x),
        "variance_y": variance(y),
        "covariance": F.covar_samp(x, y),
    }


def _residual_variance(arm: str, slope: str) -> Column:
    """Compute an arm's sample variance of ``y - slope * x`` from its ``_moments``."""
    terms = f"{arm}_variance_y + pow({slope}, 2) * {arm}_variance_x"
    residual = f"{terms} - 2 * {slope} * {arm}_covariance"
    return F.expr(
        f"if({terms} = 0 OR {residual} < {_EPSILON} * ({terms}), 0, {residual})"
    )


def _with_z_test(summary: DataFrame, difference_col: str) -> DataFrame:
    with_z_score = summary.withColumn("z", ratio(difference_col, "std_error"))
    return with_z_score.withColumn("p_value", normal_p_value("z"))
