"""Experiment diagnostics: power analysis, covariate balance and ratio metric robustness checks."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.hashing import salted_hash
from tallyloom.functions.numbers import ratio
from tallyloom.functions.periods import day_of
from tallyloom.functions.tails import normal_critical_value
from tallyloom.plans.experiments.arms import (
    ALPHA,
    ARMS,
    CONTROL,
    treatment_effect,
    aggregate_by_arm,
    sum_over_arms,
    variance,
    welch_test,
)
from tallyloom.sources.scratch import store


def power_analysis(
    units: DataFrame,
    metrics: Sequence[str],
    lift: float = 0.05,
    power: float = 0.8,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute each metric's minimum detectable effect (MDE), as a relative lift, at ``power``.

    Also returns the sample size per arm needed to detect ``lift``, and the days to reach it at the
    observed enrolment rate. Uses only the control arm, so the treatment effect has no influence.
    """
    control = units.filter(F.col("variant") == CONTROL).select(
        day_of("assigned_at").alias("day"),
        *(F.col(name).cast("double") for name in metrics),
    )
    baselines = (
        control.unpivot("day", list(metrics), "metric", "value")
        .groupBy("metric")
        .agg(
            F.count("*").alias("users"),
            F.avg("value").alias("baseline"),
            F.sqrt(variance("value")).alias("stddev"),
            (F.datediff(F.max("day"), F.min("day")) + 1).alias("days"),
        )
    )
    z_multiplier = normal_critical_value(alpha) + NormalDist().inv_cdf(power)
    single_user_mde = z_multiplier * 2**0.5 * ratio("stddev", F.abs("baseline"))
    users_needed = F.ceil((single_user_mde / lift) ** 2)
    return baselines.select(
        "metric",
        "users",
        "baseline",
        "stddev",
        (single_user_mde / F.sqrt("users")).alias("detectable_lift"),
        users_needed.alias("users_needed"),
        F.ceil(ratio(users_needed, "users") * F.col("days")).alias("days_needed"),
    )


def covariate_balance(
    units: DataFrame,
    profiles: DataFrame,
    covariates: Sequence[str],
    threshold: float = 0.1,
) -> DataFrame:
    """Compare each covariate value's share across arms. Randomisation should keep them similar.

    ``is_imbalanced`` is true when the absolute standardised difference exceeds ``threshold``.
    """
    with_profiles = units.join(profiles, "user_id", "left")
    unpivoted = with_profiles.unpivot("variant", list(covariates), "trait", "value")
    window = Window.partitionBy("trait")
    shares = {
        f"{a}_share": ratio(f"{a}_users", F.sum(f"{a}_users").over(window))
        for a in ARMS
    }
    pooled_stddev = F.sqrt(sum_over_arms("{arm}_share * (1 - {arm}_share) / 2"))
    return (
        aggregate_by_arm(unpivoted, ["trait", "value"])
        .withColumns(shares)
        .withColumn(
            "standardised_difference", ratio(treatment_effect("share"), pooled_stddev)
        )
        .withColumn("is_imbalanced", F.abs("standardised_difference") > threshold)
    )


def ratio_cross_checks(
    units: DataFrame,
    numerator: str,
    denominator: str,
    num_buckets: int = 50,
    prior_weight: int = 5,
) -> DataFrame:
    """Run Welch's t-test on a ratio metric using four ways of deriving independent observations.

    ``per_user`` and ``smoothed`` weight users equally; ``smoothed`` first adds ``prior_weight``
    pseudo-observations at the global ratio to each user. ``linearised`` and ``bucketed`` weight
    users by their denominator, as the overall ratio does. If the two weightings disagree, the
    treatment affects light and heavy users differently.
    """
    ratio_terms = [f"{numerator} AS y", f"{denominator} AS x"]
    user_totals = store(units.selectExpr("user_id", "variant", *ratio_terms))
    ratio_of_sums = ratio(F.sum("y"), F.sum("x"))
    global_ratio = user_totals.agg(ratio_of_sums).scalar()
    control_ratio = (
        user_totals.filter(F.col("variant") == CONTROL).agg(ratio_of_sums).scalar()
    )
    methods = {
        "per_user": ratio("y", "x"),
        "smoothed": ratio(
            F.col("y") + prior_weight * global_ratio, F.col("x") + prior_weight
        ),
        "linearised": F.col("y") - control_ratio * F.col("x"),
    }
    by_user = user_totals.withColumns(methods).unpivot(
        "variant", list(methods), "method", "value"
    )
    by_bucket = (
        user_totals.groupBy(
            "variant", salted_hash(F.lit("bucket"), "user_id") % num_buckets
        )
        .agg(ratio_of_sums.alias("value"))
        .select("variant", F.lit("bucketed").alias("method"), "value")
    )
    results = welch_test(by_user.union(by_bucket).dropna(), "value", ["method"])
    return results.withColumnsRenamed({f"{arm}_users": f"{arm}_values" for arm in ARMS})
