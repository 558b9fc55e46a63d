"""Assign users to variants and validate the logged assignments."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.hashing import salted_hash, weighted_choice
from tallyloom.functions.numbers import ratio
from tallyloom.functions.tails import chi_square_p_value
from tallyloom.plans.experiments.arms import ALPHA, ARMS, EVEN_SPLIT


def assign_variants(
    users: DataFrame, salt: str, weights: Mapping[str, float] = EVEN_SPLIT
) -> DataFrame:
    """Assign variants by hashing the salt and user ID. Different salts give independent splits."""
    hashed = users.select(
        "user_id", salted_hash(F.lit(salt), "user_id").alias("hash_value")
    )
    return hashed.withColumn("variant", weighted_choice("hash_value", weights))


def assigned_users(assignments: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return each user's earliest ``assigned_at`` and their ``variant`` (null if conflicting)."""
    by_user = assignments.filter("user_id IS NOT NULL").groupBy("user_id")
    return by_user.agg(
        F.expr("if(min(variant) = max(variant), min(variant), NULL) AS variant"),
        F.min("assigned_at").alias("assigned_at"),
        *extra_aggregates,
    )


def clean_assignments(assignments: DataFrame) -> DataFrame:
    """Return users with exactly one variant, known or unknown, and their assignment counts."""
    times_assigned = F.count_distinct("assigned_at").alias("times_assigned")
    return assigned_users(assignments, times_assigned).filter("variant IS NOT NULL")


def enrolled_units(assignments: DataFrame) -> DataFrame:
    """Return the analysis population: users assigned only to control or only to treatment."""
    return assigned_users(assignments).filter(F.col("variant").isin(ARMS))


def excluded_users(assignments: DataFrame) -> DataFrame:
    """Return the logged users excluded from the analysis, with the exclusion ``reason``."""
    reason = F.when(F.col("variant").isNull(), "several_variants").when(
        ~F.col("variant").isin(ARMS), "unknown_variant"
    )
    return (
        assigned_users(assignments).select("user_id", reason.alias("reason")).dropna()
    )


def sample_ratio_check(
    assignments: DataFrame,
    weights: Mapping[str, float] = EVEN_SPLIT,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a chi-square test for sample ratio mismatch (SRM) against the planned ``weights``.

    Returns one row per arm. A ``mismatch`` indicates that users were lost or misassigned, so
    effect estimates are unreliable.
    """
    arm_structs = [
        F.struct(
            F.lit(name).alias("variant"),
            F.count_if(F.col("variant") == name).alias("users"),
            F.lit(weight / sum(weights.values())).alias("share"),
        )
        for name, weight in weights.items()
    ]
    global_window = Window.partitionBy()
    chi_square_term = ratio(F.expr("pow(users - expected_users, 2)"), "expected_users")
    return (
        assigned_users(assignments)
        .agg(F.array(*arm_structs).alias("arms"))
        .select(F.inline("arms"))
        .withColumn(
            "expected_users", F.col("share") * F.sum("users").over(global_window)
        )
        .withColumn("chi_square", F.sum(chi_square_term).over(global_window))
        .withColumn(
            "p_value", chi_square_p_value("chi_square", F.lit(len(weights) - 1))
        )
        .withColumn("mismatch", F.col("p_value") < alpha)
        .drop("share")
    )
