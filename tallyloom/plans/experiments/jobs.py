"""Experiment jobs that read from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.experiments import (
    arms,
    assignment,
    diagnostics,
    effects,
    journeys,
    outcomes,
    progress,
    resampling,
)
from tallyloom.sources.formats import write_table
from tallyloom.sources.scratch import job_folder
from tallyloom.sources.tables import load, load_all, load_validated

LOGS = ("assignments", "site_events")


def site_ab_readout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test whether the new website converts better than the old one.

    Validates both input logs, then writes ``excluded_users``, per-unit outcomes in ``units`` and
    the single-row ``readout``. Fails if any of these outputs already exists.
    """
    output_dir = job_folder(spark, out_dir, "site_ab_readout")
    output_dir.require_absent("excluded_users", "units", "readout")
    assignments, events = (load_validated(spark, data_dir, name) for name in LOGS)
    excluded = write_table(
        assignment.excluded_users(assignments), output_dir / "excluded_users"
    )
    units = write_table(
        outcomes.unit_purchases(assignments, events), output_dir / "units"
    )
    excluded_count = excluded.agg(F.count("*")).scalar().alias("excluded_users")
    return write_table(
        effects.conversion_test(units).select(excluded_count, "*"),
        output_dir / "readout",
    )


def ab_assign_variants(
    spark: SparkSession, data_dir: str, salt: str = "site"
) -> DataFrame:
    """Split all users evenly between the old and the new website, without stored state."""
    return assignment.assign_variants(load(spark, data_dir, "user_profiles"), salt)


def ab_clean_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate assignments to one row per user, excluding users exposed to multiple variants."""
    return assignment.clean_assignments(load(spark, data_dir, "assignments"))


def ab_sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for sample ratio mismatch (SRM) against the planned even split."""
    return assignment.sample_ratio_check(load(spark, data_dir, "assignments"))


def ab_unit_metrics(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Compute each experiment user's views, clicks, revenue and conversion after assignment."""
    return outcomes.unit_metrics(*load_all(spark, data_dir, *LOGS), hours)


def ab_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered funnel from view to click to purchase for each arm."""
    return outcomes.funnel(*load_all(spark, data_dir, *LOGS))


def ab_mean_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean revenue per user between arms with Welch's t-test."""
    return arms.welch_test(_unit_purchases(spark, data_dir), "revenue")


def ab_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue per user with the Mann-Whitney U test, which is robust to outliers."""
    return effects.rank_test(_unit_purchases(spark, data_dir), "revenue")


def ab_independence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the furthest step that users reach depends on the variant."""
    units = outcomes.furthest_steps(*load_all(spark, data_dir, *LOGS))
    return effects.independence_test(units, "furthest_step")


def ab_ratio_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the difference in clicks per view, accounting for within-user correlation."""
    return effects.ratio_test(ab_unit_metrics(spark, data_dir), "clicks", "views")


def ab_cuped_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test revenue per user, using pre-experiment revenue to reduce variance (CUPED)."""
    units = outcomes.revenue_with_history(*load_all(spark, data_dir, *LOGS))
    return effects.cuped_test(units, "revenue", "earlier_revenue")


def ab_segment_effects(
    spark: SparkSession, data_dir: str, by: str = "segment"
) -> DataFrame:
    """Test the revenue effect within each user segment, correcting for multiple comparisons."""
    profiles = load(spark, data_dir, "user_profiles")
    return effects.segment_effects(
        _unit_purchases(spark, data_dir), profiles, by, "revenue"
    )


def ab_quantile_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the arms' deciles of revenue per buyer to show effects on low and high spenders."""
    buyers = _unit_purchases(spark, data_dir).filter("converted")
    deciles = effects.quantile_effects(
        buyers, "revenue", [decile / 10 for decile in range(1, 10)]
    )
    amount_cols = (F.col(name).cast("decimal(38,3)") for name in deciles.columns[1:])
    return deciles.select(F.expr("int(round(q * 10)) AS decile"), *amount_cols)


def ab_cumulative_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's cumulative conversion rate by assignment date."""
    return progress.cumulative_conversion(_unit_purchases(spark, data_dir))


def ab_sequential_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sequential conversion test that allows daily monitoring and early stopping."""
    return progress.sequential_test(_unit_purchases(spark, data_dir))


def ab_bootstrap_ci(
    spark: SparkSession, data_dir: str, replicates: int = 1000
) -> DataFrame:
    """Compute a nonparametric bootstrap confidence interval for the change in revenue per user."""
    return resampling.bootstrap_interval(
        _unit_purchases(spark, data_dir), "revenue", replicates
    )


def ab_aa_check(spark: SparkSession, data_dir: str, replicates: int = 200) -> DataFrame:
    """Estimate the revenue test's false positive rate from A/A splits of the control arm."""
    control = _unit_purchases(spark, data_dir).filter(F.col("variant") == arms.CONTROL)
    return resampling.aa_check(control, "revenue", replicates)


def ab_power_analysis(
    spark: SparkSession, data_dir: str, lift: float = 0.05
) -> DataFrame:
    """Estimate each metric's minimum detectable effect and the time needed to detect ``lift``."""
    metrics = ["converted", "revenue", "clicks", "views"]
    return diagnostics.power_analysis(ab_unit_metrics(spark, data_dir), metrics, lift)


def ab_covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the arms are balanced on segment, operating system and acquisition channel."""
    assignments, profiles = load_all(spark, data_dir, "assignments", "user_profiles")
    units = assignment.enrolled_units(assignments)
    return diagnostics.covariate_balance(units, profiles, ["segment", "os", "channel"])


def ab_ratio_cross_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-user, smoothed, linearised and bucketed tests of clicks per view."""
    return diagnostics.ratio_cross_checks(
        ab_unit_metrics(spark, data_dir), "clicks", "views"
    )


def site_step_transitions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Count transitions between website steps, including exits."""
    return journeys.transitions(load(spark, data_dir, "site_events"), gap_minutes)


def _unit_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.unit_purchases(*load_all(spark, data_dir, *LOGS))
