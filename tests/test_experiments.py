"""Tests for the experiment statistics, covering known results and undefined cases."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.plans.experiments import (
    arms,
    assignment,
    effects,
    jobs,
    outcomes,
    progress,
    resampling,
)
from tests.support import assert_rows, at, frame, raw_table

CONTROL = [1, 2, 2, 4, 6]
TREATMENT = [2, 5, 7, 8, 9, 11]


def make_units(spark, control, treatment):
    values = [("control", x) for x in control] + [("treatment", x) for x in treatment]
    rows = [
        (n, arm, at("2024-03-04"), Decimal(str(x)), x > 0)
        for n, (arm, x) in enumerate(values)
    ]
    unit_schema = "user_id long, variant string, assigned_at timestamp_ntz"
    return frame(spark, f"{unit_schema}, x decimal(38,2), converted boolean", rows)


def test_conversion_z_test_matches_chi_square_test(spark):
    units = make_units(spark, [1] * 100 + [0] * 900, [1] * 130 + [0] * 870)
    arm_stats = (1000, 100, 0.1, 1000, 130, 0.13)
    expected = (*arm_stats, 0.03, 2.102741, 0.035488, 0.002068, 0.057932, "better")
    assert_rows(effects.conversion_test(units), [expected])
    assert_rows(
        effects.independence_test(units, "converted"),
        [(2000, 4.421518, 1, 0.035488, 0.047019)],
    )


def test_swapping_the_arms_negates_the_effect(spark):
    swapped = effects.conversion_test(
        make_units(spark, [1] * 130 + [0] * 870, [1] * 100 + [0] * 900)
    )
    assert_rows(
        swapped.select("z", "p_value", "verdict"), [(-2.102741, 0.035488, "worse")]
    )


def test_welch_and_rank_tests_match_known_values(spark):
    units = make_units(spark, CONTROL, TREATMENT)
    assert_rows(
        arms.welch_test(units, "x"),
        [(5, 6, 3.0, 7.0, 4.0, 2.546858, 8.503106, 0.032743)],
    )
    assert_rows(
        effects.rank_test(units, "x"), [(5, 6, 26.0, 26 / 30, 2.026826, 0.042680)]
    )


@pytest.mark.parametrize(
    "control, treatment", [([], [1, 2, 3]), ([0.1] * 7, [0.1] * 11)]
)
def test_p_value_is_null_for_empty_arm_or_zero_variance(spark, control, treatment):
    units = (
        make_units(spark, control, treatment)
        .repartition(3)
        .withColumn("before", F.col("x") * 3)
    )
    for result in (
        effects.conversion_test(units),
        arms.welch_test(units, "x"),
        effects.rank_test(units, "x"),
        effects.independence_test(units, "x"),
        effects.ratio_test(units, "x", "before"),
        effects.cuped_test(units, "x", "before"),
    ):
        assert [row.p_value for row in result.collect()] == [None]


def test_cuped_with_perfect_covariate_removes_all_variance(spark):
    units = make_units(spark, CONTROL, TREATMENT).withColumn(
        "before", F.expr("x * 0.7")
    )
    assert_rows(
        effects.cuped_test(units, "x", "before"), [(1 / 0.7, 4.0, 0.0, 0.0, None, None)]
    )


def test_sequential_test_does_not_overflow_on_extreme_effect(spark):
    units = make_units(spark, [0] * 5000 + [1], [1] * 5000 + [0])
    assert_rows(
        progress.sequential_test(units).select("always_valid_p", "can_stop"),
        [(0.0, True)],
    )


def test_sample_ratio_check_with_equal_and_unequal_allocation(spark):
    assignments = make_units(spark, [0] * 450, [0] * 550)
    expected_stats = (500.0, 10.0, 0.001565, True)
    expected = [("control", 450, *expected_stats), ("treatment", 550, *expected_stats)]
    assert_rows(assignment.sample_ratio_check(assignments), expected)
    weighted_result = assignment.sample_ratio_check(
        assignments, {"control": 9, "treatment": 11}
    )
    assert_rows(weighted_result.select("chi_square", "mismatch"), [(0.0, False)] * 2)


def test_conversion_window_includes_start_and_excludes_end(spark):
    assignments = [
        {"user_id": n, "variant": "control", "assigned_at": "2024-03-09 12:00"}
        for n in range(4)
    ]
    times = ["2024-03-09 11:59:59.999999", "2024-03-09 12:00", "2024-03-10 12:00"]
    events = [
        {"event_id": n, "user_id": n, "step": "purchase", "ts": ts}
        for n, ts in enumerate(times)
    ]
    tables = raw_table(spark, "assignments", assignments), raw_table(
        spark, "site_events", events
    )
    actual = outcomes.unit_metrics(*tables).select("user_id", "converted")
    assert_rows(actual, enumerate([False, True, False, False]))


def test_bootstrap_matches_per_unit_poisson_weighting(spark):
    rng = np.random.default_rng(4)
    samples = [(rng.poisson(0.4, size) * 19.99).round(2) for size in (300, 250)]
    weights = [rng.poisson(1, (20_000, len(sample))) for sample in samples]
    control, treatment = (
        w @ sample / w.sum(axis=1) for w, sample in zip(weights, samples)
    )
    bounds = np.quantile(treatment - control, [0.008, 0.05, 0.95, 0.992])

    units = make_units(spark, *(sample.tolist() for sample in samples))
    actual = resampling.bootstrap_interval(units, "x").first()
    assert (actual.control_users, actual.treatment_users) == (300, 250)
    assert actual.difference == pytest.approx(samples[1].mean() - samples[0].mean())
    assert (
        bounds[0] < actual.ci_low < bounds[1] and bounds[2] < actual.ci_high < bounds[3]
    )
    assert resampling.bootstrap_interval(units.repartition(7), "x").first() == actual


def test_bootstrap_skips_zero_weight_replicates_and_requires_both_arms(spark):
    assert_rows(
        resampling.bootstrap_interval(make_units(spark, [1], [4]), "x"),
        [(1, 1, 3.0, 3.0, 3.0)],
    )
    assert_rows(
        resampling.bootstrap_interval(make_units(spark, [], [4]), "x"),
        [(0, 1, None, None, None)],
    )


def test_bootstrap_interval_contains_mean_difference_on_edge_case_data(
    spark, awkward_data
):
    actual = jobs.ab_bootstrap_ci(spark, awkward_data)
    means = jobs.ab_mean_test(spark, awkward_data)
    assert_rows(
        actual.drop("ci_low", "ci_high"), means.select(actual.columns[:3]).collect()
    )
    assert actual.filter("ci_low < difference AND difference < ci_high").count() == 1


def test_aa_false_positive_rate_is_near_nominal(spark):
    units = spark.range(2000).selectExpr("id AS user_id", "id % 17 AS x")
    assert 0.01 <= resampling.aa_check(units, "x").first().false_alarm_rate <= 0.1
