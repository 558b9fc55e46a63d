"""Estimate per-user conversion uplift from the new website.

A single model (S-learner) predicts conversion from user features, the variant and their
interactions. Uplift is the prediction under treatment minus the prediction under control.
Regularisation shrinks estimates towards the average treatment effect unless the experiment shows
that the effect differs between users.
"""

import math
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.models.linear import DECIMALS, LinearModel, save_and_load
from tallyloom.operators.ordered import fold_ordered, total
from tallyloom.plans.app.mart import age_band
from tallyloom.plans.experiments.arms import (
    ARMS,
    CONTROL,
    TREATMENT,
    treatment_effect,
    rate_difference_variance,
    aggregate_by_arm,
    sum_over_arms,
)
from tallyloom.plans.experiments.outcomes import FUNNEL, unit_purchases
from tallyloom.sources.scratch import store

_CATEGORICAL_FEATURES = ["segment", "os", "channel", "age_band"]
_HISTORY_FEATURES = {step: f"ln(1 + earlier_{step}s)" for step in FUNNEL}

CONVERSION_MODEL = LinearModel(
    "binomial",
    numbers={
        # Scaling a feature up weakens its regularisation. The average effect and user history are
        # known to matter, whereas treatment interactions should require stronger evidence.
        "treated": "if(treated, 20, 0)",
        **{step: f"10 * {sql}" for step, sql in _HISTORY_FEATURES.items()},
        **{
            f"treated_{step}": f"if(treated, {sql}, 0)"
            for step, sql in _HISTORY_FEATURES.items()
        },
    },
    categories={
        **{feature: feature for feature in _CATEGORICAL_FEATURES},
        **{
            f"treated_{feature}": f"if(treated, {feature}, NULL)"
            for feature in _CATEGORICAL_FEATURES
        },
    },
)
# Evaluated on held-out users, strongest first, until the validation error stops improving.
RIDGE_CANDIDATES = (4000.0, 400.0, 40.0, 4.0)
FOLDS = (0, 1)


def score_rollout(users: DataFrame, model_path: str) -> DataFrame:
    """Return each user's conversion probability per arm, uplift and recommended variant.

    One model, fitted on the whole experiment, scores all users, so identical features get
    identical scores.
    """
    model = save_and_load(_fit(users, choose_ridge(users)), model_path)
    return _score_uplift(model, users).selectExpr(
        "user_id",
        "variant",
        "converted",
        "control_probability",
        "treatment_probability",
        "uplift",
        f"if(uplift > 0, '{TREATMENT}', '{CONTROL}') AS recommended_variant",
    )


def choose_ridge(users: DataFrame) -> float:
    """Select the ridge penalty by squared error on a held-out third of the experiment's users."""
    is_held_out = F.pmod(F.xxhash64(F.lit("ridge"), "user_id"), 3) == 0
    best_ridge, best_error = None, math.inf
    for ridge in RIDGE_CANDIDATES:
        model = _fit(users.filter(~is_held_out), ridge)
        predicted = CONVERSION_MODEL.predict(
            model, _build_training_examples(users.filter(is_held_out)), "chance"
        )
        error = (
            predicted.selectExpr("sum(pow(chance - int(converted), 2))").first()[0] or 0
        )
        if error >= best_error:
            break
        best_ridge, best_error = ridge, error
    return best_ridge


def validate_uplift(users: DataFrame, bands: int = 4) -> DataFrame:
    """Return the observed treatment effect in each band of predicted uplift (band 1 is lowest).

    Targeting is worthwhile only if the observed effect rises from band to band. Uses two-fold
    cross-fitting: each fold is scored by a model fitted on the other. Folds are banded separately
    because each model estimates a different average effect. Only the ridge penalty is shared.
    """
    ridge = choose_ridge(users)
    examples = _build_training_examples(users).withColumn(
        "fold", F.pmod(F.xxhash64("user_id"), len(FOLDS))
    )
    scored_folds = (
        _score_uplift(
            _fit(examples.filter(f"fold != {fold}"), ridge),
            examples.filter(f"fold = {fold}"),
        )
        for fold in FOLDS
    )
    ranked = fold_ordered(
        store(reduce(DataFrame.union, scored_folds)),
        keys=["fold"],
        order=["uplift", "user_id"],
        before={"below": total(F.lit(1))},
        overall={"size": total(F.lit(1))},
    )
    banded = ranked.withColumn("band", F.expr(f"int(below * {bands} DIV size + 1)"))
    arm_stats = aggregate_by_arm(
        banded, ["band"], rate=F.expr("avg(int(converted))"), predicted=F.sum("uplift")
    )
    predicted_uplift = sum_over_arms("coalesce({arm}_predicted, 0)") / sum_over_arms(
        "{arm}_users"
    )
    return arm_stats.select(
        "band",
        *(f"{arm}_users" for arm in ARMS),
        F.round(predicted_uplift, DECIMALS).alias("predicted_uplift"),
        treatment_effect("rate").alias("observed_uplift"),
        F.sqrt(rate_difference_variance()).alias("std_error"),
    )


def build_user_features(
    assignments: DataFrame,
    site_events: DataFrame,
    profiles: DataFrame,
    history_days: int = 28,
) -> DataFrame:
    """Join each user's profile attributes, experiment outcome and pre-experiment site activity.

    Includes every user who has a profile or is in the experiment.
    """
    experiment_start = assignments.agg(F.min("assigned_at")).scalar()
    history_start = experiment_start - F.lit(timedelta(days=history_days))
    in_history_window = (F.col("ts") >= history_start) & (
        F.col("ts") < experiment_start
    )
    prior_events = (
        site_events.filter(in_history_window)
        .select("event_id", "user_id", "step")
        .distinct()
    )
    history = prior_events.groupBy("user_id").agg(
        *(F.expr(f"count_if(step = '{step}') AS earlier_{step}s") for step in FUNNEL)
    )
    outcomes = unit_purchases(assignments, site_events).select(
        "user_id", "variant", "converted"
    )
    attributes = profiles.withColumn("age_band", age_band()).select(
        "user_id", *_CATEGORICAL_FEATURES
    )
    return store(
        attributes.join(outcomes, "user_id", "full").join(history, "user_id", "left")
    )


def _build_training_examples(users: DataFrame) -> DataFrame:
    return users.filter("variant IS NOT NULL").withColumn(
        "treated", F.col("variant") == TREATMENT
    )


def _fit(users: DataFrame, ridge: float) -> PipelineModel:
    return replace(CONVERSION_MODEL, ridge=ridge).fit(
        _build_training_examples(users), "converted"
    )


def _score_uplift(model: PipelineModel, users: DataFrame) -> DataFrame:
    for arm in ARMS:
        counterfactual = users.withColumn("treated", F.lit(arm == TREATMENT))
        users = CONVERSION_MODEL.predict(model, counterfactual, f"{arm}_probability")
    return users.withColumn(
        "uplift", F.round(treatment_effect("probability"), DECIMALS)
    )
