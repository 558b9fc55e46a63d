"""Bootstrap and A/A tests. Sampling is hash-based, so reruns and task retries are deterministic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.hashing import salted_hash, weighted_choice
from tallyloom.functions.numbers import ratio
from tallyloom.plans.experiments.arms import (
    ALPHA,
    ARMS,
    EVEN_SPLIT,
    treatment_effect,
    aggregate_by_arm,
    welch_test,
)
from tallyloom.session import shuffle_partitions, choose_task_count
from tallyloom.sources.scratch import store

_MIN_VALUES_PER_TASK = 100


def bootstrap_interval(
    units: DataFrame,
    column: str,
    replicates: int = 1000,
    salt: str = "bootstrap",
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute the difference in means with a Poisson bootstrap percentile interval.

    In each replicate every unit has a Poisson(1) weight. The weights of ``n`` units with the same
    value sum to one Poisson(n) draw, so the cost scales with the number of distinct values rather
    than units. Replicates in which an arm has zero total weight are skipped.
    """
    # Scale money to cents, because doubles sum whole numbers exactly, regardless of order.
    scale_factor = 10 ** getattr(units.schema[column].dataType, "scale", 0)
    scaled_value = (F.col(column) * scale_factor).cast("double").alias("value")
    value_counts = store(units.groupBy("variant", scaled_value).count())
    weighted_mean = ratio(F.sum("total"), F.sum("weight")) / scale_factor
    replicate_means = aggregate_by_arm(
        _resample_totals(value_counts, replicates, salt),
        ["replicate"],
        mean=weighted_mean,
    )
    bounds = replicate_means.agg(
        F.percentile(treatment_effect("mean"), [alpha / 2, 1 - alpha / 2])
    )

    weighted = value_counts.selectExpr(
        "variant", "count AS weight", "count * value AS total"
    )
    observed = aggregate_by_arm(weighted, size=F.sum("weight"), mean=weighted_mean)
    return observed.withColumn("bounds", bounds.scalar()).select(
        *(F.expr(f"coalesce({arm}_size, 0) AS {arm}_users") for arm in ARMS),
        treatment_effect("mean").alias("difference"),
        F.expr("bounds[0] AS ci_low"),
        F.expr("bounds[1] AS ci_high"),
    )


def _resample_totals(value_counts: DataFrame, replicates: int, salt: str) -> DataFrame:
    """Sum each partition's sampled ``weight`` and weighted ``total`` per variant and replicate."""

    def resample_partition(batches):
        sums = {}
        for batch in batches:
            for variant, value, count, seed in zip(*batch.to_pydict().values()):
                weights = np.random.default_rng(seed % 2**64).poisson(count, replicates)
                sums[variant] = sums.get(variant, 0) + np.outer([1, value], weights)
        for variant, (weight, total) in sums.items():
            columns = [[variant] * replicates, np.arange(replicates), weight, total]
            yield pa.record_batch(columns, ["variant", "replicate", "weight", "total"])

    seeded = value_counts.withColumn(
        "seed", F.xxhash64(F.lit(salt), "variant", "value")
    )
    num_partitions = choose_task_count(
        value_counts.sparkSession, value_counts.count(), _MIN_VALUES_PER_TASK
    )
    repartitioned = seeded.repartition(num_partitions, "seed")
    return repartitioned.mapInArrow(
        resample_partition,
        "variant string, replicate long, weight double, total double",
    )


def aa_check(
    units: DataFrame,
    column: str,
    replicates: int = 200,
    salt: str = "aa",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Welch's t-test on repeated random A/A splits of units that had the same treatment.

    No split has a true effect, so the ``false_alarm_rate`` should be near ``alpha``. If it isn't,
    the hashing or the test doesn't suit this metric.
    """
    spark = units.sparkSession
    replicate = F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate")
    split_hash = salted_hash(
        F.concat(F.lit(salt), F.col("replicate").cast("string")), "user_id"
    )
    # Repartition explicitly: Spark can't infer the per-replicate hashing cost from the input size.
    repartitioned = units.repartition(shuffle_partitions(spark), "user_id")
    replicated = repartitioned.select("user_id", column, replicate)
    splits = replicated.withColumn("variant", weighted_choice(split_hash, EVEN_SPLIT))

    all_replicates = spark.range(1, numPartitions=1).select(replicate)
    false_positives = F.count_if(F.col("p_value") < alpha).over(Window.partitionBy())
    return all_replicates.join(
        welch_test(splits, column, ["replicate"]), "replicate", "left"
    ).select(
        "replicate",
        *(
            F.expr(f"coalesce({arm}_users, 0) AS users_{suffix}")
            for arm, suffix in zip(ARMS, "ab")
        ),
        "t",
        "p_value",
        (false_positives / replicates).alias("false_alarm_rate"),
    )
