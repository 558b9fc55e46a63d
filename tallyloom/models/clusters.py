"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import log1p_clipped
from tallyloom.plans.purchases.rfm import MEASURES
from tallyloom.sources.scratch import cached, store

# Round the scaling statistics so that features don't depend on task completion order.
_SCALE_DECIMALS = 10


class Clustering(NamedTuple):
    """Cluster assignments (``members``) and the parameters needed to assign new customers.

    Each measure is standardised as ``(ln(1 + max(value, 0)) - mean) / stddev`` using its row in
    ``scaling``, or set to 0 if ``stddev`` is 0. The ``centres`` are in standardised units.
    """

    members: DataFrame
    centres: DataFrame
    scaling: DataFrame


def cluster_customers(
    customers: DataFrame, k: int = 5, num_runs: int = 2
) -> Clustering:
    """Run k-means with several seeds and return the clustering with the lowest cost.

    Clusters are numbered from 1 in order of their lowest customer ID. Measures are log-transformed
    so that a few very large accounts don't each get their own cluster.
    """
    customers = store(customers)
    scaling = store(_compute_scaling_stats(customers))
    stats = {row.measure: row for row in scaling.collect() if row.stddev}
    scaled_features = [
        (
            (log1p_clipped(name) - stats[name].mean) / stats[name].stddev
            if name in stats
            else F.lit(0.0)
        )
        for name in MEASURES
    ]
    points = customers.withColumn("point", F.array(*scaled_features))
    # If no measure varies, there is at most one distinct point and nothing to fit.
    assigned = (
        _assign_clusters(points, k, num_runs)
        if stats
        else points.withColumn("prediction", F.lit(0))
    )

    centres = store(
        assigned.groupBy("prediction")
        .agg(
            F.min("customer_id").alias("lowest"),
            F.count("*").alias("customers"),
            *(F.avg(F.col("point")[i]).alias(name) for i, name in enumerate(MEASURES)),
        )
        .withColumn("cluster_id", F.row_number().over(Window.orderBy("lowest")))
    )
    members = assigned.join(
        F.broadcast(centres.select("prediction", "cluster_id")), "prediction"
    )
    return Clustering(
        members.select(*customers.columns, "cluster_id"),
        centres.select("cluster_id", "customers", *MEASURES),
        scaling,
    )


def _compute_scaling_stats(customers: DataFrame) -> DataFrame:
    log_amount = log1p_clipped("amount")
    return (
        customers.unpivot([], MEASURES, "measure", "amount")
        .groupBy("measure")
        .agg(
            F.round(F.avg(log_amount), _SCALE_DECIMALS).alias("mean"),
            F.round(F.stddev_pop(log_amount), _SCALE_DECIMALS).alias("stddev"),
        )
    )


def _assign_clusters(points: DataFrame, k: int, num_runs: int) -> DataFrame:
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    # Initial centres are sampled by position, so partitioning and row order must depend only on
    # the data. Partition count and size both grow with the square root of the row count.
    num_partitions = math.isqrt(points.count() // 2000) + 1
    ordered = vectors.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    k_means = KMeans(k=k, maxIter=60, tol=0.01)
    with cached(ordered.select("features")) as training:
        models = [k_means.setSeed(seed).fit(training) for seed in range(num_runs)]
    # Treat costs that differ only by floating-point noise as ties, and prefer the earlier run.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.8g}")
    )
    return best_model.transform(vectors)
