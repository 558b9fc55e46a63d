"""Weighted PageRank with a guaranteed error bound for every vertex.

Redistributing the score of dangling vertices only scales the result, so it is enough to solve
``score = 1 + damping * incoming_contributions`` and normalise at the end. The maximum residual of
that equation bounds the relative error of every score, which gives an exact convergence criterion.

Each iteration runs several power iteration steps and combines their results with the weights that
minimise the residual (reduced rank extrapolation). On contact graphs this halves the step count.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.skew import salted_join
from tallyloom.sources.scratch import MaterializedTable

EDGES_PER_PART = 10_000
STEPS = 10

# Column score_i holds the score after step i. Its residual equals the change in the next step.
_RESIDUAL_EXPRS = [f"(score_{step + 1} - score_{step})" for step in range(STEPS)]
_LAST_STEP_WEIGHTS = [0.0] * (STEPS - 1) + [1.0]


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    edges_per_part: int = EDGES_PER_PART,
) -> DataFrame:
    """Return a ``score`` per ``vertex``, with mean 1 and relative error within ``tolerance``.

    ``edges`` must have one row per ``source`` and ``target``, with a positive ``weight``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must lie in [0, 1) and the tolerance must be positive"
        )
    links = MaterializedTable(_build_links(edges, edges_per_part))
    scores = links.rows.filter("parts IS NOT NULL").selectExpr(
        "source", "parts", "1D AS score_0"
    )
    history, max_residual = None, math.inf
    # Normalising the scores can double the error.
    while max_residual > tolerance / (2 + tolerance):
        for step in range(STEPS):
            scores = _propagate_scores(scores, links.rows, damping, step)
        prev_history = history
        history = MaterializedTable(scores)
        if prev_history:
            prev_history.release()
        weights, max_residual = _fit_extrapolation_weights(history.rows)
        extrapolated_sql = _weighted_sum_expr(
            weights, [f"score_{step + 1}" for step in range(STEPS)]
        )
        scores = history.rows.selectExpr(
            "source", "parts", f"{extrapolated_sql} AS score_0"
        )
    links.release()
    mean = scores.agg(F.avg("score_0")).scalar()
    return scores.select(
        F.col("source").alias("vertex"), (F.col("score_0") / mean).alias("score")
    )


def _build_links(edges: DataFrame, edges_per_part: int) -> DataFrame:
    """Compute each edge's ``share`` of its source's weight, salting high-degree sources into parts.

    Every vertex also gets a zero-share self-loop. It carries the number of ``parts`` and the
    vertex's previous scores from one step to the next, so each step needs only one join.
    """
    source_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("sent"),
        F.ceil(F.count("*") / edges_per_part).alias("parts"),
    )
    normalised_edges = salted_join(
        edges, source_stats, ["source"], spread_by="target"
    ).selectExpr(
        "source",
        "pmod(hash(target), parts) AS part",
        "target",
        "double(weight / sent) AS share",
    )
    endpoints = source_stats.select("source", "parts").union(
        edges.select("target", F.lit(1))
    )
    self_loops = (
        endpoints.groupBy("source")
        .agg(F.max("parts").alias("parts"))
        .selectExpr("source", "0L AS part", "source AS target", "0D AS share", "parts")
    )
    return normalised_edges.unionByName(self_loops, allowMissingColumns=True)


def _propagate_scores(
    scores: DataFrame, links: DataFrame, damping: float, step: int
) -> DataFrame:
    replicated_scores = scores.withColumn(
        "part", F.expr("explode(sequence(0L, parts - 1))")
    ).drop("parts")
    state_columns = ["parts", *(f"score_{prev_step}" for prev_step in range(step + 1))]
    return (
        links.join(replicated_scores, ["source", "part"])
        .groupBy(F.col("target").alias("source"))
        .agg(
            *(
                F.expr(f"max({name}) FILTER (WHERE parts IS NOT NULL) AS {name}")
                for name in state_columns
            ),
            F.expr(f"1 + {damping}D * sum(share * score_{step}) AS score_{step + 1}"),
        )
    )


def _fit_extrapolation_weights(history: DataFrame) -> tuple[Sequence[float], float]:
    """Return per-step extrapolation weights that sum to 1, and the resulting maximum residual."""
    upper_indices = np.triu_indices(STEPS)
    terms = [
        f"sum({_RESIDUAL_EXPRS[i]} * {_RESIDUAL_EXPRS[j]})"
        for i, j in zip(*upper_indices)
    ]
    dot_products = history.selectExpr(*terms).first()
    if not any(dot_products):
        return _LAST_STEP_WEIGHTS, 0.0
    gram = np.zeros((STEPS, STEPS))
    gram[upper_indices] = gram.T[upper_indices] = list(dot_products)
    solution = np.linalg.solve(
        gram / gram.trace() + 1e-13 * np.eye(STEPS), np.ones(STEPS)
    )

    # Power iteration always reduces the total residual, so falling back to it ensures convergence.
    candidates = [(solution / solution.sum()).tolist(), _LAST_STEP_WEIGHTS]
    residuals = (
        f"abs({_weighted_sum_expr(weights, _RESIDUAL_EXPRS)})" for weights in candidates
    )
    norms = history.selectExpr(
        *(f"array(sum({expr}), max({expr}))" for expr in residuals)
    ).first()
    (_, max_residual), weights = min(zip(norms, candidates))
    return weights, max_residual


def _weighted_sum_expr(weights: Sequence[float], terms: Sequence[str]) -> str:
    return " + ".join(f"{weight!r}D * {term}" for weight, term in zip(weights, terms))
