"""Temperature-based source mixing: each source is weighted by its token share raised to a power.

An exponent of 1 preserves the corpus distribution, and 0 gives every source the same token count.
Each source is sampled block by block, reshuffled every epoch, until its quota is reached. A
document therefore repeats only after all other documents in its source have been sampled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.documents import unpack_row_struct
from tallyloom.operators.lookup import join_lookup
from tallyloom.operators.ordered import fold_ordered, total
from tallyloom.sources.scratch import store

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class Mixture:
    """The sampled ``rows``, and the ``sources`` with their ``tokens``, ``weight`` and ``quota``."""

    rows: DataFrame
    sources: DataFrame
    exponent: float


def mix(
    docs: DataFrame,
    token_count: Column,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    block_tokens: int = 2**16,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` tokens, stratified by ``source``. The budget defaults to the corpus size.

    Uses the largest exponent at which the normalized entropy of the weights reaches
    ``target_entropy``, increased if needed to keep every source within ``max_epochs``. Raises
    ``ValueError`` if the budget exceeds ``max_epochs`` at every exponent. Each source's quota is
    met to within half a document.

    A row appears once per ``epoch`` in which it is sampled, with its ``n_tokens``, its source's
    ``weight`` and a ``position`` from 0 to 1. Sorting by ``position`` interleaves the sources in
    proportion to their weights. Null is treated as its own source, and duplicate rows and rows with
    null ids count as separate documents. Rows without a positive ``token_count`` are never sampled.
    """
    if not 0 <= target_entropy <= 1:
        raise ValueError("the target entropy must be from 0 to 1")
    counted_docs = store(
        docs.select(
            F.struct("*").alias("row"),
            F.struct("source").alias("source"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
            F.monotonically_increasing_id().alias("number"),
            token_count.cast("long").alias("n_tokens"),
        )
    ).filter("n_tokens > 0")
    sources = store(
        counted_docs.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    )

    # Safe to collect: sources with n tokens in total have at most sqrt(2n) distinct sizes.
    sizes, counts = (
        c.to_numpy() for c in sources.groupBy("tokens").count().toArrow().columns
    )
    budget = int(sizes @ counts) if budget is None else budget
    exponent = choose_exponent(sizes, counts, budget, target_entropy, max_epochs)
    weight = F.try_divide(
        F.pow("tokens", exponent), F.lit(float(sizes**exponent @ counts))
    )
    quotas = sources.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("long")}
    )

    sampled = _sample_to_quota(_assign_blocks(counted_docs, quotas, block_tokens), seed)
    source_summary = quotas.withColumn("source", F.col("source.source"))
    return Mixture(
        unpack_row_struct(sampled, "n_tokens", "weight", "epoch", "position"),
        source_summary,
        exponent,
    )


def choose_exponent(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Return the sampling exponent, given ``counts[i]`` sources of ``sizes[i]`` tokens each."""
    if not len(sizes):
        return 1.0
    if budget > max_epochs * (sizes @ counts):
        raise ValueError(
            f"a budget of {budget} tokens takes more than {max_epochs} epochs"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
        )
        return entropy < target_entropy * math.log(counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= max_epochs

    return max(_bisect(is_below_target_entropy), _bisect(is_within_max_epochs))


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Find the smallest exponent in [0, 1] that satisfies ``predicate``, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _assign_blocks(docs: DataFrame, quotas: DataFrame, block_tokens: int) -> DataFrame:
    """Hash each source's rows into blocks by id, salting hot ids with the row number."""
    id_stats = docs.groupBy("draw").agg(
        F.count("*").alias("n"), F.sum("n_tokens").alias("weight")
    )
    hot_ids = store(
        id_stats.filter(f"n > 1 AND weight > {block_tokens}").select("draw", "n")
    )
    flagged_docs = join_lookup(docs, hot_ids, "draw", "number", "left")
    salted_hash = F.xxhash64("draw", F.when(F.col("n").isNotNull(), F.col("number")))
    block = F.pmod(salted_hash, F.ceil(F.col("tokens") / block_tokens))
    return join_lookup(flagged_docs, quotas, "source", "number").withColumn(
        "block", block
    )


def _sample_to_quota(docs: DataFrame, seed: int) -> DataFrame:
    blocks = docs.groupBy("source", "block", "tokens", "quota").agg(
        F.sum("n_tokens").alias("size")
    )
    schedule = store(blocks).withColumn(
        "epoch", F.expr("explode(sequence(0, quota div tokens))")
    )
    schedule = schedule.withColumn(
        "turn", F.xxhash64(F.lit(seed), "source", "epoch", "block")
    )
    schedule = fold_ordered(
        schedule, ["source"], ["epoch", "turn", "block"], {"spent": total("size")}
    )
    schedule = schedule.filter("spent < quota").select(
        "source", "block", "epoch", "spent"
    )

    block_window = Window.partitionBy("source", "block").orderBy(
        "draw", "n_tokens", "number"
    )
    return (
        docs.withColumn(
            "ahead", F.sum("n_tokens").over(block_window) - F.col("n_tokens")
        )
        .join(schedule, ["source", "block"])
        .filter("2 * (spent + ahead) + n_tokens <= 2 * quota")
        .withColumn("position", F.expr("(spent + ahead) / quota"))
    )
