"""Community detection by parallel greedy modularity optimisation.

Every vertex starts in its own community. In each iteration, every community selects the neighbour
with the highest modularity gain as its merge target. Mutual targets merge, along with all
communities that selected either one. Only adjacent communities merge, so each stays connected and
the graph shrinks every iteration. Gains are exact and ties are broken by hash, so the result is
deterministic.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.graph.merges import label_groups, relabel_edges, resolve
from tallyloom.operators.lookup import join_lookup
from tallyloom.sources.scratch import MaterializedTable, store


def detect_communities(edges: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Return the community (``group``) and ``group_size`` of each ``vertex``.

    ``edges`` must hold distinct undirected edges ``(a, b)``. Each community is labelled with its
    minimum vertex id. Merging stops after the first iteration that improves modularity by less than
    ``min_gain``; that iteration is discarded if it lowers modularity.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    graph = MaterializedTable(
        edges.select("a", "b", F.lit(1).cast("long").alias("links"))
    )
    stats = _measure(graph.rows)
    mappings = [stats.degrees.select("vertex", F.col("vertex").alias("group"))]
    gain = min_gain
    while gain >= min_gain:
        mapping = store(_merge_mutual_choices(_choose_merge_targets(graph.rows, stats)))
        contracted = (
            relabel_edges(graph.rows, mapping)
            .groupBy("a", "b")
            .agg(F.sum("links").alias("links"))
        )
        prev_graph = graph
        graph = MaterializedTable(contracted)
        prev_graph.release()
        prev_stats, stats = stats, _measure(graph.rows)
        if (gain := stats.modularity - prev_stats.modularity) > 0:
            mappings.append(mapping)
    graph.release()
    return label_groups(resolve(mappings))


class _CommunityStats(NamedTuple):
    """Per-community degrees, the graph's total degree (``ends``) and its modularity."""

    degrees: DataFrame
    ends: int
    modularity: float


def _symmetrise_edges(graph: DataFrame) -> DataFrame:
    return graph.selectExpr("stack(2, a, b, b, a) AS (vertex, neighbour)", "links")


def _measure(graph: DataFrame) -> _CommunityStats:
    degrees = store(
        _symmetrise_edges(graph)
        .groupBy("vertex")
        .agg(
            F.expr("cast(sum(links) AS decimal(18, 0)) AS degree"),
            F.expr("sum(if(vertex = neighbour, links, 0)) AS inside"),
        )
    )
    sums = degrees.selectExpr(
        "sum(degree)", "sum(inside)", "sum(degree * degree)"
    ).first()
    degree_sum, internal_sum, square_sum = (int(total or 0) for total in sums)
    return _CommunityStats(
        degrees,
        degree_sum,
        (internal_sum * degree_sum - square_sum) / degree_sum**2 if degree_sum else 0.0,
    )


def _choose_merge_targets(graph: DataFrame, stats: _CommunityStats) -> DataFrame:
    """Return each non-isolated community's ``chosen`` merge target, null if no gain is positive."""
    neighbour_degrees = stats.degrees.selectExpr(
        "vertex AS neighbour", "degree AS other_degree"
    )
    edges = join_lookup(
        _symmetrise_edges(graph.filter("a != b")), stats.degrees, "vertex", "neighbour"
    )
    candidates = join_lookup(
        edges, neighbour_degrees, "neighbour", "vertex"
    ).selectExpr(
        "vertex",
        "neighbour",
        f"links * {stats.ends}BD - degree * other_degree AS gain",
        "xxhash64(least(vertex, neighbour), greatest(vertex, neighbour)) AS tie_break",
    )
    target_sql = "max_by(neighbour, struct(gain, tie_break, neighbour)) FILTER (WHERE gain > 0) AS chosen"
    return store(candidates.groupBy("vertex").agg(F.expr(target_sql)))


def _merge_mutual_choices(choices: DataFrame) -> DataFrame:
    reversed_choices = choices.selectExpr("chosen AS vertex", "vertex AS chosen")
    mutual_pairs = choices.join(reversed_choices, ["vertex", "chosen"], "left_semi")
    pair_labels = mutual_pairs.select(
        "chosen", F.least("vertex", "chosen").alias("group")
    )
    labelled = choices.join(pair_labels, "chosen", "left")
    return labelled.select("vertex", F.coalesce("group", "vertex").alias("group"))
