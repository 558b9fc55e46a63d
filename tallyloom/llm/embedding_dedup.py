"""Cluster near-duplicate embeddings using the links of a nearest-neighbour graph.

Identical vectors are deduplicated into one point, and NN-descent finds the links between points. A
point whose neighbour list stays saturated has more links than a list can hold. Those links are
counted exactly without being materialised: by aggregation within a cluster's core, and by blockwise
comparison elsewhere. Finally, recall is measured by comparing a sample of points with all others,
and the search continues if it is below the target.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import arrays
from tallyloom.llm.neighbour_graph import NNDescent, normalise_vectors
from tallyloom.llm.vectors import in_tiles, is_finite
from tallyloom.operators.graph.components import connected_components
from tallyloom.operators.graph.merges import relabel_edges, resolve
from tallyloom.operators.ranking import top_per_group
from tallyloom.operators.skew import salted_join
from tallyloom.sources.scratch import store

# The cosine similarity matrix for a pair of blocks must fit in memory.
_BLOCK_ROWS = 1024
# Members sampled per cluster centroid. Affects the number of comparisons, not the links found.
_CENTROID_SAMPLE_SIZE = 64
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NearDuplicates:
    """The result ``rows`` and the mean per-point link ``recall`` on the audit sample."""

    rows: DataFrame
    recall: float


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    target_recall: float = 0.99,
    audit_size: int = 1000,
    max_searches: int = 4,
    **descent_options: int,
) -> NearDuplicates:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Rows with the same non-null ``label`` are linked if their ``embedding``s have a cosine
    similarity of at least ``threshold``. There are no false positives, and a warning is issued if
    ``target_recall`` is not reached within ``max_searches``. A component's id is its lowest
    non-null ``vec_id``, and the rows with that id are kept.

    Null, empty, zero and non-finite vectors have no links. Shorter vectors are zero-padded, and
    duplicate rows are linked like any other copies. ``descent_options`` go to ``NNDescent``.
    """
    nn_descent = NNDescent(threshold, **descent_options)
    vector = F.col("embedding")
    is_valid = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(
        "vec_id",
        F.col("label").alias("group"),
        F.when(is_valid, vector).alias("vector"),
    )
    grouped = rows.dropna(subset=["group", "vector"]).groupBy("group", "vector")
    points = grouped.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    points = store(points.withColumn("id", F.monotonically_increasing_id()))
    graph = None

    ground_truth = store(_compute_ground_truth_links(points, threshold, audit_size))
    for seed in range(max_searches):
        graph = nn_descent.refine(points, graph, seed)
        edges = nn_descent.links(graph.rows).selectExpr("id AS a", "neighbour AS b")
        clusters = store(connected_components(edges))
        saturated = graph.rows.filter(nn_descent.is_saturated()).select("id")
        links = store(_compute_all_links(points, edges, saturated, clusters, threshold))
        link_counts = store(links.groupBy("id").agg(F.sum("links").alias("links")))
        audit_counts = ground_truth.join(link_counts, "id", "left")
        recall = audit_counts.selectExpr(
            "nvl(avg(nvl(links, 0) / wanted), 1d)"
        ).first()[0]
        if recall >= target_recall:
            break
    else:
        warnings.warn(
            f"only {recall:.1%} of the audited links were found", stacklevel=2
        )
    components = store(_assign_components(points, links, link_counts, clusters))

    component_id = F.coalesce("component_id", "vec_id")
    result = salted_join(
        rows, components, ["group", "vector"], "vec_id", "left"
    ).select(
        "vec_id",
        F.nvl("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).eqNullSafe(True).alias("kept"),
    )
    return NearDuplicates(result, recall)


def _compute_ground_truth_links(
    points: DataFrame, threshold: float, audit_size: int
) -> DataFrame:
    """Return the brute-force link count (``wanted``) of each sampled point that has links."""
    sample = points.orderBy(F.xxhash64("group", "vector")).limit(audit_size).toArrow()
    broadcast_sample = points.sparkSession.sparkContext.broadcast(sample)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = broadcast_sample.value
        counts = np.zeros(len(queries), np.int64)
        for batch in batches:
            for offset in range(0, len(batch), _BLOCK_ROWS):
                block = pa.table(batch.slice(offset, _BLOCK_ROWS))
                same_group = (
                    queries["group"].to_numpy()[:, None] == block["group"].to_numpy()
                )
                counts += (
                    _compute_link_mask(queries, block, threshold) & same_group
                ) @ block["copies"].to_numpy()
        yield pa.record_batch({"id": queries["id"].to_numpy(), "links": counts}).filter(
            counts > 0
        )

    partial_counts = points.mapInArrow(count_links, "id long, links long")
    return partial_counts.groupBy("id").agg(F.sum("links").alias("wanted"))


def _compute_all_links(
    points: DataFrame,
    edges: DataFrame,
    saturated: DataFrame,
    clusters: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return partial ``links`` counts per ``id``, with connectivity-preserving ``partner``s."""
    cluster_ids = saturated.join(
        clusters.selectExpr("vertex AS id", "group AS crowd"), "id"
    )
    flagged = store(points.join(cluster_ids, "id", "left"))
    flagged = flagged.withColumn("is_saturated", F.col("crowd").isNotNull())
    members = flagged.filter("is_saturated")
    unsaturated = flagged.filter("NOT is_saturated")
    links = (
        edges.selectExpr("stack(2, a, b, b, a) AS (id, partner)")
        .join(unsaturated, "id", "semi")
        .join(unsaturated.selectExpr("id AS partner", "copies AS links"), "partner")
        .select("id", "links", "partner")
        .distinct()
    )
    if members.isEmpty():
        return links
    return links.union(
        _compute_cluster_links(members, flagged.drop("crowd"), threshold)
    )


def _compute_cluster_links(
    members: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Compute all links of the saturated points, grouped into connected clusters by ``crowd``.

    Angular distance satisfies the triangle inequality, so a cluster is only compared with points
    whose angle to its centroid is at most the cluster radius plus the threshold angle. Its core,
    the members within half the threshold angle of the centroid, is a clique and needs no pairwise
    comparison.
    """

    def find_candidates(centroids: pa.Table, block: pa.Table) -> pa.Table:
        max_angles = (
            centroids["radius"].to_numpy() + math.acos(threshold) + _ROUNDING_TOLERANCE
        ).clip(0, math.pi)
        i, j = np.nonzero(
            _cosine_similarities(centroids, block)
            >= np.cos(max_angles)[:, None] - _ROUNDING_TOLERANCE
        )
        return pa.table({"crowd": centroids["id"].take(i), "id": block["id"].take(j)})

    def compare_blocks(queries: pa.Table, block: pa.Table) -> pa.Table:
        link_mask = _compute_link_mask(queries, block, threshold)
        # Skip saturated rows here, since they count their own links on the query side.
        reverse_counts = (
            queries["copies"].to_numpy() @ link_mask * ~block["is_saturated"].to_numpy()
        )
        counts = np.concatenate(
            [link_mask @ block["copies"].to_numpy(), reverse_counts]
        )
        ids, (i, j) = np.concatenate([queries["id"], block["id"]]), np.nonzero(
            link_mask
        )
        arrays.union_edges(roots := np.arange(len(ids)), i, len(queries) + j)
        block_links = pa.table({"id": ids, "links": counts, "partner": ids[roots]})
        return block_links.filter((counts > 0) | (ids != ids[roots]))

    centroids = store(_compute_centroids(members))
    with_angles = store(_with_centroid_angles(members, centroids))
    with_angles = with_angles.withColumn(
        "in_core", F.col("angle") <= math.acos(threshold) / 2 - _ROUNDING_TOLERANCE
    )
    core = with_angles.filter("in_core").select("crowd", "id", "copies")
    radii = with_angles.groupBy("crowd", "group").agg(F.max("angle").alias("radius"))
    balls = radii.join(centroids, "crowd").withColumnsRenamed(
        {"crowd": "id", "centre": "vector"}
    )
    candidates = in_tiles(
        store(balls), points, find_candidates, "crowd long, id long", _BLOCK_ROWS
    )
    candidates = store(candidates.join(points, "id"))

    # Compare non-core members with all candidates, and core members only with non-core candidates.
    non_core = candidates.join(core, ["crowd", "id"], "anti").withColumn(
        "in_core", F.lit(True)
    )
    targets = candidates.withColumn("in_core", F.lit(False)).unionByName(non_core)
    join_key = F.struct("crowd", "in_core").alias("group")
    sides = (
        df.select(join_key, "id", "vector", "copies", "is_saturated")
        for df in (with_angles, targets)
    )
    links = in_tiles(
        *sides, compare_blocks, "id long, links long, partner long", _BLOCK_ROWS
    )
    return links.union(_link_cliques(core))


def _compute_centroids(members: DataFrame) -> DataFrame:
    def compute_centroid(sample: pa.Table) -> pa.Table:
        unit_vectors = normalise_vectors(sample["vector"]).astype(np.float32)
        centroid = (
            total if (total := unit_vectors.sum(axis=0)).any() else unit_vectors[0]
        )
        return pa.table({"crowd": sample["crowd"][:1], "centre": [centroid]})

    sample = top_per_group(
        members, ["crowd"], [F.xxhash64("id")], _CENTROID_SAMPLE_SIZE
    )
    return sample.groupBy("crowd").applyInArrow(
        compute_centroid, "crowd long, centre array<float>"
    )


def _with_centroid_angles(members: DataFrame, centroids: DataFrame) -> DataFrame:
    @F.arrow_udf("double")
    def compute_angle(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        combined = pa.concat_arrays(
            [side.cast(pa.list_(pa.float64())) for side in (vectors, centroids)]
        )
        cosines = np.multiply(*np.split(normalise_vectors(combined), 2)).sum(axis=1)
        return pa.array(np.arccos(cosines.clip(-1, 1)))

    with_centroids = salted_join(members, centroids, ["crowd"], "id")
    return with_centroids.withColumn("angle", compute_angle("vector", "centre")).drop(
        "centre"
    )


def _link_cliques(core: DataFrame) -> DataFrame:
    totals = core.groupBy("crowd").agg(
        F.sum("copies").alias("total"), F.min("id").alias("partner")
    )
    with_totals = salted_join(core, totals, ["crowd"], "id")
    return with_totals.selectExpr("id", "total - copies AS links", "partner")


def _assign_components(
    points: DataFrame, links: DataFrame, link_counts: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``(group, vector)`` that has links."""
    # Only links that did not fit in any neighbour list can still merge two clusters.
    cross_edges = relabel_edges(
        links.selectExpr("id AS a", "partner AS b"), clusters
    ).filter("a != b")
    components = resolve([clusters, connected_components(cross_edges)])
    members = store(
        points.join(link_counts, "id", "left")
        .withColumn("n_links", F.expr("nvl(links, 0) + copies - 1"))
        .filter("n_links > 0")
        .join(components.selectExpr("vertex AS id", "group AS component"), "id", "left")
        .withColumn("component", F.nvl("component", "id"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    labelled = salted_join(members, component_ids, ["component"], "id")
    return labelled.select("group", "vector", "n_links", "component_id")


def _cosine_similarities(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    unit_vectors = normalise_vectors(pa.concat_tables([queries, candidates])["vector"])
    return unit_vectors[: len(queries)] @ unit_vectors[len(queries) :].T


def _compute_link_mask(
    queries: pa.Table, candidates: pa.Table, threshold: float
) -> np.ndarray:
    not_self = queries["id"].to_numpy()[:, None] != candidates["id"].to_numpy()
    return (_cosine_similarities(queries, candidates) >= threshold) & not_self
