"""Tests for exact top-k search and near-duplicate detection on embeddings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import embedding_dedup, search
from tallyloom.llm.embedding_dedup import near_duplicates
from tallyloom.llm.neighbour_graph import NNDescent
from tallyloom.llm.vectors import in_tiles
from tests.llm.corpus import brute_force_classes
from tests.support import assert_rows, frame

INVALID_VECTORS = [
    None,
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
    [1.0, float("-inf")],
]


def embeddings(spark, rows):
    df = frame(spark, "vec_id long, embedding array<double>, label int", rows)
    return df.withColumns(
        {name: F.lit(name) for name in ("id", "group", "vector", "score")}
    )


def crowd(rng, size: int, noise: float, dimensions: int = 24) -> list[list[float]]:
    centroid = rng.standard_normal(dimensions)
    return (centroid + noise * rng.standard_normal((size, dimensions))).tolist()


def brute_force_duplicates(rows, threshold: float = 0.98) -> list[tuple]:
    def normalise(vector):
        values = np.array(vector or [0.0], float)
        if np.isfinite(values).all() and values.any():
            values = np.pad(values / abs(values).max(), (0, 24 - len(values)))
            return values / np.linalg.norm(values)
        return np.zeros(24)

    unit_vectors = np.array([normalise(row[1]) for row in rows])
    similar = unit_vectors @ unit_vectors.T >= threshold
    components = brute_force_classes(
        [row[0] for row in rows],
        lambda a, b: similar[a, b] and rows[a][2] == rows[b][2] is not None,
    )
    return [
        (row[0], n_links, component_id, row[0] == component_id is not None)
        for row, (component_id, n_links) in zip(rows, components)
    ]


def test_shorter_segments_give_tighter_distance_bounds():
    vectors = np.random.default_rng(1).integers(-99, 99, (50, 37))
    levels = [search.segment_statistics(vectors, length) for length in (16, 4, 2, 1)]
    bounds = np.array([((level[1:] - level[0]) ** 2).sum(axis=1) for level in levels])
    assert (np.diff(bounds, axis=0) > -1e-6).all()
    assert np.allclose(bounds[-1], ((vectors[1:] - vectors[0]) ** 2).sum(axis=1))


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_top_k_matches_brute_force_with_ties_and_unequal_norms(spark, block_rows):
    rng = np.random.default_rng(2)
    random_walks = rng.standard_normal((500, 21)).cumsum(axis=1) * rng.random((500, 1))
    vectors = np.vstack(
        [random_walks, rng.integers(-1, 2, (200, 21)) / 256, random_walks[[0] * 100]]
    )
    ids = rng.permutation(len(vectors)) - 300
    quantised = np.floor(256 * vectors).astype(np.int64)
    expected = []
    for query in np.flatnonzero(ids % 5 == 0):
        scores = quantised @ quantised[query]
        top_k = [row for row in np.lexsort([ids, -scores]) if row != query][:5]
        expected += [
            (ids[query], n, ids[row], scores[row])
            for n, row in enumerate(top_k, start=1)
        ]

    rows = [
        (vec_id, vector, None) for vec_id, vector in zip(ids.tolist(), vectors.tolist())
    ]
    df = search.quantise(embeddings(spark, rows))
    assert_rows(
        search.top_k(df.filter("vec_id % 5 = 0"), df, block_rows=block_rows), expected
    )


def test_top_k_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (1, [0.25, 9.0]),
        (2, []),
        (3, [0.0, 1.0]),
    ]
    rows += [
        (None, [1.0, 1.0]),
        (4, [1e30, 0.0]),
        *enumerate(INVALID_VECTORS, start=10),
    ]
    df = search.quantise(embeddings(spark, [(*row, None) for row in rows]))
    result = search.top_k(df.filter("vec_id % 10 = 0"), df)
    assert_rows(result, [(0, 1, 1, 256 * 128), (0, 2, 2, 0), (0, 3, 3, -256)])
    assert_rows(search.top_k(df.filter("vec_id = 0"), df.filter("vec_id = 0")), [])


def test_empty_input_returns_no_rows(spark):
    empty_df = search.quantise(embeddings(spark, []))
    assert_rows(search.top_k(empty_df, empty_df), [])
    assert_rows(near_duplicates(embeddings(spark, [])).rows, [])


def test_duplicates_match_brute_force_for_pairs_chains_clusters_and_edge_cases(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 24)).tolist()
    for size, noise in [(2, 0.05)] * 20 + [
        (12, 0.05),
        (30, 0.1),
        (150, 0.03),
        (200, 0.14),
    ]:
        vectors += crowd(rng, size, noise)
    vectors += [[np.cos(step / 6), np.sin(step / 6)] for step in range(20)]
    rows = [
        (n, vector, 1) for n, vector in enumerate(vectors + vectors[-30:], start=100)
    ]
    rows += [
        (n, vector, 2)
        for n, vector in enumerate([*INVALID_VECTORS, [], [0.0, -0.0]] * 2)
    ]
    rows += [
        (50, [1.0], None),
        (51, [1.0], None),
        (52, [1e300, 0.0], 2),
        (None, [1e-300], 2),
    ]
    rows += [(53, [0.0, 1.0], 2)] * 2 + [(None, None, None)]

    result = near_duplicates(embeddings(spark, rows))
    assert result.recall == 1
    assert_rows(result.rows, brute_force_duplicates(rows))


def test_merges_similar_clusters_not_connected_by_neighbour_lists(spark):
    angles = [step * 1e-4 for step in range(-20, 1)] + [
        0.2 + step * 1e-4 for step in range(21)
    ]
    rows = [(n, [np.cos(angle), np.sin(angle)], 0) for n, angle in enumerate(angles)]
    result = near_duplicates(embeddings(spark, rows), neighbours=2, max_neighbours=8)
    assert {component for _, _, component, _ in brute_force_duplicates(rows)} == {0}
    assert_rows(result.rows, brute_force_duplicates(rows))


def test_links_dense_cluster_core_without_pairwise_comparisons(spark, monkeypatch):
    pair_counts = []

    def in_tiles_spy(queries, candidates, *args):
        sizes = [
            dict(df.groupBy("group").count().collect()) for df in (queries, candidates)
        ]
        pair_counts.extend(
            size * sizes[1].get(group, 0) for group, size in sizes[0].items()
        )
        return in_tiles(queries, candidates, *args)

    monkeypatch.setattr(embedding_dedup, "in_tiles", in_tiles_spy)
    rng = np.random.default_rng(6)
    noise = np.append(np.full(600, 0.05), np.linspace(0.08, 0.3, 20))
    vectors = (1 + noise[:, None] * rng.standard_normal((len(noise), 24))).tolist()
    rows = [(n, vector, 0) for n, vector in enumerate(vectors + vectors[590:610])]
    result = near_duplicates(embeddings(spark, rows))
    assert_rows(result.rows, brute_force_duplicates(rows))
    assert 0 < sum(pair_counts) < 0.1 * len(vectors) ** 2


def test_nn_descent_recovers_neighbours_missed_by_initial_trees(spark):
    rng = np.random.default_rng(4)
    vectors = [
        vector for _ in range(25) for vector in crowd(rng, 12, 0.02, dimensions=8)
    ]
    points = frame(spark, "id long, vector array<double>", enumerate(vectors))
    points = points.withColumn("group", F.lit(0))

    def measure_recall(iterations: int, searches: int) -> float:
        descent = NNDescent(0.98, 4, trees=2, leaf_size=4, max_iterations=iterations)
        graph = None
        for seed in range(searches):
            graph = descent.refine(points, graph, seed)
        return descent.links(graph.rows).count() / (11 * len(vectors))

    # Neighbour lists must grow from 4 entries to 11. Points that the initial trees separate from
    # the rest of their cluster share no neighbours with it, so they need a second search.
    assert measure_recall(iterations=0, searches=1) < 0.5
    assert measure_recall(iterations=8, searches=1) > 0.9
    assert measure_recall(iterations=8, searches=2) > 0.98


def test_audit_warns_and_reports_low_recall(spark):
    rng = np.random.default_rng(5)
    vectors = [vector for _ in range(100) for vector in crowd(rng, 2, 0.08)]
    rows = [(n, vector, 0) for n, vector in enumerate(vectors)]
    with pytest.warns(UserWarning, match="audited links"):
        result = near_duplicates(
            embeddings(spark, rows),
            max_searches=1,
            trees=1,
            leaf_size=2,
            max_iterations=0,
        )
    n_expected = sum(n_links for _, n_links, _, _ in brute_force_duplicates(rows))
    assert result.recall == pytest.approx(
        result.rows.agg(F.sum("n_links")).first()[0] / n_expected
    )
