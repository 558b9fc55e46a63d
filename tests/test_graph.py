from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tallyloom.operators.graph.communities import detect_communities
from tallyloom.operators.graph.components import connected_components
from tallyloom.operators.graph.pagerank import pagerank
from tallyloom.plans.messenger import jobs
from tests.support import assert_rows, frame, sample_data, sql_rows


def reference_components(edges) -> dict[int, int]:
    labels = {vertex: vertex for edge in edges for vertex in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def modularity(edges, labels) -> float:
    degree_sums = Counter(labels[vertex] for edge in edges for vertex in edge)
    num_internal = sum(labels[a] == labels[b] for a, b in edges)
    return num_internal / len(edges) - sum(
        (n / 2 / len(edges)) ** 2 for n in degree_sums.values()
    )


def exact_pagerank(edges) -> dict[int, float]:
    vertices = sorted({vertex for a, b, _ in edges for vertex in (a, b)})
    adjacency = np.zeros((len(vertices), len(vertices)))
    for source, target, weight in edges:
        adjacency[vertices.index(target), vertices.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(vertices)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(zip(vertices, np.linalg.solve(system, np.full(len(vertices), 0.15))))


def test_connected_components_merges_long_chains_across_tasks(spark):
    chain = Random(3).sample(range(-100, 400), 500)
    star = [(1000, leaf) for leaf in range(700, 900)]
    edges = [*pairwise(chain), *star, (2001, 2000), (3000, 3000)]
    labels = reference_components(edges)
    sizes = Counter(labels.values())
    actual = connected_components(
        frame(spark, "a long, b long", edges), min_edges_per_task=5
    )
    assert_rows(
        actual, [(vertex, label, sizes[label]) for vertex, label in labels.items()]
    )


def test_pagerank_meets_tolerance_with_hubs_cycles_and_dangling_nodes(spark):
    edges = [(0, leaf, leaf) for leaf in range(1, 40)] + [
        (leaf, 0, 1) for leaf in range(1, 9)
    ]
    edges += [(a, b, 1) for a, b in pairwise([5, 50, 51, 52, 53, 54, 55, 56, 50])]
    edges_df = frame(spark, "source long, target long, weight long", edges)
    actual = dict(pagerank(edges_df, tolerance=0.001, edges_per_part=7).collect())
    assert actual == pytest.approx(exact_pagerank(edges), rel=0.001)


def test_contact_influence_matches_exact_pagerank_on_edge_case_data(
    spark, awkward_data
):
    edges = sql_rows(
        awkward_data,
        """SELECT sender_id, receiver_id, count(DISTINCT message_id)
           FROM messages WHERE sender_id <> receiver_id GROUP BY ALL""",
    )
    in_degrees = Counter(target for _, target, _ in edges)
    actual = jobs.contact_influence(spark, awkward_data).collect()
    assert {r.user_id: r.influence for r in actual} == pytest.approx(
        exact_pagerank(edges), rel=0.01
    )
    assert all(row.distinct_senders == in_degrees[row.user_id] for row in actual)


def test_detect_communities_finds_cliques_in_a_ring_regardless_of_row_order(spark):
    edges = [
        pair
        for start in range(0, 30, 6)
        for pair in combinations(range(start, start + 6), 2)
    ]
    edges += [(5, 6), (11, 12), (17, 18), (23, 24), (0, 29)]
    for rows in (edges, edges[::-1]):
        actual = detect_communities(frame(spark, "a long, b long", rows))
        assert_rows(actual, [(vertex, vertex - vertex % 6, 6) for vertex in range(30)])


def test_communities_are_connected_and_have_higher_modularity_than_components(spark):
    data_dir = sample_data("sf0.01")
    edges = sql_rows(
        data_dir,
        """SELECT sender_id, receiver_id FROM messages WHERE sender_id < receiver_id
           INTERSECT SELECT receiver_id, sender_id FROM messages""",
    )
    actual = jobs.contact_communities(spark, data_dir).collect()
    labels = {row.user_id: row.community_id for row in actual}
    internal_edges = [(a, b) for a, b in edges if labels[a] == labels[b]] + [
        (v, v) for v in labels
    ]

    assert {r.user_id: r.contacts for r in actual} == Counter(
        v for edge in edges for v in edge
    )
    assert labels == reference_components(internal_edges)
    assert modularity(edges, labels) > max(
        0.8, modularity(edges, reference_components(edges))
    )


@pytest.mark.parametrize("job", [jobs.contact_communities, jobs.contact_influence])
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).count() == 0
