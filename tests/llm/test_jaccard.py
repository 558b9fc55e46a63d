import re
from fractions import Fraction
from random import Random

import pytest

from tallyloom.llm import jaccard
from tallyloom.llm.metric_join import MetricJoin
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    brute_force_classes,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, frame

# Low enough that a few dozen documents are partitioned across tasks and split again within them.
SMALL_LIMITS = {"pivots": 3, "elements_per_task": 6000, "pairs_per_leaf": 40}


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force(rows, width: int, percent: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]

    def are_linked(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    components = brute_force_classes([doc_id for doc_id, _ in rows], are_linked)
    return [
        (row[0], len(shingle_set), *component)
        for row, shingle_set, component in zip(rows, shingle_sets, components)
    ]


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def near_duplicate_corpus() -> list[tuple]:
    """Generate near-threshold variants, a long edit chain, a shared passage and unrelated texts."""
    rng = Random(5)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 90)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(70)
    ] + chain
    texts += [f"{generate_text(rng, rng.randint(1, 20))} {passage}" for _ in range(40)]
    texts += [generate_text(rng, rng.randint(1, 9)) for _ in range(60)]
    texts += ["One two", "ONE\ttwo\n", "two one", "É a", "é a"]
    rng.shuffle(texts)
    return list(enumerate(texts, start=10))


@pytest.mark.parametrize("width, percent, limits", [(3, 90, SMALL_LIMITS), (5, 80, {})])
def test_components_and_link_counts_match_brute_force(spark, width, percent, limits):
    rows = near_duplicate_corpus()
    actual = jaccard.find_similar_documents(
        documents(spark, rows), width, percent / 100, **limits
    )
    assert_rows(actual, brute_force(rows, width, percent))


def test_handles_edge_cases_and_similarity_at_threshold(spark, as_if_large):
    rows = edge_case_documents() + [
        (20, "a b c d e"),
        (21, "a b c d"),
        (22, "a b c"),
        (None, "a b c"),
    ]
    actual = jaccard.find_similar_documents(
        documents(spark, rows), width=1, threshold=0.8
    )
    expected = brute_force(rows, 1, 80)
    assert expected[-4:] == [
        (20, 5, 20, 1),
        (21, 4, 20, 1),
        (22, 3, 22, 1),
        (None, 3, 22, 1),
    ]
    assert_rows(actual, expected)


def test_metric_join_is_exact_for_varying_distances(spark):
    rng = Random(6)
    starts = [rng.randrange(400) for _ in range(250)]
    sets = [set(range(start, start + rng.randint(80, 120))) for start in starts]
    rows = [
        (0, vertex, 1 + vertex % 3, list(elements))
        for vertex, elements in enumerate(sets)
    ]
    df = frame(
        spark, "region long, vertex long, copies long, elements array<long>", rows
    )
    actual = (
        MetricJoin(Fraction(4, 5), 4, 12_000, 30)
        .links(df)
        .groupBy("vertex")
        .sum("links")
    )

    def count_links(vertex: int) -> int:
        matches = (
            5 * len(sets[vertex] & other) >= 4 * len(sets[vertex] | other)
            for other in sets
        )
        return sum(
            row[2]
            for row, is_match in zip(rows, matches)
            if is_match and row[1] != vertex
        )

    assert_rows(
        actual,
        [(vertex, n) for vertex in range(len(sets)) if (n := count_links(vertex))],
    )


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    rows = edge_case_documents()
    deduplicated = jaccard.drop_similar_documents(
        documents(spark, rows + [(0, apply_random_edits(Random(7), rows[5][1], 50))])
    )
    assert deduplicated.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    expected_ids = [None, None, -(2**63), 0, 1, 2, 3, 5, 6, 7, 7]
    assert_rows(
        deduplicated.select("doc_id", "key"),
        [(doc_id, "key") for doc_id in expected_ids],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(jaccard.find_similar_documents(documents(spark, [])), [])


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard.find_similar_documents(documents(spark, []), threshold=0)
