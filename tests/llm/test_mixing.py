import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import jobs
from tallyloom.llm.mixing import choose_exponent, mix
from tests.llm.corpus import corpus_sql, documents, token_ids
from tests.support import assert_rows, sample_data

SCHEMA = "doc_id long, source string, n long"
SIZES = np.array([9000, 450, 10])
COUNTS = np.array([1, 2, 10])


def weights(exponent: float) -> np.ndarray:
    powers = np.repeat(SIZES, COUNTS) ** exponent
    return powers / powers.sum()


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    uncapped = weights(choose_exponent(SIZES, COUNTS, 10_000, 0.9, max_epochs=1000))
    assert -(uncapped * np.log(uncapped)).sum() == pytest.approx(0.9 * math.log(13))
    capped = weights(choose_exponent(SIZES, COUNTS, 10_000, 0.9, max_epochs=4))
    assert capped[-1] * 10_000 / SIZES[-1] == pytest.approx(4)
    assert choose_exponent(SIZES, COUNTS, 10_000, 0.1, max_epochs=4) == 1
    with pytest.raises(ValueError):
        choose_exponent(SIZES, COUNTS, 40_001, 0.9, max_epochs=4)


def test_mix_meets_quotas_with_uniform_epochs_and_interleaved_sources(
    spark, finely_sliced
):
    rng = Random(12)
    source_names = ["web"] * 2400 + ["books"] * 400 + [None] * 200
    rows = [(n, name, rng.randint(1, 40)) for n, name in enumerate(source_names)]
    mixture = mix(documents(spark, rows, SCHEMA), F.col("n"), block_tokens=500)
    sampled = mixture.rows.select(
        "doc_id", "source", "n", "epoch", "position"
    ).collect()

    assert 0 < mixture.exponent < 1
    assert len({(row.doc_id, row.epoch) for row in sampled}) == len(sampled)
    for source in mixture.sources.collect():
        source_rows = [row for row in sampled if row.source == source.source]
        assert abs(sum(row.n for row in source_rows) - source.quota) <= 20
        assert (
            abs(
                sum(row.n for row in source_rows if row.position < 0.1)
                - source.quota / 10
            )
            <= 40
        )
        counts, epochs = (
            Counter(row.doc_id for row in source_rows),
            source.quota // source.tokens,
        )
        assert {counts[n] for n, name, _ in rows if name == source.source} == {
            epochs,
            epochs + 1,
        }
    ordered = sorted(
        (row for row in sampled if row.source is None), key=lambda row: row.position
    )
    assert [row.doc_id for row in ordered[:200]] != [
        row.doc_id for row in ordered[200:400]
    ]

    rerun = mix(
        documents(spark, rows[::-1], SCHEMA).repartition(3),
        F.col("n"),
        block_tokens=500,
    )
    assert_rows(
        rerun.rows.select("doc_id", "source", "n", "epoch", "position"), sampled
    )


def test_mix_preserves_balanced_corpus_with_edge_case_rows(spark, as_if_large):
    rows = [(1, "a", 1)] * 300 + [(None, "", 100)] * 3 + [(2, None, 300)]
    docs = documents(spark, rows + [(3, "b", None), (4, "a", 0)], SCHEMA)
    mixed = mix(docs, F.col("n"), block_tokens=20).rows
    assert_rows(
        mixed.select(*docs.columns[:3], "epoch", "row"),
        [(*row, 0, "row") for row in rows],
    )


@pytest.mark.parametrize("rows, budget", [([], None), ([], 5), ([(1, "a", 5)], 0)])
def test_empty_input_or_zero_budget_returns_no_rows(spark, rows, budget):
    assert_rows(mix(documents(spark, rows, SCHEMA), F.col("n"), budget).rows, [])


def test_mixed_sources_job_counts_exact_tokens_and_meets_budget(spark):
    data_dir = sample_data("sf0.01")
    texts = dict(corpus_sql(data_dir, "SELECT doc_id, text FROM documents"))
    sampled = jobs.mixed_sources(
        spark, data_dir, budget=400_000, target_entropy=1.0
    ).collect()
    assert all(row.n_tokens == len(token_ids(texts[row.doc_id])) for row in sampled)
    assert sum(row.n_tokens for row in sampled) == pytest.approx(400_000, rel=0.05)
    assert np.ptp([row.weight for row in sampled]) < 1e-6
