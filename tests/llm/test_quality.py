from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import quality
from tallyloom.llm.tables import SCHEMAS, load
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, frame, sample_data


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark):
    docs, labels = (
        load(spark, sample_data("sf0.01"), name) for name in ("documents", "labels")
    )
    target = quality.filter_labelled_good(docs, labels.where("doc_id % 2 = 0"))
    scored = quality.resample(docs, quality.fit(target, docs))
    held_out = scored.join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality")
    keep_rates = dict(held_out.agg(F.avg(F.col("selected").cast("int"))).collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_keeps_clean_and_drops_toxic_held_out_documents(spark):
    docs, labels = (
        load(spark, sample_data("sf0.1"), name) for name in ("documents", "labels")
    )
    scored = quality.resample(
        docs, quality.fit_to_labels(docs, labels.where("doc_id % 4 != 1"))
    )
    held_out = scored.join(labels.where("doc_id % 4 = 1"), "doc_id").groupBy(
        "quality", "toxic"
    )
    keep_rates = {
        row[:2]: row[2]
        for row in held_out.agg(F.avg(F.col("selected").cast("int"))).collect()
    }
    assert (
        keep_rates[1, 0] > 0.995 and keep_rates[1, 1] < 0.3 and keep_rates[0, 0] < 0.05
    )


def test_detects_toxic_stems_with_unseen_suffixes_among_edge_case_rows(
    spark, as_if_large
):
    rng = Random(18)

    # The toxic terms are synthetic.
    def make_toxic_text(n_words: int, toxic_term: str) -> str:
        return " ".join(
            f"{generate_text(rng, 40)} {toxic_term}" for _ in range(n_words // 40)
        )

    clean = [(n, generate_text(rng, 200)) for n in range(100, 300)]
    toxic = [
        (n, make_toxic_text(120, f"grobz{rng.choice('aeiou')}"))
        for n in range(300, 340)
    ]
    unseen = [
        (400, make_toxic_text(120, "Grobzling!")),
        (401, make_toxic_text(40_000, "grobzy")),
    ]
    docs = documents(spark, clean + toxic + unseen + edge_case_documents())
    labels = [(n, 1, 0) for n in range(100, 250)] + [
        (n, 1, 1) for n in (1, 2, 3, *range(300, 340))
    ]
    model = quality.fit_to_labels(
        docs, frame(spark, SCHEMAS["labels"], labels + [(None, 1, 1)])
    )
    kept_ids = {
        row.doc_id
        for row in quality.keep_selected(docs, model).select("doc_id").collect()
    }
    assert kept_ids >= {4, 6, 7, *range(100, 300)} and not kept_ids & {
        1,
        2,
        3,
        *range(300, 402),
    }


@pytest.mark.parametrize("texts", [[], [None, "", "12 34"], ["again " * 5000]])
def test_fit_ignores_insufficient_negative_examples(spark, texts):
    docs = documents(spark, [(n, generate_text(Random(n), 2000)) for n in range(20)])
    negative_docs = documents(spark, list(enumerate(texts)))
    assert quality.fit(docs, docs, unwanted=negative_docs).unwanted is None


def test_target_excludes_documents_with_any_toxic_label(spark):
    docs = documents(spark, [(n, "Some text.") for n in range(6)])
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 1, 0),
        (3, None, 1),
        (4, 0, 0),
    ]
    target = quality.filter_labelled_good(docs, frame(spark, SCHEMAS["labels"], labels))
    assert_rows(target.select("doc_id"), [(0,), (1,)])


def test_selects_all_documents_in_clean_corpus(spark):
    rng = Random(17)
    docs = documents(
        spark, [(n, generate_text(rng, rng.choice([3, 300, 9000]))) for n in range(90)]
    )
    scored = quality.resample(docs, quality.fit(docs.where("doc_id < 30"), docs))
    assert scored.where("NOT selected").isEmpty()


def test_resample_selects_gumbel_top_k(spark, finely_sliced):
    docs = documents(spark, [(n, "good" if n % 2 else "poor") for n in range(20_000)])
    model = quality.fit(
        docs.where("doc_id % 2 = 1 OR doc_id % 4 = 0"), docs, smoothing=1e-6
    )
    scored = quality.resample(docs, model, k=800).toPandas().sort_values("gumbel_key")
    assert scored.selected.tolist() == [False] * 19_200 + [True] * 800

    # Each text's unigram and start-of-text bigram have a target-to-corpus frequency ratio of
    # 4/3 ("good") or 2/3 ("poor").
    is_good = scored.doc_id % 2 == 1
    assert np.allclose(np.exp(scored.log_weight), np.where(is_good, 16 / 9, 4 / 9))
    assert is_good[scored.selected].mean() == pytest.approx(16 / 20, abs=0.05)
    rerun = quality.resample(docs.repartition(3), model, k=800).where("selected")
    assert_rows(rerun.select("doc_id"), zip(scored.doc_id[scored.selected]))


def test_empty_target_keeps_all_non_blank_documents(spark, as_if_large):
    docs = documents(spark, edge_case_documents())
    labels = frame(spark, SCHEMAS["labels"], [(4, None, None), (None, 1, 0), (6, 0, 0)])
    result = quality.keep_selected(
        docs, quality.fit(quality.filter_labelled_good(docs, labels), docs)
    )
    assert_rows(
        result,
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in edge_case_documents()
            if (row[1] or "").strip()
        ],
    )


@pytest.mark.parametrize("k, selected", [(0, 0), (1, 2), (9, 2)])
def test_duplicate_rows_are_selected_together(spark, k, selected):
    docs = documents(spark, [(1, generate_text(Random(1), 9))] * 2 + [(2, None)])
    assert (
        quality.resample(docs, quality.fit(docs, docs), k).where("selected").count()
        == selected
    )


def test_empty_input_returns_empty_sample(spark):
    docs = documents(spark, [])
    assert_rows(quality.resample(docs, quality.fit(docs, docs)), [])
