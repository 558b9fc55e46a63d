import zlib
from itertools import product
from random import Random

import numpy as np
import pytest

from tallyloom.llm import jobs, language
from tallyloom.llm.arrays import lengths_to_offsets
from tests.llm.corpus import corpus_sql, documents, edge_case_documents, generate_text
from tests.support import assert_rows, sample_data

SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ta re mi on du la es in or ke",
    "bb": "sch ung ei zu ver ta ich au ge ün",
    "cc": "то на ра ли ко ст ен во",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(13)
    rows = [
        (generate_text(rng, 300, SYLLABLES[lang]), lang)
        for lang in ["aa", *SYLLABLES] * 5
    ]
    return language.fit(documents(spark, [*rows, (None, "aa"), ("中文", None)], SCHEMA))


def test_viterbi_finds_optimal_path():
    rng, penalty = np.random.default_rng(14), 3
    offsets = lengths_to_offsets(rng.integers(0, 7, 80))
    scores = rng.integers(-6, 0, (3, offsets[-1])).astype(np.float32)
    actual = language.viterbi(scores, offsets, penalty)

    def score_path(path, start: int) -> float:
        emission_score = sum(scores[lang, start + i] for i, lang in enumerate(path))
        return emission_score - penalty * np.count_nonzero(np.diff(path))

    for start, stop in zip(offsets, offsets[1:]):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=stop - start)
        )
        assert score_path(actual[start:stop], start) == best_score


def test_segments_mixed_text_at_language_boundaries(spark, model):
    rng = Random(15)
    segments = [
        ("bb", "Schung verich " + generate_text(rng, 20, SYLLABLES["bb"]) + " zuschei")
    ]
    segments += [
        (
            "aa",
            "Dulake remion "
            + generate_text(rng, 80)
            + " ge "
            + generate_text(rng, 9)[:-1],
        )
    ]
    segments += [("cc", "ТО")]
    text = "\U0001f642 1. " + ", ".join(segment for _, segment in segments) + "!"
    (row,) = language.detect_languages(
        documents(spark, [(text, "cc")], SCHEMA), model
    ).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    letter_fraction = sum(map(str.isalpha, segments[1][1])) / sum(
        map(str.isalpha, text)
    )
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(letter_fraction))


def test_handles_edge_cases_and_unknown_script(spark, model, as_if_large):
    rows = edge_case_documents() + [(20, "12 ²½ Ⅳ … \U0001f642"), (21, "中文")]
    predictions = language.detect_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert 0 <= row.score <= 1 and row.key == "key"
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES) == bool(row.spans) == has_letter
    by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert by_id[20] == by_id[1] == ("und", 0) and by_id[4] == ("aa", 1)
    assert by_id[21][1] < 0.6


def test_handles_unlabeled_training_data_and_empty_input(spark, model):
    docs = documents(spark, [("Some words", None)], SCHEMA)
    predictions = language.detect_languages(docs, language.fit(docs))
    assert_rows(predictions.select("lang_pred", "score", "spans"), [("und", 0.0, [])])
    assert_rows(language.detect_languages(docs.limit(0), model), [])


def test_accuracy_on_held_out_documents(spark):
    data_dir = sample_data("sf0.01")
    true_labels = dict(corpus_sql(data_dir, "SELECT doc_id, lang FROM documents"))
    predictions = jobs.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
