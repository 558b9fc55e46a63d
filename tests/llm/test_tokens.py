"""Tests for tokenization and grammar-compressed token storage."""

import os
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import jobs, token_files, tokens
from tallyloom.llm.grammar import compress
from tallyloom.llm.tokens import END_ID, Encoder
from tests.llm.corpus import (
    corpus_sql,
    documents,
    edge_case_documents,
    generate_text,
    token_ids,
    tokenizer,
)
from tests.support import assert_rows, sample_data

ENCODER = Encoder()
FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2028\u3000.,'séà1_",
    "  ",
    "'ll",
    "ab",
    "<|endoftext|>",
    "中",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(max_examples=500, deadline=None)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert encode_texts(ENCODER, texts) == list(map(token_ids, texts))


def test_small_or_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 8)
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 500)
    encoder, rng = Encoder(), Random(2)
    for text in (generate_text(rng, rng.randint(1, 200)) for _ in range(30)):
        assert encode_texts(encoder, [text]) == [token_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    texts = ["One, two.  THREE", ""]
    expected = [
        [*tokenizer(name).encode(t, add_special_tokens=False).ids, END_ID]
        for t in texts
    ]
    assert (
        encode_texts(Encoder(f"{os.environ['TOKENIZER_DIR']}/{name}"), texts)
        == expected
    )


@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=4), st.integers(1, 40)),
        max_size=8,
    ),
    st.sampled_from([3, 70_000]),
    st.integers(0, 300),
    st.integers(0, 300),
)
@settings(max_examples=200, deadline=None)
def test_grammar_expands_any_range_to_original_ids(runs, vocabulary_size, start, stop):
    ids = (
        vocabulary_size
        - 1
        - np.array([n for part, count in runs for n in part * count], "<u4")
    )
    grammar = compress(ids, vocabulary_size, max_rules=40, passes=8)
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_compress_merges_most_frequent_pair_first_and_nests_rules():
    grammar = compress(
        np.array([0, 1, 2] * 6 + [0, 1], "<u4"), 3, max_rules=2, passes=2
    )
    assert grammar.rules[0].tolist() == [0, 1] and 3 in grammar.rules[1]
    assert grammar.lengths.tolist() == [2, 3] and len(grammar.symbols) == 7
    assert len(compress(np.zeros(4096, "<u4"), 3, max_rules=8, passes=8).symbols) == 16


def test_edge_case_documents_round_trip_with_random_access(
    spark, tmp_path, as_if_large
):
    rng, path = Random(3), str(tmp_path)
    rows = edge_case_documents() + [
        (n, generate_text(rng, 60)) for n in range(90, 10, -1)
    ]
    token_files.write_tokens(documents(spark, rows), path, Encoder(), shard_tokens=500)

    loaded = token_files.read_documents(spark, path).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in loaded]
    assert [row.doc_id for row in loaded] == [None] * 2 + sorted(
        n for n, _ in rows if n is not None
    )
    assert [row.start + row.n_tokens for row in loaded] == list(
        accumulate(map(len, ids))
    )
    stored = [(row.doc_id, doc_tokens) for row, doc_tokens in zip(loaded, ids)]
    assert sorted(stored, key=repr) == sorted(
        ((n, token_ids(t)) for n, t in rows), key=repr
    )

    subset = token_files.read_documents(spark, path, id_range=(6, 20))
    assert_rows(subset, [row for row in loaded if row.doc_id and 6 <= row.doc_id <= 20])
    stream = [token for doc_tokens in ids for token in doc_tokens]
    range_rows = token_files.read_range(
        spark, path, len(stream) - 2003, len(stream) - 5
    ).collect()
    assert len(range_rows) > 1
    range_bytes = b"".join(row.ids for row in sorted(range_rows))
    assert np.frombuffer(range_bytes, "<u4").tolist() == stream[-2003:-5]
    with pytest.raises(FileExistsError):
        token_files.write_tokens(documents(spark, rows), path, Encoder())


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    token_files.write_tokens(documents(spark, []), str(tmp_path), Encoder())
    assert_rows(token_files.read_documents(spark, str(tmp_path)), [])


def test_sample_corpus_is_stored_losslessly_in_under_two_bytes_per_token(
    spark, tmp_path
):
    data_dir = sample_data("sf0.01")
    expected = []
    start = 0
    for doc_id, text in corpus_sql(
        data_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        ids = np.array(token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(jobs.token_file_digest(spark, data_dir, str(tmp_path)), expected)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 1.4 * start
    )
