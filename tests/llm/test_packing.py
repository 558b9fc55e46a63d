import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import jobs, packing
from tallyloom.llm.bin_completion import best_fit_decreasing, pack_bins, lower_bound
from tallyloom.llm.tokens import Encoder
from tests.llm.corpus import corpus_sql, documents, edge_case_documents, token_ids
from tests.support import assert_rows, frame, sample_data


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def solve_subset(mask: int) -> tuple[int, int]:
        options = []
        for item in (item for item in range(len(lengths)) if mask >> item & 1):
            bins, fill = solve_subset(mask ^ 1 << item)
            fits = fill + lengths[item] <= capacity
            options.append(
                (bins, fill + lengths[item]) if fits else (bins + 1, lengths[item])
            )
        return min(options, default=(0, capacity))

    return solve_subset(2 ** len(lengths) - 1)[0]


def expected_chunks(doc_id, text, capacity: int) -> list[tuple]:
    ids = token_ids(text)
    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    return [
        (
            doc_id,
            chunk_index,
            start,
            end - start,
            np.array(ids[start:end], "<u4").tobytes(),
        )
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def validate_sequences(rows, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@given(st.lists(st.integers(1, 20), min_size=1, max_size=9), st.integers(20, 31))
@settings(max_examples=200, deadline=None)
def test_exhaustive_search_is_optimal(lengths, capacity):
    bins = pack_bins(lengths, capacity, steps_per_item=10**6)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert max(map(sum, bins)) <= capacity
    assert (
        lower_bound(lengths, capacity)
        <= len(bins)
        == optimal_bin_count(lengths, capacity)
    )


def test_search_improves_on_suboptimal_best_fit():
    rng, improved_count = Random(4), 0
    for lengths in ([rng.randint(18, 48) for _ in range(11)] for _ in range(300)):
        if (baseline := len(best_fit_decreasing(lengths, 100))) > lower_bound(
            lengths, 100
        ):
            assert len(pack_bins(lengths, 100, 0)) == baseline
            assert (
                n_bins := len(pack_bins(lengths, 100, 10**6))
            ) == optimal_bin_count(lengths, 100)
            improved_count += n_bins < baseline
    assert improved_count > 5


@given(st.lists(st.integers(1, 50), max_size=120), st.integers(0, 12))
@settings(max_examples=200, deadline=None)
def test_truncated_search_preserves_items_and_is_no_worse_than_best_fit(
    lengths, steps_per_item
):
    bins = pack_bins(lengths, 50, steps_per_item)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(0 < sum(bin_items) <= 50 for bin_items in bins)
    assert len(bins) <= len(best_fit_decreasing(lengths, 50))


def test_search_on_large_pool_halves_best_fit_gap_to_lower_bound():
    rng = Random(5)
    lengths = [rng.randint(200, 520) for _ in range(3000)]
    bins = pack_bins(lengths, 1024, steps_per_item=8)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert max(map(sum, bins)) <= 1024
    assert 2 * len(bins) <= len(best_fit_decreasing(lengths, 1024)) + lower_bound(
        lengths, 1024
    )


def test_edge_case_documents_are_split_and_packed_without_token_loss(
    spark, as_if_large
):
    boundary_rows = [(20 + n, " a" * n) for n in (62, 63, 64, 127)]
    rows = edge_case_documents() + boundary_rows + [(9, "Equal rows.")] * 90
    chunks = packing.split_into_pieces(documents(spark, rows), Encoder(), capacity=64)
    packed = packing.pack_pieces(chunks, capacity=64, pool_size=30)

    packed_rows = packed.collect()
    expected = Counter(chunk for row in rows for chunk in expected_chunks(*row, 64))
    assert Counter((*row[:4], bytes(row.ids)) for row in packed_rows) == expected
    sequences = {
        row.sequence_id: row[1:] for row in packing.build_sequences(packed).collect()
    }
    assert sequences == {
        seq_id: (
            [c.doc_id for c in seq],
            [c.offset for c in seq],
            b"".join(c.ids for c in seq),
        )
        for seq_id, seq in validate_sequences(packed_rows, 64).items()
    }


def test_packing_preserves_extra_columns_and_overwrites_output_columns(spark):
    chunks = frame(
        spark, "length int, number string, offset string", [(3, "a", ""), (5, "b", "")]
    )
    assert_rows(
        packing.pack_pieces(chunks, 8).select("number", "offset"), [("a", 5), ("b", 0)]
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError):
        packing.pack_pieces(frame(spark, "length int", [(length,)]), 8)


def test_empty_input_returns_no_sequences(spark):
    assert_rows(
        packing.pack_pieces(packing.split_into_pieces(documents(spark, []), Encoder())),
        [],
    )


def test_sample_corpus_packs_close_to_lower_bound(spark):
    data_dir = sample_data("sf0.01")
    packed_rows = jobs.packed_pieces(spark, data_dir).collect()
    texts = corpus_sql(data_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (*c[:4], zlib.crc32(c[4])) for row in texts for c in expected_chunks(*row, 1024)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    lengths = [row.length for row in packed_rows]
    n_bins = len(validate_sequences(packed_rows, 1024))
    assert n_bins <= min(
        len(best_fit_decreasing(lengths, 1024)), 1.005 * lower_bound(lengths, 1024)
    )
