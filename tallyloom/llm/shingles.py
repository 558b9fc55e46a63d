"""Build word shingle sets and compute exact counts of the shingles unique to each document.

Texts are split into words on ASCII whitespace, and A to Z are lowercased. A text with fewer words
than the shingle width yields a single shingle of all its words. Shingles are identified by 64-bit
hashes, and shingle sets by 128-bit fingerprints.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import arrays
from tallyloom.llm.documents import sanitize_text

# A posting holds a shingle's hash, minus the bucketing bits, and its owner: the index of its
# document within the batch.
_POSTING_DTYPE = np.dtype([("code", "<u4"), ("owner", "<u2")])
_OWNER_DTYPE = np.dtype([("fingerprint", "<u8", 2), ("size", "<i8")])
_SHARED_OWNER = 2**16 - 1
_BLOCK_SCHEMA = "bucket long, batch long, is_roster boolean, data binary"


def shingle_set(width: int) -> Column:
    """Return the sorted hashes of the distinct shingles in the ``text`` column."""

    @F.arrow_udf("array<long>")
    def to_sets(texts: pa.Array) -> pa.Array:
        sets = _iter_shingle_sets(texts, width)
        return pa.concat_arrays(
            [
                arrays.to_list_array(hashes.view(np.int64), offsets)
                for hashes, offsets in sets
            ]
        )

    return to_sets(sanitize_text())


def set_summary(width: int) -> Column:
    """Return the ``size`` and ``fingerprint`` of the shingle set of the ``text`` column."""

    @F.arrow_udf("size long, fingerprint binary")
    def summarise(texts: pa.Array) -> pa.Array:
        owners = np.concatenate(
            [_build_owner_records(*sets) for sets in _iter_shingle_sets(texts, width)]
        )
        fields = [pa.array(owners["size"]), _extract_fingerprints(owners)]
        return pa.StructArray.from_arrays(fields, ["size", "fingerprint"])

    return summarise(sanitize_text())


def find_isolated_sets(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    total_shingles: int,
    shingles_per_task: int,
) -> DataFrame:
    """Return ``fingerprint``s of sets with too many unshared shingles to be similar to any other.

    Shingles are shuffled in packed blocks, at six bytes per shingle: first by hash bucket, then the
    unshared ones by source batch. Each batch is deduplicated before the shuffle. A hash collision
    can only make a shingle appear shared, so a set that is similar to another is never returned.
    """
    num_buckets = max(1, math.ceil(total_shingles / shingles_per_task))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SHARED_OWNER):
                texts = batch[0][start : start + _SHARED_OWNER]
                for rows in arrays.iter_text_slices(texts, 2 * shingles_per_task):
                    yield _partition_postings(texts[rows], width, num_buckets)

    def select_isolated(blocks: pa.Table) -> pa.Table:
        is_roster = blocks["is_roster"].to_numpy()
        owners = _unpack_blocks(blocks.filter(is_roster)["data"][:1], _OWNER_DTYPE)
        unshared_owners = _unpack_blocks(blocks.filter(~is_roster)["data"], "<u2")
        shared_counts = (
            owners["size"]
            - np.bincount(unshared_owners, minlength=len(owners))[: len(owners)]
        )
        is_isolated = (
            shared_counts * threshold.denominator < owners["size"] * threshold.numerator
        )
        return pa.table({"fingerprint": _extract_fingerprints(owners[is_isolated])})

    return (
        docs.select(sanitize_text())
        .toDF("text")
        .mapInArrow(emit_postings, _BLOCK_SCHEMA)
        .repartitionById(num_buckets, F.col("bucket").cast("int"))
        .mapInArrow(_collect_unshared_owners, _BLOCK_SCHEMA)
        .groupBy("batch")
        .applyInArrow(select_isolated, "fingerprint binary")
    )


def _iter_shingle_sets(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows in arrays.iter_text_slices(texts):
        data, offsets = arrays.flatten_bytes(texts[rows])
        data = data | arrays.is_between(data, "A", "Z") * np.uint8(0x20)
        starts, ends, offsets = arrays.find_runs(~arrays.is_space(data), offsets)

        # Zero-pad each text so that short texts still produce a full-width shingle.
        counts = np.diff(offsets)
        padded_offsets = arrays.lengths_to_offsets(counts + width)
        words = np.zeros(padded_offsets[-1], np.uint64)
        words[arrays.concat_ranges(padded_offsets[:-1], counts)] = arrays.hash_spans(
            data, starts, ends
        )
        hashes = words
        for shift in range(1, width):
            hashes = hashes[:-1] * arrays.HASH_MULTIPLIER + words[shift:]
        counts = np.maximum(counts - width + 1, counts > 0)
        hashes = hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]
        offsets = arrays.lengths_to_offsets(counts)

        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        first_indices = np.flatnonzero(is_first[:-1])
        yield hashes[first_indices], np.searchsorted(first_indices, offsets)


def _build_owner_records(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    owners = np.empty(len(offsets) - 1, _OWNER_DTYPE)
    owners["size"] = np.diff(offsets)
    for half in range(2):
        hashes = arrays.splitmix64(hashes)
        owners["fingerprint"][:, half] = arrays.row_sums(hashes, offsets)
    return owners


def _extract_fingerprints(owners: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(
        owners["fingerprint"].flatten(), 2 * np.arange(len(owners) + 1)
    )


def _partition_postings(
    texts: pa.Array, width: int, num_buckets: int
) -> pa.RecordBatch:
    """Partition a batch's postings by bucket, preceded by a roster block of its owner records."""
    sets = list(_iter_shingle_sets(texts, width))
    owners = np.concatenate([_build_owner_records(*chunk) for chunk in sets])
    hashes, owner_indices = _deduplicate_hashes(
        np.concatenate([chunk_hashes for chunk_hashes, _ in sets]),
        np.repeat(np.arange(len(owners), dtype=np.uint16), owners["size"]),
    )
    postings = np.empty(len(hashes), _POSTING_DTYPE)
    postings["code"], postings["owner"] = hashes, owner_indices
    bucket_ids = ((hashes >> 32) * num_buckets >> 32).view(np.int64)
    offsets = arrays.find_run_offsets(bucket_ids)

    # Derive the batch id from its content so that task retries can't mix up batches.
    salted_fingerprints = owners["fingerprint"][:, 0] + np.arange(
        len(owners), dtype=np.uint64
    )
    batch_id = int(arrays.splitmix64(salted_fingerprints).sum().view(np.int64))
    roster = arrays.to_binary_array(owners, arrays.lengths_to_offsets([len(owners)]))
    return pa.record_batch(
        {
            "bucket": np.append(batch_id % num_buckets, bucket_ids[offsets[:-1]]),
            "batch": np.full(len(offsets), batch_id),
            "is_roster": np.arange(len(offsets)) == 0,
            "data": pa.concat_arrays(
                [roster, arrays.to_binary_array(postings, offsets)]
            ),
        }
    )


def _collect_unshared_owners(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the owners of a bucket's unshared shingles, keeping only distinct ones in memory."""
    hashes = np.empty(0, np.uint32)
    owners = np.empty(0, np.int64)
    batch_ids = []
    for block in blocks:
        is_roster = block["is_roster"].to_numpy(zero_copy_only=False)
        yield block.filter(is_roster)
        block = block.filter(~is_roster)
        data, offsets = arrays.flatten_bytes(block["data"])
        postings = data.view(_POSTING_DTYPE)
        batch_indices = len(batch_ids) + arrays.offsets_to_row_indices(
            offsets // _POSTING_DTYPE.itemsize
        )
        batch_ids += block["batch"].to_pylist()
        hashes, owners = _deduplicate_hashes(
            np.concatenate([hashes, postings["code"]]),
            np.concatenate([owners, batch_indices << 16 | postings["owner"]]),
        )
    owners = np.sort(owners[owners & _SHARED_OWNER != _SHARED_OWNER])
    offsets = arrays.find_run_offsets(owners >> 16)
    yield pa.record_batch(
        {
            "bucket": np.zeros_like(offsets[1:]),
            "batch": np.array(batch_ids, np.int64)[owners[offsets[:-1]] >> 16],
            "is_roster": np.zeros(len(offsets) - 1, bool),
            "data": arrays.to_binary_array(owners.astype("<u2"), offsets),
        }
    )


def _deduplicate_hashes(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct hashes and their owners, using ``_SHARED_OWNER`` for duplicates."""
    order = np.argsort(hashes)
    offsets = arrays.find_run_offsets(hashes[order])
    first_indices = order[offsets[:-1]]
    return hashes[first_indices], np.where(
        np.diff(offsets) == 1, owners[first_indices], _SHARED_OWNER
    )


def _unpack_blocks(blocks: pa.ChunkedArray, dtype) -> np.ndarray:
    return arrays.flatten_bytes(blocks.combine_chunks())[0].view(dtype)
