"""Pack documents into training sequences, splitting only those that exceed the sequence length.

``split_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns pieces to sequences,
and ``build_sequences`` concatenates their token ids. Token ids are stored in binary columns as
little-endian unsigned 32-bit integers.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    iter_text_slices,
)
from tallyloom.llm.bin_completion import pack_bins
from tallyloom.llm.documents import (
    get_unused_column_name,
    sanitize_text,
    with_struct_fields,
)
from tallyloom.llm.tokens import Encoder
from tallyloom.sources.scratch import store

SEQUENCE_TOKENS = 1024


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents into rows of ``(doc_id, piece, start, length, ids)``.

    A document longer than ``capacity`` is split into full-length pieces, with any remainder in the
    first piece. Null or empty text yields only the end-of-document token. Rows with null or
    duplicate ids are processed like any other.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                token_ids, offsets = broadcast_encoder.value.encode(batch["text"][rows])
                yield _build_piece_batch(
                    batch["doc_id"][rows], token_ids, np.diff(offsets), capacity
                )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_size: int = 16_384,
    steps_per_piece: int = 8,
) -> DataFrame:
    """Bin-pack pieces by ``length``, assigning each a ``sequence_id`` and an ``offset``.

    Each full-length piece gets its own sequence. Shorter pieces are hash-partitioned into pools of
    about ``pool_size``, regardless of source or length, and each pool is packed by bin completion.
    Duplicate rows count as separate pieces. Raises ``ValueError`` unless every length is between 1
    and ``capacity``.
    """
    row_id_col = get_unused_column_name(pieces)
    length = F.col("length")
    numbered = store(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    num_short, num_invalid = numbered.agg(
        F.count_if(length < capacity),
        F.count("*") - F.count_if(length.between(1, capacity)),
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces don't have a length from 1 to {capacity}"
        )

    def assign_sequences(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool.sort_by("number"), capacity, steps_per_piece)

    short_pieces = numbered.filter(length < capacity)
    num_pools = max(1, math.ceil(num_short / pool_size))
    assignments = (
        short_pieces.select(F.col(row_id_col).alias("number"), length)
        .groupBy(F.pmod(F.xxhash64("number"), F.lit(num_pools)))
        .applyInArrow(assign_sequences, "number long, sequence_id long, offset long")
    )
    assignment_col = get_unused_column_name(numbered)
    assignments = assignments.select(
        F.col("number").alias(row_id_col),
        F.struct("sequence_id", "offset").alias(assignment_col),
    )
    packed = with_struct_fields(
        short_pieces.join(assignments, row_id_col), F.col(assignment_col)
    ).drop(assignment_col)
    full_piece_columns = {
        "sequence_id": F.col(row_id_col),
        "offset": F.lit(0).cast("long"),
    }
    return (
        numbered.filter(length == capacity)
        .withColumns(full_piece_columns)
        .unionByName(packed)
        .drop(row_id_col)
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = offsets_to_row_indices(lengths_to_offsets(piece_counts))
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(token_ids, lengths_to_offsets(end - start)),
        }
    )


def _pack_pool(pool: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Assign each piece a sequence and offset. A sequence's id is its first piece's row id."""
    lengths = pool["length"].to_pylist()
    row_ids_by_length = defaultdict(list)
    for row_id, length in zip(pool["number"].to_pylist(), lengths):
        row_ids_by_length[length].append(row_id)
    assignments = []
    for bin_lengths in pack_bins(lengths, capacity, steps_per_piece):
        sequence_id = row_ids_by_length[bin_lengths[0]][-1]
        offset = 0
        for length in bin_lengths:
            assignments.append((row_ids_by_length[length].pop(), sequence_id, offset))
            offset += length
    return pa.table(list(np.array(assignments).T), ["number", "sequence_id", "offset"])
