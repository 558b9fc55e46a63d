"""Encode full texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.functions import ColumnOrName
from tallyloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    hash_spans,
    is_between,
    is_space,
    concat_ranges,
    iter_text_slices,
)
from tallyloom.llm.documents import sanitize_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

_CACHE_SLOT_DTYPE = np.dtype(
    [("hash", np.uint64), ("start", np.int32), ("length", np.int32)]
)
_REMEMBERED_WORDS = 2**22
_REMEMBERED_IDS = 2**23


class Encoder:
    """Caching wrapper that produces the tokenizer's exact ids and appends ``end_id`` to each text.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and
    only cache misses are tokenized. The per-worker cache is keyed by a 64-bit word hash and uses
    about 100 MB. Other tokenizer types bypass the cache and receive full texts.
    """

    def __init__(self, tokenizer_file: str | None = None, end_id: int = END_ID):
        path = tokenizer_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
        )
        config_json = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.vocabulary_size = max(*self._tokenizer.get_vocab().values(), end_id) + 1
        self._token_bytes = None
        if _respects_word_boundaries(json.loads(config_json)):
            tokens = map(self._tokenizer.id_to_token, range(self.vocabulary_size))
            self._token_bytes = np.array(
                [len(token or "") for token in tokens], np.int32
            )
        self._slots = self._ids = None
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat uint32 array, and each text's offsets."""
        if self._token_bytes is None:
            rows = [self._tokenize([text]) for text in texts.to_pylist()]
            ids = np.concatenate(rows)
            offsets = lengths_to_offsets([len(row) for row in rows])
        else:
            ids, offsets = self._encode_by_word(*flatten_bytes(texts))
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_by_word(self, data: np.ndarray, offsets: np.ndarray):
        if self._ids is None or self._used + len(data) > len(self._ids):
            self._slots, self._used = np.zeros(_REMEMBERED_WORDS, _CACHE_SLOT_DTYPE), 0
            self._ids = np.empty(max(_REMEMBERED_IDS, len(data)), "<u4")
        word_offsets = _find_word_boundaries(data, offsets)
        hashes = hash_spans(data, word_offsets[:-1], word_offsets[1:])
        entries = self._slots.take(_get_cache_slots(hashes))

        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_words = (
            to_binary_array(data, word_offsets)
            .take(misses[first_indices])
            .cast(pa.string())
        )
        entries[misses] = self._remember(new_hashes, new_words).take(inverse)

        ids = self._ids.take(concat_ranges(entries["start"], entries["length"]))
        return (
            ids,
            lengths_to_offsets(entries["length"])[
                np.searchsorted(word_offsets, offsets)
            ],
        )

    def _remember(self, hashes: np.ndarray, words: pa.Array) -> np.ndarray:
        ids = self._tokenize(words.to_numpy(zero_copy_only=False).tolist())
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
        )
        entries = np.empty(len(words), _CACHE_SLOT_DTYPE)
        entries["hash"] = hashes
        entries["start"], entries["length"] = self._used + offsets[:-1], np.diff(
            offsets
        )
        self._slots[_get_cache_slots(hashes)] = entries
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return entries

    def _tokenize(self, parts: list[str]) -> np.ndarray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        (encoding,) = self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


def token_count(
    spark: SparkSession, encoder: Encoder, text: ColumnOrName = "text"
) -> Column:
    """Count the tokens in a text, including the end-of-text id. Null is treated as empty text."""
    encoder_bc = spark.sparkContext.broadcast(encoder)

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for rows in iter_text_slices(texts):
            counts[rows] = np.diff(encoder_bc.value.encode(texts[rows])[1])
        return pa.array(counts)

    return count_tokens(sanitize_text(text))


def _get_cache_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_REMEMBERED_WORDS - 1)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a byte-level tokenizer always splits, regardless of context.

    These are whitespace after a visible character, and a comma or full stop after an ASCII letter.
    """
    is_visible = is_between(data, "!", "~")
    # No two-byte UTF-8 whitespace character has a lead byte in this range.
    is_visible[1:] |= is_between(data[:-1], "\xc3", "\xdf")
    is_letter = is_between(data | 0x20, "a", "z")
    is_punct = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space(data[1:])) | (
        is_letter[:-1] & is_punct[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _respects_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_atomic_token, config["added_tokens"]))
    )


def _is_atomic_token(added_token: dict) -> bool:
    is_unsplittable = all(
        "!" <= char <= "~" and char not in ",." for char in added_token["content"]
    )
    return is_unsplittable and not any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
