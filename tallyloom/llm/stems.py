"""The importance weight component that separates unwanted text, such as abuse, from the target.

A few words can make an otherwise fluent text unacceptable while barely changing its
length-normalized weight. Unwanted text therefore has its own generative model: target text mixed
with words that have indicative stems. Stems are hashed byte prefixes of a word, so they generalize
to unseen suffixes. All stems are learned from the examples; there is no word list.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.llm import arrays
from tallyloom.llm.counting import count_by_bucket

BUCKETS = 2**20
STEM_BYTES = range(4, 9)
# A text may contain indicative words at any of these multiples of their rate in the examples.
_DENSITIES = 4.0 ** np.arange(-2, 3)


@dataclass(frozen=True)
class StemModel:
    """Lift of each indicative stem bucket in unwanted text, with 0 for all other buckets.

    ``rate`` is the fraction of words in unwanted text that have an indicative stem.
    """

    lifts: np.ndarray
    rate: float

    def log_ratio(self, texts: pa.Array) -> np.ndarray:
        """Return each full text's log-likelihood ratio of unwanted versus target text."""
        lifts, offsets = _compute_word_lifts(texts, self.lifts)
        hit_indices = np.flatnonzero(lifts)
        gains = np.log1p(lifts[hit_indices, None] * _DENSITIES)
        total_gains = arrays.row_sums(gains, np.searchsorted(hit_indices, offsets))
        expected = np.diff(offsets)[:, None] * self.rate * _DENSITIES
        return np.logaddexp.reduce(total_gains - expected, axis=1) - np.log(
            len(_DENSITIES)
        )


def fit(
    unwanted: DataFrame,
    target: DataFrame,
    min_lift: float = 16.0,
    min_evidence: float = 8.0,
) -> StemModel | None:
    """Fit a model on all ``text`` values of both inputs, or return None if no stem separates them.

    A stem is indicative if it is at least ``min_lift`` times as frequent in unwanted text, and the
    log-likelihood ratio of its count at that rate versus the target rate is at least
    ``min_evidence`` nats. Stems are counted once per unwanted text, so a single repetitive example
    can't cause a word to be flagged.
    """
    counts = count_by_bucket(unwanted, BUCKETS + 1, _list_stem_and_word_buckets)
    observed = counts[:BUCKETS]
    word_count = counts[BUCKETS]
    if not word_count:
        return None
    target_counts = count_by_bucket(
        target, BUCKETS, lambda texts: _hash_stems(texts)[0]
    )
    if not target_counts.any():
        return None

    expected = (target_counts + 1) * word_count * len(STEM_BYTES) / target_counts.sum()
    evidence = (
        observed * np.log(np.maximum(observed, 1) / expected) - observed + expected
    )
    is_indicative = (observed >= min_lift * expected) & (evidence >= min_evidence)
    if not is_indicative.any():
        return None
    lifts = np.where(is_indicative, observed / expected, 0).astype(np.float32)
    hits = count_by_bucket(
        unwanted,
        2,
        lambda texts: (_compute_word_lifts(texts, lifts)[0] > 0).astype(int),
    )
    return StemModel(lifts, hits[1] / word_count)


def _hash_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of each word's stems, and each text's word offsets.

    A word is a run of letters, with A to Z lowercased. Non-ASCII bytes count as letters.
    """
    data, offsets = arrays.flatten_bytes(texts)
    data = np.where(arrays.is_between(data, "A", "Z"), data + 32, data)
    is_letter = arrays.is_between(data, "a", "z") | (data > 127)
    starts, ends, offsets = arrays.find_runs(is_letter, offsets)
    hashes = [
        arrays.hash_spans(data, starts, np.minimum(ends, starts + n)) + n
        for n in STEM_BYTES
    ]
    return (np.stack(hashes) % BUCKETS).view(np.int64), offsets


def _list_stem_and_word_buckets(texts: pa.Array) -> np.ndarray:
    """Return each text's distinct stem buckets, plus the extra bucket ``BUCKETS`` once per word."""
    stems, offsets = _hash_stems(texts)
    keys = np.sort(arrays.offsets_to_row_indices(offsets) * BUCKETS + stems, axis=None)
    distinct_buckets = keys[arrays.find_run_offsets(keys)[:-1]] % BUCKETS
    return np.concatenate([distinct_buckets, np.full(offsets[-1], BUCKETS)])


def _compute_word_lifts(
    texts: pa.Array, lifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    stems, offsets = _hash_stems(texts)
    return lifts.take(stems).max(axis=0), offsets
