"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

A generative bag-of-hashed-n-grams model is fitted to each of the target and raw corpora. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k gives a weighted sample of k documents without replacement.

The features are unigrams and bigrams of both words and word shapes. A shape encodes a word's case,
its trailing punctuation and whether it repeats the previous word, which word hashes alone obscure.

Examples of unwanted text, such as abuse, refine the raw model: it becomes an equal mixture of text
with and without the words indicative of those examples.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import arrays, stems
from tallyloom.llm.counting import count_by_bucket
from tallyloom.llm.documents import document_key, join_results, sanitize_text
from tallyloom.operators.lookup import broadcast_if_small
from tallyloom.operators.ordered import fold_ordered, total
from tallyloom.sources.scratch import store

# Documents with a log weight below this threshold, in nats, don't count towards the default k.
MIN_LOG_WEIGHT = -8.0

# Byte-to-shape lookup table. Punctuation maps to itself, and non-ASCII bytes count as lowercase.
_SHAPES = np.arange(256, dtype=np.uint64)
for _first, _last in ("09", "AZ", "az"):
    _SHAPES[ord(_first) : ord(_last) + 1] = ord(_first)
_SHAPES[128:] = ord("a")


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to raw probability for each n-gram bucket.

    Weights are only comparable between texts of equal length, since a small per-word error would
    accumulate and penalize long documents. Texts longer than ``passage_words`` are therefore
    normalized to that length. The penalty from the ``unwanted`` model is applied in full, without
    length normalization.
    """

    log_ratios: np.ndarray
    passage_words: int = 32
    unwanted: stems.StemModel | None = None

    def log_weight(self) -> Column:
        """Return the log importance weight of the ``text`` column, or null if it has no words."""

        @F.arrow_udf("double")
        def compute_log_weights(texts: pa.Array) -> pa.Array:
            weights = np.zeros(len(texts))
            word_counts = np.zeros(len(texts), np.int64)
            for rows in arrays.iter_text_slices(texts):
                weights[rows], word_counts[rows] = self._weights_and_words(texts[rows])
            return pa.array(weights, mask=word_counts == 0)

        return compute_log_weights(sanitize_text())

    def _weights_and_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ngrams, offsets = _hash_ngrams(texts, len(self.log_ratios))
        word_counts = np.diff(offsets)
        weights = arrays.row_sums(self.log_ratios.take(ngrams).sum(axis=0), offsets)
        weights /= np.maximum(word_counts / self.passage_words, 1)
        if self.unwanted:
            weights -= np.logaddexp(0, self.unwanted.log_ratio(texts)) - np.log(2)
        return weights, word_counts


def filter_labelled_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return target documents: those with a ``quality = 1`` label and no ``toxic = 1`` label."""
    is_good = F.expr("count_if(quality = 1) > 0 AND count_if(toxic = 1) = 0").alias(
        "is_good"
    )
    good_ids = labels.groupBy("doc_id").agg(is_good).filter("is_good").select("doc_id")
    return docs.join(broadcast_if_small(good_ids), "doc_id", "semi")


def filter_labelled_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents with at least one ``toxic = 1`` label."""
    toxic_ids = labels.filter("toxic = 1").select("doc_id").distinct()
    return docs.join(broadcast_if_small(toxic_ids), "doc_id", "semi")


def fit_to_labels(docs: DataFrame, labels: DataFrame) -> ImportanceModel:
    """Fit a model with good documents as the target and toxic documents as unwanted examples."""
    return fit(
        filter_labelled_good(docs, labels),
        docs,
        unwanted=filter_labelled_toxic(docs, labels),
    )


def fit(
    target: DataFrame,
    raw: DataFrame,
    num_buckets: int = 10_000,
    smoothing: float = 20.0,
    unwanted: DataFrame | None = None,
) -> ImportanceModel:
    """Fit the target and raw models on the ``text`` column of all input rows.

    ``smoothing`` is the pseudocount added to each target bucket; raw buckets are smoothed
    proportionally. If there is no target text, all weights are equal. ``unwanted`` has no effect if
    its examples share no indicative words or contain no words at all.
    """
    target_counts = _count_ngrams(target, num_buckets)
    raw_counts = _count_ngrams(raw, num_buckets)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log((target_counts + smoothing) / (expected_counts + smoothing))
    unwanted_model = None if unwanted is None else stems.fit(unwanted, target)
    return ImportanceModel(log_ratios, unwanted=unwanted_model)


def resample(
    docs: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``gumbel_key`` and a ``selected`` flag for each row.

    ``k`` defaults to the number of rows at or above ``MIN_LOG_WEIGHT``, so this acts as a filter
    that keeps nearly all text similar to the target. Texts that are null or have no words get a
    null weight and are never selected. Duplicate rows share a Gumbel key, so ties at the cutoff can
    make the sample larger than k.
    """
    return _draw(docs, model, k, seed).select(
        "key.doc_id", "log_weight", "gumbel_key", "selected"
    )


def keep_selected(
    docs: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows selected by ``resample``, with all their original columns."""
    rejected_keys = (
        _draw(docs, model, k, seed).filter("NOT selected").select("key").distinct()
    )
    return join_results(docs, store(rejected_keys), "anti")


def _draw(
    docs: DataFrame, model: ImportanceModel, k: int | None, seed: int
) -> DataFrame:
    log_weight = model.log_weight().alias("log_weight")
    weighted = store(docs.select(document_key().alias("key"), log_weight))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 12) + 0.5) / 2**52
    perturbed = weighted.withColumn(
        "gumbel_key", F.col("log_weight") - F.log(-F.log(uniform))
    )
    if k is None:
        k = weighted.filter(F.col("log_weight") >= MIN_LOG_WEIGHT).count()

    # k grows with the corpus, so find the k-th key with a running count instead of a limit.
    key_counts = (
        perturbed.groupBy(F.negative("gumbel_key").alias("place")).count().dropna()
    )
    ranked = fold_ordered(key_counts, [], ["place"], before={"ahead": total("count")})
    cutoff = ranked.filter(F.col("ahead") < k).agg(-F.max("place")).first()[0]
    return perturbed.withColumn(
        "selected", (F.col("gumbel_key") >= cutoff).eqNullSafe(True)
    )


def _count_ngrams(docs: DataFrame, num_buckets: int) -> np.ndarray:
    return count_by_bucket(
        docs, num_buckets, lambda texts: _hash_ngrams(texts, num_buckets)[0]
    )


def _hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of the four n-grams ending at each word, and each text's word offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    starts, ends, offsets = arrays.find_runs(~arrays.is_space(data), offsets)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.insert(values, 0, 0)
        shifted[offsets] = 0
        return shifted[:-1]

    words = arrays.hash_spans(data, starts, ends)
    shapes = (words == lag(words)).astype(np.uint64)
    for positions in (starts, np.minimum(starts + 1, ends - 1), ends - 1):
        shapes = shapes << 8 | _SHAPES.take(data.take(positions))
    shapes = arrays.splitmix64(shapes)
    bigrams = [
        arrays.splitmix64(lag(hashes) * arrays.HASH_MULTIPLIER + hashes)
        for hashes in (words, shapes)
    ]
    return ((np.stack([words, shapes, *bigrams]) >> 32) * num_buckets >> 32).view(
        np.int64
    ), offsets
