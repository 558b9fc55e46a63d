"""Language identification for texts that may contain multiple languages.

A word is a run of letters in one script. Languages that don't use that script are excluded, and the
rest score the word by its hashed character unigrams and trigrams. Viterbi decoding then assigns a
language to every word, with a penalty for each language switch.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import arrays
from tallyloom.llm.documents import sanitize_text, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Main Unicode blocks of each script, as inclusive ranges. Other letters share a fallback script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script id 0 is reserved for non-letters.
_SCRIPT_COUNT = len(SCRIPTS) + 2
_BUCKET_BITS = 16
_EXCLUDED_LOG_PROB = -1e4
# Each letter is scored in one unigram and three trigrams, but should only count once.
_OVERLAP = 4
# Limits the slice size, since Viterbi decodes all texts in a slice as one batch.
_VITERBI_BYTES = 2**24
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities with one row per language, ordered by descending frequency."""

    languages: list[str]
    priors: np.ndarray
    ngram_scores: np.ndarray
    script_scores: np.ndarray
    script_of: np.ndarray


def fit(docs: DataFrame, min_script_share: float = 0.01) -> LanguageModel:
    """Train a model on every ``text`` with a non-null ``lang``.

    A language is considered to use a script if more than ``min_script_share`` of its words are in
    that script. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    by_frequency = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = by_frequency.head(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = [row["lang"] for row in doc_counts]
    script_table = _build_script_table()
    n_features = _SCRIPT_COUNT + 2**_BUCKET_BITS

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(n_features, np.int64))
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                lang_counts = counts[lang.as_py()]
                for text_slice in arrays.iter_text_slices(texts):
                    words = _WordFeatures(texts[text_slice], script_table)
                    lang_counts[:_SCRIPT_COUNT] += np.bincount(
                        words.scripts, minlength=_SCRIPT_COUNT
                    )
                    for ngrams in words.ngrams:
                        lang_counts[_SCRIPT_COUNT:] += np.bincount(
                            ngrams, minlength=2**_BUCKET_BITS
                        )
        for lang, lang_counts in counts.items():
            cells = languages.index(lang) * n_features + np.flatnonzero(lang_counts)
            yield pa.record_batch({"cell": cells, "n": lang_counts[lang_counts > 0]})

    cell_counts = (
        labelled.mapInArrow(count_features, "cell long, n long")
        .groupBy("cell")
        .sum("n")
    )
    cells, totals = (column.to_numpy() for column in cell_counts.toArrow().columns)
    counts = np.bincount(cells, totals, len(languages) * n_features).reshape(
        -1, n_features
    )
    script_counts = counts[:, :_SCRIPT_COUNT]
    ngram_counts = counts[:, _SCRIPT_COUNT:]

    uses_script = script_counts > min_script_share * script_counts.sum(
        axis=1, keepdims=True
    )
    # If no language is known to use a script, it doesn't exclude any language.
    script_scores = np.where(
        uses_script | ~uses_script.any(axis=0), 0, _EXCLUDED_LOG_PROB
    )
    # Smooth every language with the same probability mass, so unseen n-grams favour none of them.
    probs = (
        0.99 * ngram_counts / ngram_counts.sum(axis=1, keepdims=True).clip(1)
        + 0.01 / 2**_BUCKET_BITS
    )
    priors = np.log([row["count"] / doc_counts[0]["count"] for row in doc_counts])
    scores = (priors, np.log(probs) / _OVERLAP, script_scores)
    return LanguageModel(
        languages, *(part.astype(np.float32) for part in scores), script_table
    )


def detect_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, its ``score``, and ``spans (start, end, lang)`` with code point offsets.

    Only ``text`` is used, so duplicate rows get identical results. The predicted language is the
    one whose spans cover the most letters, with ties broken by higher training frequency. The score
    is its fraction of the letters multiplied by its posterior probability given those letters. If
    a text is null or has no letters, or the model has no languages, the result is ``und`` with
    score 0 and no spans.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = _VITERBI_BYTES // max(len(model.languages), 4)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        slices = arrays.iter_text_slices(texts, slice_bytes)
        return pa.concat_arrays(
            [_predict(texts[s], broadcast_model.value, switch_penalty) for s in slices]
        )

    unknown = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
        predict.returnType
    )
    return with_struct_fields(
        docs, predict(sanitize_text()) if model.languages else unknown
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Decode each word's language from ``scores[language, word]`` and per-text word ``offsets``."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    # Use time-major order (all first words, then all second words, ...) so steps are contiguous.
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_offsets = arrays.lengths_to_offsets(n_active)
    word_order = offsets[
        longest_first[arrays.concat_ranges(0 * n_active, n_active)]
    ] + arrays.offsets_to_row_indices(step_offsets)
    trellis = scores.take(word_order, axis=1)
    step_bounds = step_offsets.tolist()
    for prev_start, start, stop in zip(
        [None, *step_bounds], step_bounds, step_bounds[1:]
    ):
        step_scores = trellis[:, start:stop]
        if start:
            step_scores += np.maximum(
                trellis[:, prev_start : prev_start + stop - start], -penalty
            )
        step_scores -= step_scores.max(axis=0)
    relative_scores = np.empty_like(trellis)
    relative_scores[:, word_order] = trellis

    # Backtrack, keeping the language until its score falls more than the penalty below the best.
    positions = np.arange(len(word_order), dtype=np.int32)
    last_switch = np.maximum.accumulate(
        np.where(relative_scores < -penalty, positions, -1), axis=1
    )
    span_end_langs = np.full(len(word_order), -1)
    text_starts = offsets[:-1][lengths > 0]
    pos = offsets[1:][lengths > 0] - 1
    while len(pos):
        span_end_langs[pos] = relative_scores[:, pos].argmax(axis=0)
        pos = last_switch[span_end_langs[pos], pos]
        text_starts, pos = text_starts[pos >= text_starts], pos[pos >= text_starts]
    span_ends = np.flatnonzero(span_end_langs >= 0)
    return np.repeat(span_end_langs[span_ends], np.diff(span_ends, prepend=-1))


class _WordFeatures:
    """Word boundaries, scripts and per-letter n-gram hash buckets for a batch of texts."""

    def __init__(self, texts: pa.Array, script_table: np.ndarray):
        joined = " ".join(["", *pc.utf8_lower(texts).to_pylist(), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        text_starts = (
            arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
        )
        scripts = script_table.take(code_points)
        runs = arrays.find_run_offsets(scripts)
        is_word = scripts.take(runs[:-1]) > 0
        starts = runs[:-1][is_word]
        self.lengths = np.diff(runs)[is_word]
        self.scripts = scripts.take(starts)
        self.counts = np.diff(np.searchsorted(starts, text_starts))
        self.starts = starts - np.repeat(text_starts[:-1], self.counts)

        multiplier = np.uint32(arrays.HASH_MULTIPLIER >> 32)
        unigrams = code_points * (scripts > 0) * multiplier
        trigrams = (
            unigrams[:-2] * multiplier + unigrams[1:-1]
        ) * multiplier + unigrams[2:]
        letter_idx = np.flatnonzero(scripts[1:-1] > 0)
        self.ngrams = [
            (hashes.take(letter_idx) >> (32 - _BUCKET_BITS)).astype(np.intp)
            for hashes in (unigrams[1:-1], trigrams)
        ]

    def scored(self, model: LanguageModel) -> tuple[np.ndarray, ...]:
        scores = model.script_scores.take(self.scripts, 1)
        offsets = arrays.lengths_to_offsets(self.lengths)
        for lang_scores, ngram_scores in zip(scores, model.ngram_scores):
            lang_scores += arrays.row_sums(
                np.add(*map(ngram_scores.take, self.ngrams)), offsets
            )
        return scores, self.starts, self.lengths, self.counts


def _predict(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    parts = [
        _WordFeatures(texts[s], model.script_of).scored(model)
        for s in arrays.iter_text_slices(texts)
    ]
    scores, starts, lengths, word_counts = (
        np.concatenate(part, axis=-1) for part in zip(*parts)
    )
    offsets = arrays.lengths_to_offsets(word_counts)
    scores[:, offsets[:-1][word_counts > 0]] += model.priors[:, None]
    path = viterbi(scores, offsets, penalty)
    text_idx = arrays.offsets_to_row_indices(offsets)

    runs = arrays.find_run_offsets(text_idx, path)
    first, last = runs[:-1], runs[1:] - 1
    letter_counts = np.zeros((len(texts), len(model.languages)))
    np.add.at(
        letter_counts, (text_idx[first], path[first]), arrays.row_sums(lengths, runs)
    )
    best_lang = letter_counts.argmax(axis=1)
    logits = arrays.row_sums(
        (scores * (path == best_lang[text_idx])).T, offsets
    ).astype(float)
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    posterior = exp_logits[np.arange(len(texts)), best_lang] / exp_logits.sum(axis=1)

    labels = pa.array([*model.languages, UNDETERMINED])
    spans = [starts[first], starts[last] + lengths[last], labels.take(path[first])]
    spans = pa.StructArray.from_arrays(spans, ["start", "end", "lang"])
    fields = {
        "lang_pred": labels.take(
            np.where(word_counts > 0, best_lang, len(model.languages))
        ),
        "score": posterior
        * letter_counts.max(axis=1)
        / letter_counts.sum(axis=1).clip(1),
        "spans": arrays.to_list_array(spans, np.searchsorted(first, offsets)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _build_script_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to script id."""
    table = np.full(sys.maxunicode + 1, _SCRIPT_COUNT - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPTS.values(), start=1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table * np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
