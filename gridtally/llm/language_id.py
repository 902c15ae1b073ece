"""Span-level and document-level language identification.

A word's script excludes the languages that do not use it. The remaining languages are scored on the word's character
n-grams, and Viterbi decoding with a penalty for each language switch turns the scores into spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.errors import DataError
from gridtally.llm.arrays import (
    CHUNK_BYTES,
    Ragged,
    lengths_to_bounds,
    make_list_array,
    map_texts,
    concat_ranges,
    make_struct_array,
    sanitize_utf8,
)
from gridtally.llm.characters import (
    CodePointTable,
    parse_code_point_ranges,
    decode,
    find_words,
)
from gridtally.llm.tables import with_struct_fields
from gridtally.llm.viterbi import viterbi_decode

UNDETERMINED = "und"

# The Unicode blocks of each script. A mixed-script word gets the script listed last, so Japanese resolves to Kana.
SCRIPTS = {
    "Other": "",
    "Latin": "41-2AF 1E00-1EFF 2C60-2C7F A720-A7FF FB00-FB06 FF21-FF5A",
    "Greek": "370-3FF 1F00-1FFF",
    "Cyrillic": "400-52F 1C80-1C8F A640-A69F",
    "Armenian": "530-58F",
    "Hebrew": "590-5FF FB1D-FB4F",
    "Arabic": "600-6FF 750-77F 8A0-8FF FB50-FDFF FE70-FEFC",
    "Devanagari": "900-97F",
    "Bengali": "980-9FF",
    "Gurmukhi": "A00-A7F",
    "Gujarati": "A80-AFF",
    "Oriya": "B00-B7F",
    "Tamil": "B80-BFF",
    "Telugu": "C00-C7F",
    "Kannada": "C80-CFF",
    "Malayalam": "D00-D7F",
    "Sinhala": "D80-DFF",
    "Thai": "E00-E7F",
    "Lao": "E80-EFF",
    "Tibetan": "F00-FFF",
    "Myanmar": "1000-109F",
    "Georgian": "10A0-10FF 1C90-1CBF",
    "Ethiopic": "1200-139F",
    "Khmer": "1780-17FF",
    "Han": "3400-4DBF 4E00-9FFF F900-FAFF 20000-323AF",
    "Kana": "3040-30FF 31F0-31FF FF66-FF9F",
    "Hangul": "1100-11FF 3130-318F AC00-D7AF",
}

# The model has one row of hashed n-grams per language, so these two limits cap its size at 64 MB.
MAX_LANGUAGES = 256
_NGRAM_HASH_BITS = 17

_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.1
# A language is considered to use a script if at least this fraction of its words are in that script.
_MIN_SCRIPT_SHARE = 0.02
# Scores are fixed-point integers with this many units per nat. A single word's penalty against a language is capped
# well below the switch penalty, unless the word's script excludes that language.
_UNITS_PER_NAT = 16
_WORD_SCORE_CAP = 6 * _UNITS_PER_NAT
_EXCLUDED_SCORE = -10_000

_SPAN_TYPE = "struct<lang: string, start: long, stop: long>"
_RESULT_TYPE = f"struct<lang_pred: string, score: double, coverage: double, spans: array<{_SPAN_TYPE}>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram scores and a mask of the scripts in use (``writes``), each with one row per entry of ``languages``."""

    languages: list[str]
    gram_scores: np.ndarray
    writes: np.ndarray


def train_language_model(
    labelled: DataFrame, documents_per_language: int = 5_000
) -> LanguageModel:
    """Train a model by counting n-grams and scripts in the ``text`` of each non-null ``lang``.

    Texts are deduplicated so that a heavily repeated one cannot dominate its language. A language with more than
    ``documents_per_language`` distinct texts is downsampled to about that many by a hash of the text. Labels whose
    texts contain no letters are omitted from the model.
    """
    labelled = labelled.select(
        F.col("lang").cast("string").alias("lang"), "text"
    ).filter(F.isnotnull("lang"))
    doc_counts = dict(
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise DataError(f"there are more than {MAX_LANGUAGES} languages")
    languages = sorted(
        language for language, doc_count in doc_counts.items() if doc_count
    )
    counts = np.zeros(
        (len(languages), (1 << _NGRAM_HASH_BITS) + len(SCRIPTS)), np.float32
    )
    if languages:
        language_index = (
            F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
        )
        sample_rate = F.get(
            F.lit(
                [
                    documents_per_language / doc_counts[language]
                    for language in languages
                ]
            ),
            language_index,
        )
        sample = labelled.filter(
            F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < sample_rate * (1 << 40)
        ).distinct()
        partial_counts = sample.select(
            language_index.alias("language"), sanitize_utf8("text").alias("text")
        ).mapInArrow(
            partial(_count_features, features=counts.shape[1]),
            "language int, feature int, count double",
        )
        totals = (
            partial_counts.groupBy("language", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = totals[
            "count"
        ].to_numpy()

    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    ngram_counts = counts[nonempty_rows, : 1 << _NGRAM_HASH_BITS] + _SMOOTHING
    script_counts = counts[nonempty_rows, 1 << _NGRAM_HASH_BITS :]
    return LanguageModel(
        languages=[languages[index] for index in nonempty_rows],
        gram_scores=np.rint(
            _UNITS_PER_NAT
            * np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True))
        ).astype(np.int16),
        writes=script_counts
        >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add each full text's language ``spans`` (in code points), dominant language ``lang_pred`` and ``score``.

    The dominant language has the most letters, with ties broken by sort order. The score is the fraction of all
    letters that are in its spans and scripts, weighted by span confidence, and ``coverage`` is the same measure summed
    over all languages. ``switch_penalty`` is in nats. A text that is null or has no letters is labelled ``und`` with a
    score of 0, as is every text if the model has no languages. Each row is classified on its ``text`` alone, duplicate
    rows included, and existing columns with these four names are overwritten.
    """
    if not 0 <= switch_penalty <= 200:
        raise ValueError("switch_penalty must be between 0 and 200")
    if not model.languages:
        return with_struct_fields(
            docs,
            F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(0.0), F.array()).cast(
                _RESULT_TYPE
            ),
        )
    penalty = round(switch_penalty * _UNITS_PER_NAT)
    return with_struct_fields(
        docs,
        map_texts(
            "text", lambda: _LanguageLabeller(model, penalty).label, _RESULT_TYPE
        ),
    )


def _build_script_table(size: int) -> np.ndarray:
    table = np.zeros(size, np.uint8)
    for script, blocks in enumerate(SCRIPTS.values()):
        for code_points in parse_code_point_ranges(blocks):
            table[code_points] = script
    return table


def _extract_word_features(
    vocabulary: pa.Array, script_table: CodePointTable
) -> tuple[Ragged, np.ndarray]:
    """Return each word's hashed n-grams, including word-boundary padding, and its script."""
    code_points, _ = decode(Ragged.from_binary(vocabulary))
    if not len(code_points):
        return code_points, code_points.values
    starts = lengths_to_bounds(code_points.lengths + _MAX_NGRAM_LENGTH)
    padded = np.ones(starts[-1] + _MAX_NGRAM_LENGTH, np.uint32)
    padded[concat_ranges(starts[:-1] + 1, code_points.lengths)] = code_points.values
    positions = concat_ranges(starts[:-1], code_points.lengths + 1)
    ngrams = np.empty((len(positions), _MAX_NGRAM_LENGTH), np.int64)
    hashes = np.zeros(len(positions), np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ (hashes >> 15)) + padded[positions + offset]) * np.uint32(
            0x9E3779B1
        )
        ngrams[:, offset] = hashes >> (32 - _NGRAM_HASH_BITS)
    scripts = np.maximum.reduceat(
        script_table(code_points.values), code_points.bounds[:-1]
    )
    return (
        Ragged(
            ngrams.ravel(),
            lengths_to_bounds((code_points.lengths + 1) * _MAX_NGRAM_LENGTH),
        ),
        scripts,
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], features: int
) -> Iterator[pa.RecordBatch]:
    """Count features per language in each batch. The feature vector holds the hashed n-grams, then the scripts."""
    class_table = CodePointTable()
    script_table = CodePointTable(_build_script_table)
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            counts = np.zeros(features)
            for _, texts in Ragged.from_binary(
                batch["text"].filter(languages == language)
            ).chunks(CHUNK_BYTES):
                words = find_words(texts, class_table)
                ngrams, scripts = _extract_word_features(words.vocabulary, script_table)
                word_counts = np.bincount(words.codes.values, minlength=len(ngrams))
                counts += np.bincount(
                    ngrams.values, np.repeat(word_counts, ngrams.lengths), features
                )
                counts[-len(SCRIPTS) :] += np.bincount(
                    scripts, word_counts, len(SCRIPTS)
                )
            nonzero = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "language": np.full(len(nonzero), language),
                    "feature": nonzero,
                    "count": counts[nonzero],
                }
            )


class _LanguageLabeller:
    def __init__(self, model: LanguageModel, penalty: int):
        self._model, self._penalty = model, penalty
        self._classes_of = CodePointTable()
        self._scripts_of = CodePointTable(_build_script_table)

    def label(self, texts: Ragged) -> pa.Array:
        words = find_words(texts, self._classes_of)
        candidates, word_scores, is_known_script = self._score_words(words.vocabulary)
        scores = word_scores.take(words.codes.values, axis=1)
        span_starts, labels = viterbi_decode(scores, words.codes.bounds, self._penalty)
        word_bounds = np.append(span_starts, len(words.codes.values))

        word_lengths = words.stops - words.starts
        span_letters = np.diff(lengths_to_bounds(word_lengths)[word_bounds])
        known_letters = np.diff(
            lengths_to_bounds(word_lengths * is_known_script[words.codes.values])[
                word_bounds
            ]
        )
        span_scores = (
            np.add.reduceat(scores, span_starts, axis=1, dtype=np.int64)
            / _UNITS_PER_NAT
        )
        confidence = 1 / np.exp(span_scores - span_scores.max(axis=0)).sum(axis=0)

        span_bounds = np.searchsorted(span_starts, words.codes.bounds)
        flat_indices = Ragged(labels, span_bounds).owners() * len(candidates) + labels
        letter_counts, known_counts, weighted_counts = (
            np.bincount(flat_indices, weights, len(texts) * len(candidates)).reshape(
                len(texts), -1
            )
            for weights in (span_letters, known_letters, known_letters * confidence)
        )
        dominant = known_counts.argmax(axis=1)
        total_letters = letter_counts.sum(axis=1)
        names = pa.array(
            [*(self._model.languages[index] for index in candidates), UNDETERMINED]
        )
        spans = make_struct_array(
            lang=names.take(labels),
            start=words.starts[span_starts],
            stop=words.stops[word_bounds[1:] - 1],
        )
        return make_struct_array(
            lang_pred=names.take(
                np.where(total_letters > 0, dominant, len(candidates))
            ),
            score=weighted_counts[np.arange(len(texts)), dominant]
            / np.maximum(total_letters, 1),
            coverage=weighted_counts.sum(axis=1) / np.maximum(total_letters, 1),
            spans=make_list_array(spans, span_bounds),
        )

    def _score_words(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate languages for the words' scripts, their per-word scores, and a known-script mask.

        A word in a script that no language uses scores 0. The first language is always a candidate so it wins ties.
        """
        ngrams, scripts = _extract_word_features(vocabulary, self._scripts_of)
        allowed = self._model.writes[:, scripts]
        candidates = np.union1d([0], np.flatnonzero(allowed.any(axis=1)))
        is_known_script = allowed.any(axis=0)
        allowed = allowed[candidates]
        ngram_scores = (
            self._model.gram_scores[language].take(ngrams.values)
            for language in candidates
        )
        # Each letter appears in n-grams of every length, so divide to avoid overcounting its evidence.
        log_likelihoods = (
            np.array(
                [
                    np.add.reduceat(row, ngrams.bounds[:-1], dtype=np.int64)
                    for row in ngram_scores
                ]
            )
            // _MAX_NGRAM_LENGTH
        )
        relative_scores = log_likelihoods - log_likelihoods.max(
            axis=0, where=allowed, initial=log_likelihoods.min(initial=0)
        )
        scores = (
            np.where(
                allowed, np.maximum(relative_scores, -_WORD_SCORE_CAP), _EXCLUDED_SCORE
            )
            * is_known_script
        )
        return candidates, scores.astype(np.int16), is_known_script
