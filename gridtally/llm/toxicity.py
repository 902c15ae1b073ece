"""Detect toxic passages as maximal-scoring segments of word log-odds, and score documents from those segments.

A word's score is the log-odds, under a Dirichlet prior, that the word or its prefix occurs in a toxic rather than a
clean document. Words without significant evidence share a slightly negative default score. Segment significance is
adjusted for text length using an extreme-value distribution fitted on held-out clean documents. As a result, length
alone does not inflate the score of a clean text, and a short toxic passage is not diluted in a long document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.arrays import CHUNK_BYTES, Ragged, map_texts, sanitize_utf8
from gridtally.llm.characters import CodePointTable, find_words
from gridtally.llm.segments import ExtremeValues, find_maximal_segments
from gridtally.llm.tables import bind_once, scratch_tables, with_struct_fields

_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_NUM_FOLDS = 4
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
]

# A term enters the lexicon if a likelihood-ratio test at this critical value finds its odds ratio above the minimum.
_MIN_ODDS_RATIO = 3.0
_CRITICAL_VALUE = 7.0
# Prior strength in pseudo-documents, split between the labels in the same proportion as the training data.
_PRIOR_DOCUMENTS = 1.0
# Maximum number of distinct words that one document can contribute to a prefix's count.
_WORDS_PER_PREFIX = 5
# Drop a prefix if one longer term accounts for this share of its toxic count, as it would only add false positives.
_REDUNDANCY_THRESHOLD = 0.7

_PASSAGE_TYPE = "struct<start: long, stop: long, log_odds: double, e_value: double>"
_RESULT_TYPE = f"struct<score: double, n_words: long, passages: array<{_PASSAGE_TYPE}>>"


@dataclass(frozen=True)
class Lexicon:
    """The ``log_odds`` of ``terms`` (words, or prefixes ending in a hyphen); ``unlisted`` applies to all other words."""

    terms: pa.Array
    log_odds: np.ndarray
    unlisted: float


@dataclass(frozen=True)
class ToxicityModel:
    """Model that scores a document as ``sigmoid(intercept + slope * log(1 + evidence))``.

    The default coefficients give a score of 0.5 to segments expected in one in a thousand clean documents.
    """

    lexicon: Lexicon
    chance: ExtremeValues = ExtremeValues(rate=1.0, decay=1.0)
    intercept: float = -4 * log1p(log(1000))
    slope: float = 4.0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``toxic`` label is 0 or 1. Conflicting labels resolve to the maximum.

    At most ``max_documents`` labels are sampled by a hash of ``doc_id``, and the lexicon holds at most ``max_terms``
    terms. These limits bound all broadcast and collected data. If either class is missing, the model finds no passages.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        sample = materialize(_sample_training_data(docs, labels, max_documents))
        partial_counts = sample.mapInArrow(
            _count_terms,
            ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)]),
        )
        counts = materialize(
            partial_counts.groupBy("term").agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            )
        )
        lexicon, *fold_lexicons = _fit_lexicons(counts, max_terms)
        scored_folds = (
            score_toxicity(
                sample.filter(F.col("fold") == fold),
                ToxicityModel(fold_lexicon),
                max_e_value=float("inf"),
            )
            for fold, fold_lexicon in enumerate(fold_lexicons)
        )
        holdout_rows = (
            reduce(DataFrame.union, scored_folds)
            .select("toxic", "n_words", "passages.log_odds")
            .collect()
        )
    return _calibrate(lexicon, sorted(holdout_rows))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.05
) -> DataFrame:
    """Add each document's ``score`` (0 to 1), ``n_words`` and significant ``passages``, with code point offsets.

    A passage's ``e_value`` is the expected number of passages at least as strong in a clean text of the same length.
    Null or empty texts get no passages and the minimum score. Results depend only on ``text``, so identical texts get
    identical scores. Existing columns with the three output names are overwritten.
    """
    return with_struct_fields(
        docs, map_texts("text", lambda: _Scorer(model, max_e_value).score, _RESULT_TYPE)
    )


class _Scorer:
    def __init__(self, model: ToxicityModel, max_e_value: float):
        self._model = model
        self._max_e_value = max_e_value
        self._classes_of = CodePointTable()
        span_fields = {"start": pa.int64(), "stop": pa.int64()}
        passage_type = pa.struct(
            {**span_fields, "log_odds": pa.float64(), "e_value": pa.float64()}
        )
        self._type = pa.struct(
            {
                "score": pa.float64(),
                "n_words": pa.int64(),
                "passages": pa.list_(passage_type),
            }
        )

    def score(self, texts: Ragged) -> pa.Array:
        words = find_words(texts, self._classes_of)
        lexicon = self._model.lexicon
        term_indices = (
            pc.index_in(_extract_terms(words.vocabulary), lexicon.terms)
            .fill_null(-1)
            .to_numpy()
        )
        word_scores = np.append(lexicon.log_odds, lexicon.unlisted)[
            term_indices
        ].reshape(len(_PREFIX_LENGTHS) + 1, -1)
        columns = word_scores.max(axis=0)[words.codes.values], words.starts, words.stops
        return pa.array(
            map(
                self._judge, *(Ragged(column, words.codes.bounds) for column in columns)
            ),
            self._type,
        )

    def _judge(
        self, scores: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple:
        model = self._model
        segments = find_maximal_segments(scores)
        evidence = model.chance.evidence(
            [total for _, _, total in segments], len(scores)
        )
        passages = [
            (starts[first], stops[end - 1], total, e_value)
            for first, end, total in segments
            if (e_value := exp(min(-model.chance.surprise(total, len(scores)), 500)))
            <= self._max_e_value
        ]
        return (
            float(_sigmoid(model.intercept + model.slope * log1p(evidence))),
            len(scores),
            passages,
        )


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return the words followed by their prefixes of each length, with null where a word is no longer than the prefix."""
    lengths = pc.utf8_length(words)
    prefixes = (
        pc.if_else(
            pc.greater(lengths, length),
            pc.utf8_replace_slice(words, length, 2**31 - 1, "-"),
            None,
        )
        for length in _PREFIX_LENGTHS
    )
    return pa.concat_arrays([words, *prefixes])


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample labelled texts, remove near-duplicates by a MinHash of word bigrams, and assign folds.

    Without deduplication, every rare word in a heavily duplicated toxic document would be learned as toxic.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    ).filter("toxic IN (0, 1)")
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    minhash = bind_once(
        F.split("text", " "),
        lambda words: F.array_min(
            F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))
        ),
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(doc_labels.limit(max_documents)), "doc_id")
        .withColumn("text", sanitize_utf8("text"))
        .withColumn("family", minhash)
        .groupBy("family", "toxic")
        .agg(F.max("text").alias("text"))
        .select("text", "toxic", F.pmod("family", F.lit(_NUM_FOLDS)).alias("fold"))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms by fold and label. Each word counts at most once per document."""
    char_classes = CodePointTable()
    for batch in batches:
        column_ids = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        for rows, texts in Ragged.from_binary(batch["text"]).chunks(2 * CHUNK_BYTES):
            words = find_words(texts, char_classes)
            terms = _extract_terms(words.vocabulary).dictionary_encode()
            term_ids_by_word = (
                terms.indices.fill_null(-1)
                .to_numpy()
                .reshape(len(_PREFIX_LENGTHS) + 1, -1)
            )
            packed_keys = _cap_sorted_repeats(
                1, words.codes.owners() << 32 | words.codes.values
            )
            term_ids = term_ids_by_word[:, packed_keys & 0xFFFFFFFF]
            packed_keys = _cap_sorted_repeats(
                _WORDS_PER_PREFIX, (packed_keys >> 32 << 32 | term_ids)[term_ids >= 0]
            )
            bins = (packed_keys & 0xFFFFFFFF) + column_ids[rows][
                packed_keys >> 32
            ] * len(terms.dictionary)
            counts = np.bincount(
                bins, minlength=len(_COUNT_COLUMNS) * len(terms.dictionary)
            ).reshape(len(_COUNT_COLUMNS), -1)
            yield pa.record_batch(
                [terms.dictionary, *counts], ["term", *_COUNT_COLUMNS]
            )


def _cap_sorted_repeats(max_repeats: int, values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(
        values[:max_repeats],
        values[max_repeats:][values[max_repeats:] != values[:-max_repeats]],
    )


def _fit_lexicons(counts: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return the lexicon fitted on all folds, followed by one lexicon per held-out fold."""
    totals = np.array(
        [total or 0 for total in counts.agg(*map(F.sum, _COUNT_COLUMNS)).first()]
    ).reshape(_NUM_FOLDS, 2)
    total_clean, total_toxic = totals.sum(axis=0).tolist()
    clean, toxic = (sum(map(F.col, _COUNT_COLUMNS[label::2])) for label in (0, 1))
    excess = toxic - clean * (2 * total_toxic / max(total_clean, 1))
    candidates = (
        counts.filter((toxic > 2) & (excess > 0))
        .orderBy(F.desc(excess), "term")
        .limit(max_terms)
        .toArrow()
    )
    fold_counts = np.array(
        [candidates[name].to_numpy() for name in _COUNT_COLUMNS]
    ).reshape(_NUM_FOLDS, 2, len(candidates))
    terms = candidates["term"].combine_chunks().cast(pa.string())
    train_masks = [
        np.arange(_NUM_FOLDS) != holdout_fold
        for holdout_fold in (None, *range(_NUM_FOLDS))
    ]
    return [
        _build_lexicon(terms, fold_counts[mask].sum(axis=0), totals[mask].sum(axis=0))
        for mask in train_masks
    ]


def _build_lexicon(terms: pa.Array, counts: np.ndarray, totals: np.ndarray) -> Lexicon:
    """Build a lexicon of significantly toxic terms. ``counts`` and ``totals`` are ordered as (clean, toxic)."""
    if not totals.all():
        return Lexicon(terms[:0], np.empty(0), -1.0)
    null_weights = totals * [1, _MIN_ODDS_RATIO]
    expected = np.outer(
        null_weights / null_weights.sum(), np.maximum(counts.sum(axis=0), 1)
    )
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    is_selected = (
        (counts[1] > expected[1])
        & (g_statistic >= _CRITICAL_VALUE)
        & ~_is_redundant_prefix(terms, counts[1])
    )

    def compute_log_odds(observed: np.ndarray) -> np.ndarray:
        clean_rate, toxic_rate = (
            observed.T / totals + _PRIOR_DOCUMENTS / totals.sum()
        ).T
        return np.log(toxic_rate / clean_rate)

    default_log_odds = float(
        compute_log_odds(totals - counts[:, is_selected].sum(axis=1))
    )
    return Lexicon(
        terms.filter(is_selected),
        compute_log_odds(counts[:, is_selected]),
        min(default_log_odds, -1e-3),
    )


def _is_redundant_prefix(terms: pa.Array, toxic_counts: np.ndarray) -> np.ndarray:
    prefix_indices = (
        pc.index_in(_extract_terms(pc.utf8_rtrim(terms, "-"))[len(terms) :], terms)
        .fill_null(-1)
        .to_numpy()
    )
    max_child_counts = np.zeros(len(terms) + 1)
    np.maximum.at(
        max_child_counts, prefix_indices, np.tile(toxic_counts, len(_PREFIX_LENGTHS))
    )
    return max_child_counts[:-1] >= _REDUNDANCY_THRESHOLD * toxic_counts


def _calibrate(
    lexicon: Lexicon, holdout_rows: list[tuple[int, int, list[float]]]
) -> ToxicityModel:
    """Fit the null distribution on clean rows, then a logistic regression on all rows, with the defaults as its prior."""
    clean_rows = [
        (n_words, scores) for toxic, n_words, scores in holdout_rows if not toxic
    ]
    null_scores = [score for _, scores in clean_rows for score in scores]
    null_dist = ExtremeValues.fit(
        null_scores,
        sum(n_words for n_words, _ in clean_rows),
        floor=log(_MIN_ODDS_RATIO),
    )
    features = np.array(
        [
            (1, log1p(null_dist.evidence(scores, n_words)))
            for _, n_words, scores in holdout_rows
        ]
    ).reshape(-1, 2)
    labels = np.array([toxic for toxic, _, _ in holdout_rows])
    weights = prior = np.array([ToxicityModel.intercept, ToxicityModel.slope])
    # A fixed bound on the Hessian guarantees that every step improves the fit, even with perfectly separable classes.
    step_size = np.linalg.inv(features.T @ features / 4 + np.eye(2))
    for _ in range(1000):
        weights = weights + step_size @ (
            features.T @ (labels - _sigmoid(features @ weights)) - (weights - prior)
        )
    return ToxicityModel(
        lexicon, null_dist, float(weights[0]), max(float(weights[1]), 0.0)
    )


def _sigmoid(values: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
