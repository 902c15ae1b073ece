"""Test Viterbi decoding against a reference implementation, and language predictions on held-out texts."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridtally.llm import jobs
from gridtally.llm.arrays import lengths_to_bounds
from gridtally.llm.language_id import identify_languages, train_language_model
from gridtally.llm.viterbi import viterbi_decode
from tests.llm.conftest import ODD_TEXTS, collect_by_id, generate_text

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ba ko mi tu re sal",
    "bb": "zwy qua jö gh vex ph",
    "cc": "да не ко ли жу",
}


def reference_best_score(scores: np.ndarray, penalty: int) -> int:
    totals = np.zeros(len(scores), int)
    for step_scores in scores.T:
        totals = np.maximum(totals, totals.max() - penalty) + step_scores
    return totals.max()


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    rows += [(None, generate_text(1, 50)), ("aa", None), ("dd", "12 34")]
    return train_language_model(
        spark.createDataFrame(rows, "lang string, text string"),
        documents_per_language=15,
    )


@pytest.mark.parametrize(
    "penalty, silent_share", [(0, 0.0), (7, 0.0), (40, 0.5), (40, 0.99)]
)
def test_viterbi_finds_optimal_path(penalty, silent_share):
    rng = np.random.default_rng(penalty)
    bounds = lengths_to_bounds([0, 1, 5, 0, 127, 128, 1500, 3, 0])
    scores = (
        rng.integers(-20, 1, (3, bounds[-1])) * (rng.random(bounds[-1]) >= silent_share)
    ).astype(np.int16)
    starts, labels = viterbi_decode(scores, bounds, penalty)
    path = np.repeat(labels, np.diff(starts, append=bounds[-1]))
    for start, stop in zip(bounds, bounds[1:]):
        path_scores = scores[path[start:stop], np.arange(start, stop)]
        num_switches = np.count_nonzero(np.diff(path[start:stop]))
        assert path_scores.sum() - penalty * num_switches == reference_best_score(
            scores[:, start:stop], penalty
        )


def test_segments_mixed_text_but_ignores_single_foreign_word(documents, model):
    segments = [
        ("aa", generate_text(91, 60, SYLLABLES["aa"])),
        ("bb", generate_text(92, 15, SYLLABLES["bb"])),
        ("cc", "нет"),
    ]
    mixed_text = ". ".join(text for _, text in segments)
    noisy_text = f"{segments[0][1]} zwyqua {segments[0][1]}"
    actual = collect_by_id(
        identify_languages(documents([mixed_text, noisy_text]), model)
    )
    assert [
        (span.lang, mixed_text[span.start : span.stop]) for span in actual[0].spans
    ] == segments
    assert (
        actual[0].lang_pred == "aa"
        and 0.6 < actual[0].score < 0.9
        and actual[0].coverage == pytest.approx(1)
    )
    assert (actual[1].spans, actual[1].score) == ([("aa", 0, len(noisy_text))], 1.0)


def test_edge_case_rows_get_valid_labels(documents, model):
    texts = [*ODD_TEXTS, "Ελληνικά μόνο", "́̂", "same", "same"]
    rows = identify_languages(
        documents(texts, [*range(len(texts) - 2), None, None]), model
    ).collect()
    assert model.languages == ["aa", "bb", "cc"] and len(rows) == len(texts)
    for row in rows:
        assert 0 <= row.score <= 1
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert [
        (row.score, row.coverage) for row in rows if row.text == "Ελληνικά μόνο"
    ] == [(0, 0)]
    assert identify_languages(documents([None]), model).first().lang_pred == "und"
    assert identify_languages(documents([]), model).collect() == []


def test_duplicate_training_documents_do_not_bias_model(documents, table):
    similar_languages = {"aa": "ba ko mi tu re sal fen", "ab": "ba ko mi tu re sal dor"}
    rows = [
        (lang, generate_text(seed, 100, syllables))
        for lang, syllables in similar_languages.items()
        for seed in range(40)
    ]
    rows += [("aa", "baba koko " * 50)] * 3000
    model = train_language_model(
        table("lang string, text string", *rows), documents_per_language=50
    )
    held_out_df = documents(
        [
            generate_text(seed, 100, syllables)
            for syllables in similar_languages.values()
            for seed in range(100, 105)
        ]
    )
    actual = identify_languages(held_out_df, model).sort("doc_id").collect()
    assert [row.lang_pred for row in actual] == sorted([*similar_languages] * 5)


def test_empty_training_set_predicts_undetermined(documents, table):
    model = train_language_model(table("lang string, text string"))
    assert identify_languages(documents(["words"]), model).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    ground_truth = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    actual = collect_by_id(jobs.document_languages(spark, sample_dir))
    is_correct = [
        actual[doc_id].lang_pred == lang
        for doc_id, lang in zip(ground_truth["doc_id"], ground_truth["lang"])
        if actual[doc_id].held_out
    ]
    assert (
        len(actual) == len(ground_truth["doc_id"])
        and len(is_correct) > 200
        and np.mean(is_correct) >= 0.98
    )
