"""Tests for maximal segments against a brute-force reference, and for toxicity scores against held-out labels."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import jobs
from gridtally.llm.segments import ExtremeValues, find_maximal_segments
from gridtally.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.conftest import (
    ODD_TEXTS,
    collect_by_id,
    generate_text,
    with_clashing_columns,
)

# Synthetic insults; the "vexxo" variants share a stem.
INSULTS = [
    "grumpkin",
    "snarlax",
    *(f"vexxo{suffix}" for suffix in "abcdefghijklmnopqrst"),
]


def reference_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    segments = [
        (sum(scores[a:b]), a - b, a, b)
        for a, b in combinations(range(start, stop + 1), 2)
    ]
    total, _, a, b = max(segments, default=(0, 0, 0, 0))
    return (
        [
            *reference_segments(scores, start, a),
            (a, b, total),
            *reference_segments(scores, b, stop),
        ]
        if total > 0
        else []
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    insults = [
        " ".join(rng.choices(INSULTS, [20, 20] + [1] * 20, k=3)) * (seed % 5 == 0)
        for seed in range(400)
    ]
    texts = [
        (seed, f"{generate_text(seed, 60)} {insult} {generate_text(-seed, 30)}")
        for seed, insult in enumerate(insults)
    ]
    labels = [(seed, int(bool(insult))) for seed, insult in enumerate(insults)]
    labels += [(400, 1), (None, 1), (1, None), (0, 1)]
    docs = spark.createDataFrame(
        [*texts, (400, None), (None, "x"), texts[0]], "doc_id long, text string"
    )
    return train_toxicity_model(
        with_clashing_columns(docs),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


@given(st.lists(st.integers(-6, 6), max_size=16))
@settings(max_examples=300)
def test_maximal_segments_match_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(
        scores, 0, len(scores)
    )


def test_extreme_value_fit_gives_calibrated_p_values():
    walks = np.random.default_rng(0).normal(-0.5, 1, (1200, 300))
    scores = [[total for _, _, total in find_maximal_segments(walk)] for walk in walks]
    null_distribution = ExtremeValues.fit(sum(scores[:400], []), 400 * 300, floor=2.5)
    p_values = np.exp(
        [
            -null_distribution.evidence([max(walk_scores)], 300)
            for walk_scores in scores[400:]
        ]
    )
    assert null_distribution.decay == pytest.approx(1, abs=0.1) and np.mean(
        p_values < 0.1
    ) == pytest.approx(0.1, abs=0.04)


def test_detects_all_toxic_passages_in_long_text_including_unseen_word_forms(
    documents, model
):
    first_passage = "grumpkin bako snarlax grumpkin"
    second_passage = "Vexxozz vexxoyy snarlax"
    text = " ".join(
        [
            generate_text(1001, 20_000),
            first_passage,
            generate_text(1002, 20_000),
            second_passage,
            generate_text(1003, 50),
        ]
    )
    rows_by_id = collect_by_id(
        score_toxicity(documents([text, generate_text(1004, 40_000)]), model)
    )
    assert [
        text[passage.start : passage.stop] for passage in rows_by_id[0].passages
    ] == [first_passage, second_passage]
    assert (
        rows_by_id[0].score > 0.5 > rows_by_id[1].score and rows_by_id[1].passages == []
    )


def test_edge_case_rows_score_as_non_toxic(documents, model):
    rows = score_toxicity(
        documents(ODD_TEXTS * 2, [None] + [1] * (2 * len(ODD_TEXTS) - 1)), model
    ).collect()
    assert len(rows) == 2 * len(ODD_TEXTS) and all(
        0 <= row.score < 0.5 and not row.passages for row in rows
    )
    assert score_toxicity(documents([None]), model).first().n_words == 0
    assert score_toxicity(documents([]), model).collect() == []


def test_model_trained_without_labels_predicts_non_toxic(documents, table):
    model = train_toxicity_model(
        documents(["grumpkin"]), table("doc_id long, toxic int")
    )
    assert score_toxicity(documents(["grumpkin"]), model).first().score < 0.5


def test_job_is_accurate_on_held_out_labels(spark, sample_dir):
    data_dir = Path(sample_dir).with_name("sf0.1")
    rows_by_id = collect_by_id(jobs.toxicity_scores(spark, str(data_dir)))
    all_labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    held_out_labels = [
        label for label in all_labels if rows_by_id[label["doc_id"]].held_out
    ]
    misclassified = [
        label
        for label in held_out_labels
        if label["toxic"] != rows_by_id[label["doc_id"]].predicted
    ]
    toxic_count = sum(label["toxic"] for label in held_out_labels)
    # Low-quality documents inherit the label of their source text even if no toxic word remains,
    # so they are the only ones allowed to be misclassified.
    assert (
        toxic_count > 50
        and len(misclassified) <= 0.1 * toxic_count
        and not any(label["quality"] for label in misclassified)
    )
