"""Test ProbMinHash, exact verification and near-duplicate classes against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import jobs
from gridtally.llm.arrays import Ragged
from gridtally.llm.components import connected_components
from gridtally.llm.near_duplicates import Similarity, near_duplicate_classes
from gridtally.llm.probminhash import (
    SimilarityUpperBounds,
    probability_jaccard,
    compute_shingles,
    compute_signatures,
)
from gridtally.llm.tables import scratch_tables
from tests.llm.conftest import (
    ODD_TEXTS,
    collect_by_id,
    generate_text,
    brute_force_components,
)
from tests.support.settings import spark_settings

short_texts = st.lists(
    st.sampled_from(["a", "B", "b", "c\n"]), min_size=1, max_size=30
).map(" ".join)


def count_shingles(text: str | None, size: int = 5) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def reference_similarity(x: Counter, y: Counter) -> float:
    weight_pair_counts = Counter((x[key], y[key]) for key in x | y)
    return sum(
        count_i
        / sum(
            count_j * max(xj / xi, yj / yi)
            for (xj, yj), count_j in weight_pair_counts.items()
        )
        for (xi, yi), count_i in weight_pair_counts.items()
        if xi and yi
    )


def brute_force_classes(texts: dict[int, str | None]) -> dict[int, int]:
    shingle_counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    shingle_hashes = {
        doc_id: frozenset(map(hash, counts))
        for doc_id, counts in shingle_counts.items()
    }
    candidate_pairs = (
        pair
        for pair in combinations(texts, 2)
        if not shingle_hashes[pair[0]].isdisjoint(shingle_hashes[pair[1]])
    )
    return brute_force_components(
        texts,
        [
            pair
            for pair in candidate_pairs
            if reference_similarity(*map(shingle_counts.get, pair)) >= 0.8 - 1e-12
        ],
    )


def collect_class_ids(df) -> dict[int, int]:
    rows = collect_by_id(df)
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows.values())
    return {doc_id: row.class_id for doc_id, row in rows.items()}


def build_shingles(*texts: str, size: int = 5) -> Ragged:
    return compute_shingles(Ragged.from_bytes([text.encode() for text in texts]), size)


@given(short_texts, short_texts)
@settings(deadline=None)
def test_exact_similarity_matches_reference_and_respects_upper_bound(left, right):
    expected = reference_similarity(count_shingles(left, 2), count_shingles(right, 2))
    shingles = build_shingles(left, right, size=2)
    assert probability_jaccard(*shingles) == pytest.approx(expected)
    shingle_ids = Ragged(
        np.unique(shingles.values, return_inverse=True)[1], shingles.bounds
    )
    assert (
        SimilarityUpperBounds(shingle_ids).between(0, np.array([1, 1])).min()
        >= expected - 1e-12
    )


@pytest.mark.parametrize(
    "left, right",
    [
        ("a " * 9 + "b", "a " + "b " * 9),
        (generate_text(1, 400), generate_text(1, 300)),
        ("a", "a b"),
    ],
)
def test_signature_collision_rate_approximates_probability_jaccard(left, right):
    shingles = build_shingles(left, right, size=1)
    left_signature, right_signature = compute_signatures(shingles, 4000)
    assert (left_signature == right_signature).mean() == pytest.approx(
        probability_jaccard(*shingles), abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    single = build_shingles(generate_text(1, 9))
    batch = build_shingles("", generate_text(1, 9), generate_text(2, 900))
    assert (
        compute_signatures(single, 120)[0] == compute_signatures(batch, 120)[1]
    ).all()


@pytest.mark.parametrize(
    "similarity, tile_side",
    [(Similarity(), 2048), (Similarity(bands=16, band_rows=1), 7)],
)
def test_classes_match_brute_force(documents, similarity, tile_side):
    rng = random.Random(5)

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = f"edit{rng.random()}"
        return " ".join(words)

    edit_chain = [generate_text(1, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 2))
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        *edit_chain,
        *(
            replace_random_words(generate_text(2, 120), rng.randrange(5))
            for _ in range(60)
        ),
    ]
    texts += [
        f"{generate_text(3, 40)} {generate_text(seed, 12)}" for seed in range(10, 40)
    ] + [generate_text(4, 30), generate_text(4, 30).upper()] * 20
    ids = rng.sample(range(-999, 999), len(texts))
    result_df = near_duplicate_classes(documents(texts, ids), similarity, tile_side)
    assert collect_class_ids(result_df) == brute_force_classes(dict(zip(ids, texts)))


def test_handles_duplicate_ids_null_ids_and_empty_input(documents):
    assert collect_class_ids(
        near_duplicate_classes(documents([generate_text(1, 30)] * 4, [None, 4, 4, 7]))
    ) == {4: 4, 7: 4}
    assert near_duplicate_classes(documents([])).collect() == []


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_class_ids(
        jobs.duplicate_classes(spark, sample_dir)
    ) == brute_force_classes(sample_texts)


def test_finds_connected_components_across_partitions(spark, table, monkeypatch):
    monkeypatch.setattr("gridtally.llm.components._LINKS_PER_TASK", 100)
    nodes = random.Random(1).sample(range(10_000), 700)
    path_edges = zip(nodes[:200], nodes[1:200])
    star_edges = ((nodes[200], node) for node in nodes[201:600])
    edges = [*path_edges, *star_edges, *zip(nodes[600:], nodes[650:])]
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}), scratch_tables(
        spark
    ) as materialize:
        actual = connected_components(
            table("a long, b long", *edges).repartition(4), materialize
        ).collect()
    assert dict(actual) == brute_force_components(nodes, edges)
