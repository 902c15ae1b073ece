"""Test the subspace similarity join against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridtally.llm import jobs
from gridtally.llm.embedding_duplicates import embedding_duplicates
from gridtally.llm.subspaces import (
    BLOCK_SIZE,
    Grid,
    code_distance_budget,
    encode,
    rotate,
)
from tests.llm.conftest import (
    collect_by_id,
    brute_force_components,
    with_clashing_columns,
)


def brute_force_duplicates(
    ids: list[int], vectors: np.ndarray, threshold: float = 0.95
) -> dict[int, tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(ids), dtype=bool
    )
    components = brute_force_components(
        ids,
        [(ids[row], ids[column]) for row, column in np.argwhere(np.triu(adjacency))],
    )
    return {
        vec_id: (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    }


def test_rotation_preserves_distances():
    vectors = np.random.default_rng(0).normal(size=(20, 13))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rotated = rotate(vectors)
    assert rotated @ rotated.T == pytest.approx(
        unit_vectors @ unit_vectors.T, abs=1e-12
    )


@pytest.mark.parametrize("dimensions", [3, 64, 300])
@pytest.mark.parametrize("threshold", [0.5, 0.95, 0.9999])
def test_quantized_pairs_at_threshold_stay_within_distance_budgets(
    dimensions, threshold
):
    first, orthogonal = np.linalg.qr(
        np.random.default_rng(0).normal(size=(3000, dimensions, 2))
    ).Q.transpose(2, 0, 1)
    second = threshold * first + np.sqrt(1 - threshold**2) * orthogonal
    squared_diffs = (encode(first).astype(int) - encode(second)) ** 2
    assert squared_diffs.sum(axis=1).max() <= code_distance_budget(
        threshold, squared_diffs.shape[1]
    )
    assert squared_diffs.reshape(len(first), -1, BLOCK_SIZE).sum(axis=2).min(
        axis=1
    ).max() <= code_distance_budget(threshold)


def test_exact_cosine_distinguishes_vectors_with_equal_codes(table):
    angles = np.array([0, np.arccos(0.95) - 1e-9, np.arccos(0.95) + 1e-9])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert (encode(vectors)[1] == encode(vectors)[2]).all()
    result_df = embedding_duplicates(
        table("vec_id long, embedding array<double>", *enumerate(vectors.tolist()))
    )
    assert dict(result_df.select("vec_id", "n_links").collect()) == {0: 1, 1: 2, 2: 1}


def test_close_points_are_compared_in_exactly_one_cell():
    points = np.rint(np.random.default_rng(0).normal(size=(400, BLOCK_SIZE)) * 4)
    rows, cells, is_home_cell = Grid.balanced(
        900, np.zeros(BLOCK_SIZE), np.full(BLOCK_SIZE, 4.0)
    ).visits(points, 60)
    home_cells = dict(zip(rows[is_home_cell], cells[is_home_cell]))
    assignments = set(zip(rows, cells))
    close_pairs = np.argwhere(((points[:, None] - points) ** 2).sum(axis=2) <= 60)
    assert (
        len(close_pairs) > 1000
        and len(home_cells) == len(points)
        and len(assignments) == len(rows)
    )
    assert all(
        ((a, home_cells[b]) in assignments) == (home_cells[a] <= home_cells[b])
        for a, b in close_pairs
    )


@pytest.mark.parametrize("dimensions, cell_size", [(64, 16_384), (64, 40), (5, 20)])
def test_links_and_components_match_brute_force(table, dimensions, cell_size):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(60, dimensions))
    near_threshold = (
        np.repeat(centroids, 5, axis=0) + rng.normal(size=(300, dimensions)) * 0.23
    )
    dense_cluster = centroids[0] + rng.normal(size=(200, dimensions)) * 0.02
    vectors = np.concatenate(
        [near_threshold, dense_cluster, np.repeat(centroids[1:3], 30, axis=0)]
    )
    vectors = (
        (vectors * rng.choice([0.5, 1, 1, 300], (len(vectors), 1)))
        .astype(np.float32)
        .astype(np.float64)
    )
    ids = rng.permutation(2000)[: len(vectors)].tolist()
    embeddings_df = table(
        "vec_id long, embedding array<float>", *zip(ids, vectors.tolist())
    )
    assert collect_by_id(
        embedding_duplicates(embeddings_df, cell_size=cell_size), "vec_id"
    ) == brute_force_duplicates(ids, vectors)


def test_invalid_vectors_have_no_links(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
        (24, [1.0] * 300),
        (25, [2.0] * 300),
    ]
    embeddings_df = with_clashing_columns(
        table("vec_id long, embedding array<double>", *rows)
    )
    expected = {
        vec_id: (vec_id, 0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), 22, 23]
    }
    expected |= {
        20: (20, 1, 20, True),
        21: (21, 1, 20, False),
        24: (24, 1, 24, True),
        25: (25, 1, 24, False),
    }
    assert collect_by_id(embedding_duplicates(embeddings_df), "vec_id") == expected
    assert embedding_duplicates(embeddings_df.limit(0)).collect() == []


def test_job_matches_brute_force_at_threshold_with_sample_matches(spark, sample_dir):
    sample = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    expected = brute_force_duplicates(
        sample["vec_id"], np.array(sample["embedding"]), 0.4
    )
    assert (
        collect_by_id(
            jobs.embedding_components(spark, sample_dir, threshold=0.4), "vec_id"
        )
        == expected
    )
