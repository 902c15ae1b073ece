"""Fixtures and helpers for small test corpora. Synthetic text is generated from random syllables."""

import os
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output and intermediate column names used by the operators, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "score",
    "spans",
    "kept",
    "ids",
    "n_tokens",
    "n_words",
    "bucket",
    "count",
    "host",
    "offset",
    "node",
)

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "1234 ... !!!",
    "née à Zürich 中文 😀́",
    "ha " * 40_000,
    "z" * 70_000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko mi tu re sal fen dor wi pla"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CLASHING_COLUMNS})


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def brute_force_components(nodes, edges) -> dict:
    """Compute connected components by naive label propagation."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


@pytest.fixture
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame with extra clashing columns. IDs default to 0, 1, 2, ..."""

    def build_documents(texts: list, ids: list | None = None) -> DataFrame:
        rows = list(zip(range(len(texts)) if ids is None else ids, texts))
        return with_clashing_columns(
            spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
        )

    return build_documents


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
