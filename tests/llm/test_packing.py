"""Tests for sequence packing plans and the assignment of document pieces to sequences."""

from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtally.errors import DataError
from gridtally.llm import jobs
from gridtally.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from gridtally.llm.packing_plan import (
    best_fit_decreasing,
    fit_repeats,
    enumerate_full_patterns,
    plan_sequences,
)
from gridtally.llm.vocabulary import load_vocabulary
from tests.llm.conftest import ODD_TEXTS, get_tokenizer_path, with_clashing_columns


def build_histogram(counts: dict[int, int], capacity: int) -> np.ndarray:
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, then return the number of sequences."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return len(end_offsets)


@given(
    st.dictionaries(
        st.integers(1, 24), st.one_of(st.integers(1, 9), st.integers(1, 10**11))
    )
)
@settings(deadline=None)
def test_plan_assigns_every_piece_exactly_once(counts):
    assigned_counts = Counter()
    for lengths, repeats in plan_sequences(build_histogram(counts, 24)):
        assert 0 < sum(lengths) <= 24 and repeats > 0
        for length in lengths:
            assigned_counts[length] += repeats
    assert assigned_counts == counts


def test_enumerates_all_full_patterns_of_up_to_three_pieces():
    lengths = [1, 2, 3, 5, 6, 9, 12]
    expected = {
        triple[::-1]
        for triple in combinations_with_replacement([0, *lengths], 3)
        if sum(triple) == 12
    }
    assert sorted(
        map(
            tuple,
            enumerate_full_patterns(
                build_histogram(dict.fromkeys(lengths, 1), 12)
            ).T.tolist(),
        )
    ) == sorted(expected)


def test_fit_repeats_reproduces_histogram():
    histogram = build_histogram({7: 30, 3: 30 + 2 * 20, 4: 20}, 10)
    patterns = enumerate_full_patterns(histogram)
    repeats_by_pattern = dict(
        zip(map(tuple, patterns.T.tolist()), fit_repeats(patterns, histogram))
    )
    assert repeats_by_pattern == pytest.approx({(7, 3, 0): 30, (4, 3, 3): 20}, abs=1e-3)


def test_plan_is_no_worse_than_best_fit_on_sparse_histogram():
    histogram = np.bincount(
        np.random.default_rng(0).integers(1, 513, 800), minlength=513
    )
    assert sum(count for _, count in plan_sequences(histogram)) <= sum(
        count for _, count in best_fit_decreasing(histogram)
    )


def test_plan_is_near_optimal_where_best_fit_is_not():
    histogram = build_histogram({51: 600, 27: 600, 26: 600, 22: 600, 48: 300}, 100)
    assert sum(repeats for _, repeats in best_fit_decreasing(histogram)) > 920
    assert sum(repeats for _, repeats in plan_sequences(histogram)) <= 902


def test_edge_case_documents_round_trip_through_packing(documents):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    texts = [*ODD_TEXTS, "tie", "tie", "one<|endoftext|>two"]
    docs = documents(
        [*texts, "tie", "no id"], [*range(len(texts)), len(ODD_TEXTS), None]
    )
    packed_df = pack_pieces(
        split_into_pieces(docs, load_vocabulary("byte_bpe_50k.json"), 64, end_id=0), 64
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(rows, 64) == len(sequences)
    ids_by_doc = defaultdict(list)
    for row in sorted(rows):
        assert row.start == len(ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert ids_by_doc == dict(
        enumerate(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
            for text in texts
        )
    )


def test_packs_long_sequences_and_preserves_extra_columns(table):
    lengths = [5001, 5000, 4999, 2500, 2499, 1, 1, 3, *range(100, 2000, 37)]
    pieces_df = table(
        "doc_id long, piece int, length long",
        *[(doc_id, 0, n) for doc_id, n in enumerate(lengths)]
    )
    rows = pack_pieces(with_clashing_columns(pieces_df), 5001).collect()
    assert len(rows) == len(lengths) and {row.score for row in rows} == {"clash"}
    assert validate_and_count_sequences(rows, 5001) <= sum(lengths) // 5001 + 2


def test_handles_empty_input_and_rejects_invalid_lengths(documents, table):
    assert (
        pack_pieces(
            split_into_pieces(
                documents([]), load_vocabulary("byte_bpe_50k.json"), 64, 0
            ),
            64,
        ).collect()
        == []
    )
    with pytest.raises(DataError, match="2 pieces"):
        pack_pieces(
            table(
                "doc_id long, piece int, length long",
                (1, 0, 65),
                (2, 0, None),
                (3, 0, 5),
            ),
            64,
        )


def test_job_packs_sample_within_one_sequence_of_lower_bound(
    spark, sample_dir, sample_texts
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    rows = jobs.packed_pieces(spark, sample_dir).collect()
    encodings = tokenizer.encode_batch(
        list(sample_texts.values()), add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: np.array(encoding.ids + [0], "<u4")
        for doc_id, encoding in zip(sample_texts, encodings)
    }
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert all(
        row.ids_crc32
        == crc32(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert validate_and_count_sequences(rows, 2048) <= -(-total_tokens // 2048) + 1
