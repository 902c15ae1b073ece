"""Tests for BWT merging against sorted suffixes, and for repeated passage removal against a brute-force search."""

import random
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import jobs
from gridtally.llm.arrays import Ragged
from gridtally.llm.bwt import merge_bwts, encode_with_terminators, compute_bwt
from gridtally.llm.repeated_passages import remove_repeated_passages
from tests.llm.conftest import ODD_TEXTS, collect_by_id, generate_text

shards = st.lists(
    st.lists(st.lists(st.sampled_from(b"\0a\xff"), max_size=14).map(bytes), min_size=1),
    min_size=1,
)


def brute_force_repeated_passages(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[int, list, bytes]]:
    """Return each document's size in bytes, removed spans and retained bytes, keyed by document ID."""
    seen_windows, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + length] = b"\1" * length
        seen_windows.update(windows)
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [(run[0], run[-1] + 1) for run in removed_runs],
            retained_bytes,
        )
    return results


def outcomes(df) -> dict:
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in collect_by_id(df).items()
    }


@given(shards, st.integers(1, 16))
@settings(deadline=None, max_examples=200)
def test_merge_bwts_sorts_suffixes_and_computes_lcp_array(strings_by_shard, depth):
    transforms, suffixes = [], []
    for strings in strings_by_shard:
        transforms.append(
            compute_bwt(encode_with_terminators(Ragged.from_bytes(strings)).values)
        )
        unsorted_suffixes = [
            string[start:] for string in strings for start in range(len(string) + 1)
        ]
        suffixes += [
            unsorted_suffixes[start][:depth] for start in transforms[-1].suffixes
        ]
    interleave, lcp = merge_bwts([shard.symbols for shard in transforms], depth)
    assert np.array_equal(np.sort(interleave), np.arange(len(suffixes)))
    assert [suffixes[row] for row in interleave] == sorted(suffixes)
    assert lcp.tolist() == [0] + [
        len(commonprefix(pair)) for pair in pairwise(sorted(suffixes))
    ]


@pytest.mark.parametrize(
    "length, crowd, fan_out",
    [(50, 10_000, 8192), (50, 2, 8192), (17, 3, 8192), (120, 10_000, 8192), (50, 3, 3)],
)
def test_removal_matches_brute_force(documents, length, crowd, fan_out):
    rng = random.Random(length)
    passages = [generate_text(seed, 40) for seed in range(6)] + [
        "ab" * 200,
        "-" * 300,
        "é中" * 60,
        (generate_text(9, 6) + " ") * 9,
    ]

    def generate_overlapping_text() -> str:
        excerpts = [
            text[rng.randrange(40) : rng.randrange(60, 400)]
            for text in rng.choices(passages, k=3)
        ]
        return "".join(
            excerpt + generate_text(rng.random(), rng.randrange(12))
            for excerpt in excerpts
        )

    boundary_text = generate_text(7, 60)
    long_text = generate_text(8, 25_000)
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        *(generate_overlapping_text() for _ in range(120)),
        long_text,
        long_text[60_000:140_000],
    ]
    texts += [
        boundary_text[:length],
        boundary_text[:length],
        boundary_text[: length - 1],
        boundary_text[: length // 2],
        boundary_text[length // 2 : length],
    ]
    doc_ids = rng.sample(range(-500, 500), len(texts) - 1) + [2**62]
    result_df = remove_repeated_passages(
        documents(texts, doc_ids),
        length,
        bucket_bytes=30_000,
        crowd=crowd,
        fan_out=fan_out,
    )
    assert outcomes(result_df) == brute_force_repeated_passages(
        dict(zip(doc_ids, texts)), length
    )


def test_shuffle_blocks_are_independent_of_input_row_order(
    spark, documents, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    captured_blocks = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def capture_blocks(df, *args):
        blocks_df = original_map_in_arrow(df, *args)
        captured_blocks.append(sorted(blocks_df.collect()))
        return blocks_df

    monkeypatch.setattr(dataframe_cls, "mapInArrow", capture_blocks)
    for doc_ids in (list(range(20)), list(reversed(range(20)))):
        texts = [
            generate_text(doc_id % 3, 30) + generate_text(doc_id + 3, 30)
            for doc_id in doc_ids
        ]
        remove_repeated_passages(documents(texts, doc_ids).coalesce(1))
    assert (
        len(captured_blocks) == 4
        and all(captured_blocks)
        and captured_blocks[:2] == captured_blocks[2:]
    )


def test_whole_characters_expands_spans_to_utf8_boundaries(documents):
    # The characters before the passage share their last UTF-8 byte and those after it share their first,
    # so the byte-level match splits a character at both ends.
    passage = generate_text(1, 20)
    docs = documents([f"ɩ{passage}é", f"start é{passage}è end"])
    assert (
        bytes(collect_by_id(remove_repeated_passages(docs))[1].kept)
        == b"start \xc3\xa8 end"
    )
    aligned_row = collect_by_id(
        remove_repeated_passages(docs, whole_characters=True, carry=["host"])
    )[1]
    assert (bytes(aligned_row.kept), aligned_row.host) == (b"start  end", "clash")


def test_handles_duplicate_ids_null_ids_and_empty_input(documents):
    text = generate_text(1, 30)
    docs = documents([text, text, text, text], [None, 4, 4, 7])
    assert outcomes(remove_repeated_passages(docs)) == brute_force_repeated_passages(
        {4: text, 7: text}, 50
    )
    assert remove_repeated_passages(documents([])).collect() == []


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    expected = {
        doc_id: (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force_repeated_passages(
            sample_texts, 50
        ).items()
    }
    assert collect_by_id(jobs.repeated_passage_report(spark, sample_dir)) == expected
