"""Tests for pre-tokenization, encoding, decoding and token counting against the reference regex and tokenizers."""

import base64
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtally.llm import jobs, merging
from gridtally.llm.arrays import Ragged
from gridtally.llm.byte_bpe import (
    ID_TYPE,
    Encoder,
    decode,
    decode_documents,
    encode_documents,
)
from gridtally.llm.pretokenize import Splitter
from gridtally.llm.token_counts import TokenCounter, count_tokens
from gridtally.llm.vocabulary import load_vocabulary
from tests.llm.conftest import (
    ODD_TEXTS,
    collect_by_id,
    generate_text,
    get_tokenizer_path,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"'''   \n\tstrevmld12.!AΣİé́\xa0　中😀\x1c\0",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
    "ab" * 70,
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=20,
)

# Every non-surrogate code point in the first two Unicode planes, placed between a letter and a digit.
UNICODE_SWEEP_TEXTS = [
    " ".join(f"a{chr(code_point)}1" for code_point in range(start, start + 0x800))
    for start in range(0, 0x20000, 0x800)
    if start != 0xD800
]


def encode_utf8(texts: list[str]) -> Ragged:
    return Ragged.from_bytes([text.encode() for text in texts])


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module",
    params=[
        "byte_bpe_50k.tiktoken",
        "byte_bpe_multi_50k.tiktoken",
        "byte_bpe_50k.json",
    ],
)
def encoders(request):
    """Return the encoder under test and a reference function that maps text to token IDs."""
    encoder = Encoder(load_vocabulary(request.param))
    if request.param.endswith(".tiktoken"):
        return encoder, load_tiktoken_encoding(request.param).encode_ordinary
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return encoder, lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def counters():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    counter = TokenCounter(load_vocabulary("word_bpe_49k.json"))
    return counter, lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@given(edge_case_texts)
@settings(deadline=None, max_examples=300)
def test_splitter_matches_pretokenizer_regex(texts):
    pretokens = [
        pretoken.tobytes().decode() for pretoken in Splitter().split(encode_utf8(texts))
    ]
    assert pretokens == [
        match for text in texts for match in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@given(edge_case_texts)
@settings(deadline=None)
def test_token_ids_match_reference(encoders, texts):
    encoder, reference_encode = encoders
    assert [ids.tolist() for ids in encoder.encode(encode_utf8(texts))] == list(
        map(reference_encode, texts)
    )


def test_token_ids_match_reference_on_unicode_sweep(encoders):
    encoder, reference_encode = encoders
    assert all(
        ids.tolist() == reference_encode(text)
        for ids, text in zip(
            encoder.encode(encode_utf8(UNICODE_SWEEP_TEXTS)), UNICODE_SWEEP_TEXTS
        )
    )


@given(edge_case_texts)
@settings(deadline=None)
def test_token_counts_match_reference(counters, texts):
    counter, reference_count = counters
    assert counter.count(encode_utf8(texts)).tolist() == list(
        map(reference_count, texts)
    )


def test_token_counts_match_reference_on_unicode_sweep(counters):
    counter, reference_count = counters
    assert counter.count(encode_utf8(UNICODE_SWEEP_TEXTS)).tolist() == list(
        map(reference_count, UNICODE_SWEEP_TEXTS)
    )


def test_cache_eviction_does_not_change_results(counters, monkeypatch):
    counter, reference_count = counters
    monkeypatch.setattr(merging, "_CACHE_BYTES", 1000)
    assert all(
        counter.count(encode_utf8([generate_text(seed, 50)]))[0]
        == reference_count(generate_text(seed, 50))
        for seed in range(5)
    )


def test_decode_rejects_unknown_ids_and_invalid_offsets():
    tokens = Ragged.from_bytes([b"a", b"bc"])
    with pytest.raises(ValueError, match="not in a vocabulary"):
        decode(Ragged(np.array([2]), np.array([0, 1])), tokens)
    with pytest.raises(ValueError, match="offsets"):
        decode(Ragged(np.array([1, 0]), np.array([0, 2])), tokens, np.array([0, 1]))


def test_edge_case_rows_round_trip_with_correct_offsets(documents):
    vocabulary = load_vocabulary("byte_bpe_50k.tiktoken")
    tokenizer = load_tiktoken_encoding("byte_bpe_50k.tiktoken")
    docs = documents(
        ODD_TEXTS + ["same", "same", "no id"], [*range(len(ODD_TEXTS)), 99, 99, None]
    )
    rows = decode_documents(
        encode_documents(docs, vocabulary), vocabulary, "offsets"
    ).collect()
    assert len(rows) == len(ODD_TEXTS) + 3
    for row in rows:
        ids = tokenizer.encode_ordinary(row.text or "")
        lengths = [len(token) for token in tokenizer.decode_tokens_bytes(ids)]
        assert (np.frombuffer(row.ids, ID_TYPE).tolist(), row.n_tokens) == (
            ids,
            len(ids),
        )
        assert (
            np.frombuffer(row.offsets, ID_TYPE).tolist()
            == (np.cumsum(lengths) - lengths).tolist()
        )
        assert (row.decoded, row.score) == ((row.text or "").encode(), "clash")
    assert (
        decode_documents(
            encode_documents(documents([]), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_counts_tokens_in_edge_case_rows(documents, counters):
    vocabulary, (_, reference_count) = load_vocabulary("word_bpe_49k.json"), counters
    docs = documents(
        ODD_TEXTS + ["same", "same", "no id"], [*range(len(ODD_TEXTS)), 99, 99, None]
    )
    rows = count_tokens(docs, vocabulary).collect()
    assert len(rows) == len(ODD_TEXTS) + 3
    assert all(
        (row.n_bytes, row.n_tokens)
        == (len((row.text or "").encode()), reference_count(row.text or ""))
        for row in rows
    )
    assert count_tokens(documents([]), vocabulary).collect() == []


def test_rejects_wrong_tokenizer_type(documents):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(documents([]), load_vocabulary("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="word-level"):
        count_tokens(documents([]), load_vocabulary("byte_bpe_50k.json"))


def test_round_trip_job_digests_match_reference(spark, sample_dir, sample_texts):
    tokenizer = load_tiktoken_encoding("byte_bpe_50k.tiktoken")
    rows_by_id = collect_by_id(jobs.token_round_trip(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        ids = np.array(tokenizer.encode_ordinary(text), "<u4")
        assert rows_by_id[doc_id][1:] == (
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )


def test_token_count_job_matches_reference(spark, sample_dir, sample_texts, counters):
    rows_by_id = collect_by_id(jobs.document_token_counts(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        assert rows_by_id[doc_id][1:] == (
            len(text.encode()),
            count := counters[1](text),
            count > 2048,
        )
