"""Byte-level byte-pair encoding (BPE) and decoding.

Ids and offsets are binary columns of little-endian unsigned 32-bit integers, the format that training code
memory-maps. No shuffle is needed: each task encodes the texts that it reads.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.arrays import (
    CHUNK_BYTES,
    Ragged,
    as_list,
    lengths_to_bounds,
    map_texts,
    concat_ranges,
    make_struct_array,
)
from gridtally.llm.merging import SliceCache, merge_pairs
from gridtally.llm.pretokenize import Splitter
from gridtally.llm.tables import with_struct_fields
from gridtally.llm.vocabulary import Vocabulary

ID_TYPE = np.dtype("<u4")

# Slices (pre-tokens) up to this length use the vectorised merge, which takes one pass per merge. Longer ones use a heap.
_MAX_SHORT_SLICE_BYTES = 96
_NO_MERGE_RANK = np.iinfo(np.int32).max


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise ``text``, adding ``ids``, ``n_tokens`` and ``offsets`` (the byte offset at which each token starts).

    Every row, including duplicates, is encoded independently and in full, and only ``text`` is read. A null or
    empty text produces no tokens. Existing columns with these three names are replaced.
    """
    require_byte_level(vocabulary)
    result_type = "struct<ids: binary, n_tokens: bigint, offsets: binary>"
    return with_struct_fields(
        docs,
        map_texts("text", lambda: Encoder(vocabulary).encode_with_offsets, result_type),
    )


def decode_documents(
    encoded_docs: DataFrame, vocabulary: Vocabulary, offsets_col: str | None = None
) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null ids give empty bytes; an out-of-vocabulary id is an error.

    If ``offsets_col`` names the offsets saved during encoding, it is also an error if a token does not start at its
    saved offset. This detects ids that were truncated or produced with a different vocabulary.
    """
    tokens = vocabulary.tokens

    def decode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for ids, offsets in batches:
            for row_slice, chunk in Ragged.from_binary(ids, ID_TYPE).chunks(
                CHUNK_BYTES // ID_TYPE.itemsize
            ):
                expected_offsets = (
                    Ragged.from_binary(offsets[row_slice], ID_TYPE).values
                    if offsets_col
                    else None
                )
                yield decode(chunk, tokens, expected_offsets).to_binary()

    decode_udf = F.arrow_udf(decode_batches, "binary").asNondeterministic()
    return encoded_docs.withColumn(
        "decoded", decode_udf("ids", offsets_col or F.lit(b""))
    )


def decode(
    ids: Ragged, tokens: Ragged, expected_offsets: np.ndarray | None = None
) -> Ragged:
    """Decode each row of token ids to bytes."""
    if ids.values.max(initial=0) >= len(tokens):
        raise ValueError(
            f"id {ids.values.max()} is not in a vocabulary of {len(tokens)} tokens"
        )
    token_bytes = tokens.take(ids.values)
    if expected_offsets is not None and not np.array_equal(
        expected_offsets, _row_relative_offsets(token_bytes.bounds, ids)
    ):
        raise ValueError("the tokens do not lie at their retained offsets")
    return Ragged(token_bytes.values, token_bytes.bounds[ids.bounds])


def _row_relative_offsets(token_bounds: np.ndarray, ids: Ragged) -> np.ndarray:
    return token_bounds[:-1] - np.repeat(token_bounds[ids.bounds[:-1]], ids.lengths)


def require_byte_level(vocabulary: Vocabulary) -> None:
    """Raise a ``ValueError`` if the vocabulary file's preprocessing steps differ from those ``Encoder`` applies."""
    step_configs = [
        (step["type"], step.get("add_prefix_space"), step.get("use_regex", True))
        for step in vocabulary.steps
    ]
    if step_configs not in ([], [("ByteLevel", False, True)]):
        raise ValueError(
            f"a plain byte-level tokenizer is needed, but this one has the steps {vocabulary.steps}"
        )


class Encoder:
    """Per-task encoder that pre-tokenises texts into slices and caches the BPE merge result of each slice."""

    def __init__(self, vocabulary: Vocabulary):
        self._token_lengths = vocabulary.tokens.lengths
        self._special = (
            re.compile(b"|".join(map(re.escape, vocabulary.special)))
            if vocabulary.special
            else None
        )
        self._splitter = Splitter()
        self._cache = SliceCache(_BpeMerger(vocabulary).merge)

    def encode(self, texts: Ragged) -> Ragged:
        slices = self._slices(texts)
        distinct_encodings, inverse_indices = self._cache.lookup(slices)
        ids = Ragged.from_bytes(distinct_encodings, ID_TYPE).take(inverse_indices)
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(slices.bounds, texts.bounds)]
        )

    def encode_with_offsets(self, texts: Ragged) -> pa.Array:
        ids = self.encode(texts)
        offsets = _row_relative_offsets(
            lengths_to_bounds(self._token_lengths[ids.values]), ids
        ).astype(ID_TYPE)
        return make_struct_array(
            ids=ids.to_binary(),
            n_tokens=ids.lengths,
            offsets=Ragged(offsets, ids.bounds).to_binary(),
        )

    def _slices(self, texts: Ragged) -> Ragged:
        """Pre-tokenise texts, keeping each special token as one slice and splitting either side independently."""
        find_special_tokens = (
            partial(self._special.finditer, texts.values.data)
            if self._special
            else lambda *_: ()
        )
        spans = np.array(
            [
                match.span()
                for text_bounds in pairwise(texts.bounds.tolist())
                for match in find_special_tokens(*text_bounds)
            ]
        )
        if not len(spans):
            return self._splitter.split(texts)
        slices = self._splitter.split(
            Ragged(texts.values, np.union1d(texts.bounds, spans))
        )
        starts, stops = spans.T
        return Ragged(
            texts.values,
            np.setdiff1d(slices.bounds, concat_ranges(starts + 1, stops - starts - 1)),
        )


class _BpeMerger:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        left, right, ranks, self._merged = vocabulary.merges.astype(np.int64).T
        self._pairs = pd.Index(left * len(vocabulary.tokens) + right)
        # A pair with no merge rule gets index -1, which selects this trailing sentinel rank.
        self._ranks = np.append(ranks, _NO_MERGE_RANK)
        self._rules = None

    def merge(self, slices: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each slice."""
        whole_tokens = self._vocabulary.whole_tokens
        short_slices = [
            piece
            for piece in slices
            if len(piece) <= _MAX_SHORT_SLICE_BYTES and piece not in whole_tokens
        ]
        ids_by_slice = dict(
            zip(
                short_slices,
                as_list(
                    self._merge_side_by_side(
                        Ragged.from_bytes(short_slices)
                    ).to_binary()
                ),
            )
        )
        return [ids_by_slice.get(piece) or self._merge_alone(piece) for piece in slices]

    def _merge_alone(self, piece: bytes) -> bytes:
        if (token_id := self._vocabulary.whole_tokens.get(piece)) is not None:
            return token_id.to_bytes(ID_TYPE.itemsize, "little")
        self._rules = self._rules or self._vocabulary.merge_rules()
        symbols = self._vocabulary.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        merge_pairs(symbols, self._rules)
        return np.array(
            [symbol for symbol in symbols if symbol is not None], ID_TYPE
        ).tobytes()

    def _merge_side_by_side(self, slices: Ragged) -> Ragged:
        """Run vectorised BPE: each pass merges the lowest-rank pair of every slice that still has a mergeable pair.

        A merged token is stored at the position of its first byte.
        """
        ids = self._vocabulary.byte_ids[slices.values]
        is_token_start = np.ones(len(ids), bool)
        positions = np.arange(len(ids))
        lengths = slices.lengths
        while len(positions):
            symbols = ids[positions]
            bounds = lengths_to_bounds(lengths)
            rule_indices = self._pairs.get_indexer(
                symbols * len(self._vocabulary.tokens) + np.roll(symbols, -1)
            )
            rule_indices[bounds[1:] - 1] = -1
            best_pair_keys = np.minimum.reduceat(
                self._ranks[rule_indices] << 32 | np.arange(len(positions)), bounds[:-1]
            )
            has_merge = best_pair_keys >> 32 != _NO_MERGE_RANK
            left_indices = best_pair_keys[has_merge] & 0xFFFFFFFF
            ids[positions[left_indices]] = self._merged[rule_indices[left_indices]]
            is_token_start[positions[left_indices + 1]] = False
            is_active = np.repeat(has_merge, lengths)
            is_active[left_indices + 1] = False
            positions = positions[is_active]
            lengths = lengths[has_merge] - 1
        return Ragged(
            ids[is_token_start].astype(ID_TYPE),
            lengths_to_bounds(is_token_start)[slices.bounds],
        )
