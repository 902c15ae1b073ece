"""Count tokens for a lowercasing, word-level byte-pair encoding (BPE) tokenizer without materializing them.

A word starts as one symbol per byte and each merge removes one, so its token count is its length minus its merges.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import normalizers

from gridtally.llm.arrays import Ragged, lengths_to_bounds, map_texts, make_struct_array
from gridtally.llm.characters import WHITE_SPACE
from gridtally.llm.merging import SliceCache, merge_pairs
from gridtally.llm.pretokenize import Splitter
from gridtally.llm.tables import with_struct_fields
from gridtally.llm.vocabulary import Vocabulary

# Normalizer and pre-tokenizer steps that a tokenizer config must declare for counts to match the tokenizers library.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_STEPS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)

# Code points below the combining marks (U+0300) are already NFC and lowercase identically in every Unicode version.
_NON_LATIN_PATTERN = re.compile(r"([^\x00-\u02ff]+)")
_WHITE_SPACE_BYTES = tuple(space.encode() for space in WHITE_SPACE)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for each full text, excluding BOS and EOS tokens.

    A special token in the text counts as one token and whitespace as none. Null text is treated as empty. Rows are
    counted independently, including duplicates, and only ``text`` is read. Columns with the same names are replaced.
    """
    steps = vocabulary.steps
    if len(steps) != len(_WORD_STEPS) or any(
        step | expected != step for step, expected in zip(steps, _WORD_STEPS)
    ):
        raise ValueError(
            f"a lower-casing word-level tokenizer is needed, but this one has the steps {steps}"
        )
    result_type = "struct<n_bytes: bigint, n_tokens: bigint>"
    return with_struct_fields(
        docs, map_texts("text", lambda: TokenCounter(vocabulary).measure, result_type)
    )


class TokenCounter:
    """Per-task token counter that caches counts, so BPE merges run once per distinct word."""

    def __init__(self, vocabulary: Vocabulary):
        self._special = re.compile(
            "|".join(re.escape(token.decode()) for token in vocabulary.special)
            or r"\A(?!)"
        )
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = Splitter(attach_space=False, number_runs=False)
        byte_id_tables = (
            vocabulary.byte_ids.tolist(),
            vocabulary.final_byte_ids.tolist(),
        )
        self._cache = SliceCache(
            partial(_count_words, *byte_id_tables, vocabulary.merge_rules())
        )

    def measure(self, texts: Ragged) -> pa.Array:
        return make_struct_array(n_bytes=texts.lengths, n_tokens=self.count(texts))

    def count(self, texts: Ragged) -> np.ndarray:
        plain_texts, special_counts = zip(
            *(self._special.subn(" ", text.tobytes().decode()) for text in texts)
        )
        normalized = Ragged.from_bytes(
            [self._fold(text).encode() for text in plain_texts]
        )
        words = self._splitter.split(normalized)
        counts, word_indices = self._cache.lookup(words)
        prefix_sums = lengths_to_bounds(np.array(counts, np.int64)[word_indices])
        return (
            np.diff(prefix_sums[np.searchsorted(words.bounds, normalized.bounds)])
            + special_counts
        )

    def _fold(self, text: str) -> str:
        """Apply NFC and lowercase. Non-Latin runs, plus the preceding character, use the tokenizer's Unicode tables."""
        *parts, tail = _NON_LATIN_PATTERN.split(text)
        runs = zip(parts[::2], parts[1::2])
        normalized = (
            latin[:-1].lower() + self._normalizer.normalize_str(latin[-1:] + non_latin)
            for latin, non_latin in runs
        )
        return "".join(normalized) + tail.lower()


def _count_words(
    inner: list[int], final: list[int], rules: dict, words: list[bytes]
) -> list[int]:
    def count_word_tokens(word: bytes) -> int:
        symbols = [inner[byte] for byte in word]
        symbols[-1] = final[word[-1]]
        return len(word) - merge_pairs(symbols, rules)

    return [
        0 if word.startswith(_WHITE_SPACE_BYTES) else count_word_tokens(word)
        for word in words
    ]
