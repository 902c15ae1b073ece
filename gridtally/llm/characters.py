"""Vectorized UTF-8 decoding, Unicode character classification and word segmentation."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridtally.llm.arrays import Ragged

OTHER, LETTER, NUMBER, SPACE, MARK = range(5)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Letters and numbers added in Unicode 16. Tokenizer libraries support them, but Python only does from 3.14 on.
_NEW_LETTERS = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
    11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"""
_NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"

_CLASS_OF_CATEGORY = {"L": LETTER, "N": NUMBER, "M": MARK}


def parse_code_point_ranges(range_spec: str) -> list[slice]:
    """Parse inclusive hexadecimal ranges such as ``41-5A 61-7A AA`` into slices."""
    endpoints = [item.split("-") for item in range_spec.split()]
    return [slice(int(item[0], 16), int(item[-1], 16) + 1) for item in endpoints]


def _build_class_table(size: int) -> np.ndarray:
    categories = (
        unicodedata.category(chr(code_point))[0] for code_point in range(size)
    )
    table = np.fromiter(
        (_CLASS_OF_CATEGORY.get(category, OTHER) for category in categories),
        np.uint8,
        size,
    )
    table[[ord(space) for space in WHITE_SPACE if ord(space) < size]] = SPACE
    for range_spec, char_class in ((_NEW_LETTERS, LETTER), (_NEW_NUMBERS, NUMBER)):
        for code_points in parse_code_point_ranges(range_spec):
            table[code_points] = char_class
    return table


class CodePointTable:
    """Lookup table from code point to an integer, by default its character class. The table grows on demand."""

    def __init__(self, build_table: Callable[[int], np.ndarray] = _build_class_table):
        self._build = build_table
        self._table = build_table(256)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        if (max_code_point := int(code_points.max(initial=0))) >= len(self._table):
            self._table = self._build(min(2 * max_code_point, 0x110000))
        return self._table.take(code_points)


def decode(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Decode UTF-8 texts into code points and their byte offsets. The last offset is the total byte count."""
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = np.flatnonzero(np.append((texts.values & 0xC0) != 0x80, True))
    return Ragged(code_points, np.searchsorted(offsets, texts.bounds)), offsets


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. ``codes`` has one row per text, with indices into the lowercase ``vocabulary``.

    ``starts`` and ``stops`` are each word's offsets within its own text, in code points.
    """

    vocabulary: pa.StringArray
    codes: Ragged
    starts: np.ndarray
    stops: np.ndarray


def find_words(texts: Ragged, class_table: CodePointTable) -> Words:
    """Split texts into words: runs of letters and combining marks that contain at least one letter."""
    code_points, offsets = decode(texts)
    classes = class_table(code_points.values)
    is_letter = classes == LETTER
    in_word = np.concatenate([[False], is_letter | (classes == MARK), [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[code_points.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = np.flatnonzero(in_word[1:][boundaries])
    if not is_letter[boundaries[runs]].all():
        runs = runs[np.logical_or.reduceat(is_letter, boundaries[runs])]

    encoded = (
        Ragged(texts.values, offsets[boundaries])
        .to_binary()
        .take(runs)
        .dictionary_encode()
    )
    codes = Ragged(
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries[runs], code_points.bounds),
    )
    text_starts = np.repeat(code_points.bounds[:-1], codes.lengths)
    vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    return Words(
        vocabulary,
        codes,
        boundaries[runs] - text_starts,
        boundaries[runs + 1] - text_starts,
    )
