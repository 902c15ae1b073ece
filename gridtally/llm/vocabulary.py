"""Load byte-pair encoding (BPE) vocabularies from tiktoken rank files or Hugging Face tokenizers JSON files."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from gridtally.llm.arrays import Ragged

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` maps ids to bytes, and ``merges`` has rows of (left id, right id, rank, merged id).

    ``byte_ids`` gives the initial token id for each byte of a pre-token, and ``final_byte_ids`` that for its last byte.
    A pre-token found in ``whole_tokens`` maps directly to that token, bypassing merges. ``special`` strings are single
    tokens wherever they occur. ``steps`` holds the normaliser and pre-tokeniser configs from the file, if any.
    """

    tokens: Ragged
    merges: np.ndarray
    byte_ids: np.ndarray
    final_byte_ids: np.ndarray
    whole_tokens: dict[bytes, int]
    special: tuple[bytes, ...] = ()
    steps: tuple[dict, ...] = ()

    def merge_rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Return a mapping from each mergeable pair of ids to its rank and merged id."""
        left, right, rank, merged = self.merges.T.tolist()
        return dict(zip(zip(left, right), zip(rank, merged)))


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``.json`` tokenizer or a rank file. Relative paths are resolved against ``TOKENIZER_DIR``."""
    file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    return (
        _parse_tokenizer_json(json.loads(file.read_bytes()))
        if file.suffix == ".json"
        else _parse_rank_file(file.read_bytes())
    )


def _parse_rank_file(content: bytes) -> Vocabulary:
    """Parse a tiktoken rank file. Two tokens merge if their concatenation is a token, whose id is the merge rank."""
    fields = content.split()
    ids = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    merges = [
        (ids[token[:split]], ids[token[split:]], rank, rank)
        for token, rank in ids.items()
        for split in range(1, len(token))
        if token[:split] in ids and token[split:] in ids
    ]
    byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
    return Vocabulary(
        _build_token_table({rank: token for token, rank in ids.items()}),
        _table(merges),
        byte_ids,
        byte_ids,
        ids,
    )


def _parse_tokenizer_json(tokenizer: dict) -> Vocabulary:
    model = tokenizer["model"]
    added_tokens = tokenizer["added_tokens"]
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("only plain byte-pair models are supported")
    if any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    ):
        raise ValueError("only added tokens that match literally are supported")

    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    alphabet = _bytes_to_unicode()
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        (ids[left], ids[right], rank, ids[left + right])
        for rank, (left, right) in enumerate(pairs)
    ]
    byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
    special_tokens = {token["content"].encode(): token["id"] for token in added_tokens}
    tokens = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in ids.items()
    }
    return Vocabulary(
        tokens=_build_token_table(
            tokens | {token_id: token for token, token_id in special_tokens.items()}
        ),
        merges=_table(merges),
        byte_ids=np.array([ids[char] for char in alphabet]),
        final_byte_ids=np.array([ids[char + suffix] for char in alphabet]),
        whole_tokens=special_tokens,
        special=tuple(sorted(special_tokens, key=len, reverse=True)),
        steps=(
            *_flatten_steps(tokenizer["normalizer"]),
            *_flatten_steps(tokenizer["pre_tokenizer"]),
        ),
    )


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100 up."""
    substitutes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(substitutes))
        for byte in range(256)
    ]


def _flatten_steps(step: dict | None) -> list[dict]:
    if step and step["type"] == "Sequence":
        return [
            leaf
            for child in step.get("normalizers") or step.get("pretokenizers", [])
            for leaf in _flatten_steps(child)
        ]
    return [step] if step else []


def _build_token_table(tokens: dict[int, bytes]) -> Ragged:
    return Ragged.from_bytes(
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
    )


def _table(merges: list[tuple[int, int, int, int]]) -> np.ndarray:
    return np.array(merges, np.int32).reshape(-1, 4)
