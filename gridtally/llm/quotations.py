"""Convert threads of messages that quote each other into chat conversations in reply order, with quotes removed.

Quoted passages and each message's original text are hashed both in full and per sentence, so a quote still matches
when it is rewrapped or truncated. Each hash is attributed to the first message in the conversation that wrote it.
No step collects a whole conversation, so conversations can be of any length. Quotes are stripped before any shuffle,
and reply trees are built from ids and hashes only; the remaining text is joined back at the end.
"""

import re
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.arrays import Ragged, map_texts
from gridtally.llm.reply_order import depth_first_order
from gridtally.llm.tables import (
    with_file_limit,
    materialize,
    scratch_tables,
    with_struct_fields,
)
from gridtally.operators.joins import salted_join
from gridtally.operators.ordering import sort_rows

UNKNOWN_ROLE = "unknown"
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_MARKERS = re.compile(r" {0,3}(?:>[ \t]*)+")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
_CODE_FENCE = re.compile(r" {0,3}(?:```|~~~)")

_UNIT_TYPE = "struct<passage: int, level: int, hash: long, weight: int>"
_PARSED_TYPE = f"struct<text: string, own: array<long>, quoted: array<{_UNIT_TYPE}>, n_quotes: int>"

# The id and link tables are much smaller than the texts, so write one file per this many messages.
_MESSAGES_PER_FILE = 200_000


def split_by_quote_level(text: str) -> list[tuple[int, str]]:
    """Split a message into ordered ``(quote level, passage)`` pairs. Level 0 is the author's own text.

    An attribution line such as ``On Monday, Sam wrote:`` is dropped when it introduces a deeper quote. A ``>`` inside
    a fenced code block is not treated as a quote marker.
    """
    lines: list[tuple[int, str]] = []
    in_code_block, last_non_blank = False, None
    for line in text.split("\n"):
        markers = None if in_code_block else _QUOTE_MARKERS.match(line)
        level, line = (
            (markers[0].count(">"), line[markers.end() :]) if markers else (0, line)
        )
        in_code_block ^= bool(not level and _CODE_FENCE.match(line))
        if line.strip():
            if (
                last_non_blank is not None
                and lines[last_non_blank][0] < level
                and _ATTRIBUTION.search(lines[last_non_blank][1])
            ):
                del lines[last_non_blank:]
            last_non_blank = len(lines)
        lines.append((level, line))
    passages = (
        (level, "\n".join(line for _, line in group))
        for level, group in groupby(lines, lambda line: line[0])
    )
    return [
        (level, passage.strip("\r\n")) for level, passage in passages if passage.strip()
    ]


def link_replies(messages: DataFrame, block_messages: int = 8192) -> DataFrame:
    """Strip quotes from ``conv_id, turn, role, text`` rows and return one row per message with its thread position.

    Each quoted passage is linked to the earlier message that wrote most of it. A message's parent is the source of its
    shallowest linked quote, with ties broken by longest match and then latest message. With no linked quote, the parent
    is the previous message. The output adds ``reply_to`` (the parent's turn), the zero-based depth-first ``position``
    and ``depth``, and the counts ``n_quotes`` and ``n_linked``.

    Identical rows are deduplicated. Messages are ordered by turn, nulls last, with ties broken by a hash of role and
    text. Null ids form one conversation, a null role becomes ``unknown``, a null text becomes empty, and other columns
    are ignored. ``block_messages`` only affects task size.
    """
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role")
    text = F.coalesce("text", F.lit("")).alias("text")
    normalized = messages.select("conv_id", "turn", role, text).withColumn(
        "digest", F.xxhash64("role", "text")
    )
    parsed = with_struct_fields(
        normalized, map_texts("text", lambda: _parse_messages, _PARSED_TYPE)
    )
    # This surrogate key is stable once materialized. Its value only affects which duplicate row is retained.
    parsed = materialize(parsed.withColumn("serial", F.monotonically_increasing_id()))
    with scratch_tables(messages.sparkSession) as materializer:
        materializer = with_file_limit(
            materializer, parsed.count() // _MESSAGES_PER_FILE
        )
        deduplicated = materializer(
            parsed.groupBy("conv_id", "turn", "digest").agg(
                F.min("serial").alias("serial")
            )
        )
        numbered = sort_rows(
            deduplicated, ["conv_id", F.asc_nulls_last("turn"), "digest"], "message"
        )
        message_hashes = parsed.join(numbered.select("serial", "message"), "serial")
        root_messages = numbered.groupBy("conv_id").agg(
            F.min("message").alias("message"), F.lit(True).alias("opens")
        )
        parent = F.when(F.isnull("opens"), F.coalesce("quoted", F.col("message") - 1))
        reply_tree = materializer(
            numbered.select("message")
            .join(_resolve_quoted_messages(message_hashes), "message", "left")
            .join(root_messages.drop("conv_id"), "message", "left")
            .select(
                "message",
                parent.alias("parent"),
                F.coalesce("n_linked", F.lit(0)).cast("int").alias("n_linked"),
            )
        )
        replies = reply_tree.select("message", "parent").filter(F.isnotnull("parent"))
        parent_turns = numbered.select(
            F.col("message").alias("parent"), F.col("turn").alias("reply_to")
        )
        reply_to = salted_join(replies, parent_turns, ["parent"], spread_by="message")
        positions = materialize(
            numbered.join(reply_tree, "message")
            .join(
                depth_first_order(reply_tree, block_messages, materializer), "message"
            )
            .join(reply_to, "message", "left")
            .select("serial", "position", "depth", "reply_to", "n_linked")
        )
    return parsed.join(positions, "serial").select(
        "conv_id",
        "position",
        "depth",
        "turn",
        "reply_to",
        "role",
        "text",
        "n_quotes",
        "n_linked",
    )


def format_conversations(
    linked_messages: DataFrame, template: str = CHAT_TEMPLATE, part_messages: int = 256
) -> DataFrame:
    """Render the output of ``link_replies`` as one row per conversation, with its messages in order as ``text``.

    ``template`` is formatted with a role and a text. A conversation with more than ``part_messages`` messages is split
    into multiple rows, numbered from 0 in ``part``. ``turns`` and ``reply_to`` list each message's turn and its
    parent's turn.
    """
    message = F.struct(
        "position",
        "turn",
        "reply_to",
        F.format_string(template, "role", "text").alias("rendered"),
    )
    sums = (F.sum(column).alias(column) for column in ("n_quotes", "n_linked"))
    return (
        linked_messages.groupBy(
            "conv_id", F.floor(F.col("position") / part_messages).alias("part")
        )
        .agg(F.sort_array(F.collect_list(message)).alias("messages"), *sums)
        .select(
            "conv_id",
            "part",
            F.array_join("messages.rendered", "").alias("text"),
            F.col("messages.turn").alias("turns"),
            F.col("messages.reply_to").alias("reply_to"),
            "n_quotes",
            "n_linked",
        )
    )


def _parse_messages(texts: Ragged) -> pa.Array:
    unit_type = pa.struct(
        {
            "passage": pa.int32(),
            "level": pa.int32(),
            "hash": pa.int64(),
            "weight": pa.int32(),
        }
    )
    fields = {
        "text": pa.string(),
        "own": pa.list_(pa.int64()),
        "quoted": pa.list_(unit_type),
        "n_quotes": pa.int32(),
    }
    return pa.array(
        [_parse_message(text.tobytes().decode()) for text in texts], pa.struct(fields)
    )


def _parse_message(text: str) -> tuple:
    passages = split_by_quote_level(text)
    unquoted = [body for level, body in passages if not level]
    quotes = [passage for passage in passages if passage[0]]
    quoted_units = [
        (passage_index, level, unit_hash, weight)
        for passage_index, (level, body) in enumerate(quotes)
        for unit_hash, weight in _hash_text_units(body).items()
    ]
    return (
        "\n".join(unquoted),
        sorted(
            {unit_hash for body in unquoted for unit_hash in _hash_text_units(body)}
        ),
        quoted_units,
        len(quotes),
    )


def _hash_text_units(passage: str) -> dict[int, int]:
    """Return ``{hash: length}`` for a passage, its lines and its sentences, after normalizing case and whitespace."""
    lines = [
        " ".join(words)
        for line in passage.casefold().split("\n")
        if (words := line.split())
    ]
    full_text = " ".join(lines)
    sentences = (
        full_text.replace(". ", ".\n")
        .replace("! ", "!\n")
        .replace("? ", "?\n")
        .split("\n")
    )
    return {
        xxhash.xxh3_64_intdigest(unit.encode()) >> 1: len(unit)
        for unit in (full_text, *lines, *sentences)
    }


def _resolve_quoted_messages(message_hashes: DataFrame) -> DataFrame:
    """For each message with a linked quote, return the ``quoted`` source message and the number of linked passages."""
    join_key = F.xxhash64("conv_id", "hash").alias("key")
    authored_hashes = message_hashes.select(
        "conv_id", "message", F.explode("own").alias("hash")
    )
    originals = authored_hashes.groupBy(join_key).agg(
        F.min("message").alias("original")
    )
    quoted_hashes = message_hashes.select("conv_id", "message", F.inline("quoted"))
    quoted_units = quoted_hashes.select(
        join_key, "message", "passage", "level", "weight"
    )
    return (
        salted_join(quoted_units, originals, ["key"], spread_by="message")
        .filter("original < message")
        .groupBy("message", "passage", "level", "original")
        .agg(F.sum("weight").alias("matched"))
        .groupBy("message")
        .agg(
            F.max(F.struct(-F.col("level"), "matched", "original"))["original"].alias(
                "quoted"
            ),
            F.size(F.collect_set("passage")).alias("n_linked"),
        )
    )
