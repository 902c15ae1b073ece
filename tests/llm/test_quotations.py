"""Tests for quote parsing, reply linking and thread order. All messages are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from gridtally.llm import jobs
from gridtally.llm.quotations import (
    format_conversations,
    link_replies,
    split_by_quote_level,
)
from tests.llm.conftest import collect_by_id, generate_text, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def quote(text: str) -> str:
    return "".join(f"> {line}\n" for line in text.split("\n"))


@pytest.mark.parametrize(
    "text, passages",
    [
        ("", []),
        ("one\n\n  two", [(0, "one\n\n  two")]),
        (
            "> > old\n>>older\n> new\r\n>\nmine",
            [(2, "old\nolder"), (1, "new"), (0, "mine")],
        ),
        (
            "Yes.\n\nOn Monday, Sam wrote:\n\n> Kim wrote:\n> > Well?",
            [(0, "Yes."), (2, "Well?")],
        ),
        ("The poet wrote:\nnothing", [(0, "The poet wrote:\nnothing")]),
        ("```\n>>> 1 > 0\n```\n> quoted", [(0, "```\n>>> 1 > 0\n```"), (1, "quoted")]),
    ],
)
def test_splits_text_by_quote_level(text, passages):
    assert split_by_quote_level(text) == passages


def test_links_replies_by_rewrapped_and_partial_quotes(table):
    question = "Which pump should we order? The old one leaks."
    rows = [
        (1, 0, "user", question),
        (
            1,
            1,
            "assistant",
            "> which PUMP should\n> we order?\nThe small one. It is quiet.",
        ),
        (1, 2, "user", "Since when?\n\nOn Monday, Sam wrote:\n> The old one leaks."),
        (1, 3, "user", f"{quote(quote(question) + 'It is quiet.')}Agreed."),
        (1, 4, "assistant", "> From some manual.\nNoted."),
        (2, 0, "user", f"{quote(question)}Another thread."),
    ]
    conversations = collect_by_id(
        format_conversations(link_replies(table(SCHEMA, *rows)), "%s: %s\n"), "conv_id"
    )
    assert (conversations[1].turns, conversations[1].reply_to) == (
        [0, 1, 3, 4, 2],
        [None, 0, 1, 3, 0],
    )
    assert conversations[1].text == (
        f"user: {question}\nassistant: The small one. It is quiet.\n"
        "user: Agreed.\nassistant: Noted.\nuser: Since when?\n"
    )
    assert [
        (row.n_quotes, row.n_linked) for row in (conversations[1], conversations[2])
    ] == [(5, 4), (1, 0)]


def test_orders_multi_block_reply_trees_depth_first(table):
    rng, rows, expected = random.Random(3), [], {}
    parent_selectors = [lambda turn: turn - 1, lambda turn: 0, rng.randrange]
    for conv_id, select_parent in enumerate(parent_selectors):
        parents = [None] + [select_parent(turn) for turn in range(1, 60)]
        for turn, parent in enumerate(parents):
            rows.append(
                (
                    conv_id,
                    turn,
                    "user",
                    ("" if parent is None else quote(generate_text(parent, 8)))
                    + generate_text(turn, 8),
                )
            )
        stack, position = [(0, 0)], 0
        while stack:
            turn, depth = stack.pop()
            expected[conv_id, turn], position = (
                position,
                depth,
                parents[turn],
                generate_text(turn, 8),
            ), position + 1
            stack += [
                (reply, depth + 1)
                for reply in reversed(range(60))
                if parents[reply] == turn
            ]
    linked_df = link_replies(table(SCHEMA, *rows), block_messages=16)
    actual = {
        (row.conv_id, row.turn): (row.position, row.depth, row.reply_to, row.text)
        for row in linked_df.collect()
    }
    assert actual == expected
    parts = (
        format_conversations(linked_df.filter("conv_id = 0"), part_messages=25)
        .orderBy("part")
        .collect()
    )
    assert [part.turns for part in parts] == [
        list(range(25)),
        list(range(25, 50)),
        list(range(50, 60)),
    ]


def test_handles_edge_case_rows_and_empty_input(table):
    long_text = generate_text(1, 30_000)
    rows = [
        (1, 0, None, long_text),
        (1, 0, None, long_text),
        (1, None, "user", None),
        (1, 1, "user", quote(long_text)),
    ]
    rows += [(None, 5, "user", "tied"), (None, 5, "user", "also tied")]
    linked_rows = (
        link_replies(with_clashing_columns(table(SCHEMA, *rows)))
        .orderBy("conv_id", "position")
        .collect()
    )
    positions = [(row.conv_id, row.position, row.turn) for row in linked_rows]
    assert positions == [(None, 0, 5), (None, 1, 5), (1, 0, 0), (1, 1, 1), (1, 2, None)]
    contents = [(row.role, row.text, row.n_linked) for row in linked_rows[2:]]
    assert contents == [("unknown", long_text, 0), ("user", "", 1), ("user", "", 0)]
    assert format_conversations(link_replies(table(SCHEMA))).collect() == []


def test_conversations_without_quotes_preserve_order_and_text(spark, sample_dir):
    expected = {}
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        rendered = f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"
        expected[row["conv_id"]] = expected.get(row["conv_id"], "") + rendered
    assert (
        dict(
            jobs.threaded_conversations(spark, sample_dir)
            .select("conv_id", "text")
            .collect()
        )
        == expected
    )
