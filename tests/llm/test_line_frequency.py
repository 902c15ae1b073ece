"""Test the quality rules against Python and SQL reference implementations."""

import random
import re
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from gridtally.llm import jobs
from gridtally.llm.line_frequency import QualityRules, judge_documents, remove_lines
from gridtally.llm.text_statistics import TEXT_STATISTICS_SQL, text_statistics
from tests.llm.conftest import (
    ODD_TEXTS,
    collect_by_id,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"


def statistics_by_hand(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_python_reference(documents):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a\n",
        "b\t",
        "\n",
        "\r\n",
        "#<é😀 ",
        "\xa0",
        "c d e f g h i j ",
    ]
    texts = [*ODD_TEXTS, "a " * 8, "a " * 9]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    actual = collect_by_id(
        documents(texts).select(
            "doc_id", text_statistics(F.col("text")).alias("counts")
        )
    )
    assert [tuple(actual[doc_id].counts) for doc_id in range(len(texts))] == list(
        map(statistics_by_hand, texts)
    )


def test_removes_lines_by_document_frequency_per_host(table):
    footer = "Page {} of the  Daily Example"
    notice = generate_text(99, 40)
    rows = [
        (seed, f"{generate_text(seed, 30)}\n\n{footer.format(seed)}", "big")
        for seed in range(4)
    ]
    rows += [
        (
            4,
            f"{footer.format(4).upper()}\n{generate_text(4, 30)}\n {footer.format(5)}",
            "big",
        )
    ]
    rows += [(5, f"{generate_text(5, 30)}\n{footer.format(1)}", "other")]
    rows += [
        (seed, f"{notice}\n{generate_text(seed, num_words)}", None)
        for seed, num_words in zip(range(10, 14), (0, 9, 12, 14))
    ]
    rows += [(seed, generate_text(20, 30), "big") for seed in range(20, 30)]
    rows += [
        (
            30,
            "\n".join(f"again\n{generate_text(seed, 9)}" for seed in range(30, 39)),
            "big",
        )
    ]
    docs_df = with_clashing_columns(table(SCHEMA, *rows))
    actual = collect_by_id(judge_documents(docs_df, QualityRules(max_line_documents=3)))
    removed_lines = {
        doc_id: row.removed_lines for doc_id, row in actual.items() if row.removed_lines
    }
    assert removed_lines == {
        0: [2],
        1: [2],
        2: [2],
        3: [2],
        4: [0, 2],
        10: [0],
        11: [0],
        12: [0],
        13: [0],
    }
    assert {doc_id for doc_id, row in actual.items() if not row.kept} == {10, 11, 12}
    assert (actual[4].n_removed_words, actual[10].depleted, actual[10].base_failed) == (
        12,
        True,
        False,
    )

    lenient_results = collect_by_id(
        judge_documents(docs_df, QualityRules(max_line_documents=3, max_line_share=0.9))
    )
    assert {doc_id for doc_id, row in lenient_results.items() if row.removed_lines} == {
        10,
        11,
        12,
        13,
    }


def test_removes_lines_by_index(table):
    df = table(
        "text string, numbers array<int>",
        ("a\n\nb\nc", [0, 3]),
        ("a\n", []),
        (None, []),
        ("a", [0]),
    )
    actual = df.select(remove_lines(F.col("text"), F.col("numbers"))).collect()
    assert [text for (text,) in actual] == ["\nb", "a\n", None, ""]


def test_handles_edge_case_rows_and_empty_input(table):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(ODD_TEXTS)]
    docs_df = table(
        SCHEMA,
        *rows,
        (None, generate_text(1, 30), "a"),
        (50, generate_text(2, 30), "a"),
        (50, generate_text(2, 30), "a"),
    )
    actual = collect_by_id(judge_documents(docs_df))
    assert {doc_id: row.kept for doc_id, row in actual.items()} == dict.fromkeys(
        range(len(rows)), False
    ) | {50: True}
    assert judge_documents(table(SCHEMA)).collect() == []


def test_job_matches_sql_statistics_and_keeps_normal_documents(spark, sample_dir):
    actual = collect_by_id(jobs.quality_verdicts(spark, sample_dir))
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert sorted(row[:6] for row in actual.values()) == sorted(
        connection.sql(TEXT_STATISTICS_SQL).fetchall()
    )
    for row in actual.values():
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
    assert sum(row.kept for row in actual.values()) >= 0.99 * sum(
        not row.base_failed for row in actual.values()
    )
    assert any(row.removed_lines for row in actual.values())
