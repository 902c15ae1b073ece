"""Quality filtering: remove boilerplate lines shared across a host's documents and reject documents left too short.

Everything runs as Spark SQL. The texts are scanned once into a table of counts and line hashes; only hashes are
shuffled to count and classify the lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.tables import (
    Materializer,
    bind_once,
    materialize,
    deduplicate_by_key,
    scratch_tables,
)
from gridtally.llm.text_statistics import text_statistics, split_words
from gridtally.operators.joins import salted_join


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``judge_documents``.

    A document fails the base rules if it has fewer than ``min_words`` words, or over ``max_repeat_percent`` of them
    are in repeated runs. A line is removed if it appears in more than ``max_line_documents`` of its host's documents
    and in more than ``max_line_share`` of them. A document is depleted if line removal leaves it with fewer than
    ``min_left_words`` words or less than ``min_left_share`` of its original word count.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float = 0.005
    min_left_words: int = 10
    min_left_share: float = 0.25


def judge_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Apply the quality rules and return one row per document with its ``text_statistics`` and a ``kept`` flag.

    The output also has ``base_failed``, ``removed_lines`` (zero-based line numbers), ``n_removed_words`` and
    ``depleted``. Lines are compared after normalizing case, whitespace and digits. Documents with identical lines
    count once, so exact duplicates are left to deduplication instead of being removed as boilerplate. Null hosts form
    their own group, and a null or empty text fails the minimum word count. Rows with a null ``doc_id`` are dropped,
    the rest are deduplicated by ``doc_id``, and other columns are ignored.
    """
    unique_docs = deduplicate_by_key(
        docs.select("doc_id", "text", F.col(host_col).alias("host")),
        "doc_id",
        "text",
        "host",
    )
    with scratch_tables(docs.sparkSession) as materializer:
        columns = text_statistics(F.col("text")).alias("statistics"), _hash_lines(
            F.col("text")
        ).alias("lines")
        profiles = materializer(
            unique_docs.select("doc_id", F.xxhash64("host").alias("host"), *columns)
        )
        frequent_lines = _find_frequent_lines(profiles, rules, materializer)
        lines = profiles.select("doc_id", "host", F.inline("lines"))
        removals = (
            salted_join(
                lines,
                frequent_lines.drop("records"),
                ["host", "line"],
                sizes=frequent_lines,
                spread_by="doc_id",
            )
            .filter("is_frequent")
            .groupBy("doc_id")
            .agg(
                F.sort_array(F.collect_list("number")).alias("numbers"),
                F.sum("words").alias("removed"),
            )
        )
        n_words = F.col("statistics.n_words")
        n_removed = F.coalesce("removed", F.lit(0))
        too_repetitive = (
            100 * F.col("statistics.n_repeat_words")
            > rules.max_repeat_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | too_repetitive
        too_short = (n_words - n_removed < rules.min_left_words) | (
            n_words - n_removed < rules.min_left_share * n_words
        )
        depleted = (n_removed > 0) & too_short
        return materialize(
            profiles.join(removals, "doc_id", "left").select(
                "doc_id",
                "statistics.*",
                base_failed.alias("base_failed"),
                (~base_failed & ~depleted).alias("kept"),
                depleted.alias("depleted"),
                n_removed.alias("n_removed_words"),
                F.coalesce("numbers", F.array().cast("array<int>")).alias(
                    "removed_lines"
                ),
            )
        )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given zero-based, ascending line numbers from a text."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    return F.when(
        F.size(line_numbers) > 0, bind_once(F.split(text, "\n"), join_remaining_lines)
    ).otherwise(text)


def _hash_lines(text: Column) -> Column:
    """Return the line number, hash and word count of each line that contains at least one word."""

    def summarize_line(line: Column, line_number: Column) -> Column:
        def build_struct(words: Column) -> Column:
            return F.struct(
                line_number.alias("number"),
                F.xxhash64(words).alias("line"),
                F.size(words).alias("words"),
            )

        return bind_once(split_words(line), build_struct)

    lines = F.split(F.regexp_replace(F.lower(text), "[1-9]", "0"), "\n")
    return F.filter(F.transform(lines, summarize_line), lambda line: line["words"] > 0)


def _find_frequent_lines(
    profiles: DataFrame, rules: QualityRules, materializer: Materializer
) -> DataFrame:
    """Return each host's candidate boilerplate lines with their occurrence count (``records``) and ``is_frequent``."""
    distinct_docs = profiles.groupBy("host", F.col("lines.line").alias("lines")).agg(
        F.count("*").alias("copies")
    )
    distinct_docs = materializer(
        distinct_docs.withColumn("lines", F.sort_array("lines"))
    )
    # The hashes are sorted, so a line equal to the previous one is a repeat within the same document.
    occurrences = F.transform(
        "lines",
        lambda line, index: F.struct(
            line.alias("line"),
            line.eqNullSafe(F.get("lines", index - 1)).alias("is_again"),
        ),
    )
    candidates = materializer(
        distinct_docs.select("host", "copies", F.inline(occurrences))
        .groupBy("host", "line")
        .agg(
            F.count_if(~F.col("is_again")).alias("documents"),
            F.sum("copies").alias("records"),
        )
        .filter(F.col("records") > rules.max_line_documents)
    )
    host_counts = distinct_docs.groupBy("host").agg(
        F.count("*").alias("host_documents")
    )
    threshold = F.greatest(
        F.lit(rules.max_line_documents), F.col("host_documents") * rules.max_line_share
    )
    joined = salted_join(candidates, host_counts, ["host"], spread_by="line")
    return materializer(
        joined.select(
            "host",
            "line",
            "records",
            (F.col("documents") > threshold).alias("is_frequent"),
        )
    )
