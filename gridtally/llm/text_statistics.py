"""Word, symbol and repetition counts of a text, as Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.llm.tables import bind_once

# ASCII whitespace, which separates words, and the characters that count as symbols.
BLANKS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

REPEAT_NGRAM_SIZE = 8

# Equivalent DuckDB query over a ``documents`` table.
TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS run FROM placed
), repeats AS (
    SELECT doc_id, place FROM windows WHERE place >= 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place - 7, place + 1)) AS place FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words
FROM split LEFT JOIN covered USING (doc_id)
"""


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{BLANKS}]"), "")


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text, all 0 if the text is null.

    The fields are ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``; ``n_dup_lines``, the
    non-blank lines that duplicate an earlier one; and ``n_repeat_words``, the words covered by any repeated 8-gram.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))

    def build_stats(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": bind_once(lines, _count_duplicates),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_NGRAM_SIZE, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    return bind_once(split_words(text), build_stats)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. The n-gram strings are built and sorted only if two hashes match."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE)

    def get_ngram_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram_words(start)).alias("text"),
            start.alias("start"),
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, index - 1)["text"],
                F.get(sorted_ngrams, index + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        gaps = F.transform(
            repeat_starts, lambda start, index: start - F.get(repeat_starts, index - 1)
        )
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_NGRAM_SIZE)),
        )

    has_repeats = (
        bind_once(
            F.transform(starts, lambda start: F.xxhash64(*get_ngram_words(start))),
            _count_duplicates,
        )
        > 0
    )
    repeat_starts = bind_once(
        F.sort_array(F.transform(starts, build_ngram)), find_repeat_starts
    )
    return F.when(has_repeats, bind_once(repeat_starts, count_covered_words)).otherwise(
        0
    )
