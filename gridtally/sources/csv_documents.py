"""Parse CSV documents that Spark's built-in reader cannot handle: preambles, mixed encodings and per-file headers.

Each input row holds one document. ``split_documents_into_blocks`` decodes it once and splits it into blocks of lines,
which are repartitioned so that no single task has to parse a large document. Parsed lines and rejected records are both
derived from these blocks, with cells selected by their index in each document's header. Everything runs in the JVM.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.execution import get_parallelism
from gridtally.functions.base import string_array
from gridtally.functions.text import decode_text, null_if_empty, strip_text
from gridtally.operators.columns import add_column_without_inlining, union_batches
from gridtally.operators.quality import get_rejected_rows

_LINES_PER_BLOCK = 500

_BLOCK_COLUMNS = ("content", "reason", "_header", "_block", "_lines")

_QUOTED_CELL_PATTERN = r'"((?:[^"]++|"")*+)"?'
_CELL_PATTERN = rf"\G((?:{_QUOTED_CELL_PATTERN})?[^,]*+),"


def as_written(name: Column) -> Column:
    return name


def stripped(name: Column) -> Column:
    return strip_text(name)


def folded(name: Column) -> Column:
    return F.lower(strip_text(name))


@dataclass(frozen=True)
class CsvLayout:
    """Parsing configuration for one type of CSV document.

    Attributes:
        columns: Mapping from output column name to header name.
        required: Header names that must be present, or the document is rejected. Other missing columns are null.
        preamble: Number of lines to skip, including blank ones. The next non-blank line is the header.
        header: Function that normalizes header names before matching.
        measures: Predicate on header names that selects the additional columns for ``melt_measures`` to unpivot.
    """

    columns: Mapping[str, str]
    required: tuple[str, ...]
    preamble: int = 0
    header: Callable[[Column], Column] = as_written
    measures: Callable[[Column], Column] | None = None


def split_documents_into_blocks(documents: DataFrame, layout: CsvLayout) -> DataFrame:
    """Split the documents in the binary ``content`` column into blocks of lines, for use by the rest of this module.

    Every document yields at least one block, and only rejected documents retain their content. Persist the blocks
    if several tables will be derived from them.
    """
    block_size = _LINES_PER_BLOCK
    is_valid = F.isnull("reason")
    block_starts = F.sequence(
        F.lit(2),
        F.greatest(F.when(is_valid, F.array_size("_lines")), F.lit(2)),
        F.lit(block_size),
    )

    def extract_block(start: Column) -> Column:
        # Within a lambda, ``slice`` would copy all of the document's lines for every block.
        indices = F.sequence(
            start,
            F.greatest(start, F.least(start + block_size - 1, F.array_size("_lines"))),
        )
        return F.array_compact(
            F.transform(indices, lambda index: F.try_element_at("_lines", index))
        )

    blocks = F.transform(
        block_starts, lambda start: F.when(is_valid, extract_block(start))
    )
    passthrough_columns = _get_passthrough_columns(documents)
    content = F.when(~is_valid, F.col("content")).alias("content")
    split_df = _parse_documents(documents, layout).select(
        *passthrough_columns, content, "reason", "_header", blocks.alias("_blocks")
    )
    blocks_df = split_df.select(
        "*", F.posexplode("_blocks").alias("_block", "_lines")
    ).drop("_blocks")
    return blocks_df.repartition(
        get_parallelism(documents.sparkSession), *passthrough_columns, "_block"
    )


def get_document_headers(blocks_df: DataFrame) -> DataFrame:
    """Return one row per document with its ``header`` names and its rejection ``reason``, if any."""
    return blocks_df.filter("_block = 0").select(
        *_get_passthrough_columns(blocks_df), F.col("_header").alias("header"), "reason"
    )


def scan_csv_documents(blocks_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return one row per data line of each valid document in the ``split_documents_into_blocks`` output.

    Rows keep the document's other columns and add ``line_number`` (1-based, skipping blank lines), the raw
    ``line`` and the layout's columns as strings. Empty and missing cells are null. If a header name is
    duplicated, its first occurrence is used.
    """
    passthrough_columns = _get_passthrough_columns(blocks_df)
    index_columns = {
        f"_at_{column}": _get_header_index(name)
        for column, name in layout.columns.items()
    }
    if layout.measures:
        measure_names = F.filter(F.array_distinct("_header"), layout.measures)
        index_columns["_measures"] = F.transform(
            measure_names,
            lambda name: F.struct(
                name.alias("measure"), _get_header_index(name).alias("_at")
            ),
        )
    indexed_df = blocks_df.withColumns(index_columns)
    lines = indexed_df.select(
        *passthrough_columns,
        *index_columns,
        "_block",
        F.posexplode("_lines").alias("_index", "line"),
    )
    return add_column_without_inlining(
        lines, "_cells", split_cells(F.col("line"))
    ).select(
        *passthrough_columns,
        (F.col("_block") * _LINES_PER_BLOCK + F.col("_index") + 1).alias("line_number"),
        "line",
        *[
            null_if_empty(F.get("_cells", f"_at_{column}")).alias(column)
            for column in layout.columns
        ],
        *(["_cells", "_measures"] if layout.measures else []),
    )


def melt_measures(lines: DataFrame) -> DataFrame:
    """Unpivot each document's measure columns to one row per line and ``measure``, with the raw ``cell`` value."""
    exploded_df = lines.select("*", F.inline("_measures"))
    return exploded_df.withColumn("cell", null_if_empty(F.get("_cells", "_at"))).drop(
        "_cells", "_measures", "_at"
    )


def get_rejected_documents(blocks_df: DataFrame) -> DataFrame:
    """Return documents that are unreadable or lack a header or required column, with the rejection ``reason``."""
    return blocks_df.filter(F.isnotnull("reason")).select(
        *_get_passthrough_columns(blocks_df), "content", "reason"
    )


def get_rejected_documents_and_lines(
    blocks_df: DataFrame, layout: CsvLayout, **reject_conditions: Column
) -> DataFrame:
    """Union ``get_rejected_documents`` with the invalid lines of other documents, which have a ``line_number``."""
    rejected_lines = get_rejected_rows(
        scan_csv_documents(blocks_df, layout), **reject_conditions
    )
    return union_batches(
        rejected_lines.select(
            *_get_passthrough_columns(blocks_df), "reason", "line_number", "line"
        ),
        get_rejected_documents(blocks_df),
    )


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells. Double-quoted cells may contain commas and escaped (doubled) quotes."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(cell, rf"\A{_QUOTED_CELL_PATTERN}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN))
    return F.when(line.contains('"'), F.transform(cells, unquote)).otherwise(
        F.split(line, ",")
    )


def _get_passthrough_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name not in _BLOCK_COLUMNS]


def _parse_documents(documents: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add each document's ``_lines`` (starting at the header), ``_header`` names and rejection ``reason``, if any."""
    lines = F.filter(
        F.split(F.replace(decode_text("content"), F.lit("\r\n"), F.lit("\n")), "\n"),
        lambda line, index: (index >= layout.preamble) & (strip_text(line) != ""),
    )
    header = F.transform(split_cells(F.get("_lines", 0)), layout.header)
    missing_columns = F.array_except(string_array(layout.required), "_header")
    reason = (
        F.when(F.isnull("_lines"), "unreadable")
        .when(F.isnull("_header"), "no_header")
        .when(
            F.array_size(missing_columns) > 0,
            F.concat(F.lit("lacks_columns: "), F.array_join(missing_columns, ", ")),
        )
    )
    return add_column_without_inlining(
        add_column_without_inlining(documents, "_lines", lines), "_header", header
    ).withColumn("reason", reason)


def _get_header_index(name: Column | str) -> Column:
    """Return the zero-based index of a header name, or -1 (which matches no cell) if it is missing."""
    return (F.array_position("_header", name) - 1).cast("int")
