"""Read XLSX workbooks as rows. Spark has no XLSX reader, so Python tasks extract the cell text for it to process."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.execution import register_pickle_by_value

register_pickle_by_value(__name__)

_SHEET_SCHEMA = "sheet string, problem string, rows array<struct<row: int, cells: map<string, string>>>"

# Exceptions raised when parsing a truncated, corrupt or encrypted workbook.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)


def scan_workbooks(
    workbooks: DataFrame, sheet: str, column_letters: Iterable[str] | None = None
) -> DataFrame:
    """Replace each workbook's binary ``content`` with the parsed sheet named ``sheet``, falling back to the first.

    Adds the name of the parsed ``sheet`` and its ``rows``, each a one-based row number with a map from column
    letter to cell text. For an unreadable workbook both are null and ``problem`` holds the error.
    ``column_letters`` restricts the cells to the given columns.
    """
    passthrough_schema = workbooks.drop("content").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_SHEET_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    passthrough_columns = passthrough_schema.names
    selected_letters = None if column_letters is None else frozenset(column_letters)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Yield one workbook at a time to limit memory use, since parsed cells are far larger than the archive.
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                sheet_columns = [
                    [value]
                    for value in _read_sheet(content.as_py(), sheet, selected_letters)
                ]
                yield pa.record_batch(
                    [
                        *batch.select(passthrough_columns).slice(index, 1).columns,
                        *sheet_columns,
                    ],
                    arrow_schema,
                )

    return workbooks.mapInArrow(parse_partition, schema)


def explode_sheet_rows(
    sheets: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per sheet row, with its ``row`` number, ``cells`` and the ``columns`` selected by letter."""
    rows_df = sheets.select("*", F.inline("rows")).drop("rows", "sheet", "problem")
    selected_columns = {
        name: F.try_element_at("cells", F.lit(letter))
        for name, letter in (columns or {}).items()
    }
    return rows_df.withColumns(selected_columns)


def get_unreadable_workbooks(sheets: DataFrame) -> DataFrame:
    """Return the workbooks that could not be parsed, with the failure ``reason``."""
    return (
        sheets.filter(F.isnotnull("problem"))
        .drop("sheet", "rows")
        .withColumnRenamed("problem", "reason")
    )


def _read_sheet(
    content: bytes, preferred_sheet: str, column_letters: frozenset[str] | None
) -> tuple:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_name, sheet_part, strings_part = _find_parts(archive, preferred_sheet)
            shared_strings = (
                [
                    _get_string_text(item)
                    for item in _iter_elements(archive, strings_part, "si")
                ]
                if strings_part
                else []
            )
            return (
                sheet_name,
                None,
                list(
                    _parse_rows(
                        _iter_elements(archive, sheet_part, "row"),
                        shared_strings,
                        column_letters,
                    )
                ),
            )
    except _CORRUPT_WORKBOOK_ERRORS as error:
        return None, f"{type(error).__name__}: {error}", None


def _find_parts(
    archive: zipfile.ZipFile, preferred_sheet: str
) -> tuple[str, str, str | None]:
    """Return the name of the sheet to read, its path in the archive, and the path of the shared strings table."""
    parts_by_rel_id, strings_part = {}, None
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts_by_rel_id[relationship.get("Id")] = part
        if relationship.get("Type", "").endswith("/sharedStrings"):
            strings_part = part
    rel_ids_by_sheet = {
        sheet.get("name"): value
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
        for attribute, value in sheet.items()
        if attribute.endswith("}id")
    }
    sheet_name = (
        preferred_sheet
        if preferred_sheet in rel_ids_by_sheet
        else list(rel_ids_by_sheet)[0]
    )
    return sheet_name, parts_by_rel_id[rel_ids_by_sheet[sheet_name]], strings_part


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements matching ``tag`` in any namespace, clearing each after use to free memory."""
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix) or element.tag == tag:
                yield element
                element.clear()


def _parse_rows(
    elements: Iterable[ElementTree.Element],
    shared_strings: list[str],
    column_letters: frozenset[str] | None,
) -> Iterator:
    # Rows and cells may omit their ``r`` reference, in which case they directly follow the previous one.
    row_number = 0
    for row in elements:
        row_number = int(row.get("r", row_number + 1))
        letter = ""
        cells = {}
        if not 0 < row_number < 2**31:
            raise ValueError(f"row number {row_number} is out of range")
        for cell in row:
            letter = cell.get("r", "").rstrip("0123456789") or _next_column_letter(
                letter
            )
            if (column_letters is None or letter in column_letters) and (
                text := _get_cell_text(cell, shared_strings)
            ):
                cells[letter] = text
        yield row_number, list(cells.items())


def _get_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(map(_get_string_text, cell))
    value = cell.findtext(cell.tag[:-1] + "v")
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    return None if cell_type == "e" else value


def _get_string_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    return "".join(
        node.text or "" for node in item.findall("{*}t") or item.findall("{*}r/{*}t")
    )


def _next_column_letter(letter: str) -> str:
    """Return the next column letter, e.g. ``A`` for an empty string and ``AA`` for ``Z``."""
    prefix = letter.rstrip("Z")
    return (prefix[:-1] + chr(ord(prefix[-1]) + 1) if prefix else "A") + "A" * (
        len(letter) - len(prefix)
    )
