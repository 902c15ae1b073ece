"""Helpers for writing and reading small test feeds without Spark."""

import datetime as dt
import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from gridtally.sources import feeds
from gridtally.taxonomy import DEFAULT_LABELS

FEEDS = {
    feed.name: feed for feed in vars(feeds).values() if isinstance(feed, feeds.Feed)
}

LABELS = [
    {"label": label, "feed": feed, "category": category}
    for feed, labels in DEFAULT_LABELS.items()
    for label, category in labels.items()
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINK_NAMESPACE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def utc_day(days: float) -> dt.datetime:
    """Return the UTC timestamp ``days`` days after 2020-01-01."""
    return dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=days)


def records(columns: str, *rows: tuple, **constants: object) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples, adding ``constants`` to every row."""
    return [
        {**constants, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def write_feed(folder: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet part file to a feed's directory. Columns missing from a row are written as null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in FEEDS[name].columns.items()]
    )
    feed_dir = folder / f"{name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), feed_dir / file_name)


def write_feeds(folder: Path, **rows_by_feed: Iterable[Mapping]) -> str:
    for name, rows in rows_by_feed.items():
        write_feed(folder, name, rows)
    return str(folder)


def read_rows(data_dir: str, name: str, **filters: object) -> list[dict]:
    """Return the rows of a feed that match all of the equality ``filters``."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [
        row
        for row in rows
        if all(row[column] == value for column, value in filters.items())
    ]


def build_envelope(data: Sequence, **extra: object) -> str:
    return json.dumps({"response": {**extra, "data": list(data)}})


def build_workbook(
    sheets: Mapping[str, Mapping[str, object]], shared_strings: bool = True
) -> bytes:
    """Build an XLSX file from the given sheets, each a mapping from cell address to value."""
    strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        strings.append(text)
        return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'

    def render_sheet_data(cells: Mapping[str, object]) -> str:
        rows: dict[int, str] = {}
        for address, value in cells.items():
            row_number = int("".join(filter(str.isdigit, address)))
            rows[row_number] = rows.get(row_number, "") + render_cell(address, value)
        return "".join(
            f'<row r="{row_number}">{rows[row_number]}</row>'
            for row_number in sorted(rows)
        )

    return build_raw_workbook(
        {name: render_sheet_data(cells) for name, cells in sheets.items()}, strings
    )


def build_raw_workbook(sheets: Mapping[str, str], strings: Sequence[str] = ()) -> bytes:
    """Build an XLSX file from raw row and shared-string XML. Sheet files are numbered in reverse workbook order."""
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for name, n in sheet_ids.items()
    )
    relationships = [
        (f"rId{n}", "worksheet", f"worksheets/sheet{n}.xml") for n in sheet_ids.values()
    ]
    parts = {
        f"xl/worksheets/sheet{n}.xml": f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>{sheets[name]}</sheetData>'
        "</worksheet>"
        for name, n in sheet_ids.items()
    }
    if strings:
        relationships.append(("rId0", "sharedStrings", "/xl/sharedStrings.xml"))
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_SHEET_NAMESPACE}"><si>{"</si><si>".join(strings)}</si></sst>'
        )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_LINK_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(
            f'<Relationship Id="{rel_id}" Type="{_LINK_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        + "</Relationships>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
