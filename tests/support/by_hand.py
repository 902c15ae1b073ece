"""Plain-Python reference implementations that compute the expected output of the CSV, workbook and JSON jobs."""

import csv
import datetime as dt
import io
import json
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterator
from operator import itemgetter
from xml.dom import minidom

from gridtally.taxonomy import BALANCE_FUELS, GENERATION_CATEGORIES
from tests.support.feeds import read_rows


def number(value: object) -> float | None:
    if isinstance(value, str) and re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", value, re.ASCII
    ):
        value = float(value)
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def parse_fixed_width_int(text: str | None, count: int = 4) -> int | None:
    return (
        int(text)
        if text and len(text) == count and text.isascii() and text.isdigit()
        else None
    )


def month(text: object, pattern: str = r"([1-9]\d{3})-(\d\d)") -> dt.date | None:
    match = isinstance(text, str) and re.fullmatch(pattern, text, re.ASCII)
    return (
        dt.date(int(match[1]), int(match[2]), 1)
        if match and 1 <= int(match[2]) <= 12
        else None
    )


def ratio(numerator: float, denominator: float) -> float | None:
    return numerator / denominator if denominator else None


def get_valid_months(data_dir: str) -> dict[tuple[str, str], dict[dt.date, float]]:
    """Return monthly values by area and series, keeping only months with exactly one row and a numeric value."""
    values_by_key = defaultdict(list)
    for row in read_rows(data_dir, "national_consumption"):
        values_by_key[row["area"], row["msn"], month(row["period"])].append(
            number(row["value"])
        )
    series = defaultdict(dict)
    for (area, msn, month_start), values in values_by_key.items():
        if month_start and len(values) == 1 and values[0] is not None:
            series[area, msn][month_start] = values[0]
    return series


def parse_csv_lines(
    content: bytes, required: list[str], skip: int = 0, tidy: Callable[[str], str] = str
) -> list[dict]:
    """Parse CSV rows into dicts keyed by header. Return no rows if decoding fails or a required column is missing."""
    for encoding in ("utf-8-sig", "cp1252"):
        try:
            text = content.decode(encoding)
            break
        except UnicodeDecodeError:
            text = ""
    rows = [
        next(csv.reader([line]))
        for line in re.split("\r?\n", text)[skip:]
        if line.strip()
    ]
    header = [tidy(name) for name in rows[0]] if rows else []
    if not set(required) <= set(header):
        return []
    return [
        {
            name: (row + [""] * len(header))[header.index(name)] or None
            for name in header
        }
        for row in rows[1:]
    ]


def _normalize_name(name: str) -> str:
    return name.strip().lower()


def historical_shares(data_dir: str) -> Iterator[tuple]:
    for file in read_rows(data_dir, "csv_files", kind="historical_shares"):
        for line in parse_csv_lines(
            file["content"], ["Year", *GENERATION_CATEGORIES], skip=19
        ):
            for ordinal, category in enumerate(GENERATION_CATEGORIES, start=1):
                if (year := parse_fixed_width_int(line["Year"])) is not None:
                    yield file["file_id"], file[
                        "area"
                    ], year, category, ordinal, number(line[category])


def _read_source_mixes(
    data_dir: str, normalize_source: Callable[[str], str]
) -> Iterator[tuple[dict, int, list]]:
    def normalize_header(name: str) -> str:
        return (
            "*"
            if _normalize_name(name).startswith("electricity generation in")
            else _normalize_name(name)
        )

    for file in read_rows(data_dir, "csv_files", kind="source_mix"):
        lines = parse_csv_lines(
            file["content"], ["*", "year", "value"], tidy=normalize_header
        )
        year = max(
            (parse_fixed_width_int(line["year"]) or -1 for line in lines), default=-1
        )
        sums = defaultdict(float)
        for line in lines:
            is_excluded = not line["*"] or normalize_source(line["*"]) in (
                "tide",
                "other sources",
                "solar thermal",
            )
            if parse_fixed_width_int(line["year"]) == year and not is_excluded:
                sums[line["*"]] += number(line["value"]) or 0
        percents = [
            (source, ratio(100 * amount, sum(sums.values())))
            for source, amount in sums.items()
        ]
        yield file, year, sorted(percents, key=lambda item: (-(item[1] or 0), item[0]))


def latest_generation_mix(data_dir: str) -> Iterator[tuple]:
    for file, year, percents in _read_source_mixes(data_dir, str):
        for rank, (source, pct) in enumerate(percents, start=1):
            yield file["file_id"], file["area"], year, source, pct, rank


def mix_segments(data_dir: str) -> Iterator[tuple]:
    for file, _, percents in _read_source_mixes(data_dir, str.lower):
        start = 0.0
        for source, pct in percents:
            if pct is not None:
                yield file["file_id"], source, pct, start, start + pct / 2, round(
                    pct, 9
                ) > 3
                start += pct


def _parse_balance(file: dict, *regions: str) -> dict[tuple[int, str], float]:
    gwh_by_key = defaultdict(float)
    for line in parse_csv_lines(
        file["content"], ["Region", "Fuel Type"], skip=1, tidy=str.strip
    ):
        region, fuel = ((line[name] or "").strip() for name in ("Region", "Fuel Type"))
        for year in range(2012, 2025):
            if region in regions and fuel in BALANCE_FUELS and str(year) in line:
                gwh_by_key[year, fuel] += (
                    number((line[str(year)] or "").replace(",", "")) or 0
                )
    return gwh_by_key


def _read_balances(data_dir: str) -> Iterator[tuple[dict, list[dict]]]:
    for file in read_rows(data_dir, "csv_files", kind="regional_balance"):
        scopes = [file["area_name"]], ["Northwest", "Southwest"], ["Total"]
        yield file, [_parse_balance(file, *regions) for regions in scopes]


def _iter_scope_rows(data_dir: str, scope: int) -> Iterator[tuple]:
    for file, scopes in _read_balances(data_dir):
        for (year, fuel), gwh in scopes[scope].items():
            yield file["file_id"], file["area"], year, fuel, BALANCE_FUELS.index(
                fuel
            ) + 1, gwh


def in_state_generation(data_dir: str) -> Iterator[tuple]:
    return _iter_scope_rows(data_dir, 0)


def imported_generation(data_dir: str) -> Iterator[tuple]:
    return _iter_scope_rows(data_dir, 1)


def combined_generation(data_dir: str) -> Iterator[tuple]:
    return _iter_scope_rows(data_dir, 2)


def regional_balance_report(data_dir: str) -> Iterator[tuple]:
    for file, scopes in _read_balances(data_dir):
        for year in {year for gwh_by_key in scopes for year, _ in gwh_by_key}:
            in_state, imported, combined = (
                math.fsum(gwh for key, gwh in gwh_by_key.items() if key[0] == year)
                for gwh_by_key in scopes
            )
            yield file[
                "file_id"
            ], year, in_state, imported, combined, combined - in_state - imported, ratio(
                imported, combined
            )


def balance_folder_intake(data_dir: str) -> Iterator[tuple]:
    for file in read_rows(data_dir, "csv_files", kind="regional_balance"):
        # Append a dummy row so that the column names are available even for a header-only file.
        lines = parse_csv_lines(
            file["content"] + b"\n,", ["Region", "Fuel Type"], skip=1, tidy=str.strip
        )
        known_fuel_lines = (
            line for line in lines if (line["Fuel Type"] or "").strip() in BALANCE_FUELS
        )
        regions = {(line["Region"] or "").strip() for line in known_fuel_lines} - {
            "",
            "Northwest",
            "Southwest",
            "Total",
        }
        if not any(str(year) in line for line in lines for year in range(2012, 2025)):
            yield file["file_id"], "unusable", None, 0, 0.0
        elif len(regions) != 1:
            yield file["file_id"], "ambiguous" if regions else "no_region", None, 0, 0.0
        else:
            gwh_by_key = _parse_balance(file, *regions)
            yield file["file_id"], "loaded", *regions, len(gwh_by_key), sum(
                gwh_by_key.values()
            )


def stream_balance_editions(data_dir: str) -> list[tuple]:
    latest_by_area = {}
    for file, scopes in sorted(
        _read_balances(data_dir),
        key=lambda item: (item[0]["landed_at"], item[0]["file_id"]),
    ):
        if scopes[2]:
            latest_by_area[file["area"]] = [
                (file["area"], *key, gwh, file["file_id"])
                for key, gwh in scopes[2].items()
            ]
    return [row for rows in latest_by_area.values() for row in rows]


def capacity_breakdown_csv_load(data_dir: str) -> Iterator[tuple]:
    for file in read_rows(data_dir, "csv_files", kind="capacity_breakdown"):
        for line_number, line in enumerate(
            parse_csv_lines(
                file["content"], ["entity", "date", "series"], tidy=_normalize_name
            ),
            start=1,
        ):
            is_aggregate = {"true": True, "false": False}.get(
                (line.get("is_aggregate_series") or "").lower()
            )
            measures = number(line.get("capacity_gw")), number(
                line.get("capacity_share_pct")
            )
            if (year := parse_fixed_width_int(line["date"])) is not None:
                yield file["file_id"], line_number, line["entity"], year, line[
                    "series"
                ], is_aggregate, *measures


def monthly_capacity_csv_merge(data_dir: str) -> list[tuple]:
    base_rows = read_rows(data_dir, "monthly_capacity")
    rows_by_file = {
        None: [
            (row["area"], row["yyyymm"], row["description"], row["value"])
            for row in base_rows
        ]
    }
    files = read_rows(data_dir, "csv_files", kind="monthly_capacity")
    for file in sorted(files, key=lambda file: (file["landed_at"], file["file_id"])):
        rows_by_file[file["file_id"]] = [
            (
                file["area"],
                parse_fixed_width_int(line["YYYYMM"], 6),
                line["Description"],
                line["Value"],
            )
            for line in parse_csv_lines(
                file["content"], ["YYYYMM", "Value", "Description"]
            )
        ]
    table = {}
    for file_id, rows in rows_by_file.items():
        values_by_key = defaultdict(list)
        for area, yyyymm, description, value in rows:
            if yyyymm is not None and (description or "").strip():
                values_by_key[area, yyyymm, description.strip()] += (
                    [] if number(value) is None else [number(value)]
                )
        table |= {
            key: (*key, max(values, default=None), file_id)
            for key, values in values_by_key.items()
        }
    return list(table.values())


def _parse_downloads(
    data_dir: str, attempts: tuple[int, ...] = ()
) -> list[tuple[int, list[dict]]]:
    bodies = {}
    responses = read_rows(
        data_dir, "api_responses", route="country_csv", http_status=200
    )
    for response in sorted(
        responses, key=lambda response: (response["attempt"], response["response_id"])
    ):
        if (not attempts or response["attempt"] in attempts) and response[
            "body"
        ] is not None:
            bodies.setdefault(response["scan_id"], response["body"].encode())
    return [
        (scan_id, parse_csv_lines(body, ["country", "year"]))
        for scan_id, body in bodies.items()
    ]


def country_csv_download(data_dir: str) -> Iterator[tuple]:
    for scan_id, lines in _parse_downloads(data_dir, attempts=(1, 2)):
        for line_number, line in enumerate(lines, start=1):
            for name, cell in line.items():
                if "elec" in name and parse_fixed_width_int(line["year"]) is not None:
                    yield scan_id, line_number, name, line[
                        "country"
                    ], parse_fixed_width_int(line["year"]), number(cell)


def _parse_price_sheet(content: bytes) -> dict[int, dict[str, str]]:
    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element: minidom.Element, tag: str) -> str:
        return "".join(
            node.firstChild.data
            for node in element.getElementsByTagName(tag)
            if node.firstChild
        )

    archive = zipfile.ZipFile(io.BytesIO(content))
    sheets = list(find_elements("xl/workbook.xml", "sheet"))
    sheets.sort(key=lambda node: node.getAttribute("name") != "Monthly Prices")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }[sheets[0].getAttribute("r:id")]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = defaultdict(dict)
    for cell in find_elements(f"xl/{target}", "c"):
        column, row = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
        if cell.getAttribute("t") != "b":
            value = get_text(cell, "v") or get_text(cell, "t")
            rows[int(row)][column] = (
                shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
            )
    return rows


def _iter_price_rows(data_dir: str) -> Iterator[tuple[dict, dict, dt.date, dict]]:
    """Yield each monthly row with its workbook and sheet, ordered by publication time, workbook ID and row number."""
    workbooks = sorted(
        read_rows(data_dir, "price_workbooks"),
        key=lambda workbook: (workbook["published_at"], workbook["workbook_id"]),
    )
    for workbook in workbooks:
        sheet = (
            _parse_price_sheet(workbook["content"])
            if zipfile.is_zipfile(io.BytesIO(workbook["content"]))
            else {}
        )
        for row, cells in sorted(sheet.items()):
            if row > 7 and (month_start := month(cells.get("A"), r"(\d{4})M(\d\d?)")):
                yield workbook, sheet, month_start, cells


def energy_price_parity(data_dir: str) -> Iterator[tuple]:
    for workbook, _, month_start, cells in _iter_price_rows(data_dir):
        gas_us, gas_eu, oil = (number(cells.get(column)) for column in "HIB")
        yield workbook["workbook_id"], workbook[
            "area"
        ], month_start, gas_us, gas_eu, oil, (None if oil is None else oil / 5.8)


def workbook_price_table(data_dir: str) -> list[tuple]:
    table = {}
    for workbook, sheet, month_start, cells in _iter_price_rows(data_dir):
        for column in sorted(
            cells.keys() - {"A"}, key=lambda column: (len(column), column)
        ):
            series, unit = (
                sheet[row].get(column, "").strip() or None for row in (7, 8)
            )
            if series and number(cells[column]) is not None:
                table[workbook["area"], series, month_start] = (
                    number(cells[column]),
                    unit,
                    workbook["workbook_id"],
                )
    return [(*key, *value) for key, value in table.items()]


def oil_gas_price_ratio(data_dir: str) -> Iterator[tuple]:
    prices_by_area_year = defaultdict(dict)
    for _, area, month_start, gas_us, gas_eu, _, oil in energy_price_parity(data_dir):
        if None not in (oil, gas_us, gas_eu):
            prices_by_area_year[area, month_start.year][month_start] = (
                oil,
                gas_us,
                gas_eu,
            )
    for key, months in prices_by_area_year.items():
        oil, gas_us, gas_eu = (
            sum(prices) / len(months) for prices in zip(*months.values())
        )
        yield *key, len(months), oil, gas_us, gas_eu, ratio(oil, gas_us), ratio(
            oil, gas_eu
        )


def fossil_cost_as_of(data_dir: str) -> Iterator[tuple]:
    prices = defaultdict(dict)
    for _, area, month_start, gas, _, _, oil in energy_price_parity(data_dir):
        for msn, price in (("PMTCBUS", oil), ("NNTCBUS", gas)):
            if price is not None:
                prices[area, msn][month_start] = price
    for series, months in get_valid_months(data_dir).items():
        for month_start, value in months.items():
            if price_month := max(
                (
                    price_month
                    for price_month in prices[series]
                    if price_month <= month_start
                ),
                default=None,
            ):
                yield *series, month_start, price_month, prices[series][
                    price_month
                ], value * prices[series][price_month]


def _get_json_field(value: object, name: str) -> object:
    return value.get(name) if isinstance(value, dict) else None


def get_field_text(record: object, name: str) -> str | None:
    value = _get_json_field(record, name)
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def _parse_envelope(response: dict) -> tuple[list, float | None] | None:
    """Return a response's records and reported total, or ``None`` for invalid JSON or a non-200 status."""
    try:
        content = _get_json_field(
            json.loads(response["body"] or "", parse_constant=int), "response"
        )
    except ValueError:
        return None
    data = _get_json_field(content, "data")
    is_success = response["http_status"] == 200
    return (
        (
            data if isinstance(data, list) else [],
            number(_get_json_field(content, "total")),
        )
        if is_success
        else None
    )


def scans(
    data_dir: str, route: str
) -> Iterator[tuple[int, dict[int, dict], list | None]]:
    """Yield each scan's ID, pages by offset and records, in ID order. Records are ``None`` for a failed scan."""
    pages = defaultdict(dict)
    feed = "international_responses" if route == "international" else "api_responses"
    for response in sorted(
        read_rows(data_dir, feed, route=route), key=lambda row: row["response_id"]
    ):
        if response["page_offset"] is not None and (response["page_length"] or 0) > 0:
            pages[response["scan_id"]][response["page_offset"]] = response
    for scan_id in sorted(pages):
        yield scan_id, pages[scan_id], _traverse_pages(pages[scan_id])


def _traverse_pages(pages: dict[int, dict]) -> list | None:
    records, offset = [], 0
    while offset in pages and (envelope := _parse_envelope(pages[offset])):
        records += envelope[0]
        if len(envelope[0]) < pages[offset]["page_length"]:
            return records
        offset += pages[offset]["page_length"]
    return None


def get_latest_response(pages: dict[int, dict]) -> dict:
    return max(pages.values(), key=lambda page: page["response_id"])


def generation_paged_load(data_dir: str) -> Iterator[tuple]:
    for scan_id, _, records in scans(data_dir, "generation"):
        for position, record in enumerate(records or []):
            text_fields = (
                get_field_text(record, name)
                for name in ("period", "location", "sectorid", "fueltypeid")
            )
            yield scan_id, position, *text_fields, number(
                _get_json_field(record, "generation")
            )


def inventory_snapshot_load(data_dir: str) -> Iterator[tuple]:
    def get_capacity(record: object) -> float:
        capacity_mw = _get_json_field(record, "net-summer-capacity-mw")
        return (
            number(
                _get_json_field(record, "net-summer-capacity")
                if capacity_mw is None
                else capacity_mw
            )
            or 0.0
        )

    for scan_id, pages, records in scans(data_dir, "inventory"):
        latest = get_latest_response(pages)
        outcome = "failed" if records is None else "loaded" if records else "empty"
        units = records or []
        yield scan_id, latest["area"], latest["snapshot_period"], outcome, len(
            units
        ), math.fsum(map(get_capacity, units))


def feeds_from_responses(data_dir: str) -> Iterator[tuple]:
    scan_keys = {
        ("monthly_generation", "generation"): lambda pages: (pages[0]["area"],),
        ("plant_inventory", "inventory"): lambda pages: itemgetter(
            "area", "snapshot_period"
        )(get_latest_response(pages)),
        ("national_consumption", "consumption"): lambda pages: (
            get_latest_response(pages)["area"],
        ),
        ("world_consumption", "international"): lambda pages: (
            get_latest_response(pages)["area"],
        ),
    }
    for (feed, route), key_fn in scan_keys.items():
        latest_counts = {
            key_fn(pages): len(records)
            for _, pages, records in scans(data_dir, route)
            if records is not None
        }
        yield feed, sum(
            count for key, count in latest_counts.items() if None not in key
        )
    country_years = {
        (line["country"], parse_fixed_width_int(line["year"]))
        for _, lines in _parse_downloads(data_dir)
        for line in lines
    }
    yield "country_energy", sum(None not in key for key in country_years)
    yield "api_responses", len(read_rows(data_dir, "api_responses", route="facets"))


def annual_refetch_changes(data_dir: str) -> Iterator[tuple]:
    snapshots_by_area = defaultdict(list)
    for _, pages, records in scans(data_dir, "international"):
        if records is not None and pages[0]["area"] is not None:
            values_by_key = defaultdict(set)
            for record in records:
                period, *rest = (
                    get_field_text(record, name)
                    for name in ("period", "productId", "activityId", "unit")
                )
                values_by_key[(parse_fixed_width_int(period), *rest)].add(
                    number(_get_json_field(record, "value"))
                )
            snapshot = {
                key: max(values - {None}, default=None)
                for key, values in values_by_key.items()
                if None not in key
            }
            snapshots_by_area[pages[0]["area"]].append(snapshot)
    for area, (*_, before, after) in (
        (area, snapshots)
        for area, snapshots in snapshots_by_area.items()
        if len(snapshots) > 1
    ):
        for key in before | after:
            if before.get(key, "absent") != after.get(key, "absent"):
                change = (
                    "added"
                    if key not in before
                    else "withdrawn" if key not in after else "restated"
                )
                yield area, *key, change, before.get(key), after.get(key)


def consumption_response_load(data_dir: str) -> Iterator[tuple]:
    for response in read_rows(data_dir, "api_responses", route="consumption"):
        records, total = _parse_envelope(response) or ([], None)
        for position, record in enumerate(records):
            period, msn, unit = (
                get_field_text(record, name) for name in ("period", "msn", "unit")
            )
            value = number(_get_json_field(record, "value"))
            truncated = (total or 0) > len(records)
            yield response["response_id"], position, response["area"], month(
                period
            ), msn, value, unit, truncated


def format_measure(data_dir: str) -> Iterator[tuple]:
    for row in read_rows(data_dir, "country_energy"):
        total = number(row["electricity_generation"])
        coal = number(row["coal_electricity"])
        if total and total > 0:
            coal_text = (
                f"Coal: {abs(coal) / total * 100:.1f}%"
                if coal is not None and coal >= 0
                else None
            )
            yield row["country"], row[
                "year"
            ], f"{total:,.2f}", f"{total / 1000:.1f}B", coal_text
