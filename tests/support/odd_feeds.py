"""Small, seeded test feeds with frequent edge cases: invalid values, nulls, ties, duplicates and corrupt files.

All data, including the corrupt files, is synthetic. Values are multiples of 0.25, so floating-point sums are
exact and totals of exactly 0 do occur.
"""

import csv
import io
import itertools
import json
import math
import random
from collections.abc import Sequence
from pathlib import Path

from gridtally import taxonomy
from tests.support.feeds import (
    LABELS,
    utc_day,
    build_envelope,
    build_workbook,
    write_feed,
)

AREAS = ["AA", "BB", "aa", "Ñ"]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "--",
    "NaN",
    "inf",
    "-Infinity",
    "12d",
    "0x1p3",
    "1,204.5",
    "1e999",
    "٣",
    "1.2.3",
    ".",
    "4\xa0",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    ".5",
    "5.",
    "+2",
    " 1.25 ",
    "3\t",
    "7\n",
    "1.2E3",
    "25e-2",
    "-4",
]
INVALID_PERIODS = [
    "",
    "n/a",
    "21-07",
    "2021/03",
    "2021-13",
    "2021-00",
    "2021-1",
    "2021-12\n",
    "0999-12",
    "2021",
    "２０２１-12",
]
PRODUCTS = [
    ("7", "Coal"),
    ("26", "Dry natural gas"),
    ("5", "Petroleum and other liquids"),
    ("90", "Metallurgical coal"),
    ("91", "Liquefied NATURAL GAS"),
]
EDGE_CASE_PRODUCT_NAMES = [
    None,
    "",
    " ",
    "COAL",
    "Coal gas",
    "Kérosène",
    "a/b=c%d:e",
    "_oil",
    "Heavy oil " * 24,
    "007",
    "..",
]
# Response bodies that are valid JSON with no records, followed by bodies that are not valid JSON.
NO_RECORD_BODIES = [
    "{}",
    "[]",
    "7",
    "null",
    '{"response": "none"}',
    '{"response": {"data": {"period": "2020-01"}}}',
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"response": {"data": [{"per',
    "{} tail",
    "{}}",
    "{'response': 1}",
    '{"a": NaN}',
]


def write_edge_case_feeds(folder: Path, seed: int) -> str:
    generator = _FeedGenerator(seed)
    for name in (
        "plant_inventory monthly_generation generation_revisions monthly_capacity country_energy capacity_breakdown "
        "national_consumption world_consumption api_responses csv_files price_workbooks international_responses"
    ).split():
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        for part in range(3):
            write_feed(folder, name, rows[part::3])
    write_feed(folder, "fuel_labels", LABELS)
    return str(folder)


class _FeedGenerator(random.Random):
    def mostly(
        self, default: object, alternatives: Sequence, probability: float = 0.1
    ) -> object:
        return self.choice(alternatives) if self.random() < probability else default

    def amount(self) -> float:
        return self.mostly(self.randrange(1, 400) / 4, [0.0, 1.0, -1.0], 0.15)

    def figure(self, probability: float = 0.25) -> str | None:
        return self.mostly(
            str(self.amount()), INVALID_NUMBERS + EDGE_CASE_NUMBERS, probability
        )

    def double(self) -> float | None:
        return self.mostly(
            self.amount(), [None, math.nan, math.inf, -math.inf, 0.0], 0.2
        )

    def period(self, years: Sequence[int], months: Sequence[int]) -> str:
        return self.mostly(
            f"{self.choice(years)}-{self.choice(months):02d}", INVALID_PERIODS, 0.05
        )

    def with_copies(self, rows: list[dict], probability: float = 0.1) -> list[dict]:
        return rows + [row for row in rows if self.random() < probability]

    def technology(self) -> str | None:
        return self.mostly(
            self.choice(list(taxonomy.TECHNOLOGIES)[::4]),
            [None, "Flywheels", "nuclear", "COW"],
        )

    def plant_inventory(self) -> list[dict]:
        rows = []
        for plantid, unitid in itertools.product(range(-5, 35), ["1", "01"]):
            state, technology, capacity = (
                self.choice(AREAS[:3] + ["AA"]),
                self.technology(),
                self.figure(),
            )
            fetches = {
                (
                    self.period([2007, 2018, 2019, 2020, 2021, 2026], [1, 12, 12, 12]),
                    self.choice([0, 120, 121, 900]),
                )
                for _ in range(14)
            }
            rows += [
                {
                    "plantid": plantid,
                    "unitid": unitid,
                    "period": period,
                    "stateid": self.mostly(state, [None, *AREAS]),
                    "plant_name": "Works",
                    "entityid": self.mostly(plantid % 7, [None, 99]),
                    "technology": self.mostly(technology, [self.technology()]),
                    "energy_source_code": self.mostly(
                        (technology or "")[-3:], [None, "X"]
                    ),
                    "prime_mover_code": self.choice(["ST", "GT", None]),
                    "net_summer_capacity_mw": self.mostly(
                        capacity, [None, self.figure(1)], 0.2
                    ),
                    "net_summer_capacity": self.mostly(None, [self.figure()], 0.5),
                    "fetched_at": utc_day(days),
                }
                for period, days in sorted(fetches)
            ]
        return self.with_copies(rows)

    def generation_row(self) -> dict:
        location = self.mostly(
            self.choice(AREAS[:2]), [*AREAS[2:], "rare", "rarer"], 0.06
        )
        return {
            "location": location,
            "period": self.period([2019, 2020, 2021, 2023], [1, 2, 7, 12]),
            "sectorid": self.mostly("99", ["1", "2", "099"], 0.3),
            "fueltypeid": self.mostly(
                self.choice(["COW", "NG", "OOG", "SUN", "ALL"]),
                [None, "cow", "NG ", "Nuclear"],
            ),
            "generation": self.figure(),
            "generation_units": (
                None
                if location == "rare"
                else self.choice([None, "GWh", "thousand MWh"])
            ),
            "fetched_at": utc_day(self.randrange(3)),
        }

    def monthly_generation(self) -> list[dict]:
        return self.with_copies([self.generation_row() for _ in range(900)])

    def generation_revisions(self) -> list[dict]:
        return self.with_copies(
            [{"revision_id": i - 5, **self.generation_row()} for i in range(200)]
        )

    def description(self) -> str | None:
        label = self.choice(list(taxonomy.CAPACITY_DESCRIPTIONS)[6:])
        return self.mostly(
            label,
            [None, " ", f"\xa0{label}\t", label.lower(), "SubTOTAL", "Tidal"],
            0.3,
        )

    def monthly_capacity(self) -> list[dict]:
        rows = [
            {
                "area": self.mostly("AA", AREAS, 0.3),
                "yyyymm": self.choice([1999, 2000, 2019, 2020, 2026]) * 100
                + self.choice([1, 12, 13]),
                "value": self.mostly(self.figure(), ["Not Available", "Withheld"]),
                "description": self.description(),
            }
            for _ in range(300)
        ]
        return self.with_copies(rows)

    def country_energy(self) -> list[dict]:
        names = [
            "World",
            " padded ",
            'The "Isles", Union of',
            "Ñu\\land",
            "two\nlines",
            "cr\r\nlf",
            "",
            "#1",
            "null",
        ]
        rows = []
        for country, year in itertools.product(
            names + [f"Land {n}" for n in range(8)], [1984, *range(1995, 2016)]
        ):
            sources = {column: self.double() for column in taxonomy.COUNTRY_SOURCES}
            uniform_sources = [
                dict.fromkeys(sources, value)
                for value in (None, math.nan, 0.0, 1.0, -1.0)
            ]
            zero_sum_sources = {"coal_electricity": 2.0, "gas_electricity": -2.0}
            total = self.mostly(self.double(), [0.125, 250.0, 1234.565, 1_234_567.875])
            iso_code = None if country in ("#1", "Land 0") else "ISO"
            if self.random() < 0.9:
                rows.append(
                    {
                        "country": country,
                        "year": year,
                        "iso_code": iso_code,
                        "electricity_generation": total,
                    }
                    | self.mostly(sources, [*uniform_sources, zero_sum_sources], 0.2)
                )
        return rows

    def capacity_breakdown(self) -> list[dict]:
        rows = [
            {
                "entity": self.choice(["World", *AREAS]),
                "date": self.choice([999, 1999, *range(2000, 2009)]),
                "series": self.mostly(
                    self.choice(taxonomy.BREAKDOWN_SERIES),
                    [None, "COAL", "Storage"],
                    0.3,
                ),
                "is_aggregate_series": self.mostly(False, [True, None], 0.2),
                "capacity_gw": self.double(),
                "capacity_share_pct": self.double(),
            }
            for _ in range(200)
        ]
        return self.with_copies(rows)

    def national_consumption(self) -> list[dict]:
        years = {
            "AA": [1972, 1979, *range(2016, 2026)],
            "BB": range(2019, 2025),
            "aa": [2025],
            "Ñ": [2018, 2020],
        }
        rows = [
            {
                "area": area,
                "period": self.mostly(
                    f"{year}-{month:02d}", INVALID_PERIODS + [f"{year}-06"], 0.02
                ),
                "msn": msn,
                "value": self.mostly(
                    str(50 + month + self.randrange(12) / 4),
                    [*INVALID_NUMBERS, *EDGE_CASE_NUMBERS, "900"],
                    0.04,
                ),
                "unit": self.mostly("Trillion Btu", [None, "TBtu"], 0.01),
                "fetched_at": utc_day(self.randrange(3)),
            }
            for area, msn in itertools.product(
                AREAS, [*taxonomy.FOSSIL_SERIES, "BMTCBUS"]
            )
            for year in years[area]
            if self.random() < 0.9
            for month in range(3 if area == "aa" else 1, 13)
        ]
        return self.with_copies(rows, 0.02)

    def world_consumption(self) -> list[dict]:
        rows = [
            {
                "country_region_id": region,
                "country_region_name": self.mostly(f"Region {region}", [None]),
                "period": self.mostly(str(year), ["", "2019p", " 2020", "2020"]),
                "product_id": product_id,
                "product_name": self.mostly(
                    name, [*EDGE_CASE_PRODUCT_NAMES, "Coal"], 0.2
                ),
                "activity_id": self.mostly("2", ["1"]),
                "activity_name": self.mostly("Consumption", [None]),
                "unit": self.mostly("QBTU", ["MTOE", None]),
                "value": self.figure(),
            }
            for region, (product_id, name) in itertools.product(
                ["WORL", "alone", *AREAS], PRODUCTS
            )
            for year in [1979, 1980, *range(2018, 2026)]
        ]
        return self.with_copies(rows, 0.05)

    def json_measure(self) -> object:
        return self.mostly(
            self.figure(), [self.amount(), 3, True, [1], {"value": 1}], 0.4
        )

    def record(self, route: str, area: str | None, period: str | None) -> object:
        if route == "generation":
            fields = self.generation_row() | {
                "location": area,
                "generation": self.json_measure(),
                "fetched_at": None,
            }
            fields["sectorid"] = self.mostly(fields["sectorid"], [99])
        elif route == "inventory":
            fields = {
                "period": self.mostly(period, ["2020-11"]),
                "stateid": area,
                "technology": self.technology(),
            }
            fields |= {
                name: self.json_measure()
                for name in ("net-summer-capacity-mw", "net-summer-capacity")
            }
        elif route == "international":
            fields = {
                "period": self.choice([2020, "2020", "20p"]),
                "productId": self.choice([7, "7", "26", "5"]),
            }
            fields |= {
                "activityId": 2,
                "unit": "QBTU",
                "value": self.choice([1, "1.0", " 1e0", 2.5, None, "--"]),
            }
        else:
            fields = {
                "period": self.period([2020], [1, 2]),
                "msn": "COAL",
                "value": self.json_measure(),
                "unit": "T",
            }
        return self.mostly(
            {name: value for name, value in fields.items() if self.random() < 0.95},
            [None, 5, []],
            0.03,
        )

    def reply(self, body: str, probability: float = 0.08) -> dict:
        status = self.mostly(200, [None, 429, 503], probability / 2)
        return {
            "http_status": status,
            "body": self.mostly(body, NO_RECORD_BODIES + MALFORMED_BODIES, probability),
        }

    def paged_scan(self, route: str) -> list[dict]:
        area = self.mostly(self.choice(AREAS + list("CDEFGH")), [None])
        period = (
            self.mostly(f"{self.choice([2019, 2020, 2026])}-12", [None])
            if route == "inventory"
            else None
        )
        pages = []
        offset = 0
        length = self.choice([2, 3])
        full_pages = self.randrange(6)
        for page_index in range(full_pages + self.choice([1, 1, 1, 2])):
            length = self.mostly(length, [1, 2, 4])
            size = (
                self.mostly(length, [length + 1])
                if page_index != full_pages
                else self.randrange(length)
            )
            for attempt in range(1, self.mostly(1, [0, 2, 2, 3], 0.15) + 1):
                page = {
                    "area": self.mostly(area, ["BB"], 0.05),
                    "snapshot_period": period,
                    "attempt": attempt,
                }
                page |= self.reply(
                    build_envelope(
                        self.record(route, area, period) for _ in range(size)
                    )
                )
                pages.append(page | {"page_offset": offset, "page_length": length})
                invalid_ranges = [
                    (None, 2),
                    (offset, 0),
                    (offset, None),
                    (offset + 1, length),
                    (-length, length),
                ]
                if invalid_range := self.mostly(None, invalid_ranges, 0.2):
                    pages.append(
                        page | dict(zip(("page_offset", "page_length"), invalid_range))
                    )
            offset += length
        return pages

    def single_scan(self, route: str) -> list[dict]:
        area = self.mostly(self.choice(["WORL", *AREAS]), [None])
        if route == "consumption":
            data = [self.record(route, area, None) for _ in range(self.randrange(5))]
            body = build_envelope(
                data, total=self.choice([2, "3", " 9 ", "many", None])
            )
        elif route == "facets":
            entries = self.sample(
                [*PRODUCTS, ("0", None), (None, "Charcoal"), (7, "natural gas, coal")],
                4,
            )
            body = json.dumps(
                {
                    "response": {
                        "facets": [{"id": key, "name": name} for key, name in entries]
                    }
                }
            )
            body = self.mostly(body, ['{"response": {"facets": []}}'])
        else:
            header = [
                "country",
                "year",
                "coal_electricity",
                "net_elec_imports",
                "Electricity",
                "gdp",
            ]
            lines = [
                [self.choice(["World", "A, B", ""]), self.year(), *self.cells(4)]
                for _ in range(4)
            ]
            text = self.csv_text(header, lines)
            return [
                {"attempt": self.choice([1, 2, 3])}
                | self.reply(f"{text}\nX,200{n},1", 0.5)
                for n in range(3)
            ]
        return [{"area": area, "attempt": 1} | self.reply(body, 0.3)]

    def api_responses(self) -> list[dict]:
        return self.responses(
            ["generation", "inventory"] * 70,
            ["consumption", "facets", "country_csv"] * 25,
        )

    def international_responses(self) -> list[dict]:
        return self.responses(["international"] * 60, [])

    def responses(
        self, paged_routes: list[str], unpaged_routes: list[str]
    ) -> list[dict]:
        routes = paged_routes + unpaged_routes
        scans = [
            *map(self.paged_scan, paged_routes),
            *map(self.single_scan, unpaged_routes),
        ]
        response_ids = itertools.count(1)
        return [
            {
                "response_id": next(response_ids),
                "scan_id": scan_id,
                "route": route,
                "url": f"https://host.invalid/{scan_id}",
            }
            | {"fetched_at": utc_day(self.randrange(-8, 8) / 96), **response}
            for scan_id, (route, responses) in enumerate(zip(routes, scans))
            for response in responses
        ]

    def year(self) -> str:
        return self.mostly(
            self.choice(["2019", "2020", "2021"]), ["", "21", " 2022", "20222", "End"]
        )

    def cells(self, count: int) -> list[str]:
        return [
            self.mostly(self.figure() or "", ["1,200", "-", "–"]).replace("\n", "")
            for _ in range(count)
        ]

    def csv_text(
        self, header: list[str], lines: list[list[str]], preamble: int = 0
    ) -> str:
        """Render CSV with shuffled, missing or duplicate columns, padded headers, and blank, ragged or duplicate rows."""
        column_order = self.sample(range(len(header)), len(header))
        column_order = self.mostly(
            column_order, [column_order[1:], column_order + column_order[:1]], 0.25
        )
        names = [
            self.mostly(header[i], [f" {header[i]}\xa0", header[i].upper()], 0.03)
            for i in column_order
        ]
        rows = [names] + [
            [line[i] for i in column_order[: len(header)]] + ["9"]
            for line in lines + lines[:1]
        ]
        buffer = io.StringIO()
        line_ending = self.choice(["\n", "\r\n"])
        for _ in range(self.mostly(preamble, [max(preamble - 1, 0)])):
            buffer.write(
                self.choice(["", "Year,Coal", '"open quote', "2001,0.5 – note"])
                + line_ending
            )
        for row_index, row in enumerate(rows):
            buffer.write(self.mostly("", [line_ending, " \t" + line_ending]))
            quoting = self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
            fields = self.mostly(row, [row[:2], row[:-1]]) if row_index else row
            csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerow(
                fields
            )
        return self.mostly(buffer.getvalue(), [buffer.getvalue().rstrip("\r\n")], 0.3)

    def csv_document(self, kind: str, area_name: str) -> str:
        if kind == "historical_shares":
            lines = [[self.year(), *self.cells(9)] for _ in range(self.randrange(4))]
            return self.csv_text(
                ["Year", *taxonomy.GENERATION_CATEGORIES], lines, preamble=19
            )
        if kind == "regional_balance":
            regions = [
                area_name,
                f"\xa0{area_name} ",
                "Northwest",
                "Southwest",
                "Total",
                "total",
                "",
            ]
            fuels = [
                "Coal",
                " Wind\t",
                "Other (Waste Heat / Petroleum Coke)",
                "Grand Total",
                "wind",
            ]
            lines = [
                [self.choice(regions), self.choice(fuels), *self.cells(4)]
                for _ in range(self.randrange(25))
            ]
            return self.csv_text(
                ["Region", "Fuel Type", "2011", "2012", "2024", "2025"],
                lines,
                preamble=1,
            )
        if kind == "source_mix":
            sources = [
                "Coal",
                "Waste, municipal",
                'The "rest"',
                "tide",
                "Tide",
                " tide",
                "Solar Thermal",
                "",
                "Éolien",
            ]
            lines = [
                [
                    self.choice(sources),
                    self.choice([*self.cells(1), "0", "4"]),
                    self.year(),
                    "x",
                ]
                for _ in range(12)
            ]
            return self.csv_text(
                [f"Electricity generation in {area_name}", "Value", "Year", "Units"],
                lines,
            )
        if kind == "capacity_breakdown":
            header = [
                "entity",
                "date",
                "series",
                "is_aggregate_series",
                "capacity_gw",
                "capacity_share_pct",
            ]
            flags = ["true", "FALSE", "True ", "1", ""]
            lines = [
                [f" {area_name}", self.year(), "", self.choice(flags), *self.cells(2)]
                for _ in range(5)
            ]
            return self.csv_text(header, lines)
        months = ["202012", "202013", "202601", "20201", "2020-12"]
        lines = [
            ["M", self.choice(months), *self.cells(1), self.description() or ""]
            for _ in range(20)
        ]
        return self.csv_text(["MSN", "YYYYMM", "Value", "Description"], lines)

    def csv_files(self) -> list[dict]:
        kinds = [
            "historical_shares",
            "regional_balance",
            "source_mix",
            "capacity_breakdown",
            "monthly_capacity",
        ]
        rows = []
        for file_id, kind in enumerate(kinds * 24):
            area = self.choice([*AREAS[1:], "CC", "AA"])
            name = self.mostly(f"L’île {area}", ["Total", "Northwest"])
            text = self.csv_document(kind, name)
            cp1252 = text.encode("cp1252", "replace")
            valid_content = self.choice(
                [text.encode(), text.encode("utf-8-sig"), cp1252]
            )
            content = self.mostly(valid_content, [b"", cp1252 + b"\x81"])
            metadata = {
                "area": area,
                "area_name": name,
                "file_path": "f.csv",
                "landed_at": utc_day(self.randrange(2)),
            }
            rows.append(
                {"file_id": file_id, "kind": kind, "content": content, **metadata}
            )
        return rows

    def price_sheet(self) -> dict[str, object]:
        columns = ["B", "C", "H", "I", "Z", "AA"]
        cells: dict[str, object] = {"A4": "2020M01", "B4": 1.0, "A7": "Month"}
        for row, labels in (
            (7, ["Oil", " Oil\xa0", "Gas & LNG", "Coal", " "]),
            (8, ["($/bbl)", " ($/mt) ", " "]),
        ):
            cells |= {
                f"{column}{row}": self.choice(labels)
                for column in columns
                if self.random() < 0.9
            }
        for row in self.sample(range(9, 40), 12):
            month_code = f"{self.choice([2018, 2020, 2021])}M{self.choice(['1', '01', '06', '12'])}"
            cells[f"A{row}"] = self.mostly(
                month_code,
                ["2020M13", "2020M0", "2020m01", " 2020M01", "2020M011", 2020],
            )
            prices = {
                column: self.mostly(
                    self.amount(), ["..", "…", " 2.5", "1e1", True], 0.2
                )
                for column in columns
            }
            cells |= {
                f"{column}{row}": price
                for column, price in prices.items()
                if self.random() < 0.9
            }
        return cells

    def price_workbooks(self) -> list[dict]:
        rows = []
        for workbook_id in range(16):
            sheet_names = self.choice(
                [["Notes", "Monthly Prices"], ["Prices", "Notes"], ["Monthly Prices"]]
            )
            content = build_workbook(
                {name: self.price_sheet() for name in sheet_names},
                shared_strings=self.random() < 0.5,
            )
            metadata = {
                "area": self.choice(AREAS),
                "file_path": "w.xlsx",
                "published_at": utc_day(self.randrange(2)),
            }
            content = self.mostly(content, [content[:-40], b""], 0.2)
            rows.append({"workbook_id": workbook_id, "content": content, **metadata})
        return rows
