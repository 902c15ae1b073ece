"""Monthly commodity prices from published workbooks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.numbers import to_number
from gridtally.functions.periods import parse_month_code
from gridtally.functions.text import null_if_empty, strip_text
from gridtally.functions.units import convert_units
from gridtally.operators.columns import add_column_without_inlining
from gridtally.operators.filters import drop_null_keys, filter_isin
from gridtally.operators.reshape import melt
from gridtally.operators.timeseries import as_of_join
from gridtally.operators.versions import get_latest_rows
from gridtally.plans import consumption
from gridtally.sources.workbooks import scan_workbooks, explode_sheet_rows

# Price sheet layout: the sheet name, the header rows for series names and units, and the column letters.
PRICE_SHEET = "Monthly Prices"
HEADER_ROW, UNIT_ROW = 7, 8
MONTH_COLUMN = "A"
FUEL_COLUMNS = {"gas_us": "H", "gas_eu": "I", "oil_avg": "B"}

# Maps each consumption series to the price column (per MMBtu) used to compute its cost.
SERIES_PRICES = {"PMTCBUS": "oil_mmbtu", "NNTCBUS": "gas_us"}

PRICE_KEY = ["area", "series", "month"]

# Deduplication order: the latest edition takes precedence, then the last row within that edition.
_EDITION_ORDER = ["published_at", "workbook_id", "row"]


def read_price_sheets(workbooks: DataFrame) -> DataFrame:
    """Read all columns of each workbook's price sheet."""
    return scan_workbooks(workbooks, PRICE_SHEET)


def read_fuel_sheets(workbooks: DataFrame) -> DataFrame:
    """Read only the month, oil and gas columns of each workbook's price sheet."""
    return scan_workbooks(
        workbooks, PRICE_SHEET, [MONTH_COLUMN, *FUEL_COLUMNS.values()]
    )


def parse_fuel_prices(sheets: DataFrame) -> DataFrame:
    """Parse each month row's gas and oil prices, adding oil per MMBtu so that the fuels can be compared."""
    prices = _parse_month_rows(sheets, FUEL_COLUMNS).withColumns(
        {name: to_number(name) for name in FUEL_COLUMNS}
    )
    oil_mmbtu = convert_units("oil_avg", "$/bbl", "$/MMBtu").alias("oil_mmbtu")
    return prices.select("area", "month", *_EDITION_ORDER, *FUEL_COLUMNS, oil_mmbtu)


def find_malformed_workbooks(sheets: DataFrame) -> DataFrame:
    """Return the readable workbooks that lack the expected sheet or have no month rows."""
    month_rows = F.filter(
        "rows",
        lambda row: (row["row"] > HEADER_ROW)
        & parse_month_code(
            F.try_element_at(row["cells"], F.lit(MONTH_COLUMN))
        ).isNotNull(),
    )
    summary_df = sheets.filter(F.isnull("problem")).select(
        "workbook_id",
        "area",
        "file_path",
        "sheet",
        (F.col("sheet") != PRICE_SHEET).alias("lacks_named_sheet"),
        F.array_size(month_rows).alias("months"),
    )
    return summary_df.filter("lacks_named_sheet OR months = 0")


def parse_commodity_prices(sheets: DataFrame) -> DataFrame:
    """Unpivot all named columns to one row per price, with its series, unit and source cell."""

    def parse_header_row(row_number: int) -> Column:
        cells = F.get(F.filter("rows", lambda row: row["row"] == row_number), 0)[
            "cells"
        ]
        return F.transform_values(
            cells, lambda _, text: null_if_empty(strip_text(text))
        )

    with_headers = add_column_without_inlining(
        add_column_without_inlining(sheets, "names", parse_header_row(HEADER_ROW)),
        "units",
        parse_header_row(UNIT_ROW),
    )
    cells = _parse_month_rows(with_headers).select(
        "*", F.explode("cells").alias("letter", "text")
    )
    prices = cells.filter(F.col("letter") != MONTH_COLUMN).withColumns(
        {
            "series": F.try_element_at("names", "letter"),
            "unit": F.try_element_at("units", "letter"),
            "price": to_number("text"),
            # Left-pad the column letters so that they sort in sheet order: Z before AA.
            "column": F.lpad("letter", 3, " "),
        }
    )
    return drop_null_keys(prices, ["series", "price"]).select(
        *PRICE_KEY, "price", "unit", *_EDITION_ORDER, "column"
    )


def current_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price per area, series and month. Missing prices have no row, so never overwrite older ones."""
    return get_latest_rows(prices, PRICE_KEY, [*_EDITION_ORDER, "column"])


def compute_oil_gas_ratios(sheets: DataFrame) -> DataFrame:
    """Compute annual mean prices per MMBtu and oil-to-gas price ratios from each month's latest complete row."""
    price_columns = ["oil_mmbtu", "gas_us", "gas_eu"]
    complete_df = drop_null_keys(
        parse_fuel_prices(sheets).drop("oil_avg"), price_columns
    )
    monthly_prices = get_latest_rows(complete_df, ["area", "month"], _EDITION_ORDER)
    annual_means = monthly_prices.groupBy("area", F.year("month").alias("year")).agg(
        F.count("*").cast("int").alias("months"),
        *[F.avg(name).alias(name) for name in price_columns]
    )
    return annual_means.withColumns(
        {
            "ratio_us": F.try_divide("oil_mmbtu", "gas_us"),
            "ratio_eu": F.try_divide("oil_mmbtu", "gas_eu"),
        }
    )


def compute_fossil_costs(national: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compute oil and gas costs for each valid month at the area's as-of price (trillion Btu * $/MMBtu = million USD)."""
    series_prices = melt(
        parse_fuel_prices(sheets),
        ["area", "month", *_EDITION_ORDER],
        SERIES_PRICES,
        "msn",
        price_mmbtu=lambda msn: F.col(SERIES_PRICES[msn]),
    )
    latest_prices = get_latest_rows(
        drop_null_keys(series_prices, ["price_mmbtu"]),
        [*consumption.SERIES_KEY, "month"],
        _EDITION_ORDER,
    )
    prices = latest_prices.select(
        *consumption.SERIES_KEY,
        "month",
        F.col("month").alias("price_month"),
        "price_mmbtu"
    )
    monthly_consumption = consumption.get_usable_months(
        filter_isin(national, "msn", SERIES_PRICES)
    )
    joined_df = as_of_join(monthly_consumption, prices, consumption.SERIES_KEY, "month")
    return joined_df.withColumn(
        "cost_million_usd", F.col("value") * F.col("price_mmbtu")
    ).drop("value")


def _parse_month_rows(
    sheets: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    data_rows = explode_sheet_rows(
        sheets, {"month": MONTH_COLUMN, **(columns or {})}
    ).filter(F.col("row") > HEADER_ROW)
    return drop_null_keys(
        data_rows.withColumn("month", parse_month_code("month")), ["month"]
    )
