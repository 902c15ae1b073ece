"""Parse regional balance files: in-state, imported and combined generation by fuel, with one column per year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.numbers import clean_number
from gridtally.functions.periods import parse_year
from gridtally.functions.text import strip_text
from gridtally.operators.filters import filter_equals, filter_isin
from gridtally.operators.ordering import add_category_ordinal
from gridtally.operators.reshape import pivot_sum
from gridtally.sources.csv_documents import (
    CsvLayout,
    get_document_headers,
    melt_measures,
    scan_csv_documents,
    stripped,
)
from gridtally.taxonomy import BALANCE_FUELS, COMBINED_REGION, IMPORT_REGIONS

FILE_KIND = "regional_balance"

# Default range of year columns to read.
FIRST_YEAR, LAST_YEAR = 2012, 2024

IN_STATE, IMPORTED, COMBINED = SCOPES = ("in_state", "imported", "combined")


def build_layout(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> CsvLayout:
    return CsvLayout(
        columns={"region": "Region", "fuel": "Fuel Type"},
        required=("Region", "Fuel Type"),
        preamble=1,
        header=stripped,
        measures=lambda name: parse_year(name).between(first_year, last_year),
    )


def parse_regional_balances(
    files_df: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Sum ``gwh`` by file, ``scope``, year and fuel. Only ``BALANCE_FUELS`` are kept, which also excludes subtotals.

    The combined scope is the total reported in the file and is never recomputed from the other two scopes.
    """
    scoped_df = _parse_scoped_rows(files_df, build_layout(first_year, last_year))
    long_df = melt_measures(scoped_df).withColumn("year", F.col("measure").cast("int"))
    return long_df.groupBy("file_id", "area", "landed_at", "scope", "year", "fuel").agg(
        F.sum(clean_number("cell")).alias("gwh")
    )


def get_fuel_breakdown(balances_df: DataFrame, scope: str) -> DataFrame:
    """Return the rows for one scope, with an ``ordinal`` that orders fuels from most to least carbon-intensive."""
    ordered_df = add_category_ordinal(
        filter_equals(balances_df, "scope", scope), "fuel", BALANCE_FUELS
    )
    return ordered_df.select("file_id", "area", "year", "fuel", "ordinal", "gwh")


def reconcile_scopes(balances_df: DataFrame) -> DataFrame:
    """Return scope totals per file and year, the gap (combined minus in-state and imported), and the import share."""
    totals_df = pivot_sum(
        balances_df,
        ["file_id", "year"],
        "scope",
        "gwh",
        {scope: f"{scope}_gwh" for scope in SCOPES},
    )
    return totals_df.fillna({f"{scope}_gwh": 0.0 for scope in SCOPES}).withColumns(
        {
            "gap_gwh": F.col("combined_gwh")
            - F.col("in_state_gwh")
            - F.col("imported_gwh"),
            "import_share": F.try_divide("imported_gwh", "combined_gwh"),
        }
    )


def find_files_missing_scope(
    files_df: DataFrame, scope_df: DataFrame, scope: str
) -> DataFrame:
    """Return the files that have no rows in ``scope_df``, each with a ``reason``."""
    missing_df = (
        get_document_headers(files_df)
        .drop("header")
        .join(scope_df.select("file_id").distinct(), "file_id", "left_anti")
    )
    return missing_df.fillna({"reason": f"no_{scope}_figures"})


def parse_home_region_candidates(files_df: DataFrame) -> DataFrame:
    """Sum ``gwh`` by file, ``region``, year and fuel, excluding blank, import and combined regions."""
    candidates_df = _parse_fuel_rows(files_df, build_layout()).filter(
        ~F.col("region").isin("", *IMPORT_REGIONS, COMBINED_REGION)
    )
    long_df = melt_measures(candidates_df).withColumn(
        "year", F.col("measure").cast("int")
    )
    return long_df.groupBy("file_id", "region", "year", "fuel").agg(
        F.sum(clean_number("cell")).alias("gwh")
    )


def get_ingestion_outcomes(
    files_df: DataFrame, candidates_df: DataFrame, region: str | None = None
) -> DataFrame:
    """Return each file's ingestion outcome and ``regions``, given the output of ``parse_home_region_candidates``.

    The home region is ``region`` if given, otherwise the file's only candidate. Files not ``loaded`` have a ``reason``.
    """
    totals_df = candidates_df.groupBy("file_id", "region").agg(
        F.count("*").alias("row_count"), F.sum("gwh").alias("gwh")
    )
    regions_df = totals_df.groupBy("file_id").agg(
        F.sort_array(F.collect_list(F.struct(*totals_df.columns[1:]))).alias("held")
    )
    matching_regions = (
        F.col("held")
        if region is None
        else F.filter("held", lambda x: x["region"] == region)
    )
    reason = F.coalesce(
        "reason",
        F.when(
            F.array_size(F.filter("header", build_layout().measures)) == 0,
            "no_year_columns",
        ),
        F.when(F.zeroifnull(F.array_size(matching_regions)) == 0, "no_region"),
        F.when(F.array_size(matching_regions) > 1, "ambiguous"),
    )
    outcome = F.when(reason.isNull(), "loaded").when(
        reason.isin("no_region", "ambiguous"), reason
    )
    home_region = F.when(reason.isNull(), F.get(matching_regions, 0))
    return (
        get_document_headers(files_df)
        .join(regions_df, "file_id", "left")
        .select(
            "file_id",
            outcome.otherwise("unusable").alias("outcome"),
            home_region["region"].alias("region"),
            *[
                F.zeroifnull(home_region[metric]).alias(metric)
                for metric in ("row_count", "gwh")
            ],
            "file_path",
            reason.alias("reason"),
            F.col("held.region").alias("regions"),
        )
    )


def _parse_fuel_rows(files_df: DataFrame, file_layout: CsvLayout) -> DataFrame:
    parsed_df = scan_csv_documents(files_df, file_layout).withColumns(
        {name: strip_text(name) for name in ("region", "fuel")}
    )
    return filter_isin(parsed_df, "fuel", BALANCE_FUELS)


def _parse_scoped_rows(files_df: DataFrame, file_layout: CsvLayout) -> DataFrame:
    """Parse the rows for ``BALANCE_FUELS`` and explode each into one row per ``scope`` its region belongs to."""
    region = F.col("region")
    scopes = F.array(
        F.when(region == F.col("area_name"), IN_STATE),
        F.when(region.isin(*IMPORT_REGIONS), IMPORTED),
        F.when(region == COMBINED_REGION, COMBINED),
    )
    scoped_df = _parse_fuel_rows(files_df, file_layout).withColumn(
        "scope", F.explode(scopes)
    )
    return scoped_df.filter(F.isnotnull("scope"))
