"""Parse newly landed CSV exports of the two published capacity tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.numbers import to_number
from gridtally.functions.periods import parse_digits, parse_year, year_from_yyyymm
from gridtally.functions.text import null_if_empty, strip_text
from gridtally.operators.filters import drop_null_keys
from gridtally.operators.versions import get_latest_rows
from gridtally.sources.csv_documents import (
    CsvLayout,
    folded,
    get_rejected_documents_and_lines,
    scan_csv_documents,
)
from gridtally.sources.feeds import CAPACITY_BREAKDOWN

BREAKDOWN_LAYOUT = CsvLayout(
    columns={name: name for name in CAPACITY_BREAKDOWN.columns},
    required=("entity", "date", "series"),
    header=folded,
)

MONTHLY_LAYOUT = CsvLayout(
    columns={"yyyymm": "YYYYMM", "value": "Value", "description": "Description"},
    required=("YYYYMM", "Value", "Description"),
)

RECORD_KEY = ["area", "yyyymm", "description"]


def parse_breakdown_exports(files_df: DataFrame) -> DataFrame:
    """Parse breakdown exports into typed rows, keyed by file and line number."""
    aggregate_flag = F.lower("is_aggregate_series")
    typed_df = scan_csv_documents(files_df, BREAKDOWN_LAYOUT).select(
        "file_id",
        "line_number",
        "entity",
        parse_year("date").alias("year"),
        "series",
        F.when(aggregate_flag.isin("true", "false"), aggregate_flag == "true").alias(
            "is_aggregate_series"
        ),
        to_number("capacity_gw").alias("capacity_gw"),
        to_number("capacity_share_pct").alias("capacity_share_pct"),
    )
    return drop_null_keys(typed_df, ["year"])


def get_breakdown_rejects(files_df: DataFrame) -> DataFrame:
    return get_rejected_documents_and_lines(
        files_df, BREAKDOWN_LAYOUT, unreadable_year=parse_year("date").isNull()
    )


def parse_monthly_exports(files_df: DataFrame) -> DataFrame:
    """Parse monthly exports into the published table's schema, plus source file metadata."""
    parsed_df = scan_csv_documents(files_df, MONTHLY_LAYOUT).withColumn(
        "yyyymm", parse_digits("yyyymm", 6)
    )
    return drop_null_keys(parsed_df, ["yyyymm"]).select(
        *RECORD_KEY, "value", "file_id", "landed_at"
    )


def get_monthly_rejects(files_df: DataFrame) -> DataFrame:
    return get_rejected_documents_and_lines(
        files_df,
        MONTHLY_LAYOUT,
        unreadable_month=parse_digits("yyyymm", 6).isNull(),
        no_description=_series_description().isNull(),
    )


def normalize_versions(df: DataFrame) -> DataFrame:
    """Normalize published rows or ``parse_monthly_exports`` output to one schema. Published rows get null file metadata."""
    if "file_id" not in df.columns:
        df = df.selectExpr(
            "*",
            "cast(NULL AS bigint) AS file_id",
            "cast(NULL AS timestamp) AS landed_at",
        )
    typed_df = df.withColumns(
        {
            "description": _series_description(),
            "value": to_number("value"),
            "year": year_from_yyyymm("yyyymm"),
        }
    )
    return drop_null_keys(typed_df, RECORD_KEY).select(
        *RECORD_KEY, "value", "file_id", "landed_at", "year"
    )


def current_figures(versions: DataFrame) -> DataFrame:
    """Keep the largest value from the latest file for each key. Files take precedence over the published table."""
    return get_latest_rows(versions, RECORD_KEY, ["landed_at", "file_id", "value"])


def _series_description() -> Column:
    return null_if_empty(strip_text("description"))
