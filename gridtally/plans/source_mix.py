"""Compute the generation mix for the latest year of each by-source CSV file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.numbers import coalesce_zero, to_number
from gridtally.functions.periods import parse_year
from gridtally.operators.filters import drop_null_keys, exclude_labels
from gridtally.operators.ordering import rank_within_group
from gridtally.operators.shares import compute_bar_segments, add_percent_of_total
from gridtally.operators.versions import filter_latest_period
from gridtally.sources.csv_documents import CsvLayout, folded, scan_csv_documents

KIND = "source_mix"

# Prefix of the source column's header, which is followed by the area name.
SOURCE_HEADER = "electricity generation in"

# Sources that are too small to display and are excluded from the total.
MINOR_SOURCES = ("tide", "other sources", "solar thermal")

# A bar segment must be wider than this percentage to fit its label.
LABEL_THRESHOLD_PCT = 3.0


def _normalize_header(name: Column) -> Column:
    return F.when(folded(name).startswith(SOURCE_HEADER), SOURCE_HEADER).otherwise(
        folded(name)
    )


LAYOUT = CsvLayout(
    columns={"source": SOURCE_HEADER, "value": "value", "year": "year"},
    required=(SOURCE_HEADER, "value", "year"),
    header=_normalize_header,
)


def compute_latest_mix(files: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return each source's ``pct`` for its file's latest year. Minor sources match exactly unless ``ignore_case``."""
    lines = drop_null_keys(
        scan_csv_documents(files, LAYOUT).withColumn("year", parse_year("year")),
        ["year"],
    )
    totals = lines.groupBy("file_id", "area", "year", "source").agg(
        coalesce_zero(F.sum(to_number("value"))).alias("gwh")
    )
    latest_df = drop_null_keys(
        filter_latest_period(totals, ["file_id"], "year"), ["source"]
    )
    major_sources_df = exclude_labels(latest_df, "source", MINOR_SOURCES, ignore_case)
    return add_percent_of_total(major_sources_df, ["file_id"], "gwh").drop("gwh")


def rank_latest_mix(files: DataFrame, ignore_case: bool = False) -> DataFrame:
    return rank_within_group(
        compute_latest_mix(files, ignore_case), ["file_id"], "pct", "source"
    )


def build_bar_segments(files: DataFrame) -> DataFrame:
    """Compute each source's segment position in its file's stacked bar. Files with a zero total are omitted."""
    shares = drop_null_keys(
        compute_latest_mix(files, ignore_case=True), ["pct"]
    ).select("file_id", "source", "pct")
    return compute_bar_segments(shares, ["file_id"], "source", LABEL_THRESHOLD_PCT)
