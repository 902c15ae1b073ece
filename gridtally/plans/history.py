"""Parse published historical generation shares and extend them with computed shares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.numbers import to_number
from gridtally.functions.periods import parse_year
from gridtally.operators.filters import drop_null_keys, filter_years
from gridtally.operators.ordering import add_category_ordinal, rank_within_group
from gridtally.operators.versions import newest_edition
from gridtally.sources.csv_documents import (
    CsvLayout,
    melt_measures,
    get_rejected_documents_and_lines,
    scan_csv_documents,
)
from gridtally.taxonomy import GENERATION_CATEGORIES

KIND = "historical_shares"

# The last year of the published history.
LAST_YEAR = 2021

LAYOUT = CsvLayout(
    columns={"year": "Year"},
    required=("Year", *GENERATION_CATEGORIES),
    preamble=19,
    measures=lambda name: name.isin(*GENERATION_CATEGORIES),
)


def parse_published_shares(files: DataFrame) -> DataFrame:
    """Return one row per CSV line and category. Shares are kept as published and may not sum to 1."""
    lines = drop_null_keys(
        scan_csv_documents(files, LAYOUT).withColumn("year", parse_year("year")),
        ["year"],
    )
    long_df = melt_measures(lines).withColumnRenamed("measure", "category")
    return add_category_ordinal(long_df, "category", GENERATION_CATEGORIES).select(
        "file_id",
        "area",
        "landed_at",
        "year",
        "category",
        "ordinal",
        to_number("cell").alias("share"),
    )


def get_rejected_files_and_lines(files: DataFrame) -> DataFrame:
    return get_rejected_documents_and_lines(
        files, LAYOUT, unreadable_year=parse_year("year").isNull()
    )


def rank_shares(shares: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Rank each file's categories for one year by descending share, taking the maximum share of duplicate lines."""
    by_category = filter_years(shares, year, year).groupBy(
        "file_id", "area", "year", "category"
    )
    return rank_within_group(
        by_category.agg(F.max("share").alias("share")), ["file_id"], "share", "category"
    )


def extend_published_shares(published: DataFrame, computed: DataFrame) -> DataFrame:
    """Union each area's latest published history with the ``computed`` shares for the years after it ends."""
    columns = ["area", "year", "category", "share"]
    editions = published.select(*columns, "landed_at", "file_id")
    history = newest_edition(
        editions, "area", ["year", "category"], ["landed_at", "file_id"]
    )
    combined_df = history.select(
        *columns, F.lit("published").alias("origin")
    ).unionByName(
        computed.withColumnRenamed("location", "area").select(
            *columns, F.lit("computed").alias("origin")
        )
    )
    is_published = F.col("origin") == "published"
    history_end = F.max(F.when(is_published, F.col("year"))).over(
        Window.partitionBy("area")
    )
    is_after_history = F.isnull("history_end") | (F.col("year") > F.col("history_end"))
    return (
        combined_df.withColumn("history_end", history_end)
        .filter(is_published | is_after_history)
        .drop("history_end")
    )
