"""Analyses of the monthly generation feed.

Generation is additive across months. All rows are included, even duplicates and negative values, and non-numeric
values count as 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.execution import (
    get_or_materialize,
    is_sharing_enabled,
    materialize_if_sharing,
)
from gridtally.functions.numbers import coalesce_zero, to_number
from gridtally.functions.periods import month_index, starts_with_year
from gridtally.operators.aggregate import aggregate_grouping_sets, sum_by_key
from gridtally.operators.classify import Lookup, classify_strict
from gridtally.operators.columns import column_name
from gridtally.operators.filters import (
    filter_equals,
    filter_valid_months,
    filter_valid_years,
)
from gridtally.operators.ordering import preview_rows, rank_categories
from gridtally.operators.quality import get_rejected_rows
from gridtally.operators.reshape import (
    densify_all_categories,
    melt,
    pivot_sum,
    add_row_total,
)
from gridtally.operators.shares import add_share_of_total
from gridtally.taxonomy import ALL_SECTORS, GENERATION_CATEGORIES

ANNUAL_KEY = ["location", "year", "category"]


def filter_all_sector_rows(monthly: DataFrame) -> DataFrame:
    """Keep the all-sector rows. The other sectors are breakdowns of these, so including them would double count."""
    return filter_equals(monthly, "sectorid", ALL_SECTORS)


def classify_generation(monthly: DataFrame, fuels: Lookup) -> DataFrame:
    """Keep the rows with a known fuel code, adding their ``category`` and their generation as a numeric ``value``."""
    return classify_strict(monthly, fuels, "fueltypeid").withColumn(
        "value", to_number("generation")
    )


def get_aggregation_input(monthly: DataFrame, fuels: Lookup) -> DataFrame:
    """Return the input to the annual aggregations: all-sector rows with a known fuel code and a parseable year."""
    return filter_valid_years(
        classify_generation(filter_all_sector_rows(monthly), fuels)
    )


def get_invalid_year_rows(monthly: DataFrame) -> DataFrame:
    return materialize_if_sharing(
        get_rejected_rows(monthly, unreadable_year=~starts_with_year("period"))
    )


def aggregate_annual_generation(monthly: DataFrame, fuels: Lookup) -> DataFrame:
    """Sum generation by location, year and category, omitting combinations that have no rows."""
    input_df = (
        _sum_by_unit(monthly, fuels)
        if is_sharing_enabled()
        else get_aggregation_input(monthly, fuels)
    )
    return sum_by_key(input_df, ANNUAL_KEY, "value")


def _sum_by_unit(monthly: DataFrame, fuels: Lookup) -> DataFrame:
    """Aggregate annual ``value`` and ``records`` by ``unit``. The totals need this, and the shares can reuse it."""
    by_unit = get_aggregation_input(monthly, fuels).groupBy(
        *ANNUAL_KEY, F.col("generation_units").alias("unit")
    )
    return get_or_materialize(
        by_unit.agg(F.sum("value").alias("value"), F.count("*").alias("records"))
    )


def compute_annual_shares(monthly: DataFrame, fuels: Lookup) -> DataFrame:
    """Compute every category's ``value`` and ``share`` per location and year."""
    dense_df = densify_all_categories(
        aggregate_annual_generation(monthly, fuels),
        "location",
        "year",
        "value",
        fuels.categories,
    )
    return add_share_of_total(dense_df, ["location", "year"], "value")


def compute_streaming_shares(monthly: DataFrame, fuels: Lookup) -> DataFrame:
    """Compute ``value``, ``records`` and ``share`` for non-empty groups in one aggregation, as streaming requires."""

    def aggregate_category(category: str) -> Column:
        in_category = F.col("category") == category
        return F.struct(
            F.lit(category),
            coalesce_zero(F.sum(F.when(in_category, F.col("value")))),
            F.count_if(in_category),
        )

    category_aggs = F.array(*map(aggregate_category, fuels.categories)).cast(
        "array<struct<category: string, value: double, records: long>>"
    )
    annual_df = (
        get_aggregation_input(monthly, fuels)
        .groupBy("location", "year")
        .agg(category_aggs.alias("cells"))
    )
    total = F.aggregate("cells.value", F.lit(0.0), lambda acc, value: acc + value)
    long_df = annual_df.select(
        "location", "year", F.inline("cells"), total.alias("total")
    ).filter("records > 0")
    return long_df.withColumn("share", F.try_divide("value", "total")).drop("total")


def compute_annual_totals(monthly: DataFrame, fuels: Lookup) -> DataFrame:
    """Compute every category's ``value`` per location and year, with the location's most frequent ``unit``."""
    unit_sums = _sum_by_unit(monthly, fuels)
    unit_counts = sum_by_key(unit_sums, ["location", "unit"], "records")
    most_common_units = preview_rows(
        unit_counts, ["location"], [F.desc("records"), "unit"], 1
    ).select("location", "unit")
    annual_sums = sum_by_key(unit_sums, ANNUAL_KEY, "value")
    return densify_all_categories(
        annual_sums, "location", "year", "value", fuels.categories
    ).join(most_common_units, "location", "left")


def latest_ranking(monthly: DataFrame, fuels: Lookup) -> DataFrame:
    """Rank the categories present in each location's latest year by descending generation."""
    ranked = rank_categories(
        aggregate_annual_generation(monthly, fuels), "location", "value", decimals=6
    )
    return ranked.select("location", "category", "year", "value", "rank")


def pivot_generation(monthly: DataFrame, fuels: Lookup) -> DataFrame:
    """Pivot to one row per location, sector and year, with a column per category and a ``total``."""
    columns = {category: column_name(category) for category in GENERATION_CATEGORIES}
    valid_df = filter_valid_years(classify_generation(monthly, fuels))
    return add_row_total(
        pivot_sum(
            valid_df, ["location", "sectorid", "year"], "category", "value", columns
        ),
        columns.values(),
    )


def rollup_generation(monthly: DataFrame, fuels: Lookup) -> DataFrame:
    """Compute totals and subtotals by location, year and category. Grouping sets expand only pre-aggregated rows."""
    input_df = get_aggregation_input(monthly, fuels)
    annual_sums = input_df.groupBy(*ANNUAL_KEY).agg(
        F.zeroifnull(F.sum("value")).alias("value"), F.count("*").alias("records")
    )
    return aggregate_grouping_sets(
        annual_sums,
        [ANNUAL_KEY, ["location", "year"], ["year", "category"], ["year"], []],
        F.sum("value").alias("value"),
        F.sum("records").alias("records"),
        F.count_distinct("location").alias("locations"),
    )


def compute_rolling_mix(
    monthly: DataFrame, fuels: Lookup, window_months: int = 12
) -> DataFrame:
    """Compute each category's generation and share over a trailing calendar window ending at each reported month.

    Categories are pivoted to columns so that a single window pass per location covers all of them.
    """
    categories = fuels.categories or GENERATION_CATEGORIES
    columns = {category: f"category_{i}" for i, category in enumerate(categories)}
    valid_df = filter_valid_months(
        classify_generation(filter_all_sector_rows(monthly), fuels)
    )
    window = (
        Window.partitionBy("location")
        .orderBy("index")
        .rangeBetween(1 - window_months, 0)
    )
    rolling_df = (
        pivot_sum(valid_df, ["location", "month"], "category", "value", columns)
        .withColumn("index", month_index("month"))
        .select(
            "location",
            "month",
            *[F.sum(name).over(window).alias(name) for name in columns.values()],
            *[
                F.count(name).over(window).cast("int").alias(f"{name}_months")
                for name in columns.values()
            ],
        )
    )
    return melt(
        add_row_total(rolling_df, columns.values()),
        ["location", "month"],
        columns,
        value=lambda category: F.col(columns[category]),
        months=lambda category: F.col(f"{columns[category]}_months"),
        share=lambda category: F.try_divide(columns[category], "total"),
    ).filter("months > 0")
