"""Installed capacity by category, from the generating unit inventory and from published totals.

Capacity is a point-in-time measure, so each year uses a single snapshot and is never summed across months.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.execution import materialize_if_sharing
from gridtally.functions.numbers import finite, coalesce_zero, to_number
from gridtally.functions.periods import (
    count_distinct_months,
    hours_in_year,
    year_from_yyyymm,
)
from gridtally.functions.text import strip_text
from gridtally.functions.units import convert_units
from gridtally.operators.aggregate import (
    count_by_key,
    get_last_non_null,
    period_extent,
    collapse_duplicate_keys,
)
from gridtally.operators.classify import Lookup, classify_with_default, merge_categories
from gridtally.operators.columns import column_name, fill_missing, coalesce_columns
from gridtally.operators.filters import (
    drop_null_keys,
    drop_sentinel,
    exclude_totals,
    filter_leaf_series,
    filter_isin,
    filter_years,
    filter_months_by_year_range,
    filter_snapshot_month,
    filter_valid_months,
)
from gridtally.operators.quality import get_duplicate_rows
from gridtally.operators.reshape import (
    densify_all_categories,
    pivot_unique,
    densify_reported_categories,
)
from gridtally.operators.shares import (
    flag_active_series,
    filter_positive_totals,
    add_share_of_total,
)
from gridtally.plans import generation
from gridtally.taxonomy import BREAKDOWN_SERIES, CAPACITY_COLUMNS

# Default year range for December snapshots.
FIRST_SNAPSHOT, LAST_SNAPSHOT = 2008, 2025

# Default start year for published capacity.
FIRST_PUBLISHED_YEAR = 2000

_AREA_CATEGORY_KEY = ["area", "year", "category"]


def with_capacity(inventory_df: DataFrame) -> DataFrame:
    """Coalesce the two alternative raw capacity columns into a numeric ``capacity_mw`` column."""
    coalesced_df = coalesce_columns(inventory_df, CAPACITY_COLUMNS, "capacity_mw")
    return coalesced_df.withColumn("capacity_mw", to_number("capacity_mw"))


def assign_single_area(inventory_df: DataFrame, area_name: str | None) -> DataFrame:
    """Set ``stateid`` to ``area_name`` for all units, including those with no state. No-op if it is ``None``."""
    return (
        inventory_df
        if area_name is None
        else inventory_df.withColumn("stateid", F.lit(area_name))
    )


def aggregate_december_capacity(
    inventory_df: DataFrame,
    technology_lookup: Lookup,
    first_year: int = FIRST_SNAPSHOT,
    last_year: int = LAST_SNAPSHOT,
) -> DataFrame:
    """Sum December ``capacity_mw`` by state, year and category, excluding unmapped technologies."""
    units_df = with_capacity(
        filter_snapshot_month(inventory_df, 12, first_year, last_year)
    )
    return materialize_if_sharing(
        merge_categories(
            units_df,
            technology_lookup,
            "technology",
            ["stateid", "year"],
            "capacity_mw",
        )
    )


def compute_december_shares(
    inventory_df: DataFrame,
    technology_lookup: Lookup,
    first_year: int = FIRST_SNAPSHOT,
    last_year: int = LAST_SNAPSHOT,
) -> DataFrame:
    """Compute each category's share of December capacity for every state and year with a positive total."""
    capacity_df = aggregate_december_capacity(
        inventory_df, technology_lookup, first_year, last_year
    )
    dense_df = densify_all_categories(
        capacity_df, "stateid", "year", "capacity_mw", technology_lookup.categories
    )
    positive_totals_df = filter_positive_totals(
        dense_df, ["stateid", "year"], "capacity_mw"
    )
    return add_share_of_total(
        positive_totals_df, ["stateid", "year"], "capacity_mw"
    ).drop("capacity_mw")


def compute_december_totals(
    inventory_df: DataFrame,
    technology_lookup: Lookup,
    first_year: int = FIRST_SNAPSHOT,
    last_year: int = LAST_SNAPSHOT,
) -> DataFrame:
    """Compute December ``gw`` by state, year and category, flagging categories that are ever ``active`` in the state."""
    capacity_df = aggregate_december_capacity(
        inventory_df, technology_lookup, first_year, last_year
    )
    gw_df = capacity_df.select(
        "stateid",
        "year",
        "category",
        convert_units("capacity_mw", "MW", "GW").alias("gw"),
    )
    dense_df = densify_all_categories(
        gw_df, "stateid", "year", "gw", technology_lookup.categories
    )
    return flag_active_series(dense_df, ["stateid", "category"], "gw", decimals=9)


def aggregate_monthly_capacity(
    inventory_df: DataFrame, technology_lookup: Lookup
) -> DataFrame:
    """Count records and sum capacity by state, month and category. Unmapped technologies count as ``Other``."""
    units_df = with_capacity(
        drop_null_keys(filter_valid_months(inventory_df), ["stateid"])
    )
    grouped = classify_with_default(units_df, technology_lookup, "technology").groupBy(
        "stateid", "month", "category"
    )
    return grouped.agg(
        F.count("*").alias("records"),
        coalesce_zero(F.sum("capacity_mw")).alias("capacity_mw"),
    )


def get_year_end_values(published_df: DataFrame) -> DataFrame:
    """Return the last numeric value per series and year as ``gw``. The annual value, coded as month 13, sorts last."""
    parsed_df = _with_year_and_description(
        drop_null_keys(published_df, ["description"])
    ).withColumn("gw", to_number("value"))
    return get_last_non_null(parsed_df, ["area", "year", "description"], "yyyymm", "gw")


def aggregate_year_end_capacity(
    published_df: DataFrame, description_lookup: Lookup
) -> DataFrame:
    """Sum non-null year-end ``gw`` values by area, year and category."""
    year_end_df = drop_null_keys(get_year_end_values(published_df), ["gw"])
    return merge_categories(
        year_end_df, description_lookup, "description", ["area", "year"], "gw"
    )


def compute_year_end_shares(
    published_df: DataFrame,
    description_lookup: Lookup,
    first_year: int = FIRST_PUBLISHED_YEAR,
) -> DataFrame:
    """Compute year-end capacity shares for every category an area has published, treating missing values as 0."""
    available_df = drop_sentinel(published_df, "value", "Not Available")
    year_end_df = get_year_end_values(
        exclude_totals(available_df, "description", ignore_case=True)
    ).repartition("area")
    # Unmapped series get a null category: they don't contribute to totals, but their years stay in the output.
    classified_df = classify_with_default(
        year_end_df, description_lookup, "description", default=None
    )
    capacity_df = classified_df.groupBy(*_AREA_CATEGORY_KEY).agg(
        F.sum("gw").alias("gw")
    )
    dense_df = filter_years(
        densify_reported_categories(
            capacity_df, "area", "year", description_lookup.categories
        ),
        first_year,
    )
    return add_share_of_total(
        fill_missing(dense_df, ["gw"]), ["area", "year"], "gw"
    ).drop("gw")


def list_published_series(published_df: DataFrame) -> DataFrame:
    """List the distinct series descriptions with the year range each covers."""
    yearly_counts_df = count_by_key(
        _with_year_and_description(published_df), ["description", "year"]
    )
    return period_extent(yearly_counts_df, ["description"], "year")


def _with_year_and_description(published_df: DataFrame) -> DataFrame:
    return published_df.withColumns(
        {"year": year_from_yyyymm("yyyymm"), "description": strip_text("description")}
    )


def get_breakdown_shares(
    breakdown_df: DataFrame, first_year: int = FIRST_PUBLISHED_YEAR
) -> DataFrame:
    """Convert the published percentages to fractions. They are not renormalised, so they may not sum to 1."""
    share = convert_units(finite("capacity_share_pct"), "percent", "fraction")
    return _build_breakdown_grid(
        breakdown_df.withColumn("share", share), "share", first_year
    )


def get_breakdown_totals(
    breakdown_df: DataFrame, first_year: int = FIRST_PUBLISHED_YEAR
) -> DataFrame:
    """Return the published capacities as ``gw``."""
    return _build_breakdown_grid(
        breakdown_df.withColumn("gw", finite("capacity_gw")), "gw", first_year
    )


def pivot_breakdown(
    breakdown_df: DataFrame, first_year: int = FIRST_PUBLISHED_YEAR
) -> DataFrame:
    """Pivot to one row per entity and year, with a GW column per series and a ``duplicate`` flag for repeated keys."""
    leaf_df = filter_leaf_series(breakdown_df).withColumns(
        {"year": F.col("date"), "gw": finite("capacity_gw")}
    )
    series_columns = {series: column_name(series) for series in BREAKDOWN_SERIES}
    return pivot_unique(
        filter_years(leaf_df, first_year),
        ["entity", "year"],
        "series",
        "gw",
        series_columns,
    )


def get_duplicate_breakdown_rows(
    breakdown_df: DataFrame, first_year: int = FIRST_PUBLISHED_YEAR
) -> DataFrame:
    """Return the source rows for the keys flagged as ``duplicate``."""
    known_series_df = filter_isin(
        filter_leaf_series(breakdown_df), "series", BREAKDOWN_SERIES
    )
    in_range_df = known_series_df.filter(F.col("date") >= first_year)
    return materialize_if_sharing(
        get_duplicate_rows(
            in_range_df, count_by_key(in_range_df, ["entity", "date", "series"])
        )
    )


def _build_breakdown_grid(
    breakdown_df: DataFrame, value_column: str, first_year: int
) -> DataFrame:
    category = F.when(F.col("series").isin(*BREAKDOWN_SERIES), F.col("series"))
    leaf_df = filter_leaf_series(breakdown_df).withColumns(
        {"year": F.col("date"), "category": category}
    )
    deduplicated_df = collapse_duplicate_keys(
        leaf_df, ["entity", "year", "category"], value_column
    )
    dense_df = densify_reported_categories(
        deduplicated_df, "entity", "year", BREAKDOWN_SERIES
    )
    return filter_years(dense_df, first_year).fillna({"duplicate": False})


def capacity_factors(
    generation_df: DataFrame,
    fuel_lookup: Lookup,
    inventory_df: DataFrame,
    technology_lookup: Lookup,
) -> DataFrame:
    """Compute capacity factors: annual generation divided by December capacity times the hours in the year."""
    classified_df = generation.classify_generation(
        generation.filter_all_sector_rows(generation_df), fuel_lookup
    )
    annual_generation_df = (
        filter_months_by_year_range(classified_df, FIRST_SNAPSHOT, LAST_SNAPSHOT)
        .groupBy(F.col("location").alias("area"), "year", "category")
        .agg(
            coalesce_zero(F.sum("value")).alias("generation_gwh"),
            count_distinct_months("month").alias("months"),
        )
    )
    capacity_df = aggregate_december_capacity(
        inventory_df, technology_lookup
    ).withColumnRenamed("stateid", "area")
    max_generation_mwh = F.when(
        F.col("capacity_mw") > 0, F.col("capacity_mw") * hours_in_year("year")
    )
    capacity_factor = F.try_divide(
        convert_units("generation_gwh", "GWh", "MWh"), max_generation_mwh
    )
    return annual_generation_df.join(capacity_df, _AREA_CATEGORY_KEY).withColumn(
        "capacity_factor", capacity_factor
    )


def compare_capacity_sources(
    inventory_df: DataFrame,
    technology_lookup: Lookup,
    published_df: DataFrame,
    description_lookup: Lookup,
) -> DataFrame:
    """Full outer join December inventory capacity with published year-end capacity and add their ``ratio``."""
    december_df = aggregate_december_capacity(inventory_df, technology_lookup).select(
        F.col("stateid").alias("area"),
        "year",
        "category",
        convert_units("capacity_mw", "MW", "GW").alias("inventory_gw"),
    )
    in_range_df = published_df.filter(
        F.col("yyyymm").between(FIRST_SNAPSHOT * 100, LAST_SNAPSHOT * 100 + 99)
    )
    year_end_df = aggregate_year_end_capacity(
        in_range_df, description_lookup
    ).withColumnRenamed("gw", "published_gw")
    return december_df.join(year_end_df, _AREA_CATEGORY_KEY, "full").withColumn(
        "ratio", F.try_divide("inventory_gw", "published_gw")
    )
