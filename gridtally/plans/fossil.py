"""Annual fossil consumption in quadrillion Btu: published regional values and comparisons with the monthly feed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.execution import (
    get_or_materialize,
    checkpoint_to_table,
    is_sharing_enabled,
)
from gridtally.functions.base import map_values
from gridtally.functions.numbers import coalesce_zero, to_number
from gridtally.functions.periods import count_distinct_months, parse_year
from gridtally.functions.text import classify_keywords
from gridtally.functions.units import convert_units
from gridtally.operators.aggregate import count_by_key, collapse_duplicate_keys
from gridtally.operators.classify import resolve_names
from gridtally.operators.columns import union_batches
from gridtally.operators.filters import (
    drop_null_keys,
    filter_equals,
    filter_isin,
    filter_years,
    filter_months_by_year_range,
    filter_valid_months,
)
from gridtally.operators.joins import semi_join
from gridtally.operators.ordering import rank_entities
from gridtally.operators.quality import reconcile_rollup, get_duplicate_rows
from gridtally.operators.reshape import align_periods
from gridtally.operators.timeseries import align_series, resample_sum
from gridtally.operators.versions import get_latest_rows
from gridtally.plans import consumption
from gridtally.sources.envelopes import scan_facet_catalog
from gridtally.taxonomy import (
    CATALOG_TARGETS,
    CONSUMPTION_ACTIVITY,
    FAMILY_KEYWORDS,
    FOSSIL_PRODUCT_IDS,
    FOSSIL_PRODUCT_NAMES,
    FOSSIL_SERIES,
    OTHER,
    QUADRILLION_BTU,
    WORLD_REGION,
)

# Default year range: the years that both feeds cover in full.
FIRST_YEAR, LAST_YEAR = 1980, 2024

REGION_COLUMN = "country_region_id"

_FUEL_YEAR_KEY = ["area", "fuel", "year"]
_VARIABLE_KEY = [
    REGION_COLUMN,
    "country_region_name",
    "product_id",
    "product_name",
    "unit",
    "activity_name",
]


def filter_annual_consumption(annual: DataFrame) -> DataFrame:
    """Keep the consumption rows that are in quadrillion Btu and have a parseable ``year``."""
    return drop_null_keys(
        annual.filter(_is_consumption()).withColumn("year", parse_year("period")),
        ["year"],
    )


def aggregate_products(annual: DataFrame) -> DataFrame:
    """Aggregate ``records`` and ``qbtu`` by variable and ``year``, which is set only for valid consumption rows."""
    year = F.when(_is_consumption(), parse_year("period")).alias("year")
    return annual.groupBy(*_VARIABLE_KEY, year).agg(
        F.count("*").alias("records"), F.max(to_number("value")).alias("qbtu")
    )


def resolve_products(responses: DataFrame) -> DataFrame:
    """Resolve each fossil fuel to a product in each fetched catalog, and report how it was matched."""
    resolved = resolve_names(scan_facet_catalog(responses), CATALOG_TARGETS)
    return resolved.select(
        "response_id",
        "target",
        "area",
        "resolved_by",
        "product_id",
        "product_name",
        "position",
    )


def resolve_regional_products(regions: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve each fossil fuel to a product in each region's latest catalog, or to a fallback id if it has none."""
    catalogs = get_latest_rows(
        scan_facet_catalog(responses), ["area"], ["response_id"]
    ).withColumnRenamed("area", REGION_COLUMN)
    return resolve_names(
        regions.select(REGION_COLUMN).distinct().join(catalogs, REGION_COLUMN, "left"),
        CATALOG_TARGETS,
    )


def get_product_values(product_aggregates: DataFrame, products: DataFrame) -> DataFrame:
    """Reduce the ``aggregate_products`` output to one value per region, id, name and year for the given ``products``.

    ``records`` counts the rows with that name and year across all selected ids, since they share one output key.
    """
    valid_df = drop_null_keys(product_aggregates, ["year", "product_name"])
    product_values = valid_df.groupBy(
        REGION_COLUMN, "year", "product_id", "product_name"
    ).agg(F.sum("records").alias("records"), F.max("qbtu").alias("qbtu"))
    selected_df = semi_join(
        product_values, products.select(REGION_COLUMN, "product_id")
    )
    name_window = Window.partitionBy(REGION_COLUMN, "year", "product_name")
    return selected_df.withColumn("records", F.sum("records").over(name_window))


def build_product_consumption(product_values: DataFrame) -> DataFrame:
    """Build a dense year-by-product grid per region; ``qbtu`` is null for missing or duplicate keys."""
    is_duplicate = F.max("records") > 1
    aggregated_df = product_values.groupBy(
        REGION_COLUMN, "year", F.col("product_name").alias("product")
    ).agg(
        F.when(~is_duplicate, F.max("qbtu")).alias("qbtu"),
        is_duplicate.alias("duplicate"),
    )
    return align_periods(aggregated_df, REGION_COLUMN, "year", "product").fillna(
        {"duplicate": False}
    )


def get_duplicate_product_rows(
    annual: DataFrame, product_values: DataFrame
) -> DataFrame:
    """Return the raw rows for the keys that ``build_product_consumption`` flags as ``duplicate``."""
    return get_duplicate_rows(
        filter_annual_consumption(annual), product_values.drop("qbtu")
    ).drop("year")


def list_product_variables(
    product_aggregates: DataFrame, products: DataFrame
) -> DataFrame:
    """List the names, units and activities of the selected products, for verifying what was read."""
    variables = product_aggregates.groupBy(*_VARIABLE_KEY).agg(
        F.sum("records").alias("records")
    )
    return semi_join(variables, products.select(REGION_COLUMN, "product_id"))


def classify_product_families(annual: DataFrame) -> DataFrame:
    """Assign a fuel ``family`` to each region's product names, aggregating first to avoid classifying every row."""
    products = count_by_key(
        drop_null_keys(annual, ["product_name"]), [REGION_COLUMN, "product_name"]
    )
    family = classify_keywords("product_name", FAMILY_KEYWORDS, OTHER)
    return products.select(
        REGION_COLUMN, "product_name", family.alias("family"), "records"
    )


def get_world_fossil_rows(
    annual: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return the world rows for the three fossil products, with ``fuel`` mapped from the product name."""
    world_df = filter_isin(
        filter_equals(filter_annual_consumption(annual), REGION_COLUMN, WORLD_REGION),
        "product_id",
        FOSSIL_PRODUCT_IDS,
    )
    return _filter_and_map_fuel(
        filter_years(world_df, first_year, last_year),
        "product_name",
        FOSSIL_PRODUCT_NAMES,
    )


def get_national_fossil_rows(
    national: DataFrame, first_year: int | None = None, last_year: int | None = None
) -> DataFrame:
    """Return the monthly rows of the three fossil series, with their ``fuel`` and a numeric ``value``."""
    fossil_df = filter_months_by_year_range(
        _filter_and_map_fuel(national, "msn", FOSSIL_SERIES), first_year, last_year
    )
    return fossil_df.withColumn("value", to_number("value"))


def aggregate_fossil_months(
    national: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Materialize monthly sums and ``records`` counts for the three fossil series, from ``first_year`` onward.

    In a ``sharing_scope``, a month reported in several units has one row per unit, which callers must sum.
    """
    if is_sharing_enabled():
        return filter_months_by_year_range(_sum_by_unit(national), first_year).drop(
            "unit", "month", "year"
        )
    fossil_df = filter_months_by_year_range(
        filter_isin(national, "msn", FOSSIL_SERIES), first_year
    )
    return checkpoint_to_table(consumption.sum_by_period(fossil_df))


def compare_world_and_national(
    published: DataFrame,
    monthly_sums: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Join annual sums of ``aggregate_fossil_months`` to ``get_world_fossil_rows``; a side with duplicates is null.

    Years after ``last_year`` are filtered out only after resampling, since they still extend an area's date range.
    """
    world_values = published.withColumn("world_qbtu", to_number("value"))
    world_df = collapse_duplicate_keys(world_values, ["fuel", "year"], "world_qbtu")

    national_df = filter_valid_months(
        _filter_and_map_fuel(monthly_sums, "msn", FOSSIL_SERIES)
    )
    annual_sums = resample_sum(national_df, "area", "fuel", "value", "records")
    dimensions = {
        "fuel": FOSSIL_SERIES.values(),
        "year": range(first_year, last_year + 1),
    }
    return align_series(
        annual_sums, world_df, national_df.select("area").distinct(), dimensions
    ).select(
        *_FUEL_YEAR_KEY,
        "world_qbtu",
        F.when(F.col("repeats") == 0, convert_units("value", "TBTU", "QBTU")).alias(
            "national_qbtu"
        ),
        F.expr("duplicate IS TRUE OR (repeats > 0) IS TRUE").alias("duplicate"),
    )


def get_duplicate_fossil_rows(
    published: DataFrame,
    national: DataFrame,
    monthly_sums: DataFrame,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Return the raw rows from both feeds for the keys that ``compare_world_and_national`` flags as ``duplicate``."""
    world_duplicates = get_duplicate_rows(
        published, count_by_key(published, ["fuel", "year"])
    ).drop("fuel", "year")
    fossil_df = filter_months_by_year_range(
        filter_isin(national, "msn", FOSSIL_SERIES), first_year, last_year
    )
    period_counts = (
        consumption.find_duplicate_periods(_sum_by_unit(national))
        if is_sharing_enabled()
        else monthly_sums.drop("value")
    )
    national_duplicates = get_duplicate_rows(
        fossil_df.drop("month", "year"), period_counts
    )
    return union_batches(
        national_duplicates.withColumn("side", F.lit("national")),
        world_duplicates.withColumn("side", F.lit("world")),
    )


def sum_months_by_year(
    national: DataFrame, first_year: int | None = None, last_year: int | None = None
) -> DataFrame:
    """Sum all fossil rows by year, counting the ``records`` and the distinct ``months`` with a numeric value."""
    return _aggregate_by_year(
        get_national_fossil_rows(national, first_year, last_year), F.count("*")
    )


def verify_annual_sums(comparison: DataFrame, monthly_sums: DataFrame) -> DataFrame:
    """Reconcile each ``national_qbtu`` with a total recomputed from ``monthly_sums``. A year with no months must be 0."""
    reported = drop_null_keys(comparison, ["national_qbtu"]).select(
        *_FUEL_YEAR_KEY, "national_qbtu"
    )
    recomputed = _aggregate_by_year(
        filter_valid_months(_filter_and_map_fuel(monthly_sums, "msn", FOSSIL_SERIES)),
        F.sum("records"),
    )
    reconciled = reconcile_rollup(
        recomputed, reported, _FUEL_YEAR_KEY, ("monthly_qbtu", "national_qbtu")
    )
    is_empty_year = F.isnull("monthly_qbtu") & (F.col("national_qbtu") == 0)
    return drop_null_keys(reconciled, ["national_qbtu"]).withColumn(
        "ok", F.col("ok") | is_empty_year
    )


def reconcile_with_published(annual: DataFrame, national: DataFrame) -> DataFrame:
    """Compare each published annual value with the sum of its months and flag whether they match."""
    published = _get_published_values(annual)
    reconciled = reconcile_rollup(
        sum_months_by_year(national),
        published,
        _FUEL_YEAR_KEY,
        ("monthly_qbtu", "published_qbtu"),
    )
    return reconciled.drop("records").fillna({"months": 0})


def compute_world_shares(
    annual: DataFrame,
    national: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute each area's share of world consumption and its rank, for years with twelve valid months."""
    annual_sums = sum_months_by_year(national, first_year, last_year)
    complete_years = annual_sums.filter("records = 12 AND months = 12").selectExpr(
        *_FUEL_YEAR_KEY, "monthly_qbtu AS national_qbtu"
    )
    ranked = rank_entities(
        complete_years, ["fuel", "year"], F.round("national_qbtu", 9)
    )
    world_df = _get_published_values(
        filter_equals(annual, REGION_COLUMN, WORLD_REGION)
    ).drop("area")
    # Safe to broadcast: one row per fuel and four-digit year, so at most 30,000 rows.
    return ranked.join(F.broadcast(world_df), ["fuel", "year"], "left").select(
        *_FUEL_YEAR_KEY,
        "national_qbtu",
        F.try_divide("national_qbtu", "published_qbtu").alias("world_share"),
        "rank",
    )


def _is_consumption() -> Column:
    return (F.col("activity_id") == CONSUMPTION_ACTIVITY) & (
        F.col("unit") == QUADRILLION_BTU
    )


def _sum_by_unit(national: DataFrame) -> DataFrame:
    """Return the materialized sums by period and unit, which the monthly fossil table also reuses."""
    return get_or_materialize(
        consumption.sum_by_period(filter_isin(national, "msn", FOSSIL_SERIES), "unit")
    )


def _aggregate_by_year(df: DataFrame, record_count: Column) -> DataFrame:
    return df.groupBy(*_FUEL_YEAR_KEY).agg(
        convert_units(coalesce_zero(F.sum("value")), "TBTU", "QBTU").alias(
            "monthly_qbtu"
        ),
        count_distinct_months(F.when(F.isnotnull("value"), F.col("month"))).alias(
            "months"
        ),
        record_count.alias("records"),
    )


def _get_published_values(annual: DataFrame) -> DataFrame:
    fossil_df = _filter_and_map_fuel(
        filter_annual_consumption(annual), "product_id", FOSSIL_PRODUCT_IDS
    )
    published_values = fossil_df.withColumns(
        {"area": F.col(REGION_COLUMN), "published_qbtu": to_number("value")}
    )
    return collapse_duplicate_keys(
        published_values, _FUEL_YEAR_KEY, "published_qbtu"
    ).drop("duplicate")


def _filter_and_map_fuel(
    df: DataFrame, column: str, fuel_mapping: Mapping[str, str]
) -> DataFrame:
    return filter_isin(df, column, fuel_mapping).withColumn(
        "fuel", map_values(column, fuel_mapping)
    )
