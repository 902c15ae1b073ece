"""Jobs that process the annual fuel feed and compare it with the monthly feed. Values are in quadrillion Btu."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.execution import checkpoint_to_table, run_concurrently
from gridtally.functions.text import slugify
from gridtally.plans import fossil
from gridtally.plans.fossil import FIRST_YEAR, LAST_YEAR
from gridtally.sinks.exports import write_partitioned
from gridtally.sinks.store import Store
from gridtally.sources.api_requests import PRODUCT_CATALOG
from gridtally.sources.feeds import (
    NATIONAL_CONSUMPTION,
    WORLD_CONSUMPTION,
    Entities,
    read_feed,
    read_feeds,
    warn_if_empty,
)
from gridtally.sources.landed import read_responses

logger = logging.getLogger(__name__)

_WORLD_SIDE = "the world's fossil consumption"
_NATIONAL_SIDE = "the areas' fossil consumption"


def product_catalog_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the three fuel names to product IDs in each fetched catalog, falling back to default IDs."""
    return fossil.resolve_products(
        read_responses(spark, data_dir, PRODUCT_CATALOG.name)
    )


def world_fossil_consumption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    entities: Entities = None,
) -> DataFrame:
    """Resolve each region's fossil products from its latest catalog and return their annual consumption.

    ``products`` lists the resolved products and where fallback IDs were used; ``variables`` lists their units and
    activities. A key with multiple source rows gets a null value and is flagged as ``duplicate``. Those rows are
    written to ``quarantine`` and fail the job in ``strict`` mode.
    """
    annual_df = read_feed(spark, data_dir, WORLD_CONSUMPTION, entities)
    aggregated_df = checkpoint_to_table(fossil.aggregate_products(annual_df))
    catalogs_df = read_responses(spark, data_dir, PRODUCT_CATALOG.name)
    store = Store(spark, out_dir, "world_fossil_consumption")
    products_df = store.write(
        "products", fossil.resolve_regional_products(aggregated_df, catalogs_df)
    )
    product_values_df = checkpoint_to_table(
        fossil.get_product_values(aggregated_df, products_df)
    )
    return store.publish(
        fossil.build_product_consumption(product_values_df),
        quarantine=lambda: fossil.get_duplicate_product_rows(
            annual_df, product_values_df
        ),
        variables=fossil.list_product_variables(aggregated_df, products_df),
        strict=strict,
    )


def world_vs_national_consumption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    strict: bool = False,
    entities: Entities = None,
) -> DataFrame:
    """Compare each area's annual fossil consumption with world consumption, partitioning the output by fuel.

    A duplicate national month or world year nulls the corresponding value and flags the row as ``duplicate``. The
    duplicates are written to ``quarantine`` and fail the job in ``strict`` mode. Annual totals are reconciled with
    their monthly values in ``verification``, and the outcome is logged. An empty input logs a warning.
    """
    annual_df = read_feed(spark, data_dir, WORLD_CONSUMPTION)
    national_df = read_feed(spark, data_dir, NATIONAL_CONSUMPTION, entities)
    world_df, monthly_df = run_concurrently(
        lambda: warn_if_empty(
            checkpoint_to_table(
                fossil.get_world_fossil_rows(annual_df, first_year, last_year)
            ),
            _WORLD_SIDE,
        ),
        lambda: warn_if_empty(
            fossil.aggregate_fossil_months(national_df, first_year), _NATIONAL_SIDE
        ),
    )
    store = Store(spark, out_dir, "world_vs_national_consumption")
    comparison_df = store.publish(
        fossil.compare_world_and_national(
            world_df, monthly_df, first_year, last_year
        ).withColumn("folder", slugify("fuel")),
        partition="folder",
        quarantine=lambda: fossil.get_duplicate_fossil_rows(
            world_df, national_df, monthly_df, first_year, last_year
        ),
        strict=strict,
    ).drop("folder")

    verification_df = store.write(
        "verification", fossil.verify_annual_sums(comparison_df, monthly_df)
    )
    if verification_df.filter("NOT ok").isEmpty():
        logger.info("every annual figure agrees with the sum of its months")
    else:
        logger.error(
            "some annual figures differ from the sum of their months; see %s",
            store.path("verification"),
        )
    return comparison_df


def reconcile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published annual values with the monthly sums; ``ok`` is false if either is missing."""
    return fossil.reconcile_with_published(
        *read_feeds(spark, data_dir, WORLD_CONSUMPTION, NATIONAL_CONSUMPTION)
    )


def national_share_of_world(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute each area's share of world fossil consumption and its rank, for complete years only."""
    annual_df, national_df = read_feeds(
        spark, data_dir, WORLD_CONSUMPTION, NATIONAL_CONSUMPTION
    )
    return fossil.compute_world_shares(annual_df, national_df, first_year, last_year)


def classify_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each region's products as coal, gas, oil or other by matching keywords in the product name."""
    return fossil.classify_product_families(
        read_feed(spark, data_dir, WORLD_CONSUMPTION)
    )


def product_folder_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the annual feed to ``products``, partitioned by the slugified product name.

    Returns the row count and distinct region count per slug, computed by reading the export back.
    """
    named_products_df = read_feed(spark, data_dir, WORLD_CONSUMPTION).filter(
        F.col("product_name") != ""
    )
    store = Store(spark, out_dir, "product_folder_export")
    exported_df = write_partitioned(
        named_products_df.withColumn("slug", slugify("product_name")),
        store,
        "products",
        "slug",
    )
    return exported_df.groupBy("slug").agg(
        F.count("*").alias("records"),
        F.count_distinct(fossil.REGION_COLUMN).alias("regions"),
    )
