"""Data quality audits of the raw feeds, reporting what the analyses would otherwise silently drop or set to zero."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtally.execution import run_concurrently
from gridtally.operators.columns import union_batches
from gridtally.plans import audits, observations
from gridtally.sinks.store import Store
from gridtally.sources.feeds import (
    CAPACITY_BREAKDOWN,
    COUNTRY_ENERGY,
    MONTHLY_CAPACITY,
    MONTHLY_GENERATION,
    NATIONAL_CONSUMPTION,
    PLANT_INVENTORY,
    WORLD_CONSUMPTION,
    read_as_stored,
    read_feed,
    read_feeds,
    read_generation,
    read_inventory,
    read_label_table,
)

RECORD_FEEDS = (
    PLANT_INVENTORY,
    MONTHLY_GENERATION,
    MONTHLY_CAPACITY,
    COUNTRY_ENERGY,
    CAPACITY_BREAKDOWN,
    NATIONAL_CONSUMPTION,
    WORLD_CONSUMPTION,
)


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row counts, columns and null counts of the seven record feeds, exactly as they are stored."""
    tables = run_concurrently(
        *[partial(read_as_stored, spark, data_dir, feed) for feed in RECORD_FEEDS]
    )
    return audits.profile_tables(
        {feed.name: table for feed, table in zip(RECORD_FEEDS, tables)}
    )


def label_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every fuel code, technology and description in the feeds. The analyses drop those without a category."""
    feeds = read_feeds(
        spark, data_dir, MONTHLY_GENERATION, PLANT_INVENTORY, MONTHLY_CAPACITY
    )
    return audits.audit_label_usage(*feeds, read_label_table(spark, data_dir))


def unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the combinations of region, series, activity and unit in the consumption feeds, flagging mixed units."""
    return audits.audit_consumption_units(
        *read_feeds(spark, data_dir, NATIONAL_CONSUMPTION, WORLD_CONSUMPTION)
    )


def number_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the measure strings that fail to parse, which the analyses treat as zero or missing."""
    feeds = (
        MONTHLY_GENERATION,
        PLANT_INVENTORY,
        MONTHLY_CAPACITY,
        NATIONAL_CONSUMPTION,
        WORLD_CONSUMPTION,
    )
    return audits.find_unparseable_measures(*read_feeds(spark, data_dir, *feeds))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that would break a pivot, distinguishing identical values from conflicting ones."""
    feeds = read_feeds(
        spark, data_dir, NATIONAL_CONSUMPTION, WORLD_CONSUMPTION, CAPACITY_BREAKDOWN
    )
    return audits.audit_duplicate_keys(*feeds)


def period_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first and last month of each series in the three monthly feeds, and its lag behind its feed."""
    feeds = read_feeds(
        spark, data_dir, MONTHLY_GENERATION, PLANT_INVENTORY, NATIONAL_CONSUMPTION
    )
    return audits.audit_series_coverage(*feeds)


def sector_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which generation summed across sectors does not match the published all-sector total."""
    return audits.find_sector_mismatches(read_feed(spark, data_dir, MONTHLY_GENERATION))


def canonical_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine generation, unit capacity, consumption and published capacity into one long-format table with units.

    The stored table also has a ``records`` column with the source row count for each value. The ``losses`` table
    reports how many rows were dropped from each feed.
    """
    (monthly, fuels), (inventory, technologies) = read_generation(
        spark, data_dir
    ), read_inventory(spark, data_dir)
    national, breakdown = read_feeds(
        spark, data_dir, NATIONAL_CONSUMPTION, CAPACITY_BREAKDOWN
    )
    normalized_df = union_batches(
        observations.normalize_generation(monthly, fuels),
        observations.normalize_inventory(inventory, technologies),
        observations.normalize_consumption(national),
        observations.normalize_breakdown(breakdown),
    )
    store = Store(spark, out_dir, "canonical_observations")
    aggregated_df = store.publish(observations.aggregate_observations(normalized_df))
    store.write(
        "losses", observations.reconcile_row_counts(normalized_df, aggregated_df)
    )
    return aggregated_df.drop("records")
