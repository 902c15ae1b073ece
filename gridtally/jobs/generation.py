"""Jobs that process the monthly generation feed. See ``plans.generation`` for the aggregation rules."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.models.balancing import balance_generation
from gridtally.operators import ordering
from gridtally.plans import generation
from gridtally.sinks.store import Store
from gridtally.sources.feeds import (
    MONTHLY_GENERATION,
    Entities,
    read_generation,
    warn_if_empty,
)


def generation_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    entities: Entities = None
) -> DataFrame:
    """Compute each location's annual generation by category and each category's share of the annual total.

    Categories that a location never reports are filled with 0; missing values in reported categories stay null.
    Partial years are included. Rows with an unparseable year are written to ``quarantine``, and ``latest_ranking``
    ranks the categories in each location's latest year.
    """
    monthly_df, fuels_df = read_generation(spark, data_dir, entities)
    warn_if_empty(monthly_df, MONTHLY_GENERATION.name)
    store = Store(spark, out_dir, "generation_shares")
    shares_df = store.publish(
        generation.compute_annual_shares(monthly_df, fuels_df),
        quarantine=generation.get_invalid_year_rows(monthly_df),
    )
    store.write(
        "latest_ranking", ordering.rank_categories(shares_df, "location", "share")
    )
    return shares_df


def generation_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    entities: Entities = None
) -> DataFrame:
    """Compute each location's annual generation by category, labeled with the source unit and not converted.

    Zero filling, nulls, ``quarantine`` and ``latest_ranking`` are handled as in ``generation_shares``.
    """
    monthly_df, fuels_df = read_generation(spark, data_dir, entities)
    warn_if_empty(monthly_df, MONTHLY_GENERATION.name)
    store = Store(spark, out_dir, "generation_totals")
    totals_df = store.publish(
        generation.compute_annual_totals(monthly_df, fuels_df),
        quarantine=generation.get_invalid_year_rows(monthly_df),
    )
    store.write(
        "latest_ranking",
        ordering.rank_categories(totals_df, "location", "value", decimals=6),
    )
    return totals_df


def generation_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot generation to one row per location, sector and year, with a column per category and a row total."""
    return generation.pivot_generation(*read_generation(spark, data_dir))


def rank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fuel categories by descending generation in each location's latest year, even if it is a partial year."""
    return generation.latest_ranking(*read_generation(spark, data_dir))


def generation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate generation by location, year and category, with subtotals and a grand total."""
    return generation.rollup_generation(*read_generation(spark, data_dir))


def trailing_twelve_month_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's rolling 12-month fuel mix, which removes seasonality and partial-year effects."""
    return generation.compute_rolling_mix(*read_generation(spark, data_dir))


def generation_balancing(
    spark: SparkSession, data_dir: str, *, sweeps: int = 20
) -> DataFrame:
    """Scale monthly generation by category to match the published totals while preserving the annual mix."""
    return balance_generation(*read_generation(spark, data_dir), sweeps)
