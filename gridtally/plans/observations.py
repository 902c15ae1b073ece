"""Normalize four feeds to a common long-format schema: ``feed, entity, period, category, value, unit``.

The ``normalize_*`` functions keep every row. Invalid or out-of-scope rows have a null in the affected column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.base import map_values
from gridtally.functions.numbers import finite, to_number
from gridtally.functions.periods import parse_period
from gridtally.functions.units import convert_units
from gridtally.operators.classify import Lookup, classify_with_default
from gridtally.operators.columns import union_batches
from gridtally.operators.filters import drop_null_keys
from gridtally.plans.capacity import with_capacity
from gridtally.taxonomy import ALL_SECTORS, FOSSIL_CATEGORIES

_OBSERVATION_KEY = ["feed", "entity", "period", "category"]


def normalize_generation(monthly: DataFrame, fuels: Lookup) -> DataFrame:
    return _to_common_schema(
        classify_with_default(monthly, fuels, "fueltypeid", default=None),
        "generation",
        "GWh",
        entity=F.col("location"),
        period=parse_period("period"),
        value=F.when(F.col("sectorid") == ALL_SECTORS, to_number("generation")),
    )


def normalize_inventory(inventory: DataFrame, technologies: Lookup) -> DataFrame:
    return _to_common_schema(
        classify_with_default(
            with_capacity(inventory), technologies, "technology", default=None
        ),
        "capacity",
        "GW",
        entity=F.col("stateid"),
        period=parse_period("period"),
        value=convert_units("capacity_mw", "MW", "GW"),
    )


def normalize_consumption(national: DataFrame) -> DataFrame:
    return _to_common_schema(
        national,
        "consumption",
        "QBTU",
        entity=F.col("area"),
        period=parse_period("period"),
        category=map_values("msn", FOSSIL_CATEGORIES),
        value=convert_units(to_number("value"), "TBTU", "QBTU"),
    )


def normalize_breakdown(breakdown: DataFrame) -> DataFrame:
    return _to_common_schema(
        breakdown,
        "published_capacity",
        "GW",
        period=parse_period(F.col("date").cast("string"), "annual"),
        category=F.col("series"),
        value=F.when(~F.col("is_aggregate_series"), finite("capacity_gw")),
    )


def aggregate_observations(normalized_df: DataFrame) -> DataFrame:
    """Sum the valid rows, duplicates included, to one observation per key, with the row count in ``records``."""
    # Filter out null values after aggregating, because filtering first would parse every number twice.
    grouped = drop_null_keys(normalized_df, _OBSERVATION_KEY).groupBy(
        *_OBSERVATION_KEY, "unit"
    )
    sums = grouped.agg(F.sum("value").alias("value"), F.count("value").alias("records"))
    return sums.filter("records > 0").select(*normalized_df.columns, "records")


def reconcile_row_counts(
    normalized_df: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count each feed's input ``rows``, those included in the observations (``kept``) and those dropped (``lost``)."""
    counts = union_batches(
        normalized_df.select("feed", F.lit(1).alias("read")),
        observations.select("feed", "records"),
    )
    totals = counts.groupBy("feed").agg(
        F.count("read").alias("rows"), F.zeroifnull(F.sum("records")).alias("kept")
    )
    return totals.withColumn("lost", F.col("rows") - F.col("kept"))


def _to_common_schema(
    df: DataFrame, feed: str, unit: str, **column_exprs: Column
) -> DataFrame:
    """Project a feed to the common schema, using ``column_exprs`` for columns that must be added or replaced."""
    return df.withColumns(
        {"feed": F.lit(feed), "unit": F.lit(unit), **column_exprs}
    ).select(*_OBSERVATION_KEY, "value", "unit")
