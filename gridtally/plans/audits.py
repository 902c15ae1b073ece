"""Data quality audits that find raw records the analyses would drop, zero-fill or double-count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.execution import checkpoint_to_table
from gridtally.functions.numbers import is_close, finite, to_number
from gridtally.functions.periods import month_index
from gridtally.functions.text import strip_text
from gridtally.operators.aggregate import count_by_key, get_last_non_null, period_extent
from gridtally.operators.columns import coalesce_columns, union_batches
from gridtally.operators.filters import (
    drop_null_keys,
    filter_equals,
    filter_leaf_series,
    filter_valid_months,
)
from gridtally.operators.joins import semi_join
from gridtally.operators.quality import (
    TOLERANCE,
    find_duplicate_keys,
    profile_table,
    audit_units,
)
from gridtally.operators.timeseries import count_records_by_month
from gridtally.plans.generation import filter_all_sector_rows
from gridtally.taxonomy import (
    ALL_SECTORS,
    CAPACITY_COLUMNS,
    CONSUMPTION_ACTIVITY,
    QUADRILLION_BTU,
)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and per-column null counts of each table."""
    return _union_named_tables(
        "table_name", **{name: profile_table(df) for name, df in tables.items()}
    )


def audit_label_usage(
    generation_df: DataFrame,
    inventory_df: DataFrame,
    published_df: DataFrame,
    labels_df: DataFrame,
) -> DataFrame:
    """Count the records and entities for each label. Unmapped labels have a null ``category``."""
    combined_df = _union_named_tables(
        "feed",
        generation=generation_df.selectExpr(
            "fueltypeid AS label", "location AS entity"
        ),
        technology=inventory_df.selectExpr("technology AS label", "stateid AS entity"),
        description=published_df.select(
            strip_text("description").alias("label"), F.col("area").alias("entity")
        ),
    )
    entity_counts_df = count_by_key(
        drop_null_keys(combined_df, ["label"]), ["feed", "label", "entity"]
    )
    usage_df = entity_counts_df.groupBy("feed", "label").agg(
        F.sum("records").alias("records"), F.count("entity").alias("entities")
    )
    return usage_df.join(labels_df, ["feed", "label"], "left").select(
        "feed", "label", "category", "records", "entities"
    )


def audit_consumption_units(national_df: DataFrame, world_df: DataFrame) -> DataFrame:
    """Report the units used by each series in the national and world consumption feeds."""
    combined_df = _union_named_tables(
        "feed",
        national=national_df.selectExpr("area AS region", "msn AS series", "unit"),
        world=world_df.selectExpr(
            "country_region_name AS region",
            "product_name AS series",
            "activity_name AS activity",
            "unit",
        ),
    )
    return audit_units(combined_df, ["feed", "region", "series", "activity"])


def find_unparseable_measures(
    generation_df: DataFrame,
    inventory_df: DataFrame,
    published_df: DataFrame,
    national_df: DataFrame,
    world_df: DataFrame,
) -> DataFrame:
    """Return each non-numeric measure value with its count and its fraction of the table's rows."""
    raw_df = _union_named_tables(
        "table_name",
        monthly_generation=generation_df.selectExpr("generation AS raw_text"),
        plant_inventory=coalesce_columns(
            inventory_df, CAPACITY_COLUMNS, "raw_text"
        ).select("raw_text"),
        monthly_capacity=published_df.selectExpr("value AS raw_text"),
        national_consumption=national_df.selectExpr("value AS raw_text"),
        world_consumption=world_df.selectExpr("value AS raw_text"),
    )
    invalid_df = count_by_key(
        raw_df.filter(F.isnotnull("raw_text") & to_number("raw_text").isNull()),
        raw_df.columns,
    )
    row_counts_df = F.broadcast(
        raw_df.groupBy("table_name").count()
    )  # One row per table, so safe to broadcast
    return invalid_df.join(row_counts_df, "table_name").select(
        *invalid_df.columns, F.expr("records / count AS fraction")
    )


def audit_duplicate_keys(
    national_df: DataFrame, world_df: DataFrame, breakdown_df: DataFrame
) -> DataFrame:
    """The keys that occur more than once in the three feeds that should have one value per cell."""
    consumption_df = filter_equals(
        filter_equals(world_df, "activity_id", CONSUMPTION_ACTIVITY),
        "unit",
        QUADRILLION_BTU,
    )
    leaf_df = filter_leaf_series(breakdown_df)
    feeds = {
        "national_consumption": national_df.select(
            "area", "period", "msn", to_number("value")
        ),
        "world_consumption": consumption_df.select(
            "country_region_id", "period", "product_name", to_number("value")
        ),
        "capacity_breakdown": leaf_df.select(
            "entity", F.col("date").cast("string"), "series", finite("capacity_gw")
        ),
    }
    keys = ["entity", "period", "series"]
    combined_df = _union_named_tables(
        "table_name", **{name: df.toDF(*keys, "value") for name, df in feeds.items()}
    )
    return find_duplicate_keys(
        drop_null_keys(combined_df, ["series"]), ["table_name", *keys], "value"
    )


def audit_series_coverage(
    generation_df: DataFrame, inventory_df: DataFrame, national_df: DataFrame
) -> DataFrame:
    """Return each series' month range and how many months it lags behind the latest month in its table."""
    combined_df = _union_named_tables(
        "table_name",
        monthly_generation=filter_all_sector_rows(generation_df).selectExpr(
            "location AS entity", "fueltypeid AS series", "period"
        ),
        plant_inventory=inventory_df.selectExpr(
            "stateid AS entity", "technology AS series", "period"
        ),
        national_consumption=national_df.selectExpr(
            "area AS entity", "msn AS series", "period"
        ),
    )
    series_keys = ["table_name", "entity", "series"]
    monthly_counts_df = count_records_by_month(
        filter_valid_months(drop_null_keys(combined_df, series_keys)), series_keys
    )
    ranges_df = checkpoint_to_table(
        period_extent(monthly_counts_df, series_keys, "month")
    )
    # One row per table, so safe to broadcast
    latest_month_df = F.broadcast(
        ranges_df.groupBy("table_name").agg(F.max("last_month").alias("newest"))
    )
    months_behind = month_index("newest") - month_index("last_month")
    return ranges_df.join(latest_month_df, "table_name").select(
        *ranges_df.columns, months_behind.alias("months_behind")
    )


def find_sector_mismatches(generation_df: DataFrame) -> DataFrame:
    """Find the locations, months and fuels whose latest sector values do not sum to the all-sector total."""
    keys = ["location", "period", "fueltypeid"]
    is_total = F.col("sectorid") == ALL_SECTORS
    valid_df = drop_null_keys(filter_valid_months(generation_df), keys).withColumn(
        "value", to_number("generation")
    )
    # At most one row per calendar month, so safe to broadcast
    sector_periods_df = F.broadcast(
        valid_df.filter(~is_total).select("period").distinct()
    )
    comparable_df = semi_join(valid_df, sector_periods_df)
    latest_df = drop_null_keys(
        get_last_non_null(comparable_df, [*keys, "sectorid"], "fetched_at", "value"),
        ["value"],
    )
    totals_df = latest_df.groupBy(*keys).agg(
        F.max(F.when(is_total, F.col("value"))).alias("published"),
        F.sum(F.when(~is_total, F.col("value"))).alias("sector_sum"),
        F.count_if(~is_total).cast("int").alias("sectors"),
    )
    return drop_null_keys(totals_df, ["published", "sector_sum"]).filter(
        ~is_close("published", "sector_sum", TOLERANCE)
    )


def _union_named_tables(name_column: str, **tables: DataFrame) -> DataFrame:
    """Union the tables, prepending a ``name_column`` that identifies each row's source table."""
    return union_batches(
        *[df.select(F.lit(name).alias(name_column), "*") for name, df in tables.items()]
    )
