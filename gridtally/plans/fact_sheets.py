"""Summarise analysis results into fact sheets with one row per analysis and entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.columns import union_batches
from gridtally.operators.filters import drop_null_keys
from gridtally.operators.versions import get_latest_rows
from gridtally.plans.fossil import REGION_COLUMN


def summarise_analyses(**analyses: DataFrame) -> DataFrame:
    """Return the first and last ``year`` with data per analysis and entity, and the last year's ``total`` and ``leader``.

    Each analysis must have the columns entity, year, category and measure, in that order. The leader is the category
    with the largest measure, rounded to six decimals. Ties are broken by category in ascending order.
    """
    combined_df = union_batches(
        *[
            df.toDF("entity", "year", "category", "measure").withColumn(
                "analysis", F.lit(name)
            )
            for name, df in analyses.items()
        ]
    )
    top_category = F.min(F.struct(-F.round("measure", 6), "category"))["category"]
    grouped = drop_null_keys(combined_df, ["measure"]).groupBy(
        "analysis", "entity", "year"
    )
    totals_df = grouped.agg(
        F.sum("measure").alias("total"), top_category.alias("leader")
    )
    return get_latest_rows(
        totals_df, ["analysis", "entity"], ["year"], first_year=F.min("year")
    )


def build_entity_name_lookup(world_df: DataFrame) -> DataFrame:
    """Map each ``entity`` code in the annual fuel feed to its ``name``, taking the first in sort order if there are several."""
    return world_df.groupBy(F.col(REGION_COLUMN).alias("entity")).agg(
        F.min("country_region_name").alias("name")
    )


def fill_missing_names(summaries_df: DataFrame) -> DataFrame:
    """Select the final fact sheet columns, falling back to ``entity`` where ``name`` is null."""
    entity_name = F.coalesce("name", "entity").alias("entity_name")
    last_year = F.col("year").alias("last_year")
    return summaries_df.select(
        "analysis", "entity", entity_name, "first_year", last_year, "total", "leader"
    )


def find_unmatched_entities(
    requested_df: DataFrame, fact_sheets_df: DataFrame
) -> DataFrame:
    """Return the requested entities that match no fact sheet by code or name."""
    known_entities_df = fact_sheets_df.select(
        F.explode(F.array("entity", "entity_name")).alias("entity")
    )
    return requested_df.join(known_entities_df, "entity", "left_anti")
