"""Job that builds a summary fact sheet for each entity from five analyses."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gridtally.execution import checkpoint_to_table
from gridtally.operators.columns import union_batches
from gridtally.operators.filters import filter_by_entities
from gridtally.plans import capacity, countries, fact_sheets, fossil, generation
from gridtally.sinks.store import Store
from gridtally.sources import feeds
from gridtally.sources.api_requests import PRODUCT_CATALOG
from gridtally.sources.feeds import (
    Entities,
    read_feeds,
    read_generation,
    read_inventory,
)
from gridtally.sources.landed import read_responses

logger = logging.getLogger(__name__)


def entity_fact_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    entities: Entities = None,
) -> DataFrame:
    """Summarise five analyses per entity: the years covered, and the total and top fuel of the latest year.

    ``entities`` filters by code or name, so only matching rows are read. The code-to-name lookup comes from the
    annual fuel feed. Requested entities with no data are logged and written to ``unknown``.
    """
    world_consumption, country_energy, breakdown = read_feeds(
        spark,
        data_dir,
        feeds.WORLD_CONSUMPTION,
        feeds.COUNTRY_ENERGY,
        feeds.CAPACITY_BREAKDOWN,
    )
    name_lookup = checkpoint_to_table(
        filter_by_entities(
            fact_sheets.build_entity_name_lookup(world_consumption),
            ["entity", "name"],
            entities,
        )
    )
    entity_codes = (
        None
        if entities is None
        else [*entities, *(row.entity for row in name_lookup.collect())]
    )

    product_aggregates = checkpoint_to_table(
        fossil.aggregate_products(
            filter_by_entities(world_consumption, [fossil.REGION_COLUMN], entity_codes)
        )
    )
    products = fossil.resolve_regional_products(
        product_aggregates, read_responses(spark, data_dir, PRODUCT_CATALOG.name)
    )
    consumption_df = fossil.build_product_consumption(
        fossil.get_product_values(product_aggregates, products)
    )
    generation_df = generation.compute_annual_shares(
        *read_generation(spark, data_dir, entity_codes)
    )
    capacity_df = capacity.compute_december_totals(
        *read_inventory(spark, data_dir, entity_codes)
    )
    summaries_by_code = fact_sheets.summarise_analyses(
        generation_totals=generation_df.select("location", "year", "category", "value"),
        capacity_totals=capacity_df.select("stateid", "year", "category", "gw"),
        world_fossil_consumption=consumption_df.select(
            fossil.REGION_COLUMN, "year", "product", "qbtu"
        ),
    )
    world_generation_df = countries.generation_totals(
        filter_by_entities(country_energy, ["country"], entities)
    )
    world_capacity_df = capacity.get_breakdown_totals(
        filter_by_entities(breakdown, ["entity"], entities)
    )
    summaries_by_name = fact_sheets.summarise_analyses(
        world_generation_totals=world_generation_df.select(
            "country", "year", "category", "twh"
        ),
        world_capacity_totals=world_capacity_df.select(
            "entity", "year", "category", "gw"
        ),
    )

    store = Store(spark, out_dir, "entity_fact_sheets")
    fact_sheets_df = store.publish(
        fact_sheets.fill_missing_names(
            union_batches(
                summaries_by_code.join(name_lookup, "entity", "left"), summaries_by_name
            )
        )
    )
    requested_entities = spark.createDataFrame(
        [(entity,) for entity in entities or ()], "entity string"
    )
    if unmatched_rows := store.write(
        "unknown",
        fact_sheets.find_unmatched_entities(requested_entities, fact_sheets_df),
    ).collect():
        logger.warning(
            "no feed has figures for %s", sorted(row.entity for row in unmatched_rows)
        )
    return fact_sheets_df
