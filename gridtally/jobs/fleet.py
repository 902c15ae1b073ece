"""Unit- and plant-level jobs. When a unit's month was fetched more than once, the latest fetch is used."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.execution import checkpoint_to_table
from gridtally.functions.base import any_of
from gridtally.models import technology
from gridtally.plans import fleet
from gridtally.sinks.store import QUARANTINE, RESULT, Store
from gridtally.sources.feeds import PLANT_INVENTORY, read_feed, read_inventory


def inventory_store_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Build a typed, deduplicated and classified inventory table, partitioned by year.

    If ``years`` is set, only those partitions are rebuilt. Rows with an invalid period are written to ``quarantine``.
    """
    inventory_df, technologies_df = read_inventory(spark, data_dir)
    store = Store(spark, out_dir, "inventory_store_build")
    invalid_period_df = fleet.get_invalid_period_rows(inventory_df)
    if years is None:
        return store.publish(
            fleet.clean_inventory(inventory_df, technologies_df),
            partition="year",
            quarantine=invalid_period_df,
        )
    filtered_df = inventory_df.filter(
        any_of(F.col("period").startswith(f"{year}-") for year in years)
    )
    store.write(QUARANTINE, invalid_period_df)
    return store.replace_partitions(
        RESULT, fleet.clean_inventory(filtered_df, technologies_df), "year", years
    )


def unit_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each unit's state, operator, technology and capacity from the snapshots.

    A version is valid from ``valid_from`` until the next one starts. Reverting to earlier values creates a new version.
    """
    history_df = fleet.build_unit_history(read_feed(spark, data_dir, PLANT_INVENTORY))
    return Store(spark, out_dir, "unit_history").publish(history_df)


def fleet_additions_retirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capacity additions and retirements by state and category between consecutive December snapshots.

    A converted unit counts as a retirement in its old category and an addition in its new one. Comparisons are
    skipped when either December snapshot is missing.
    """
    return fleet.compute_additions_and_retirements(*read_inventory(spark, data_dir))


def latest_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units in each state's latest snapshot, with their technology and capacity."""
    return fleet.get_current_units(read_feed(spark, data_dir, PLANT_INVENTORY))


def top_plants(spark: SparkSession, data_dir: str, *, plants: int = 10) -> DataFrame:
    """Return the largest plants in each state's latest snapshot, with their share of the state's capacity."""
    return fleet.top_plants(read_feed(spark, data_dir, PLANT_INVENTORY), plants)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to the inventory, ordered by period, state and descending capacity, nulls last."""
    return fleet.sort_inventory(read_feed(spark, data_dir, PLANT_INVENTORY))


def unit_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of unit capacity by snapshot and category."""
    return fleet.estimate_size_quantiles(*read_inventory(spark, data_dir))


def distinct_plants_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct plant and operator counts by year and category, with subtotals that avoid double counting."""
    return fleet.estimate_distinct_plants(*read_inventory(spark, data_dir))


def technology_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Predict each unit's fuel category from its other attributes, to cover units with no listed technology.

    The learned rules are saved to the ``model`` table; pass its path as ``model`` to skip training.
    The ``accuracy`` table scores the predictions on the holdout plants.
    """
    features_df = checkpoint_to_table(
        technology.build_unit_features(*read_inventory(spark, data_dir))
    )
    store = Store(spark, out_dir, "technology_classifier")
    if model is None:
        rules_df = store.write("model", technology.learn_rules(features_df))
    else:
        rules_df = spark.read.schema(technology.RULES_SCHEMA).parquet(model)
    predictions_df = store.publish(technology.predict(features_df, rules_df))
    store.write("accuracy", technology.compute_holdout_accuracy(predictions_df))
    return predictions_df
