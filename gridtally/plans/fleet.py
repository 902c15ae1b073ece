"""Unit-level and plant-level analyses of the generator inventory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.execution import checkpoint_to_table
from gridtally.functions.numbers import coalesce_zero
from gridtally.functions.periods import is_valid_period
from gridtally.operators.aggregate import count_by_key, aggregate_grouping_sets
from gridtally.operators.classify import Lookup, classify_with_default
from gridtally.operators.columns import require_columns
from gridtally.operators.filters import (
    drop_null_keys,
    filter_isin,
    filter_snapshot_month,
    filter_valid_months,
)
from gridtally.operators.joins import semi_join, salted_join
from gridtally.operators.ordering import preview_rows, sort_rows
from gridtally.operators.quality import get_rejected_rows
from gridtally.operators.versions import (
    build_scd2_history,
    filter_latest_period,
    get_latest_rows,
)
from gridtally.plans.capacity import with_capacity

UNIT_KEY = ["plantid", "unitid"]
_SNAPSHOT_KEY = ["stateid", "period"]

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Distinct counts are exact up to 2 ** 14 values, and beyond that have a standard error of 0.8%.
_SKETCH_SIZE_LOG2 = 14


def build_unit_snapshots(
    inventory: DataFrame, *attributes: str, count_versions: bool = False
) -> DataFrame:
    """Deduplicate to one row per unit and ``month``, keeping the attributes from the latest fetch."""
    valid_df = with_capacity(
        filter_valid_months(
            require_columns(inventory, [*UNIT_KEY, "fetched_at"], "the inventory")
        )
    )
    version_aggs = (
        {"versions": F.count_distinct("fetched_at")} if count_versions else {}
    )
    projected_df = valid_df.select(*UNIT_KEY, "month", "fetched_at", *attributes)
    return get_latest_rows(
        projected_df, [*UNIT_KEY, "month"], ["fetched_at"], **version_aggs
    ).drop("fetched_at")


def get_invalid_period_rows(inventory: DataFrame) -> DataFrame:
    return get_rejected_rows(inventory, invalid_period=~is_valid_period("period"))


def clean_inventory(inventory: DataFrame, technologies: Lookup) -> DataFrame:
    """Cast, classify and deduplicate the inventory by unit and month; ``versions`` counts the distinct fetches."""
    snapshots = build_unit_snapshots(
        inventory, "stateid", "technology", "capacity_mw", count_versions=True
    )
    return classify_with_default(snapshots, technologies, "technology").select(
        *UNIT_KEY,
        "month",
        F.year("month").alias("year"),
        "stateid",
        "technology",
        "category",
        "capacity_mw",
        "versions",
    )


def build_unit_history(inventory: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each unit's state, operator, technology and capacity."""
    attributes = ["stateid", "entityid", "technology", "capacity_mw"]
    return build_scd2_history(
        build_unit_snapshots(inventory, *attributes), UNIT_KEY, "month", attributes
    )


def compute_additions_and_retirements(
    inventory: DataFrame, technologies: Lookup
) -> DataFrame:
    """Compute units and capacity added or retired per state and category between consecutive December snapshots."""
    december_snapshots = build_unit_snapshots(
        filter_snapshot_month(inventory), "stateid", "technology", "capacity_mw"
    )
    units = classify_with_default(
        drop_null_keys(december_snapshots, ["stateid"]), technologies, "technology"
    )

    # Each snapshot is used twice: as the current value for its own year and as the baseline for the next year.
    exploded_df = units.withColumn("years_ago", F.explode(F.lit([0, 1])))
    year = (F.year("month") + F.col("years_ago")).alias("year")
    capacity_pairs = exploded_df.groupBy("stateid", year, "category", *UNIT_KEY).agg(
        F.max(F.when(F.col("years_ago") == 0, coalesce_zero("capacity_mw"))).alias(
            "later"
        ),
        F.max(F.when(F.col("years_ago") == 1, coalesce_zero("capacity_mw"))).alias(
            "earlier"
        ),
    )
    added_mw = F.when(F.isnull("earlier"), F.col("later"))
    retired_mw = F.when(F.isnull("later"), F.col("earlier"))
    annual_changes = capacity_pairs.groupBy("stateid", "year", "category").agg(
        F.count(added_mw).alias("added_units"),
        coalesce_zero(F.sum(added_mw)).alias("added_mw"),
        F.count(retired_mw).alias("retired_units"),
        coalesce_zero(F.sum(retired_mw)).alias("retired_mw"),
        F.count("later").alias("later"),
        F.count("earlier").alias("earlier"),
    )
    state_year_window = Window.partitionBy("stateid", "year")
    has_both_snapshots = (F.sum("later").over(state_year_window) > 0) & (
        F.sum("earlier").over(state_year_window) > 0
    )
    changed_df = annual_changes.withColumn("comparable", has_both_snapshots).filter(
        "comparable AND added_units + retired_units > 0"
    )
    return changed_df.drop("later", "earlier", "comparable")


def get_current_units(inventory: DataFrame) -> DataFrame:
    """Return the units in each state's latest snapshot, deduplicating only the candidate periods.

    A later fetch can move a unit to another state, so a state's latest raw period may be empty after
    deduplication. Only those states fall back to deduplicating the full history of their units.
    """

    def deduplicate_snapshots(
        df: DataFrame, filter_keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        attributes = ["technology", "capacity_mw"]
        snapshots = build_unit_snapshots(df, *_SNAPSHOT_KEY, *attributes).select(
            *_SNAPSHOT_KEY, *UNIT_KEY, *attributes
        )
        units = checkpoint_to_table(semi_join(snapshots, filter_keys))
        return units, checkpoint_to_table(
            filter_latest_period(
                count_by_key(units, _SNAPSHOT_KEY), ["stateid"], "period"
            )
        )

    valid_df = drop_null_keys(filter_valid_months(inventory), ["stateid"])
    candidate_keys = checkpoint_to_table(
        valid_df.groupBy("stateid").agg(F.max("period").alias("period"))
    )
    candidate_periods = [
        row.period for row in candidate_keys.select("period").distinct().collect()
    ]
    units, matched_keys = deduplicate_snapshots(
        filter_isin(inventory, "period", candidate_periods), candidate_keys
    )
    unmatched_states = candidate_keys.join(
        matched_keys, _SNAPSHOT_KEY, "left_anti"
    ).select("stateid")
    if unmatched_states.isEmpty():
        return units
    unmatched_states = checkpoint_to_table(unmatched_states)
    fallback_unit_keys = checkpoint_to_table(
        semi_join(inventory, unmatched_states).select(*UNIT_KEY).distinct()
    )
    history, latest_keys = deduplicate_snapshots(
        semi_join(inventory, fallback_unit_keys), unmatched_states
    )
    return units.unionByName(
        salted_join(history, latest_keys, _SNAPSHOT_KEY, "left_semi", sizes=latest_keys)
    )


def top_plants(inventory: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the largest plants in each state's latest snapshot, with their share of the state's capacity."""
    by_plant = get_current_units(inventory).groupBy(*_SNAPSHOT_KEY, "plantid")
    plant_totals = by_plant.agg(
        F.count("*").alias("units"),
        coalesce_zero(F.sum("capacity_mw")).alias("capacity_mw"),
    )
    state_totals = plant_totals.groupBy("stateid").agg(
        F.sum("capacity_mw").alias("total")
    )
    top_plants = preview_rows(
        plant_totals,
        ["stateid"],
        [F.round("capacity_mw", 6).desc(), "plantid"],
        top_n,
        "rank",
    )
    shares = top_plants.join(state_totals, "stateid").withColumn(
        "share", F.try_divide("capacity_mw", "total")
    )
    return shares.select(
        "stateid", "rank", "period", "plantid", "units", "capacity_mw", "share"
    )


def sort_inventory(inventory: DataFrame) -> DataFrame:
    """Add a global ``position``, ordered by period, state, descending capacity and unit, with nulls last."""
    df = with_capacity(inventory).select("period", "stateid", "capacity_mw", *UNIT_KEY)
    sort_order = [
        F.desc_nulls_last(name) if name == "capacity_mw" else F.asc_nulls_last(name)
        for name in df.columns
    ]
    return sort_rows(df, sort_order)


def estimate_size_quantiles(inventory: DataFrame, technologies: Lookup) -> DataFrame:
    """Compute approximate quantiles of unit capacity per period and category. Only sketches are shuffled."""
    units = classify_with_default(
        with_capacity(filter_valid_months(inventory)), technologies, "technology"
    )
    quantiles = F.percentile_approx(
        "capacity_mw", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    aggregated_df = units.groupBy("period", "category").agg(
        F.count("capacity_mw").alias("records"),
        *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
    )
    return aggregated_df.filter("records > 0")


def estimate_distinct_plants(inventory: DataFrame, technologies: Lookup) -> DataFrame:
    """Estimate distinct plants and operators by year and category, merging the per-group sketches for subtotals.

    A merged theta sketch depends only on the set of values, so duplicates and row order do not affect an estimate.
    """
    sketch_columns = {"plants": "plantid", "operators": "entityid"}
    classified_df = classify_with_default(
        filter_valid_months(inventory), technologies, "technology"
    )
    sketches = classified_df.groupBy("year", "category").agg(
        F.count("*").alias("records"),
        *[
            F.theta_sketch_agg(column, _SKETCH_SIZE_LOG2).alias(name)
            for name, column in sketch_columns.items()
        ],
    )
    return aggregate_grouping_sets(
        sketches,
        [["year", "category"], ["year"], ["category"], []],
        F.sum("records").alias("records"),
        *[
            F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_SIZE_LOG2)).alias(
                name
            )
            for name in sketch_columns
        ],
    )
