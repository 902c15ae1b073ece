"""Jobs for installed capacity by category, based on the generating unit inventory and the two published tables."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.execution import run_concurrently
from gridtally.operators.ordering import rank_categories
from gridtally.plans import capacity, capacity_exports
from gridtally.plans.capacity import FIRST_PUBLISHED_YEAR, FIRST_SNAPSHOT, LAST_SNAPSHOT
from gridtally.plans.capacity_exports import BREAKDOWN_LAYOUT, MONTHLY_LAYOUT
from gridtally.sinks.store import QUARANTINE, RESULT, Store
from gridtally.sources.feeds import (
    CAPACITY_BREAKDOWN,
    MONTHLY_CAPACITY,
    PLANT_INVENTORY,
    Entities,
    get_feed_fingerprint,
    read_feed,
    read_generation,
    read_inventory,
    read_labels,
    read_published_capacity,
    warn_if_empty,
)
from gridtally.sources.landed import read_csv_files


def capacity_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_SNAPSHOT,
    last_year: int = LAST_SNAPSHOT,
    national_area: str | None = None,
    entities: Entities = None,
) -> DataFrame:
    """Compute each state's annual capacity shares from the December snapshots of its generating units.

    Unmapped technologies are excluded from the total, and years without a positive total are dropped. Either
    name of the capacity column is accepted; a ``SchemaError`` is raised if that column or ``technology`` is
    missing. The ``latest_ranking`` output ranks the categories in each state's latest year. If ``national_area``
    is set (e.g. ``US``), all states are aggregated under that name.
    """
    inventory, technology_labels = read_inventory(spark, data_dir, entities)
    inventory = capacity.assign_single_area(
        warn_if_empty(inventory, PLANT_INVENTORY.name), national_area
    )
    store = Store(spark, out_dir, "capacity_shares")
    shares = store.publish(
        capacity.compute_december_shares(
            inventory, technology_labels, first_year, last_year
        )
    )
    store.write("latest_ranking", rank_categories(shares, "stateid", "share"))
    return shares


def capacity_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_SNAPSHOT,
    last_year: int = LAST_SNAPSHOT,
    national_area: str | None = None,
    entities: Entities = None,
) -> DataFrame:
    """Compute each state's December capacity in GW by category.

    ``active`` flags categories with positive capacity in any year. Unlike ``capacity_shares``, this job keeps
    years with a total of 0. Input validation, ``latest_ranking`` and ``national_area`` work the same way.
    """
    inventory, technology_labels = read_inventory(spark, data_dir, entities)
    inventory = capacity.assign_single_area(
        warn_if_empty(inventory, PLANT_INVENTORY.name), national_area
    )
    store = Store(spark, out_dir, "capacity_totals")
    totals = store.publish(
        capacity.compute_december_totals(
            inventory, technology_labels, first_year, last_year
        )
    )
    store.write("latest_ranking", rank_categories(totals, "stateid", "gw"))
    return totals


def classify_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly capacity by state and category, keeping unmapped technologies as ``Other``."""
    return capacity.aggregate_monthly_capacity(*read_inventory(spark, data_dir))


def capacity_shares_last_observed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_PUBLISHED_YEAR,
    folder: str | None = None,
    entities: Entities = None,
) -> DataFrame:
    """Compute each area's annual capacity shares from the last published value per series and year.

    Total series and unavailable values are filtered out first. The ``series_found`` output lists the series
    descriptions and their year ranges, and ``latest_ranking`` ranks the categories in each area's latest year.
    If ``folder`` is set, its CSV exports (one subfolder per area) are read instead of the published table.
    """
    if folder is None:
        published, description_labels = read_published_capacity(
            spark, data_dir, entities
        )
    else:
        files = read_csv_files(
            spark, data_dir, MONTHLY_CAPACITY.name, MONTHLY_LAYOUT, folder, entities
        )
        published = capacity_exports.parse_monthly_exports(files)
        description_labels = read_labels(spark, data_dir, "description")
    warn_if_empty(published, MONTHLY_CAPACITY.name)
    store = Store(spark, out_dir, "capacity_shares_last_observed")
    shares = store.publish(
        capacity.compute_year_end_shares(published, description_labels, first_year),
        series_found=capacity.list_published_series(published),
    )
    store.write("latest_ranking", rank_categories(shares, "area", "share"))
    return shares


def last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null GW value per year of each published series, including totals and unmapped series."""
    return capacity.get_year_end_values(read_feed(spark, data_dir, MONTHLY_CAPACITY))


def merge_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum published year-end capacity in GW by area and category, combining series such as wood and waste."""
    return capacity.aggregate_year_end_capacity(
        *read_published_capacity(spark, data_dir)
    )


def world_capacity_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_PUBLISHED_YEAR,
    strict: bool = False,
    entities: Entities = None,
) -> DataFrame:
    """Return the published capacity shares for the world and each entity as fractions, without renormalising.

    Missing values stay null. A key with multiple rows gets a null value and is flagged ``duplicate``, and its
    rows are written to ``quarantine``. In ``strict`` mode, duplicate keys fail the job.
    """
    breakdown = read_feed(spark, data_dir, CAPACITY_BREAKDOWN, entities)
    return Store(spark, out_dir, "world_capacity_shares").publish(
        capacity.get_breakdown_shares(breakdown, first_year),
        quarantine=lambda: capacity.get_duplicate_breakdown_rows(breakdown, first_year),
        strict=strict,
    )


def world_capacity_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_PUBLISHED_YEAR,
    strict: bool = False,
    entities: Entities = None,
) -> DataFrame:
    """Return the published capacity in GW for the world and each entity.

    Missing values, duplicate keys and ``strict`` mode are handled as in ``world_capacity_shares``.
    """
    breakdown = read_feed(spark, data_dir, CAPACITY_BREAKDOWN, entities)
    return Store(spark, out_dir, "world_capacity_totals").publish(
        capacity.get_breakdown_totals(breakdown, first_year),
        quarantine=lambda: capacity.get_duplicate_breakdown_rows(breakdown, first_year),
        strict=strict,
    )


def pivot_unique(
    spark: SparkSession, data_dir: str, *, first_year: int = FIRST_PUBLISHED_YEAR
) -> DataFrame:
    """Pivot the published capacity breakdown to a year-by-series table in GW. Duplicate keys yield null, not a sum."""
    return capacity.pivot_breakdown(
        read_feed(spark, data_dir, CAPACITY_BREAKDOWN), first_year
    )


def capacity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capacity factors by area and category from annual generation and December capacity."""
    return capacity.capacity_factors(
        *read_generation(spark, data_dir), *read_inventory(spark, data_dir)
    )


def capacity_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare capacity summed from the December unit snapshots with the published year-end capacity."""
    return capacity.compare_capacity_sources(
        *read_inventory(spark, data_dir), *read_published_capacity(spark, data_dir)
    )


def capacity_breakdown_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Load breakdown exports into one typed table, tolerating differences in header case, order and completeness.

    Only new rows are appended, so reloading a file is idempotent. Files missing a key column and rows without
    a year are written to ``quarantine``. If ``folder`` is set, it is read instead of the landed files.
    """
    files = read_csv_files(
        spark, data_dir, CAPACITY_BREAKDOWN.name, BREAKDOWN_LAYOUT, folder
    )
    parsed_rows = capacity_exports.parse_breakdown_exports(files)
    store = Store(spark, out_dir, "capacity_breakdown_csv_load")
    run_concurrently(
        lambda: store.append_new(RESULT, parsed_rows, ["file_id", "line_number"]),
        lambda: store.write(QUARANTINE, capacity_exports.get_breakdown_rejects(files)),
    )
    return store.read(RESULT, parsed_rows.schema)


def monthly_capacity_csv_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Upsert newly landed monthly capacity exports into a stored copy of the published table.

    The published table is merged into the copy whenever its files change. The latest export takes precedence for
    each key, so the merge is idempotent and order-independent. Rejected files and rows are written to
    ``quarantine``. If ``folder`` is set, it is read instead of the landed files.
    """
    files = read_csv_files(
        spark, data_dir, MONTHLY_CAPACITY.name, MONTHLY_LAYOUT, folder
    )
    store = Store(spark, out_dir, "monthly_capacity_csv_merge")
    updates = capacity_exports.normalize_versions(
        capacity_exports.parse_monthly_exports(files)
    )
    merge_key = capacity_exports.RECORD_KEY
    resolve_conflicts = capacity_exports.current_figures
    with store.absorbing(
        RESULT, get_feed_fingerprint(spark, data_dir, MONTHLY_CAPACITY)
    ) as feed_changed:
        if feed_changed:
            published = read_feed(spark, data_dir, MONTHLY_CAPACITY)
            updates = updates.unionByName(
                capacity_exports.normalize_versions(published)
            )
        merged, _ = run_concurrently(
            lambda: store.upsert(
                RESULT, updates, merge_key, "year", resolve=resolve_conflicts
            ),
            lambda: store.write(
                QUARANTINE, capacity_exports.get_monthly_rejects(files)
            ),
        )
    return merged.drop("landed_at", "year")
