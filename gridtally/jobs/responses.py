"""Jobs that parse recorded API responses into tables. See ``sources.pages`` for the definition of a scan."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtally.execution import checkpoint_to_table
from gridtally.operators.filters import filter_isin
from gridtally.operators.joins import salted_join
from gridtally.operators.ordering import rank_categories
from gridtally.plans import capacity, generation, refetches, responses
from gridtally.sinks.store import QUARANTINE, RESULT, Store
from gridtally.sources.api_requests import (
    CONSUMPTION,
    CSV_ROUTE,
    GENERATION,
    INTERNATIONAL,
    INVENTORY,
)
from gridtally.sources.csv_documents import (
    split_documents_into_blocks,
    get_rejected_documents,
)
from gridtally.sources.envelopes import get_rejected_responses
from gridtally.sources.feeds import INTERNATIONAL_RESPONSES, read_labels, warn_if_empty
from gridtally.sources.landed import read_responses
from gridtally.sources.pages import Scans, assemble_scans, filter_paged_responses


def generation_paged_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse the paginated responses of the generation feed into typed records, keeping only complete scans.

    Each run overwrites the table, so reruns do not create duplicates. Failed scans are written to ``quarantine``
    with the failure reason; in ``strict`` mode any failed scan fails the job.
    """
    scans = _load_generation_scans(spark, data_dir)
    store = Store(spark, out_dir, "generation_paged_load")
    return store.publish(
        responses.parse_generation_records(scans),
        quarantine=scans.failures(),
        strict=strict,
    )


def generation_shares_from_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Compute each location's annual fuel mix end to end from raw paginated responses.

    Only the latest complete scan of each area is used. Failed scans are written to ``quarantine``; in ``strict``
    mode any failed scan fails the job. The ``latest_ranking`` table ranks the categories of each location's
    latest year.
    """
    scans = _load_generation_scans(spark, data_dir)
    warn_if_empty(scans.outcomes().filter("records > 0"), "the generation responses")
    records = scans.latest(["first_area"]).records()
    fuel_labels = read_labels(spark, data_dir, "generation")
    store = Store(spark, out_dir, "generation_shares_from_pages")
    shares = store.publish(
        generation.compute_annual_shares(records, fuel_labels),
        quarantine=scans.failures(),
        strict=strict,
    )
    store.write("latest_ranking", rank_categories(shares, "location", "share"))
    return shares


def inventory_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load one paginated scan of generating units per state and December snapshot, and return each scan's outcome.

    Units are written to ``records``, partitioned by snapshot year. A failed scan leaves no rows there; in
    ``strict`` mode it fails the job. Outcomes are written last and track incremental progress: a later run parses
    only the scans that have no stored outcome or have received new responses since.
    """
    store = Store(spark, out_dir, "inventory_snapshot_load")
    pages = filter_paged_responses(read_responses(spark, data_dir, INVENTORY.name))
    pending_scans = responses.compute_scan_fingerprints(pages)
    if store.is_complete(RESULT):
        store.recover(RESULT)
        stored_outcomes = store.read(
            RESULT, f"{pending_scans.schema.toDDL()}, outcome string"
        )
        processed_scans = (
            stored_outcomes.filter("outcome != 'failed'") if strict else stored_outcomes
        )
        pending_scans = checkpoint_to_table(
            pending_scans.join(processed_scans, pending_scans.columns, "left_anti")
        )
        pages = salted_join(pages, pending_scans, ["scan_id"], "left_semi")

    scans = assemble_scans(pages, responses.INVENTORY_FIELDS)
    if strict:
        store.require_empty(QUARANTINE, scans.failures())
    upsert_scans = partial(
        store.upsert,
        keys=["scan_id"],
        partition="year",
        touched=responses.get_scan_years(scans),
    )
    records = upsert_scans("records", responses.parse_inventory_records(scans))
    outcomes = upsert_scans(
        RESULT,
        responses.summarise_snapshots(scans, records).join(pending_scans, "scan_id"),
    )
    return outcomes.select(
        "scan_id", "area", "snapshot_period", "outcome", "records", "capacity_mw"
    )


def capacity_shares_from_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each state's annual capacity mix end to end from the raw paginated responses for each December.

    Only the latest complete scan per area and December is used. The ``snapshots`` table holds each scan's record
    count or failure reason, and ``latest_ranking`` ranks the categories of each state's latest year.
    """
    scans = assemble_scans(
        read_responses(spark, data_dir, INVENTORY.name), responses.INVENTORY_FIELDS
    )
    warn_if_empty(scans.outcomes().filter("records > 0"), "the inventory responses")
    units = responses.extract_inventory_rows(scans.latest(["area", "snapshot_period"]))
    technology_labels = read_labels(spark, data_dir, "technology")
    store = Store(spark, out_dir, "capacity_shares_from_pages")
    shares = store.publish(
        capacity.compute_december_shares(units, technology_labels),
        snapshots=scans.outcomes(),
    )
    store.write("latest_ranking", rank_categories(shares, "stateid", "share"))
    return shares


def consumption_response_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the single-request responses of the consumption feed into typed records.

    ``truncated`` flags responses that were cut off by the row limit. Failed and unparseable responses are written
    to ``quarantine``.
    """
    raw_responses = read_responses(spark, data_dir, CONSUMPTION.name)
    return Store(spark, out_dir, "consumption_response_load").publish(
        responses.parse_consumption_records(raw_responses),
        quarantine=get_rejected_responses(raw_responses, responses.CONSUMPTION_FIELDS),
    )


def country_csv_download(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the downloaded country files into one long-format table of electricity measures.

    Each file is parsed using its own header. If the first download attempt failed, the second is used. URLs that
    failed both attempts are written to ``failed_urls``, and files without ``country`` and ``year`` columns to
    ``quarantine``.
    """
    raw_responses = filter_isin(
        read_responses(spark, data_dir, CSV_ROUTE), "attempt", [1, 2]
    )
    csv_blocks = checkpoint_to_table(
        split_documents_into_blocks(
            responses.get_downloaded_files(raw_responses), responses.COUNTRY_LAYOUT
        )
    )
    return Store(spark, out_dir, "country_csv_download").publish(
        responses.parse_electricity_measures(csv_blocks),
        failed_urls=responses.get_failed_downloads(raw_responses),
        quarantine=get_rejected_documents(csv_blocks),
    )


def annual_refetch_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the annual fuel values that each region's latest complete fetch added, removed or restated.

    The fetch is compared by value with the previous complete fetch, so pagination, row order and formatting are
    ignored. Regions whose latest fetch failed, or that have fewer than two complete fetches, are written to
    ``doubtful_areas``.
    """
    raw_responses = read_responses(
        spark, data_dir, INTERNATIONAL.name, INTERNATIONAL_RESPONSES
    )
    scans = assemble_scans(raw_responses, refetches.FIELDS)
    store = Store(spark, out_dir, "annual_refetch_changes")
    return store.publish(
        refetches.diff_scans(scans),
        doubtful_areas=refetches.find_unverified_areas(scans),
    )


def _load_generation_scans(spark: SparkSession, data_dir: str) -> Scans:
    return assemble_scans(
        read_responses(spark, data_dir, GENERATION.name), responses.GENERATION_FIELDS
    )
