"""Jobs that ingest data from the statistics API into a data folder that all analyses can read."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.execution import checkpoint_to_table, run_concurrently
from gridtally.operators.columns import union_batches
from gridtally.operators.filters import (
    filter_by_entities,
    drop_null_keys,
    filter_equals,
)
from gridtally.plans.fossil import REGION_COLUMN, resolve_regional_products
from gridtally.plans.harvest_plan import HarvestScope
from gridtally.plans.harvested_feeds import PAGED_FEEDS, PagedFeed, build_country_table
from gridtally.plans.responses import (
    COUNTRY_LAYOUT,
    get_downloaded_files,
    get_failed_downloads,
)
from gridtally.sinks.store import QUARANTINE, Store
from gridtally.sources.api_requests import (
    CONSUMPTION,
    CSV_ROUTE,
    GENERATION,
    INTERNATIONAL,
    INVENTORY,
    PLACEHOLDER_URL,
    PLAN_COLUMNS,
    PRODUCT_CATALOG,
    build_download_requests,
)
from gridtally.sources.csv_documents import (
    split_documents_into_blocks,
    get_rejected_documents,
)
from gridtally.sources.feeds import (
    API_RESPONSES,
    COUNTRY_ENERGY,
    INTERNATIONAL_RESPONSES,
    Feed,
    locate_feed,
    read_feed,
    read_labels,
)
from gridtally.sources.harvest import fetch_pages, harvest
from gridtally.sources.http_client import HttpClient
from gridtally.sources.pages import assemble_scans
from gridtally.taxonomy import WORLD_REGION


def harvest_request_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    api_url: str = PLACEHOLDER_URL,
    routes: Sequence[str] | None = None,
    targets: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Plan the next full harvest: requests for every previously fetched area and file, with facets and date bounds.

    For each region, only the fossil products in its latest catalogue are requested; ``unresolved_products`` lists
    those that used fallback IDs or had no match. ``routes`` and ``targets`` (areas or URLs) filter the plan, and
    ``start`` and ``end`` are ``YYYY-MM`` bounds. The stored result contains no API key and can be passed to
    ``api_harvest`` as ``plan``.
    """
    read_route_responses = _make_response_reader(spark, data_dir)
    scope = HarvestScope(api_url, start, end)

    def get_previous_targets(route: str, column: str = "area") -> DataFrame:
        return (
            filter_by_entities(
                drop_null_keys(read_route_responses(route), [column]), [column], targets
            )
            .select(column)
            .distinct()
        )

    technologies = [
        row.label for row in read_labels(spark, data_dir, "technology").table.collect()
    ]
    products = checkpoint_to_table(
        resolve_regional_products(
            get_previous_targets(INTERNATIONAL.name).toDF(REGION_COLUMN),
            read_route_responses(PRODUCT_CATALOG.name),
        )
    )
    requests_by_route = {
        GENERATION.name: scope.monthly(
            get_previous_targets(GENERATION.name), GENERATION
        ),
        INVENTORY.name: scope.decembers(
            get_previous_targets(INVENTORY.name), INVENTORY, technologies
        ),
        CONSUMPTION.name: scope.monthly(
            get_previous_targets(CONSUMPTION.name), CONSUMPTION
        ),
        PRODUCT_CATALOG.name: scope.catalogs(
            get_previous_targets(PRODUCT_CATALOG.name)
        ),
        INTERNATIONAL.name: scope.annual(products),
        CSV_ROUTE: build_download_requests(get_previous_targets(CSV_ROUTE, "url")),
    }
    if unknown_routes := sorted(set(routes or ()) - set(requests_by_route)):
        raise ValueError(
            f"unknown routes {unknown_routes}; choose from {list(requests_by_route)}"
        )
    plan = union_batches(
        *[
            requests
            for route, requests in requests_by_route.items()
            if not routes or route in routes
        ]
    )
    store = Store(spark, out_dir, "harvest_request_plan")
    return store.publish(
        plan, unresolved_products=products.filter("resolved_by != 'catalog'")
    ).select(*PLAN_COLUMNS)


def api_harvest(
    spark: SparkSession,
    out_dir: str,
    *,
    api_url: str,
    plan: str | None = None,
    locations: Sequence[str] = ("US",),
    states: Sequence[str] = (),
    regions: Sequence[str] = (WORLD_REGION,),
    national_area: str = "US",
    csv_urls: Sequence[str] = (),
    start: str | None = None,
    end: str | None = None,
    edition: str = "",
    connections: int = 8,
    timeout: float = HttpClient.timeout,
    attempts: int = HttpClient.attempts,
    strict: bool = False,
    client: HttpClient | None = None,
) -> DataFrame:
    """Fetch the feeds from the statistics API on the executors and land the raw responses.

    ``plan`` is the path to a ``harvest_request_plan`` result. Without it, the job requests the following, within
    the ``YYYY-MM`` bounds ``start`` and ``end``:

    - generation for ``locations``
    - the product catalogues for ``regions``, then annual data for the products found in them
    - monthly consumption, stored under ``national_area``
    - the files at ``csv_urls``
    - December inventories for ``states``, or for the whole country if none are given

    ``GRIDTALLY_API_KEY`` must be set on the executors. See ``harvest_requests`` for the outputs.
    """

    def to_single_column_df(values: Sequence[str], column: str = "area") -> DataFrame:
        return spark.createDataFrame([(value,) for value in values], f"{column} string")

    client = client or HttpClient(api_url, timeout=timeout, attempts=attempts)

    def fetch(requests: DataFrame) -> DataFrame:
        return harvest_requests(requests, out_dir, client, connections, edition, strict)

    if plan is not None:
        return fetch(spark.read.parquet(plan))
    scope = HarvestScope(api_url, start, end)
    catalogs = filter_equals(
        fetch(scope.catalogs(to_single_column_df(regions))),
        "route",
        PRODUCT_CATALOG.name,
    )
    inventory_route = INVENTORY if states else replace(INVENTORY, area_facet=None)
    return fetch(
        union_batches(
            scope.monthly(to_single_column_df(locations), GENERATION),
            scope.decembers(
                to_single_column_df(states or [national_area]), inventory_route
            ),
            scope.monthly(
                to_single_column_df([national_area]),
                replace(CONSUMPTION, area_facet=None),
            ),
            scope.annual(
                resolve_regional_products(
                    to_single_column_df(regions, REGION_COLUMN), catalogs
                )
            ),
            build_download_requests(to_single_column_df(csv_urls, "url")),
        )
    )


def harvest_requests(
    requests: DataFrame,
    out_dir: str | None,
    client: HttpClient,
    connections: int = 8,
    edition: str = "",
    strict: bool = False,
) -> DataFrame:
    """Harvest any table of requests into ``<out_dir>/api_harvest``, which the loading jobs take as data folder.

    Pages that could not be had are listed in ``unfetched`` and in ``strict`` mode stop the job. Running the same
    ``edition`` again asks only for what is missing.
    """
    store = Store(requests.sparkSession, out_dir, "api_harvest")
    return harvest(
        requests,
        store,
        lambda pages: fetch_pages(pages, lambda _: client, connections),
        edition,
        strict,
    )


def feeds_from_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse landed responses into feed tables and return the row count of each feed.

    The output, ``<out_dir>/feeds_from_responses``, is a data folder with generation, the inventory, both
    consumption feeds, the country table and the product catalogues. Only the latest complete scan of each request
    is used, so no feed contains a partial scan. A download is used regardless of which attempt succeeded. Failed
    scans are written per route under ``failed``, and downloads that are not valid country tables go to ``quarantine``.
    """
    read_route_responses = _make_response_reader(spark, data_dir)
    store = Store(spark, out_dir, "feeds_from_responses")

    def write_feed(feed: Feed, df: DataFrame) -> DataFrame:
        written_df = store.write(f"{feed.name}.parquet", df)
        return written_df.agg(
            F.lit(feed.name).alias("feed"), F.count("*").alias("row_count")
        )

    def write_paged_feed(paged_feed: PagedFeed) -> DataFrame:
        scans = assemble_scans(
            read_route_responses(paged_feed.route.name), paged_feed.fields
        )
        store.write(f"failed/{paged_feed.route.name}", scans.failures())
        return write_feed(paged_feed.feed, paged_feed.rows(scans))

    def write_country_feed() -> DataFrame:
        csv_blocks = checkpoint_to_table(
            split_documents_into_blocks(
                get_downloaded_files(read_route_responses(CSV_ROUTE)), COUNTRY_LAYOUT
            )
        )
        store.write(
            f"failed/{CSV_ROUTE}", get_failed_downloads(read_route_responses(CSV_ROUTE))
        )
        store.write(QUARANTINE, get_rejected_documents(csv_blocks))
        return write_feed(COUNTRY_ENERGY, build_country_table(csv_blocks))

    row_counts = run_concurrently(
        *[partial(write_paged_feed, paged_feed) for paged_feed in PAGED_FEEDS],
        write_country_feed,
        lambda: write_feed(API_RESPONSES, read_route_responses(PRODUCT_CATALOG.name)),
    )
    return store.publish(union_batches(*row_counts))


def _make_response_reader(
    spark: SparkSession, data_dir: str
) -> Callable[[str], DataFrame]:
    """Return a function that reads a route's responses, using the international feed's own table if it exists."""
    api_responses = international_responses = read_feed(spark, data_dir, API_RESPONSES)
    if locate_feed(spark, data_dir, INTERNATIONAL_RESPONSES):
        international_responses = read_feed(spark, data_dir, INTERNATIONAL_RESPONSES)
    return lambda route: filter_equals(
        international_responses if route == INTERNATIONAL.name else api_responses,
        "route",
        route,
    )
