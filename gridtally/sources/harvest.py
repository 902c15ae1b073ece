"""Fetch a table of requests across the cluster and land the raw responses.

Pages are fetched in rounds. Each round derives the pending pages from the landed responses, distributes them
across the executors regardless of scan, and appends the results. The first page of a scan reports the total
record count, so the remaining pages can be fetched in parallel. The landing table is the only progress state:
a restarted harvest requests only missing or failed pages.
"""

import datetime as dt
import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.execution import checkpoint_to_table
from gridtally.sinks.store import Store
from gridtally.sources.api_requests import CSV_ROUTE, strip_paging_params
from gridtally.sources.envelopes import HTTP_OK, parse_envelopes
from gridtally.sources.feeds import API_RESPONSES
from gridtally.sources.http_client import HttpClient

logger = logging.getLogger(__name__)

# The table is named after the feed, so the store's directory can be used as the load jobs' data directory.
LANDED_TABLE = f"{API_RESPONSES.name}.parquet"

# Cap each round at this multiple of the offset reached by a scan's full pages, in case the reported total is wrong.
_MAX_PREFETCH_PAGES = 64

# Each round is written in chunks of about this many pages, which bounds the work lost to an interruption.
_PAGES_PER_PORTION = 50_000

_REQUEST_COLUMNS = ["scan_id", "route", "url", "area", "snapshot_period", "page_length"]
_PAGE_KEY = ["scan_id", "page_offset"]


def harvest(
    requests: DataFrame,
    store: Store,
    fetch: Callable[[DataFrame], DataFrame],
    edition: str = "",
    strict: bool = False,
) -> DataFrame:
    """Fetch every page of every request and return all landed responses, including failed attempts.

    ``requests`` is built by ``api_requests``; a null ``page_length`` means an unpaginated request. ``fetch`` maps pages
    to responses (see ``fetch_pages``). Runs with the same ``edition`` resume earlier progress, while a new edition, such
    as today's date, refetches everything. Pages that could not be fetched are written to ``unfetched`` with the reason;
    in ``strict`` mode the first round that leaves a page unfetched raises a ``DataError``.
    """
    requests = _register_requests(
        requests.withColumn("url", strip_paging_params()), store, edition
    )

    def get_unfetched_pages() -> DataFrame:
        unfetched_df = (
            get_required_pages(store)
            .filter("NOT delivered")
            .join(requests, "scan_id", "left_semi")
        )
        attempt_exprs = (
            "size(statuses) AS attempts",
            "element_at(statuses, -1) AS last_status",
        )
        return unfetched_df.selectExpr(
            *_REQUEST_COLUMNS, "page_offset", *attempt_exprs, "reason"
        )

    first_id = next_id = _get_next_id(_read_landed_responses(store), "response_id")
    while num_pages := (
        pending_df := checkpoint_to_table(
            _get_pending_pages(requests, _read_landed_responses(store), first_id)
        )
    ).count():
        num_chunks = -(-num_pages // _PAGES_PER_PORTION)
        for chunk_index in range(num_chunks):
            responses = fetch(
                pending_df.filter(
                    F.pmod(F.xxhash64(*_PAGE_KEY), F.lit(num_chunks)) == chunk_index
                )
            )
            responses_with_ids = responses.withColumn(
                "response_id", F.monotonically_increasing_id() + next_id
            )
            store.append(LANDED_TABLE, _with_progress_columns(responses_with_ids))
            next_id = _get_next_id(
                _read_landed_responses(store), "response_id", next_id
            )
        logger.info(
            "landed a wave of %d pages in %s", num_pages, store.path(LANDED_TABLE)
        )
        if strict:
            store.require_empty("unfetched", get_unfetched_pages)
    store.write("unfetched", get_unfetched_pages)
    return _read_landed_responses(store).select(*API_RESPONSES.columns)


def get_required_pages(store: Store) -> DataFrame:
    """Return each scan's pages up to and including the first partial or undelivered one, dropping any later pages.

    Each page has the ``statuses`` of its attempts, plus its ``size`` if ``delivered`` or else the last failure ``reason``.
    """
    # To avoid shuffling long URLs, keep the request only on a scan's first page, which always lands first.
    request = F.when(F.zeroifnull("page_offset") == 0, F.struct(*_REQUEST_COLUMNS[1:]))
    pages = (
        _read_landed_responses(store)
        .withColumn("request", request)
        .groupBy(*_PAGE_KEY, "page_length")
        .agg(
            F.first("request").alias("request"),
            F.bool_or("delivered").alias("delivered"),
            F.max("size").alias("size"),
            F.max_by("problem", "response_id").alias("reason"),
            F.sort_array(F.collect_list(F.struct("response_id", "http_status")))[
                "http_status"
            ].alias("statuses"),
        )
    )
    scan_window = Window.partitionBy("scan_id")
    ends_scan = F.expr("NOT delivered OR size < page_length")
    end_offset = F.min(F.when(ends_scan, F.col("page_offset"))).over(scan_window)
    enriched_df = pages.withColumns(
        {
            "end": end_offset,
            "request": F.first("request", ignorenulls=True).over(scan_window),
        }
    )
    required_df = enriched_df.filter("(page_offset > `end`) IS NOT TRUE")
    return required_df.select(
        "scan_id", "request.*", "page_offset", "delivered", "size", "reason", "statuses"
    )


def fetch_pages(
    pages: DataFrame, client_factory: Callable[[dict], HttpClient], connections: int = 8
) -> DataFrame:
    """Fetch each page with the client that ``client_factory`` returns for its row, producing one row per attempt.

    At most ``connections`` requests run concurrently, to stay within rate limits. Requests are read-only, so
    rerunning a task is safe.
    """
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(API_RESPONSES.schema)
            if field.name != "response_id"
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            paging_params = (
                {"offset": page["page_offset"], "length": page["page_length"]}
                if page["page_length"]
                else {}
            )
            responses = client_factory(page).fetch(
                page["url"], paging_params, wants_json=page["route"] != CSV_ROUTE
            )
            for attempt, response in enumerate(responses, start=1):
                now = dt.datetime.now(dt.timezone.utc)
                response_fields = {
                    "attempt": attempt,
                    "http_status": response.status,
                    "fetched_at": now,
                    "body": response.body,
                }
                yield pa.RecordBatch.from_pylist([page | response_fields], arrow_schema)

    return pages.repartition(connections, *_PAGE_KEY).mapInArrow(
        fetch_partition, schema
    )


def _read_landed_responses(store: Store) -> DataFrame:
    return store.read(
        LANDED_TABLE,
        f"{API_RESPONSES.schema}, delivered boolean, problem string, size int, total double",
    )


def _get_next_id(df: DataFrame, column: str, min_id: int = 1) -> int:
    """Return the first ID from ``min_id`` that exceeds all stored IDs. Files with only smaller IDs are skipped."""
    max_id = df.filter(F.col(column) >= min_id).agg(F.max(column)).first()[0]
    return min_id if max_id is None else max_id + 1


def _register_requests(requests: DataFrame, store: Store, edition: str) -> DataFrame:
    """Store new requests with a stable ``scan_id`` above all existing ones, and return the edition's requests."""
    distinct_requests = requests.select(
        *_REQUEST_COLUMNS[1:], F.lit(edition).alias("edition")
    ).distinct()
    first_id = _get_next_id(store.read("requests", "scan_id bigint"), "scan_id")
    requests_with_ids = checkpoint_to_table(
        distinct_requests.withColumn(
            "scan_id", F.monotonically_increasing_id() + first_id
        )
    )
    store.append_new("requests", requests_with_ids, distinct_requests.columns)
    return (
        store.read("requests", requests_with_ids.schema)
        .filter(F.col("edition") == edition)
        .select(*_REQUEST_COLUMNS)
    )


def _get_pending_pages(
    requests: DataFrame, landed_df: DataFrame, first_id: int
) -> DataFrame:
    """Return the pages for the next round, excluding those already delivered or already failed in this run."""
    processed_df = landed_df.filter(
        F.col("delivered") | (F.col("response_id") >= first_id)
    )
    progress_df = processed_df.groupBy("scan_id").agg(
        F.expr(
            "min(page_offset) FILTER (WHERE delivered AND size < page_length) AS last_page"
        ),
        F.expr(
            "max(bigint(page_offset) + page_length) FILTER (WHERE delivered AND size >= page_length) AS reached"
        ),
        F.expr("max(total) FILTER (WHERE delivered) AS total"),
        F.expr("collect_set(zeroifnull(page_offset)) AS settled"),
    )
    # If a scan reports no total or has exceeded it, double the offset range each round.
    max_offset_sql = f"if(total >= reached, least(total, reached * {_MAX_PREFETCH_PAGES}), 2 * reached - 1)"
    # An unpaginated request has a single page with a null offset, temporarily represented as 0.
    offsets_sql = f"sequence(0, int(least(coalesce(last_page, {max_offset_sql}, 0), {2**31 - 1})), coalesce(page_length, 1))"
    pending_offsets = F.expr(f"array_except({offsets_sql}, coalesce(settled, array()))")
    pages = requests.join(progress_df, "scan_id", "left").select(
        *_REQUEST_COLUMNS, F.explode(pending_offsets).alias("page_offset")
    )
    return pages.withColumn(
        "page_offset", F.when(F.isnotnull("page_length"), F.col("page_offset"))
    )


def _with_progress_columns(responses: DataFrame) -> DataFrame:
    """Add progress-tracking columns so that later rounds never need to read the response body."""
    is_csv_download = (
        (F.col("route") == CSV_ROUTE)
        & F.col("http_status").eqNullSafe(HTTP_OK)
        & F.isnotnull("body")
    )
    return parse_envelopes(responses, ["period"]).select(
        *API_RESPONSES.columns,
        (is_csv_download | F.isnull("problem")).alias("delivered"),
        F.when(~is_csv_download, F.col("problem")).alias("problem"),
        F.array_size("records").alias("size"),
        "total",
    )
