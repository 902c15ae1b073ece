"""Streaming jobs for raw landed data: logged API responses and CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.execution import cached
from gridtally.operators.filters import filter_equals
from gridtally.operators.versions import newest_edition
from gridtally.plans import balances
from gridtally.sinks.journal import Journal, latest_batch_resolver
from gridtally.sinks.store import QUARANTINE, RESULT, Store
from gridtally.sources.csv_documents import split_documents_into_blocks
from gridtally.sources.envelopes import HTTP_OK
from gridtally.sources.feeds import API_RESPONSES, CSV_FILES, stream_feed
from gridtally.streaming.runner import run_stream


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of requests, failures, timeouts and retries per route.

    Windows use event time, so a response logged days late still counts in the UTC hour in which it was fetched.
    """
    responses_df = stream_feed(spark, data_dir, API_RESPONSES, files_per_batch)
    windowed_df = responses_df.groupBy("route", F.window("fetched_at", "1 hour")).agg(
        F.col("window.start").alias("window_start"),
        F.count("*").alias("responses"),
        F.count_if(~F.col("http_status").eqNullSafe(HTTP_OK)).alias("failures"),
        F.count_if(F.isnull("http_status")).alias("timeouts"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
    )
    hourly_df = windowed_df.drop("window")
    store = Store(spark, out_dir, "stream_fetch_health")
    journal = Journal(store, RESULT, latest_batch_resolver(["route", "window_start"]))
    run_stream(hourly_df, store, lambda batch_df, _: journal.append(batch_df), interval)
    return journal.read(hourly_df.schema)


def stream_balance_editions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Replace all of an area's stored combined generation with the contents of its latest valid balance file.

    A file that is unreadable, lacks a column or has no combined values goes to ``quarantine``, and the area
    keeps its previous edition. An older edition that arrives late is ignored.
    """
    files_df = filter_equals(
        stream_feed(spark, data_dir, CSV_FILES, files_per_batch),
        "kind",
        balances.FILE_KIND,
    )
    store = Store(spark, out_dir, "stream_balance_editions")
    get_latest_edition = partial(
        newest_edition,
        entity="area",
        cell=["year", "fuel"],
        edition=["landed_at", "file_id"],
    )
    journal = Journal(store, RESULT, get_latest_edition)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            split_documents_into_blocks(batch_df, balances.build_layout())
        ) as blocks_df:
            combined_df = filter_equals(
                balances.parse_regional_balances(blocks_df), "scope", balances.COMBINED
            )
            store.append(
                QUARANTINE,
                balances.find_files_missing_scope(
                    blocks_df, combined_df, balances.COMBINED
                ),
                batch_id,
            )
            journal.append(get_latest_edition(combined_df.drop("scope")))

    run_stream(files_df, store, process_batch, interval)
    schema = "area string, year int, fuel string, gwh double, file_id bigint, landed_at timestamp"
    return journal.read(schema).drop("landed_at")
