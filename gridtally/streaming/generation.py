"""Streaming jobs for monthly generation and its revisions."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.plans import generation, revisions
from gridtally.sinks.journal import Journal, latest_batch_resolver
from gridtally.sinks.store import QUARANTINE, RESULT, Store
from gridtally.sources.feeds import (
    GENERATION_REVISIONS,
    MONTHLY_GENERATION,
    read_labels,
    stream_feed,
)
from gridtally.streaming.runner import run_stream


def stream_generation_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each location's annual generation totals and shares as monthly rows arrive.

    The running sums for a location and year share one state store entry, so each micro-batch emits whole years with
    recomputed shares, which replace the stored rows.
    """
    monthly_df = stream_feed(spark, data_dir, MONTHLY_GENERATION, files_per_batch)
    shares_df = generation.compute_streaming_shares(
        monthly_df, read_labels(spark, data_dir, "generation")
    )
    store = Store(spark, out_dir, "stream_generation_shares")
    journal = Journal(store, RESULT, latest_batch_resolver(generation.ANNUAL_KEY))
    run_stream(shares_df, store, lambda batch_df, _: journal.append(batch_df), interval)
    return journal.read(shares_df.schema)


def stream_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply revisions that arrive out of order, and more than once, to a table of current figures.

    An older revision never overwrites a newer one. Rows without a usable key go to ``quarantine``.
    """
    revisions_df = stream_feed(spark, data_dir, GENERATION_REVISIONS, files_per_batch)
    store = Store(spark, out_dir, "stream_revision_upsert")
    journal = Journal(store, RESULT, revisions.current_figures)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(QUARANTINE, revisions.get_invalid_key_rows(batch_df), batch_id)
        journal.append(
            revisions.current_figures(revisions.normalize_versions(batch_df))
        )

    run_stream(revisions_df, store, process_batch, interval)
    current_df = journal.read(revisions.normalize_versions(revisions_df).schema)
    return current_df.select(
        *revisions.RECORD_KEY, "generation", "revision_id", "fetched_at"
    )
