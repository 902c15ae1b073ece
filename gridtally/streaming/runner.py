"""Run a streaming query that writes to a ``Store``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gridtally.sinks.store import Store


def run_stream(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
) -> None:
    """Call ``process_batch`` on the new or updated rows of each micro-batch until all available input is processed.

    If ``interval`` is set, poll for input at that interval and block until the query is stopped. An interrupted
    micro-batch is replayed with the same batch ID.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.path("_checkpoint"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
