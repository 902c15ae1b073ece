"""A keyed merge-on-read table. Updates are appended, so write cost scales with batch size rather than table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.filesystem import Location
from gridtally.operators.versions import get_latest_rows
from gridtally.sinks.store import Store

# Reduces all versions of a set of keys to the current rows. Each version carries its ``batch`` number.
Resolver = Callable[[DataFrame], DataFrame]


class Journal:
    """Parquet batches stored at ``<table>/side=<0 or 1>/batch=<number>`` and merged on read by ``resolve``.

    Once the active side has ``compact_after`` batches, the next append compacts them and the new rows into a single
    batch that overwrites the other side. Only committed directories are read, and ``resolve`` must tolerate duplicate
    rows, so an interrupted or unacknowledged append can safely be retried.
    """

    def __init__(
        self, store: Store, table: str, resolve: Resolver, compact_after: int = 50
    ):
        self._store = store
        self._table = table
        self._resolve = resolve
        self._compact_after = compact_after

    def append(self, df: DataFrame) -> None:
        """Append a batch. The versions of each key within the batch must already be resolved."""
        side, batch_ids = self._live_batches()
        next_batch_id = max(batch_ids, default=-1) + 1
        if 0 < len(batch_ids) < self._compact_after:
            self._store.write(f"{self._folder(side)}/batch={next_batch_id}", df)
            return
        batch_df = df.withColumn("batch", F.lit(next_batch_id).cast("bigint"))
        if batch_ids:
            compacted_df = self._resolve(
                self._versions(side, batch_ids, df.schema).unionByName(batch_df)
            )
            batch_df = compacted_df.select(
                *df.columns, F.lit(next_batch_id).alias("batch")
            )
        self._store.write(self._folder(1 - side), batch_df, "batch", rebalance=False)

    def read(self, schema: StructType | str) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been appended."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        side, batch_ids = self._live_batches()
        if not batch_ids:
            return self._store.spark.createDataFrame([], schema).limit(0)
        versions = self._versions(side, batch_ids, schema)
        return (self._resolve(versions) if len(batch_ids) > 1 else versions).select(
            *schema.names
        )

    def _folder(self, side: int) -> str:
        return f"{self._table}/side={side}"

    def _live_batches(self) -> tuple[int, list[int]]:
        """Return the active (most recently started) side and the ids of its committed batches."""
        batch_ids, side = max(
            (self._complete_batches(self._folder(side)), side) for side in (0, 1)
        )
        return side, batch_ids

    def _complete_batches(self, folder: str) -> list[int]:
        if not self._store.is_complete(folder):
            return []
        names = Location(self._store.spark, self._store.path(folder)).names()
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        return batch_ids[:1] + [
            batch_id
            for batch_id in batch_ids[1:]
            if self._store.is_complete(f"{folder}/batch={batch_id}")
        ]

    def _versions(
        self, side: int, batch_ids: list[int], schema: StructType
    ) -> DataFrame:
        stored_df = self._store.read(
            self._folder(side), StructType([*schema]).add("batch", "long")
        )
        return stored_df.filter(F.col("batch").isin(batch_ids))


def latest_batch_resolver(keys: Sequence[str]) -> Resolver:
    """Return a last-write-wins resolver that keeps each key's row from the latest batch."""
    return lambda versions: get_latest_rows(versions, keys, ["batch"])
