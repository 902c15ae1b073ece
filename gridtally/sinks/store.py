"""Parquet storage for a job's tables."""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.errors import DataError
from gridtally.execution import run_concurrently, create_scratch_dir
from gridtally.filesystem import Location, JsonMarker, TempDirectory
from gridtally.functions.base import all_of
from gridtally.operators.partitioning import BucketSizes, measure_skew
from gridtally.operators.versions import upsert_by_key

logger = logging.getLogger(__name__)

RESULT = "result"
QUARANTINE = "quarantine"

# Data to write. Pass a callable if building the DataFrame triggers Spark jobs, so it does not block other writes.
DataFrameSource = DataFrame | Callable[[], DataFrame]


class Store:
    """Plain Parquet tables stored at ``<out_dir>/<job>/<table>``. Concurrent writers are not supported.

    Without ``out_dir``, tables go to a scratch directory that lasts for the lifetime of the application. A non-empty
    job directory is rejected unless an earlier run created it, so writes can only overwrite the job's own tables.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None, job: str):
        self.spark = spark
        self.folder = f"{str(out_dir or create_scratch_dir(spark)).rstrip('/')}/{job}"
        owner_marker = Location(spark, self.path("_gridtally"))
        if not owner_marker.exists():
            if Location(spark, self.folder).has_content():
                raise FileExistsError(
                    f"{self.folder} holds files that {job} did not write"
                )
            owner_marker.write_text(job)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def note(self, name: str) -> JsonMarker:
        return JsonMarker(self.spark, self.path(name))

    def is_complete(self, table: str) -> bool:
        """Return whether a full write of the table has committed, based on its ``_SUCCESS`` marker."""
        return Location(self.spark, self.path(f"{table}/_SUCCESS")).exists()

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table's columns in schema order. Return an empty DataFrame if the table does not exist."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not Location(self.spark, self.path(table)).exists():
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .select(*schema.names)
        )

    def write(
        self,
        table: str,
        rows: DataFrameSource,
        partition: str | None = None,
        *,
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite a table and read it back. ``rebalance`` is unnecessary when writing a single partition."""
        df = rows if isinstance(rows, DataFrame) else rows()
        if partition:
            self._pending_swap(table).withdraw()
        _writer(
            _rebalance_partitions(df, partition) if rebalance else df,
            partition,
            "static",
        ).parquet(self.path(table))
        logger.info("wrote %s", self.path(table))
        return self.read(table, df.schema)

    @contextmanager
    def absorbing(self, table: str, fingerprint: list | None) -> Iterator[bool]:
        """Yield whether the table needs to ingest the input with this fingerprint, and mark it ingested on success.

        A missing input has no fingerprint and does not trigger a reload if the table already exists.
        """
        marker = self.note(f"_absorbed_by_{table}")
        needs_ingest = not self.is_complete(table) or (
            fingerprint is not None and marker.read() != {"input": fingerprint}
        )
        yield needs_ingest
        if needs_ingest:
            marker.post({"input": fingerprint})

    def publish(
        self,
        result: DataFrame,
        *,
        partition: str | None = None,
        strict: bool = False,
        **tables: DataFrameSource,
    ) -> DataFrame:
        """Overwrite the ``result`` table and any side tables passed as keyword arguments, and read the result back.

        In ``strict`` mode the ``quarantine`` table is written first; if it has rows, nothing else is written.
        """
        if strict:
            self.require_empty(QUARANTINE, tables.pop(QUARANTINE))
        side_writes = [partial(self.write, table, df) for table, df in tables.items()]
        return run_concurrently(
            partial(self.write, RESULT, result, partition), *side_writes
        )[0]

    def require_empty(self, table: str, invalid_rows: DataFrameSource) -> None:
        """Write ``invalid_rows`` to a table and, if there are any, raise a ``DataError`` with the table's path."""
        if sample_row := self.write(table, invalid_rows).head():
            raise DataError(
                f"stopped in strict mode at {sample_row.asDict()}; see {self.path(table)}"
            )

    def replace_partitions(
        self, table: str, df: DataFrame, partition: str, values: Sequence[int]
    ) -> DataFrame:
        """Overwrite the listed partitions with the matching rows of ``df``, and return the full table."""
        self.recover(table)
        with self._staged(
            df.filter(F.col(partition).isin(list(values)))
        ) as staging_path:
            self._pending_swap(table).post(
                {
                    "staged": staging_path,
                    "partition": partition,
                    "values": list(map(int, values)),
                }
            )
            self.recover(table)
        return self.read(table, df.schema)

    def recover(self, table: str) -> None:
        """Commit any pending staged partitions to the table.

        Partition swaps are not atomic. The new rows are therefore fully staged first, and a marker file is kept
        until they are in place, so that an interrupted swap can be replayed.
        """
        marker = self._pending_swap(table)
        if (pending_swap := marker.read()) is None:
            return
        partition = pending_swap["partition"]
        staged_df = self.spark.read.parquet(pending_swap["staged"])
        _writer(
            _rebalance_partitions(staged_df, partition), partition, "dynamic"
        ).parquet(self.path(table))
        for empty_partition in set(pending_swap["values"]) - set(
            partition_values(staged_df, partition)
        ):
            self.write(
                f"{table}/{partition}={empty_partition}",
                staged_df.drop(partition).limit(0),
            )
        marker.withdraw()
        logger.info(
            "replaced %d partitions of %s",
            len(pending_swap["values"]),
            self.path(table),
        )

    def upsert(
        self,
        table: str,
        updates: DataFrame,
        keys: Sequence[str],
        partition: str,
        *,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        touched: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``updates`` into a table, creating it if necessary, and return the full table.

        Updates replace existing rows with the same ``keys``, or are merged with them by ``resolve`` if it is given.
        Pass ``touched`` to list the affected keys and partitions when some of them should end up with no rows.
        Only affected partitions are rewritten. As long as ``resolve`` tolerates duplicate rows, an interrupted
        upsert can safely be retried. For many small updates, use a ``Journal``.
        """
        if not self.is_complete(table):
            return self.write(
                table, resolve(updates) if resolve else updates, partition
            )
        with self._staged(updates) as staging_path:
            updates = self.spark.read.schema(updates.schema).parquet(staging_path)
            self.recover(table)
            if touched is None:
                touched = updates.select(*dict.fromkeys([*keys, partition])).distinct()
            existing_df = self.read(table, updates.schema)
            values = partition_values(touched, partition)
            merged_df = upsert_by_key(
                existing_df.filter(F.col(partition).isin(values)),
                updates,
                touched.select(*keys),
                resolve,
            )
            return (
                self.replace_partitions(table, merged_df, partition, values)
                if values
                else existing_df
            )

    def append(
        self,
        table: str,
        df: DataFrame,
        batch: int | None = None,
        partition: str | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Append rows to a table in a separate batch directory. Rewriting a numbered ``batch`` is idempotent."""
        batch_id = f"load-{uuid.uuid4().hex}" if batch is None else batch
        output_df = _rebalance_partitions(df, partition) if rebalance else df
        _writer(output_df, partition, "static").parquet(
            self.path(f"{table}/batch={batch_id}")
        )

    def append_new(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        batch: int | None = None,
        partition: str | None = None,
        range_columns: Sequence[str] = (),
        *,
        drop_copies: bool = False,
        sizes: BucketSizes | None = None,
    ) -> None:
        """Append rows whose key is not in any other batch. With ``drop_copies``, also deduplicate ``df`` by key.

        The lookup is pruned to the partitions in ``df`` and to its min/max range for each of ``range_columns``. For a
        key that increases from batch to batch, Parquet statistics then allow earlier batches to be skipped.
        Deduplication first counts the rows to measure skew, unless ``sizes`` is provided.
        """
        existing_df = self._candidates(table, df, batch, partition, range_columns)
        if not drop_copies:
            self.append(
                table, _anti_join_on_keys(df, existing_df, keys), batch, partition
            )
            return
        num_partitions, is_skewed = measure_skew(df, keys, sizes)
        deskewed_df = df.filter(~is_skewed).unionByName(
            df.filter(is_skewed).dropDuplicates(list(keys))
        )
        # A single shuffle and sort both co-locates duplicates and clusters each partition into a few files.
        sort_columns = [
            name for name in dict.fromkeys([partition, *range_columns, *keys]) if name
        ]
        deduped_df = (
            _anti_join_on_keys(deskewed_df, existing_df, keys)
            .repartitionByRange(num_partitions, *sort_columns)
            .dropDuplicates(sort_columns)
        )
        self.append(table, deduped_df, batch, partition, rebalance=False)

    @contextmanager
    def working_copy(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``df`` in the job directory for the duration of the ``with`` block."""
        with self._staged(df) as path:
            yield self.spark.read.schema(df.schema).parquet(path)

    def _candidates(
        self,
        table: str,
        df: DataFrame,
        batch: int | None,
        partition: str | None,
        range_columns: Sequence[str],
    ) -> DataFrame | None:
        """Return rows from other batches that ``df`` may duplicate, or ``None`` if the table does not exist."""
        if not Location(self.spark, self.path(table)).exists():
            return None
        existing_df = self.read(table, StructType([*df.schema]).add("batch", "string"))
        if batch is not None:
            existing_df = existing_df.filter(F.col("batch") != str(batch))
        if partition:
            existing_df = existing_df.filter(
                F.col(partition).isin(partition_values(df, partition))
            )
        return (
            _filter_to_value_ranges(existing_df, df, range_columns)
            if range_columns
            else existing_df
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Stage ``df`` and yield its path. The files are deleted on success and kept for recovery on failure."""
        staging_dir = TempDirectory(self.spark, self.path("work"))
        df.write.parquet(f"{staging_dir.path}/rows")
        yield f"{staging_dir.path}/rows"
        staging_dir.remove()

    def _pending_swap(self, table: str) -> JsonMarker:
        return self.note(f"work/swap-{table}")


def partition_values(df: DataFrame, partition: str) -> list[int]:
    """Collect the distinct partition values. Tables are partitioned by year or hash bucket, so cardinality is low."""
    return sorted(value for (value,) in df.select(partition).distinct().collect())


def _anti_join_on_keys(
    df: DataFrame, existing_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    if existing_df is None:
        return df
    return df.join(
        existing_df,
        all_of(df[key].eqNullSafe(existing_df[key]) for key in keys),
        "left_anti",
    )


def _filter_to_value_ranges(
    existing_df: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter ``existing_df`` to rows where each of ``columns`` is null or within its min/max range in ``df``."""
    bounds = (
        df.agg(*[F.array(F.min(name), F.max(name)).alias(name) for name in columns])
        .toArrow()
        .to_pylist()[0]
    )
    return existing_df.filter(
        all_of(F.col(name).between(*bounds[name]) | F.isnull(name) for name in columns)
    )


def _rebalance_partitions(df: DataFrame, partition: str | None) -> DataFrame:
    """Rebalance so that each small partition is written as one file and large ones are split across tasks."""
    return df.hint("rebalance", partition) if partition else df


def _writer(
    df: DataFrame, partition: str | None, overwrite_mode: str
) -> DataFrameWriter:
    writer = df.write.partitionBy(partition) if partition else df.write
    return (
        writer.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
