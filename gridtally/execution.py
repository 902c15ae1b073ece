"""Execution helpers: scratch directories, materialization, parallelism and shipping code to Python workers."""

import sys
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.filesystem import TempDirectory

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Maximum number of rows per key that a single task joins or ranks.
ROWS_PER_TASK = 250_000

T = TypeVar("T")

_scope_scratch_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_scope_table_cache: ContextVar[list[tuple[DataFrame, DataFrame]] | None] = ContextVar(
    "scope_tables", default=None
)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory accessible to all executors, deleted when the ``scratch_scope`` or the application exits."""
    temp_dir = TempDirectory(spark, _scope_scratch_dir.get() or shared_folder(spark))
    temp_dir.remove_at_exit()
    return temp_dir.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Anything needed afterwards must be written elsewhere."""
    temp_dir = TempDirectory(spark, shared_folder(spark))
    token = _scope_scratch_dir.set(temp_dir.path)
    try:
        yield
    finally:
        _scope_scratch_dir.reset(token)
        temp_dir.remove()


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Only local sessions fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
    )


def checkpoint_to_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch Parquet table and read it back, truncating its lineage.

    The table survives executor loss, supports column pruning, and has size statistics that Spark uses to decide
    whether to broadcast it.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def sharing_scope(spark: SparkSession) -> Iterator[None]:
    """Open a ``scratch_scope`` in which sequential jobs reuse each other's intermediate tables.

    Tables are cached by query plan, so the block must not modify their source files.
    """
    with scratch_scope(spark):
        token = _scope_table_cache.set([])
        try:
            yield
        finally:
            _scope_table_cache.reset(token)


def is_sharing_enabled() -> bool:
    return _scope_table_cache.get() is not None


def get_or_materialize(df: DataFrame) -> DataFrame:
    """Return the table cached for this plan in the ``sharing_scope``, falling back to ``checkpoint_to_table``."""
    table_cache = _scope_table_cache.get()
    if table_cache is None:
        return checkpoint_to_table(df)
    for source_df, table in table_cache:
        if source_df.columns == df.columns and source_df.sameSemantics(df):
            return table
    table = checkpoint_to_table(df)
    table_cache.append((df, table))
    return table


def materialize_if_sharing(df: DataFrame) -> DataFrame:
    """Apply ``get_or_materialize`` only inside a ``sharing_scope``. Use for data that each job reads just once."""
    return get_or_materialize(df) if is_sharing_enabled() else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Partitions lost with an executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return a partition count for expensive work on small data, which AQE would otherwise coalesce into one task."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores. Use for rows that are expensive to process, like whole documents.

    A small input has few row groups, so most of its splits are empty. A large input is not shuffled: it is detected
    by a row beyond the first two splits per core, and the check short-circuits at that row.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = df.select().filter(F.spark_partition_id() + 1 >= 2 * num_cores).isEmpty()
    return df.repartition(num_cores) if is_small else df


def run_concurrently(*actions: Callable[[], T], at_once: int = 6) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(at_once) as pool:
        wrap_target = inheritable_thread_target(SparkSession.active())
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
