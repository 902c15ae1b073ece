"""Helpers to read corpus tables, deduplicate them by key and materialize intermediate results in shared storage."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.execution import (
    create_scratch_dir,
    shared_folder,
    repartition_small_scan,
)
from gridtally.filesystem import TempDirectory

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writes a DataFrame to a scratch table and returns a scan of it.
Materializer = Callable[[DataFrame], DataFrame]


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use every core."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per ``key``, with the key cast to long and the given columns.

    Rows with a null key cannot be identified in a result and are dropped. Among rows with the same key, the greatest
    when ordered by ``columns`` is kept. If the keys are already unique, only the key column is scanned and shuffled.
    """
    keyed_df = df.select(F.col(key).cast("long").alias(key), *columns).filter(
        F.isnotnull(key)
    )
    duplicate_keys = keyed_df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return keyed_df
    deduplicated_df = keyed_df.groupBy(key).agg(F.max(F.struct(*columns)).alias("row"))
    return materialize(deduplicated_df.select(key, "row.*"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    temp_name = f"record_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            name: F.col(temp_name)[name]
            for name in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in a new directory from ``create_scratch_dir`` and read it back."""
    return _write_table(df, f"{create_scratch_dir(df.sparkSession)}/table")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    temp_dir = TempDirectory(spark, shared_folder(spark))
    try:
        yield lambda df: _write_table(df, f"{temp_dir.path}/{uuid.uuid4().hex}")
    finally:
        temp_dir.remove()


@contextmanager
def successive_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Like ``scratch_tables``, but each new table replaces the previous one, so at most two exist at a time."""
    temp_dirs: list[TempDirectory] = []

    def replace_table(df: DataFrame) -> DataFrame:
        temp_dirs.append(TempDirectory(spark, shared_folder(spark)))
        table = _write_table(df, f"{temp_dirs[-1].path}/table")
        if len(temp_dirs) > 1:
            temp_dirs.pop(0).remove()
        return table

    try:
        yield replace_table
    finally:
        for temp_dir in temp_dirs:
            temp_dir.remove()


def with_file_limit(materializer: Materializer, num_files: int) -> Materializer:
    """Wrap ``materializer`` to coalesce first, so narrow tables don't produce a tiny file per shuffle partition."""
    return lambda df: materializer(
        df.coalesce(max(num_files, df.sparkSession.sparkContext.defaultParallelism))
    )


def _write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table and delete its upstream shuffle files, which would otherwise remain until garbage collection."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
