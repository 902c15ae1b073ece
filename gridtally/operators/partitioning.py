"""Skew-aware partitioning by key, which keeps the per-task sort size bounded as the input grows.

Spark aggregates strings and structs by sorting each input split, and a well-compressed Parquet split can hold many
millions of rows. Counting the rows first lets the sort run after the shuffle, with enough tasks for the data volume.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.execution import ROWS_PER_TASK

# Maximum average number of rows sorted per task. Fewer than _SMALL_TABLE_ROWS rows do not justify another core.
ROWS_PER_SORT = 1_000_000
_SMALL_TABLE_ROWS = 100_000

# Rows are counted per hash bucket of their key, which bounds the number of counts collected to the driver.
_NUM_BUCKETS = 4096

# Row count of each non-empty hash bucket.
BucketSizes = dict[int, int]


class SkewProfile(NamedTuple):
    """A predicate matching rows in skewed buckets (``crowded``) and the number of ``tasks`` the other rows need."""

    tasks: int
    crowded: Column


def count_bucket_sizes(
    df: DataFrame, keys: Sequence[str], subset_col: Column
) -> defaultdict[str, BucketSizes]:
    """Compute the ``sizes`` for ``measure_skew`` for a few named subsets of a table in a single pass."""
    sizes = defaultdict(dict)
    for subset, bucket_id, size in (
        df.groupBy(subset_col, _hash_bucket(keys)).count().collect()
    ):
        sizes[subset][bucket_id] = size
    return sizes


def find_skewed_buckets(sizes: BucketSizes) -> list[int]:
    threshold = sum(sizes.values()) / _NUM_BUCKETS + ROWS_PER_TASK
    return [bucket_id for bucket_id, size in sizes.items() if size > threshold]


def measure_skew(
    df: DataFrame, keys: Sequence[str], sizes: BucketSizes | None = None
) -> SkewProfile:
    """Detect skew and choose the task count for a shuffle by ``keys``. A key's rows are either all skewed or none are.

    Scans the data once unless precomputed ``sizes`` are given.
    """
    bucket = _hash_bucket(keys)
    if sizes is None:
        sizes = dict(df.groupBy(bucket).count().collect())
    skewed_buckets = find_skewed_buckets(sizes)
    non_skewed_count = sum(sizes.values()) - sum(
        sizes[bucket_id] for bucket_id in skewed_buckets
    )
    num_cores = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(non_skewed_count / _SMALL_TABLE_ROWS),
    )
    return SkewProfile(
        max(1, num_cores, math.ceil(non_skewed_count / ROWS_PER_SORT)),
        bucket.isin(skewed_buckets) if skewed_buckets else F.lit(False),
    )


def reduce_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an aggregation by ``keys`` in tasks of bounded size. Skewed rows are pre-aggregated map-side."""
    num_tasks, is_skewed = measure_skew(df, keys)
    return agg_func(df.filter(~is_skewed).repartition(num_tasks, *keys)).unionByName(
        agg_func(df.filter(is_skewed))
    )


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
