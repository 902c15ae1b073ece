"""Aggregations over raw rows. Every operator here does a partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.numbers import coalesce_zero
from gridtally.operators.filters import drop_null_keys


def sum_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per key. Rows with a null key are dropped, and an all-null group sums to 0."""
    sums = [coalesce_zero(F.sum(name)).alias(name) for name in measures]
    return drop_null_keys(df, keys).groupBy(*keys).agg(*sums)


def sum_by_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sum a single measure per key. See ``sum_measures`` for null handling."""
    return sum_measures(df, keys, [value_col])


def count_by_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct combination of ``columns``, including nulls, as ``records``."""
    return df.groupBy(*columns).agg(F.count("*").alias("records"))


def get_last_non_null(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Return the last non-null value per key, or null if there is none. Ties in ``order_col`` take the larger value."""
    non_null_entry = F.when(F.isnotnull(value_col), F.struct(order_col, value_col))
    return df.groupBy(*keys).agg(F.max(non_null_entry)[value_col].alias(value_col))


def collapse_duplicate_keys(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key. Duplicate keys are ambiguous, so they get a null value and the ``duplicate`` flag."""
    is_duplicate = F.count("*") > 1
    return df.groupBy(*keys).agg(
        F.when(~is_duplicate, F.max(value_col)).alias(value_col),
        is_duplicate.alias("duplicate"),
    )


def period_extent(df: DataFrame, keys: Sequence[str], period_col: str) -> DataFrame:
    """Return the first period, last period and period count per key, e.g. ``first_year, last_year, years``.

    The input must have one row per key and period.
    """
    return df.groupBy(*keys).agg(
        F.min(period_col).alias(f"first_{period_col}"),
        F.max(period_col).alias(f"last_{period_col}"),
        F.count(period_col).alias(f"{period_col}s"),
    )


def get_positive_period_range(
    df: DataFrame, keys: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Return each key's first period with a non-null value and its first and last periods with a positive value."""
    positive_period = F.when(F.col(value_col) > 0, F.col(period_col))
    return df.groupBy(*keys).agg(
        F.min(F.when(F.isnotnull(value_col), F.col(period_col))).alias(
            f"first_reported_{period_col}"
        ),
        F.min(positive_period).alias(f"first_positive_{period_col}"),
        F.max(positive_period).alias(f"last_positive_{period_col}"),
    )


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate over several grouping sets at once. The first set must list every key.

    The ``level`` column identifies each row's set: its keys joined with underscores, or ``all`` for the empty set.
    """
    keys = list(grouping_sets[0])
    level = F.concat_ws("_", *[F.when(F.grouping(key) == 0, key) for key in keys])
    grouped = df.groupingSets(
        [list(grouping_set) for grouping_set in grouping_sets], *keys
    )
    totals_df = grouped.agg(
        F.when(level == "", "all").otherwise(level).alias("level"), *measures
    )
    return totals_df.select(
        "level", *[name for name in totals_df.columns if name != "level"]
    )
