"""Data quality checks for raw feeds, and selection of the rejected rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.base import named
from gridtally.functions.numbers import is_close
from gridtally.operators.joins import skew_aware_semi_join
from gridtally.operators.reshape import melt

# Two values for the same quantity are considered equal if they differ by less than this.
TOLERANCE = 0.0001


def get_rejected_rows(df: DataFrame, **reject_conditions: Column) -> DataFrame:
    """Return the rows that match any reject condition, adding the name of the first match as ``reason``."""
    reason = F.coalesce(
        *[F.when(condition, name) for name, condition in reject_conditions.items()]
    )
    return df.withColumn("reason", reason).filter(F.isnotnull("reason"))


def get_duplicate_rows(df: DataFrame, key_counts_df: DataFrame) -> DataFrame:
    """Return all rows whose key has ``records > 1`` in ``key_counts_df``, with ``reason`` set to ``repeated_key``."""
    return skew_aware_semi_join(df, key_counts_df.filter("records > 1")).withColumn(
        "reason", F.lit("repeated_key")
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return duplicate keys with their row count and value range. ``conflict`` is true if their values differ."""
    row_count = F.count("*")
    min_value = F.min(value_col)
    max_value = F.max(value_col)
    has_conflict = min_value.isNotNull() & (
        (min_value != max_value) | (F.count(value_col) < row_count)
    )
    summary_df = df.groupBy(*keys).agg(
        row_count.alias("records"),
        min_value.alias("low"),
        max_value.alias("high"),
        has_conflict.alias("conflict"),
    )
    return summary_df.filter("records > 1")


def audit_units(
    df: DataFrame, series_cols: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Count rows per series and ``unit``. ``mixed_units`` flags series reported in more than one unit.

    For pre-aggregated input, ``count_col`` names the column holding the source row count.
    """
    series_window = Window.partitionBy(*series_cols)
    has_mixed_units = (
        ~F.min("unit").over(series_window).eqNullSafe(F.max("unit").over(series_window))
    )
    counts_df = df.groupBy(*series_cols, "unit").agg(
        (F.sum(count_col) if count_col else F.count("*")).alias("records")
    )
    return counts_df.withColumn("mixed_units", has_mixed_units)


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, null count and the table's dimensions, in a single scan."""
    columns = df.columns
    non_null_counts = F.array(*[F.count(named(name)) for name in columns])
    return melt(
        df.agg(F.count("*").alias("rows"), non_null_counts.alias("filled")),
        [],
        columns,
        "column_name",
        position=lambda name: F.lit(columns.index(name) + 1),
        column_count=lambda _: F.lit(len(columns)),
        row_count=lambda _: F.expr("rows"),
        null_count=lambda name: F.expr(f"rows - filled[{columns.index(name)}]"),
        is_empty=lambda _: F.expr("rows = 0"),
    )


def reconcile_rollup(
    rollup_df: DataFrame,
    published_df: DataFrame,
    keys: Sequence[str],
    value_cols: tuple[str, str],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Full outer join computed and published totals by key. ``ok`` is true if they match within ``tolerance``."""
    return rollup_df.join(published_df, list(keys), "full").withColumn(
        "ok", is_close(*value_cols, tolerance)
    )
