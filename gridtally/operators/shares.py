"""Share-of-total calculations and chart layout. These operators expect aggregated input, not raw rows."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.base import named, string_array
from gridtally.functions.numbers import coalesce_zero


def add_share_of_total(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each row's ``share`` of its group total, or null if the total is 0. Negative values are not clipped."""
    return df.withColumn(
        "share", F.try_divide(value_col, _group_total(keys, value_col))
    )


def add_percent_of_total(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``pct``, each row's percentage (0 to 100) of its group total, or null if the total is 0."""
    return df.withColumn(
        "pct", F.try_divide(F.col(value_col) * 100, _group_total(keys, value_col))
    )


def filter_positive_totals(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Keep the groups whose total is positive."""
    return (
        df.withColumn("_total", _group_total(keys, value_col))
        .filter("_total > 0")
        .drop("_total")
    )


def flag_active_series(
    df: DataFrame, keys: Sequence[str], value_col: str, decimals: int | None = None
) -> DataFrame:
    """Add ``active``, true if the series has any positive value and should therefore appear in a chart legend.

    Pass ``decimals`` for summed values, where floating-point error can leave a small positive residual.
    """
    max_value = F.max(value_col).over(Window.partitionBy(*keys))
    return df.withColumn(
        "active",
        coalesce_zero(max_value if decimals is None else F.round(max_value, decimals))
        > 0,
    )


def stack_bands(
    wide_df: DataFrame, keys: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Compute the lower and upper edge of each band when the ``categories`` columns are stacked bottom to top."""
    edges = list(
        accumulate(
            (coalesce_zero(named(category)) for category in categories),
            initial=F.lit(0.0),
        )
    )
    bands_df = wide_df.select(*keys, F.array(*edges).alias("edges")).select(
        "*", F.posexplode(string_array(categories))
    )
    return bands_df.selectExpr(
        *keys,
        "col AS category",
        "pos + 1 AS ordinal",
        "edges[pos] AS lower_edge",
        "edges[pos + 1] AS upper_edge"
    )


def compute_bar_segments(
    df: DataFrame, keys: Sequence[str], label_col: str, label_threshold: float
) -> DataFrame:
    """Compute the start and midpoint of each segment in a group's stacked bar, ordered by ``pct`` descending.

    ``labelled`` flags segments wider than ``label_threshold``, which have room for a label.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("pct"), label_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn(
        "start_pct", coalesce_zero(F.sum("pct").over(preceding_window))
    ).withColumns(
        {
            "mid_pct": F.col("start_pct") + F.col("pct") / 2,
            "labelled": F.round("pct", 9) > label_threshold,
        }
    )


def _group_total(keys: Sequence[str], value_col: str) -> Column:
    return F.sum(value_col).over(Window.partitionBy(*keys))
