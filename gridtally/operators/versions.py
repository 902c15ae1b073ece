"""Deduplication, upserts and history for versioned records. Results are idempotent and independent of row order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, treating null as the smallest value.

    Ties are broken by the remaining columns, so the result is deterministic regardless of input order.
    Each keyword argument adds or replaces a column with an aggregate over all rows for the key. This uses
    an aggregation rather than a window, so it scales to any number of rows per key.
    """
    other_columns = [
        name for name in df.columns if name not in (*keys, *order, *aggregates)
    ]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_columns)).alias("_latest"), *agg_exprs
    )
    return latest_df.select(*keys, "_latest.*", *aggregates).select(
        *dict.fromkeys([*df.columns, *aggregates])
    )


def filter_latest_period(
    df: DataFrame, keys: Sequence[str], *period_columns: str
) -> DataFrame:
    """Keep all rows in each group's latest period. Each task drops its earlier rows before the shuffle."""
    period_rank = F.rank().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, period_columns))
    )
    return (
        df.withColumn("_recency", period_rank).filter("_recency = 1").drop("_recency")
    )


def newest_edition(
    df: DataFrame, entity: str, cell: Sequence[str], edition: Sequence[str]
) -> DataFrame:
    """Return each entity's latest edition, deduplicated by ``cell``. Keys found only in older editions are dropped."""
    return filter_latest_period(
        get_latest_rows(df, [entity, *cell], edition), [entity], *edition
    )


def upsert_by_key(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: DataFrame,
    resolve: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replace the rows of ``target_df`` that match ``keys`` with ``updates_df``.

    If ``resolve`` is given, it is applied to the union of the matched rows and the updates to produce the replacements.
    Unmatched rows pass through unchanged, and are not shuffled if ``keys`` is small enough to broadcast.
    """
    if resolve:
        updates_df = resolve(
            target_df.join(keys, keys.columns, "left_semi").unionByName(updates_df)
        )
    return (
        target_df.join(keys, keys.columns, "left_anti")
        .unionByName(updates_df)
        .select(*target_df.columns)
    )


def build_scd2_history(
    snapshots_df: DataFrame,
    keys: Sequence[str],
    period_column: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history from one row per key and period, merging consecutive rows with equal attributes.

    Each version runs from ``valid_from`` to the start of the next version (``valid_to``, null if current).
    ``snapshots`` counts the input rows it covers. Missing periods do not close a version.
    """
    key_window = Window.partitionBy(*keys).orderBy(period_column)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attribute_struct = F.struct(*attributes)
    changes_df = snapshots_df.withColumns(
        {
            "_changed": ~attribute_struct.eqNullSafe(
                F.lag(attribute_struct).over(key_window)
            ),
            "_place": F.row_number().over(key_window),
            "_end": F.count("*").over(unbounded_window) + 1,
        }
    ).filter("_changed")
    return changes_df.select(
        *keys,
        F.col(period_column).alias("valid_from"),
        F.lead(period_column).over(key_window).alias("valid_to"),
        *attributes,
        (F.coalesce(F.lead("_place").over(key_window), "_end") - F.col("_place")).alias(
            "snapshots"
        ),
    )
