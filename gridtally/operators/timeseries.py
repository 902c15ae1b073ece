"""Time series operators. A task processes one series at a time, with at most one row per month."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.base import all_of
from gridtally.functions.periods import (
    count_distinct_months,
    period_start_date,
    month_index,
)
from gridtally.operators.columns import union_batches

# The median absolute deviation of a standard normal distribution.
_MAD_SCALE_FACTOR = 0.6745


def count_records_by_month(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``records`` for each ``month`` present in a series. The result is partitioned by series.

    Monthly counts are packed into one 12-element array per year, so the shuffles move a twelfth of the rows.
    """
    monthly_counts = F.array(
        *[F.expr(f"count_if(season = {month})") for month in range(1, 13)]
    )
    date_parts_df = df.select(
        *keys, F.year("month").alias("year"), F.month("month").alias("season")
    )
    annual_df = (
        date_parts_df.groupBy(*keys, "year")
        .agg(monthly_counts.alias("counts"))
        .repartition(*keys)
    )
    monthly_df = annual_df.select(
        *keys, "year", F.posexplode("counts").alias("index", "records")
    ).filter("records > 0")
    return monthly_df.select(
        *keys, period_start_date("year", F.col("index") + 1).alias("month"), "records"
    )


def resample_sum(
    df: DataFrame,
    entity: str,
    series_col: str,
    value_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Resample from ``month`` to ``year`` by summing, zero-filling each series over its entity's full year range.

    ``repeats`` counts a year's rows in excess of one per month. For pre-aggregated input, ``count_col`` names the
    column holding the source row count.
    """
    measures = {
        value_col: F.sum(value_col),
        "repeats": (F.sum(count_col) if count_col else F.count("*"))
        - count_distinct_months("month"),
    }
    grouped = df.groupBy(entity, series_col, F.year("month").alias("year"))
    annual_df = grouped.agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    entity_window = Window.partitionBy(entity)
    series_window = Window.partitionBy(entity, series_col).orderBy("year")
    is_first_year = F.lag("year").over(series_window).isNull()
    covered_years = F.sequence(
        F.when(is_first_year, F.min("year").over(entity_window)).otherwise(
            F.col("year")
        ),
        F.coalesce(
            F.lead("year").over(series_window) - 1, F.max("year").over(entity_window)
        ),
    )
    padded_df = (
        annual_df.repartition(entity)
        .withColumn("_year", covered_years)
        .withColumn("_year", F.explode("_year"))
    )
    has_rows = F.col("_year") == F.col("year")
    sums = [
        F.zeroifnull(F.when(has_rows, F.col(name))).alias(name) for name in measures
    ]
    return padded_df.select(entity, series_col, F.col("_year").alias("year"), *sums)


def align_series(
    entity_series_df: DataFrame,
    shared_series_df: DataFrame,
    entities_df: DataFrame,
    dimensions: Mapping[str, Sequence],
) -> DataFrame:
    """Full outer join each entity's series with a series shared by all entities.

    ``dimensions`` maps each key column to the values to include, such as the fuels and the years.
    ``shared_series_df`` has one row per key, so the dimensions bound its size and it can be broadcast.
    """
    keys = list(dimensions)
    in_scope = all_of(
        F.col(key).isin(list(values)) for key, values in dimensions.items()
    )
    grid_df = entities_df
    for key, values in dimensions.items():
        grid_df = grid_df.withColumn(key, F.explode(F.lit(list(values))))
    shared_by_entity_df = grid_df.join(
        F.broadcast(shared_series_df.filter(in_scope)), keys
    )
    return shared_by_entity_df.join(
        entity_series_df.filter(in_scope), [*entities_df.columns, *keys], "full"
    )


def as_of_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Join each left row to the latest right row for its key at or before its period. Unmatched rows are dropped.

    Both sides must have one row per key and period. They are unioned and forward-filled, which avoids a range join.
    """

    def pack_payload(df: DataFrame, struct_col: str) -> DataFrame:
        payload_cols = [
            column for column in df.columns if column not in (*keys, period_col)
        ]
        return df.select(*keys, period_col, F.struct(*payload_cols).alias(struct_col))

    right_first_window = Window.partitionBy(*keys).orderBy(
        period_col, F.isnull("_quote")
    )
    forward_fill_window = right_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        union_batches(pack_payload(left_df, "_cell"), pack_payload(right_df, "_quote"))
        .withColumn(
            "_quote", F.last("_quote", ignorenulls=True).over(forward_fill_window)
        )
        .filter("_cell IS NOT NULL AND _quote IS NOT NULL")
        .select(*keys, period_col, "_cell.*", "_quote.*")
    )


def find_month_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each run of missing calendar months between the first and last month of a series."""
    previous_month = F.lag("month").over(Window.partitionBy(*keys).orderBy("month"))
    lagged_df = count_records_by_month(df, keys).withColumn("previous", previous_month)
    return lagged_df.select(
        *keys,
        F.add_months("previous", 1).alias("gap_start"),
        F.add_months("month", -1).alias("gap_end"),
        (month_index("month") - month_index("previous") - 1).alias("months"),
    ).filter("months > 0")


def add_modified_z_scores(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the group median as ``typical`` and each row's modified z-score as ``score``, which is null if the MAD is 0.

    The median and median absolute deviation (MAD) replace the mean and standard deviation, which an outlier can
    inflate enough to avoid detection (Iglewicz and Hoaglin, 1993).
    """
    window = Window.partitionBy(*keys)
    deviation = F.col(value_col) - F.col("typical")
    with_median_df = df.withColumn("typical", F.median(value_col).over(window))
    mad = F.median(F.abs(deviation)).over(window)
    return with_median_df.withColumn(
        "score", F.try_divide(_MAD_SCALE_FACTOR * deviation, mad)
    )
