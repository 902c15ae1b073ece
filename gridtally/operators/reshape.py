"""Operators that pivot, unpivot and densify tables, filling in rows missing from a feed."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.base import any_of, named, sum_columns, string_array
from gridtally.functions.numbers import coalesce_zero


def melt(
    wide: DataFrame,
    keys: Sequence[str],
    labels: Iterable[str],
    label_column: str = "category",
    **measures: Callable[[str], Column],
) -> DataFrame:
    """Unpivot to one row per input row and label. Each keyword argument builds a measure column from the label.

    Unlike ``DataFrame.unpivot``, this supports multiple measures and preserves the input partitioning.
    """
    structs = [
        F.struct(
            F.lit(label).alias(label_column),
            *[
                build_measure(label).alias(name)
                for name, build_measure in measures.items()
            ],
        )
        for label in labels
    ]
    return wide.select(*keys, F.array(*structs).alias("_cells")).select(
        *keys, F.inline_outer("_cells")
    )


def unpivot_years(
    wide: DataFrame, keys: Sequence[str], years: Iterable[int], value_col: str
) -> DataFrame:
    """Unpivot per-year columns into ``year`` and ``value_col``, skipping years that have no column."""
    year_cols = [str(year) for year in years if str(year) in wide.columns]
    long_df = melt(wide, keys, year_cols, "year", **{value_col: named})
    return long_df.withColumn("year", F.col("year").cast("int"))


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    value_col: str,
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Sum ``value_col`` into one column per category, named by ``output_cols``, in a single aggregation.

    The sum is null if a category has no rows, and 0 if all its values are null.
    """
    label = F.col(category_col)
    amount = coalesce_zero(value_col)
    sums = [
        F.sum(F.when(label == category, amount)).alias(name)
        for category, name in output_cols.items()
    ]
    return df.groupBy(*keys).agg(*sums)


def pivot_unique(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    value_col: str,
    output_cols: Mapping[str, str],
    count_col: str | None = None,
) -> DataFrame:
    """Pivot ``value_col`` into one column per category without summing.

    If a key has several rows for a category, that value is null and the output row is flagged ``duplicate``. For
    pre-aggregated input, ``count_col`` names the column holding the source row count.
    """
    pivot_cols, duplicate_flags = [], []
    for category, name in output_cols.items():
        in_category = F.col(category_col) == category
        is_duplicate = (
            F.sum(
                F.when(in_category, F.col(count_col) if count_col else 1).otherwise(0)
            )
            > 1
        )
        pivot_cols.append(
            F.when(~is_duplicate, F.max(F.when(in_category, F.col(value_col)))).alias(
                name
            )
        )
        duplicate_flags.append(is_duplicate)
    return df.groupBy(*keys).agg(
        *pivot_cols, any_of(duplicate_flags).alias("duplicate")
    )


def add_row_total(
    wide: DataFrame, measures: Iterable[str], output_col: str = "total"
) -> DataFrame:
    """Add the sum across the measure columns, skipping nulls."""
    return wide.withColumn(
        output_col, sum_columns(coalesce_zero(named(measure)) for measure in measures)
    )


def build_category_grid(
    df: DataFrame, entity: str, period_col: str, categories: Sequence[str]
) -> DataFrame:
    """Expand each entity and period in ``df`` to one row per listed category. Missing measures are null.

    ``reported`` is true if the entity has the category in any period. A row with a null category contributes only
    its period. The result is partitioned by entity, so windows over an entity need no further shuffle.
    """
    measures = [
        name for name in df.columns if name not in (entity, period_col, "category")
    ]
    map_entry = F.when(
        F.isnotnull("category"), F.struct("category", F.struct(*measures))
    )
    grid_df = (
        df.repartition(entity)
        .groupBy(entity, period_col)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("cells"))
        .withColumn("category", F.explode(string_array(categories)))
        .select(
            entity,
            period_col,
            "category",
            F.try_element_at("cells", "category").alias("cell"),
        )
    )
    is_reported = F.count("cell").over(Window.partitionBy(entity, "category")) > 0
    return grid_df.select(
        entity, period_col, "category", "cell.*", is_reported.alias("reported")
    )


def densify_all_categories(
    df: DataFrame,
    entity: str,
    period_col: str,
    value_col: str,
    categories: Sequence[str],
) -> DataFrame:
    """Densify each period to all listed categories, using 0 for those the entity never reports and null for gaps."""
    grid_df = build_category_grid(df, entity, period_col, categories)
    return grid_df.withColumn(
        value_col, F.when(F.col("reported"), F.col(value_col)).otherwise(0.0)
    ).drop("reported")


def densify_reported_categories(
    df: DataFrame, entity: str, period_col: str, categories: Sequence[str]
) -> DataFrame:
    """Densify each period to the listed categories that its entity reports in any period. Gaps are null."""
    return (
        build_category_grid(df, entity, period_col, categories)
        .filter("reported")
        .drop("reported")
    )


def align_periods(
    df: DataFrame, entity: str, period_col: str, series_col: str
) -> DataFrame:
    """Densify each series to every period of its entity. Gaps are null.

    Use this when the series are not known in advance: only an entity's periods are collected, never its series.
    """
    periods_df = df.groupBy(entity).agg(F.collect_set(period_col).alias(period_col))
    grid_df = (
        df.select(entity, series_col)
        .distinct()
        .join(periods_df, entity)
        .withColumn(period_col, F.explode(period_col))
    )
    return grid_df.join(df, [entity, period_col, series_col], "left")
