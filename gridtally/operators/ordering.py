"""Ordering, ranking and top-N operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.execution import ROWS_PER_TASK, checkpoint_to_table
from gridtally.functions.base import ColumnOrName, ordinal
from gridtally.operators.joins import salted_join
from gridtally.operators.versions import filter_latest_period


def add_category_ordinal(
    df: DataFrame, column: str, ordered_labels: Sequence[str]
) -> DataFrame:
    """Add ``ordinal``, each label's 1-based position in a fixed reporting order."""
    return df.withColumn("ordinal", ordinal(column, ordered_labels))


def rank_within_group(
    df: DataFrame, keys: Sequence[str], value_col: ColumnOrName, label_col: str
) -> DataFrame:
    """Add a 1-based ``rank`` within each group of aggregated rows: value descending, nulls last, ties broken by label."""
    window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(value_col), label_col)
    return df.withColumn("rank", F.row_number().over(window))


def rank_categories(
    df: DataFrame, entity: str, value_col: str, decimals: int = 9
) -> DataFrame:
    """Rank the categories in each entity's latest year, comparing values rounded to ``decimals`` places."""
    latest_df = filter_latest_period(df, [entity], "year")
    return rank_within_group(
        latest_df, [entity], F.round(value_col, decimals), "category"
    )


def preview_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Groups may be of any size: for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by
    default), each task applies the limit locally before the shuffle.
    """
    numbered_df = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered_df.filter(F.col(output_col) <= n)


def sort_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based global row number without moving all rows to a single partition.

    Each range partition is sorted and numbered independently, then offset by the row count of preceding partitions.
    The row's input position is the last partitioning key, so large groups of ties are split across partitions. For
    that position to be deterministic across task retries, ``df`` must be read from files with no intervening shuffle.
    """
    partitioned_df = checkpoint_to_table(
        df.withColumn("_origin", F.monotonically_increasing_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
        .drop("_origin")
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    rows_before = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = rows_before + 1 - first_row_id
        rows_before += row_count
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_range")
    return partitioned_df.select(
        (F.col("_serial") + offset).alias(output_col), *df.columns
    )


def rank_entities(
    df: DataFrame,
    keys: Sequence[str],
    score: Column,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``rank`` by descending score, with ties sharing a rank, and the group size as ``entities``.

    Group sizes grow with the data, so they are checked first: if any group is too large for one task, ranks are
    derived from a range-partitioned sort instead of a window. Keys and score must not be null.
    """
    scored_df = checkpoint_to_table(df.withColumn("_score", score))
    if (
        scored_df.groupBy(*keys)
        .count()
        .filter(F.col("count") > rows_per_task)
        .isEmpty()
    ):
        window = Window.partitionBy(*keys)
        rank = F.rank().over(window.orderBy(F.desc("_score")))
        entity_count = F.count("*").over(window)
        return scored_df.select(
            *df.columns, rank.alias("rank"), entity_count.alias("entities")
        )

    numbered_df = sort_rows(scored_df, [*keys, F.desc("_score")], "_place")

    def add_group_stats(
        input_df: DataFrame, group_keys: list[str], output_col: str
    ) -> DataFrame:
        stats_df = checkpoint_to_table(
            numbered_df.groupBy(*group_keys).agg(
                F.min("_place").alias("start"), F.count("*").alias("records")
            )
        )
        lookup_df = stats_df.select(
            *group_keys, F.struct("start", "records").alias(output_col)
        )
        return salted_join(
            input_df, lookup_df, group_keys, sizes=stats_df, rows_per_task=rows_per_task
        )

    ranked_df = add_group_stats(
        checkpoint_to_table(add_group_stats(numbered_df, [*keys, "_score"], "_tie")),
        list(keys),
        "_group",
    )
    return ranked_df.select(
        *df.columns,
        F.expr("int(_tie.start - _group.start + 1) AS rank"),
        F.expr("_group.records AS entities")
    )
