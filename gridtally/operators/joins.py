"""Joins that handle data skew, where a single join key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.execution import ROWS_PER_TASK, get_or_materialize, checkpoint_to_table
from gridtally.operators.aggregate import count_by_key

# Cap on the number of salted keys, to bound the broadcast size. Any other key has under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sizes: DataFrame | None = None,
    spread_by: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``left_df`` to ``right_df``, which has one row per key, salting every key too large for one task.

    Spark's skew join optimization does not cover this case: it skips joins whose other side was aggregated by the
    same key, and it uses compressed size, which underestimates heavily duplicated data. ``sizes`` optionally gives
    precomputed ``records`` counts per key. ``how`` may be any join type that drops unmatched right-side rows.

    The salt must be deterministic across task retries. It is derived from a hash of the ``spread_by`` column if given.
    Otherwise it uses the row's input position, so ``left_df`` must be read from files with no intervening shuffle.
    """
    keys = list(keys)
    hot_keys_df = (count_by_key(left_df, keys) if sizes is None else sizes).filter(
        F.col("records") > rows_per_task
    )
    if hot_keys_df.isEmpty():
        return left_df.join(right_df, keys, how)

    num_salts = F.ceil(F.col("records") / rows_per_task).cast("int").alias("_pieces")
    salt_counts_df = F.broadcast(
        checkpoint_to_table(
            hot_keys_df.orderBy(F.desc("records"))
            .limit(_MAX_HOT_KEYS)
            .select(*keys, num_salts)
        )
    )
    salted_df = (
        left_df.withColumn(
            "_origin",
            F.xxhash64(spread_by) if spread_by else F.monotonically_increasing_id(),
        )
        .join(salt_counts_df, keys, "left")
        .select(
            *left_df.columns,
            F.expr("int(pmod(_origin, coalesce(_pieces, 1))) AS _salt"),
        )
    )
    exploded_salts = F.expr("explode(sequence(0, coalesce(_pieces, 1) - 1)) AS _salt")
    replicated_df = right_df.join(salt_counts_df, keys, "left").select(
        *right_df.columns, exploded_salts
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys`` on all columns of ``keys``, preserving the column order of ``df``."""
    return df.join(keys, keys.columns, "left_semi").select(*df.columns)


def skew_aware_semi_join(df: DataFrame, key_counts_df: DataFrame) -> DataFrame:
    """Like ``semi_join``, but for raw rows: salts hot keys using the ``records`` counts in ``key_counts_df``."""
    key_counts_df = get_or_materialize(key_counts_df)
    keys_df = key_counts_df.drop("records")
    return salted_join(
        df, keys_df, keys_df.columns, "left_semi", sizes=key_counts_df
    ).select(*df.columns)
