"""Operators that select, rename and fill columns of inputs subject to schema drift."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.errors import SchemaError
from gridtally.functions.base import named
from gridtally.functions.numbers import finite


def column_name(label: str) -> str:
    """Convert a category label to a column name that needs no quoting, e.g. ``Wood/Waste`` to ``wood_waste``."""
    return re.sub(r"\W+", "_", label.lower())


def normalize_headers(df: DataFrame, lower: bool = False) -> DataFrame:
    """Strip and optionally lowercase column names. If normalized names collide, keep the first column."""
    first_positions: dict[str, int] = {}
    for position, name in enumerate(df.columns):
        first_positions.setdefault(
            name.strip().lower() if lower else name.strip(), position
        )
    return select_by_position(df, first_positions)


def select_by_position(df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Select and rename columns using a mapping of new name to zero-based position."""
    indexed_df = df.toDF(*[f"_{position}" for position in range(len(df.columns))])
    return indexed_df.select(*[f"_{position}" for position in positions.values()]).toDF(
        *positions
    )


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that do not exist."""
    existing_cols = set(df.columns)
    return df.select(*[named(name) for name in columns if name in existing_cols])


def select_by_pattern(
    df: DataFrame, pattern: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by all other columns whose name contains a match for ``pattern``."""
    matching_cols = [
        name for name in df.columns if name not in keep and re.search(pattern, name)
    ]
    return select_existing(df, [*keep, *matching_cols])


def rename_series(
    df: DataFrame, renames: Mapping[str, str], keep: Sequence[str] | None = None
) -> DataFrame:
    """Rename the columns in ``renames`` that exist. ``keep`` lists the other columns to retain (default: all)."""
    selected_df = df if keep is None else select_existing(df, [*keep, *renames])
    return selected_df.toDF(*[renames.get(name, name) for name in selected_df.columns])


def require_columns(
    df: DataFrame, required: Iterable[str], source: str = "the input"
) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``SchemaError`` listing all missing required columns."""
    existing_cols = df.columns
    if missing_cols := [name for name in required if name not in existing_cols]:
        raise SchemaError(
            f"{source} lacks the columns {missing_cols}; it has {existing_cols}"
        )
    return df


def coalesce_columns(
    df: DataFrame, candidates: Sequence[str], output_col: str
) -> DataFrame:
    """Merge a measure's alternative columns into ``output_col``, taking the first non-null value in each row."""
    existing_cols = [candidate for candidate in candidates if candidate in df.columns]
    if not existing_cols:
        raise SchemaError(
            f"the input has none of the columns {list(candidates)}; it has {df.columns}"
        )
    other_cols = [named(column) for column in df.columns if column not in existing_cols]
    return df.select(
        *other_cols, F.coalesce(*map(named, existing_cols)).alias(output_col)
    )


def fill_missing(
    df: DataFrame, measures: Iterable[str], fill_value: float | None = 0.0
) -> DataFrame:
    """Replace null, NaN and infinite measures with ``fill_value``."""
    return df.withColumns(
        {name: F.coalesce(finite(named(name)), F.lit(fill_value)) for name in measures}
    )


def add_column_without_inlining(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column, such as a parsed document, so that it is evaluated only once per row.

    Predicate pushdown through a projection copies the projected expression into every filter. Spark does
    not push those filters through a generator, so the value is produced by exploding a single-element array.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Columns missing from a batch are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
