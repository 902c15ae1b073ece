"""Shared helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Sum the columns from left to right, returning 0 if there are none."""
    return reduce(operator.add, map(as_column, columns), F.lit(0.0))


def string_array(values: Iterable[str]) -> Column:
    """Build an array literal that is typed as ``array<string>`` even when empty."""
    return F.lit(list(values)).cast("array<string>")


def map_values(column: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up each value in a small, static ``mapping``, returning null for unmapped values."""
    return F.try_element_at(
        F.map_from_arrays(string_array(mapping), string_array(mapping.values())),
        as_column(column),
    )


def ordinal(column: ColumnOrName, ordered_values: Sequence[str]) -> Column:
    """Return the 1-based position of each value in ``ordered_values``, or null if it is not listed."""
    return F.nullifzero(
        F.array_position(string_array(ordered_values), as_column(column))
    ).cast("int")
