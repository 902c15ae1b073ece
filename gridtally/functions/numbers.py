"""Numeric parsing and cleaning. Missing measures are always null: NaN and infinities are never parsed as values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions.base import ColumnOrName, as_column

_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"

# Fast path that matches nearly all values. These strings cannot overflow, so a plain cast parses them correctly.
_PLAIN_NUMBER_PATTERN = r"\A[0-9.-]{1,99}\z"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def to_number(text: ColumnOrName) -> Column:
    """Parse a decimal string such as ``-5``, ``.5`` or `` 1.2E3 `` as a double, returning null for anything else.

    A plain cast would also accept ``NaN``, ``inf``, ``12d`` and ``0x1p3``, and a single NaN propagates through a sum.
    """
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), value).when(
        text.rlike(_NUMBER_PATTERN), finite(value)
    )


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0.0))


def clean_number(text: ColumnOrName) -> Column:
    """Parse a report cell such as ``1,200`` as a double. Dashes, blanks and other non-numeric text become 0."""
    return coalesce_zero(to_number(F.replace(text, F.lit(","))))


def snap_to_zero(value: Column, below: float) -> Column:
    """Set values with a magnitude under ``below`` to exactly 0 to remove floating-point noise."""
    return F.when(F.abs(value) < below, 0.0).otherwise(value)


def is_close(left: ColumnOrName, right: ColumnOrName, tolerance: float) -> Column:
    """Check that both values are non-null and their difference, rounded to nine decimals, is under ``tolerance``."""
    difference = F.round(F.abs(as_column(left) - as_column(right)), 9)
    return F.coalesce(difference < tolerance, F.lit(False))
