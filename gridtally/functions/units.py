"""Conversions between the units that the feeds are published in."""

from pyspark.sql import Column

from gridtally.functions.base import ColumnOrName, as_column

# Divisor for each (source unit, target unit) pair. A barrel of crude contains 5.8 MMBtu.
_DIVISORS = {
    ("MW", "GW"): 1000.0,
    ("MWh", "GWh"): 1000.0,
    ("TWh", "PWh"): 1000.0,
    ("TBTU", "QBTU"): 1000.0,
    ("$/bbl", "$/MMBtu"): 5.8,
    ("percent", "fraction"): 100.0,
}


def convert_units(value: ColumnOrName, source: str, target: str) -> Column:
    """Convert a value between units. Divides directly, as multiplying by a reciprocal can change the last bit."""
    value = as_column(value)
    if source == target:
        return value
    if (source, target) in _DIVISORS:
        return value / _DIVISORS[source, target]
    if (target, source) in _DIVISORS:
        return value * _DIVISORS[target, source]
    raise ValueError(f"no conversion from {source} to {target}")
