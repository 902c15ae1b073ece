"""Table operators that take DataFrames and return a DataFrame, so they can be chained with ``DataFrame.transform``.

Operators that accept raw feed rows use partial aggregation, so skewed keys are reduced before the shuffle.
Operators that process a whole group in one task document this and expect *cells*: rows pre-aggregated to one
per period and category, so that the row count per entity is bounded by the date range.
"""
