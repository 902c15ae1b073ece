"""Row filters. Each documents its null handling and compares raw columns to allow predicate pushdown."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.base import all_of, any_of, named
from gridtally.functions.numbers import finite
from gridtally.functions.periods import is_valid_period, starts_with_year


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows where ``column`` equals ``value``."""
    return df.filter(F.col(column) == value)


def filter_isin(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Keep rows where ``column`` equals one of ``values``."""
    return df.filter(F.col(column).isin(list(values)))


def filter_by_entities(
    df: DataFrame, columns: Iterable[str], entities: Iterable[str] | None
) -> DataFrame:
    """Keep rows where any of ``columns`` is in ``entities``, ignoring missing columns. ``None`` keeps all rows."""
    if entities is None:
        return df
    return df.filter(
        any_of(
            F.col(column).isin(list(entities))
            for column in columns
            if column in df.columns
        )
    )


def filter_leaf_series(
    df: DataFrame, flag_col: str = "is_aggregate_series"
) -> DataFrame:
    """Keep rows flagged as non-aggregate. Rows with a null flag are dropped to avoid double counting."""
    return df.filter(F.col(flag_col) == F.lit(False))


def drop_sentinel(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Drop rows that hold a placeholder such as ``Not Available``. Nulls stay."""
    return df.filter(~F.col(column).eqNullSafe(sentinel))


def exclude_totals(
    df: DataFrame, column: str, keyword: str = "Total", ignore_case: bool = False
) -> DataFrame:
    """Drop subtotal rows, identified by ``keyword`` anywhere in their label. Null labels are kept."""
    is_total = (
        F.lower(column).contains(keyword.lower())
        if ignore_case
        else F.col(column).contains(keyword)
    )
    return df.filter(F.isnull(column) | ~is_total)


def exclude_labels(
    df: DataFrame, column: str, labels: Iterable[str], ignore_case: bool = False
) -> DataFrame:
    """Drop rows whose full label is in ``labels``. Null labels are kept."""
    if ignore_case:
        is_excluded = F.lower(column).isin([label.lower() for label in labels])
    else:
        is_excluded = F.col(column).isin(list(labels))
    return df.filter(F.isnull(column) | ~is_excluded)


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows in which any key is null."""
    return df.filter(all_of(map(F.isnotnull, keys)))


def drop_empty_rows(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Drop rows in which every measure is null, NaN or infinite."""
    return df.filter(any_of(finite(named(name)).isNotNull() for name in measures))


def filter_years(
    df: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Keep rows with ``year`` between ``start`` and ``end``, inclusive. ``None`` means unbounded."""
    return _filter_between(df, "year", start, end)


def filter_valid_years(df: DataFrame) -> DataFrame:
    """Keep rows whose ``period`` starts with a year and add ``year``. Annual sums do not need a valid month."""
    return df.filter(starts_with_year("period")).withColumn(
        "year", F.substring("period", 1, 4).try_cast("int")
    )


def filter_valid_months(
    df: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Keep rows whose ``period`` is a valid ``YYYY-MM`` within inclusive bounds, and add ``month`` and ``year``.

    Valid periods sort lexicographically, so the bounds are applied to the raw column and pushed down to the scan.
    """
    valid_df = _filter_between(df, "period", start, end).filter(
        is_valid_period("period")
    )
    return valid_df.withColumn("month", F.col("period").try_cast("date")).withColumn(
        "year", F.year("month")
    )


def filter_months_by_year_range(
    df: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Apply ``filter_valid_months`` with whole years as bounds."""
    return filter_valid_months(
        df,
        None if start is None else f"{start}-01",
        None if end is None else f"{end}-12",
    )


def filter_snapshot_month(
    df: DataFrame, month: int = 12, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Keep one snapshot month per year, as stock measures cannot be summed over time. Years without it are dropped."""
    return filter_months_by_year_range(
        df.filter(F.col("period").endswith(f"-{month:02d}")), start, end
    )


def filter_year_and_series(
    df: DataFrame, year: int, **series_filters: str
) -> DataFrame:
    """Keep the monthly rows of ``year`` that match every ``column=value`` filter."""
    series_df = df.filter(
        all_of(F.col(column) == value for column, value in series_filters.items())
    )
    return filter_months_by_year_range(series_df, year, year)


def _filter_between(
    df: DataFrame, column: str, start: object, end: object
) -> DataFrame:
    if start is not None:
        df = df.filter(F.col(column) >= start)
    if end is not None:
        df = df.filter(F.col(column) <= end)
    return df
