"""Analyses of the monthly consumption feed. Series are identified by ``msn`` and measured in trillion Btu."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.execution import checkpoint_to_table, materialize_if_sharing
from gridtally.functions.numbers import coalesce_zero, to_number
from gridtally.functions.periods import is_valid_period, year_to_period_keys, year_spine
from gridtally.functions.units import convert_units
from gridtally.operators.aggregate import sum_by_key, collapse_duplicate_keys
from gridtally.operators.filters import (
    drop_null_keys,
    filter_isin,
    filter_year_and_series,
    filter_valid_months,
)
from gridtally.operators.joins import salted_join
from gridtally.operators.ordering import preview_rows
from gridtally.operators.quality import get_rejected_rows
from gridtally.operators.reshape import pivot_unique
from gridtally.operators.timeseries import (
    find_month_gaps,
    resample_sum,
    add_modified_z_scores,
)
from gridtally.taxonomy import FOSSIL_COLUMNS

SERIES_KEY = ["area", "msn"]

# The first month of the monthly fossil series.
FIRST_MONTH = "1973-01"


def parse_monthly_values(
    national_df: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Keep rows with a valid period, add ``month`` and ``year``, and parse ``value`` (null if non-numeric)."""
    return filter_valid_months(national_df, start, end).withColumn(
        "value", to_number("value")
    )


def get_usable_months(
    national_df: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Return the months for which a series has exactly one row and its value is numeric."""
    deduplicated_df = collapse_duplicate_keys(
        parse_monthly_values(national_df, start, end), [*SERIES_KEY, "month"], "value"
    )
    return drop_null_keys(deduplicated_df, ["value"]).drop("duplicate")


def sum_by_period(national_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum ``value`` and count ``records`` by series, ``period`` and any ``extra_keys``."""
    grouped = national_df.groupBy(*SERIES_KEY, "period", *extra_keys)
    return grouped.agg(
        F.sum(to_number("value")).alias("value"), F.count("*").alias("records")
    )


def pivot_series(
    period_sums_df: DataFrame,
    series_columns: Mapping[str, str] = FOSSIL_COLUMNS,
    start: str = FIRST_MONTH,
    end: str | None = None,
) -> DataFrame:
    """Pivot ``sum_by_period`` output to one row per area and month. ``series_columns`` maps codes to column names."""
    monthly_df = filter_valid_months(
        filter_isin(period_sums_df, "msn", series_columns), start, end
    )
    return pivot_unique(
        monthly_df, ["area", "month"], "msn", "value", series_columns, "records"
    )


def compute_annual_sums(national_df: DataFrame) -> DataFrame:
    """Sum each series to annual ``qbtu`` over its area's full date range. ``repeats`` counts duplicates in the sum."""
    annual_df = resample_sum(parse_monthly_values(national_df), *SERIES_KEY, "value")
    return annual_df.select(
        *SERIES_KEY,
        "year",
        convert_units("value", "TBTU", "QBTU").alias("qbtu"),
        "repeats"
    )


def find_duplicate_periods(period_sums_df: DataFrame) -> DataFrame:
    """Find the series and periods with multiple ``records`` in ``sum_by_period`` output, ignoring any extra keys."""
    return materialize_if_sharing(
        sum_by_key(period_sums_df, [*SERIES_KEY, "period"], "records").filter(
            "records > 1"
        )
    )


def get_invalid_rows(
    national_df: DataFrame,
    period_sums_df: DataFrame,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return raw rows with an invalid period, or in a month within the bounds that ``period_sums_df`` shows is duplicated."""
    join_keys = [*SERIES_KEY, "period"]
    duplicates_df = checkpoint_to_table(
        filter_valid_months(find_duplicate_periods(period_sums_df), start, end).select(
            *join_keys, "records"
        )
    )
    joined_df = salted_join(
        national_df, duplicates_df, join_keys, "left", sizes=duplicates_df
    )
    rejected_df = get_rejected_rows(
        joined_df,
        invalid_period=~is_valid_period("period"),
        repeated_key=F.isnotnull("records"),
    )
    return rejected_df.select(*national_df.columns, "reason")


def preview_raw_rows(national_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` raw rows for each area, without cleaning or filtering."""
    columns = ["period", "msn", "value", "unit"]
    preview_df = preview_rows(
        national_df.select("area", *columns),
        ["area"],
        [F.asc_nulls_last(name) for name in columns],
        num_rows,
    )
    return preview_df.select("area", "position", *columns)


def get_monthly_drilldown(national_df: DataFrame, year: int, msn: str) -> DataFrame:
    """Return the rows for one series and year, each with its area's annual total as ``year_qbtu``."""
    monthly_df = filter_year_and_series(national_df, year, msn=msn).select(
        "area", "month", to_number("value").alias("value")
    )
    year_qbtu = convert_units(coalesce_zero(F.sum("value")), "TBTU", "QBTU")
    totals_df = checkpoint_to_table(
        monthly_df.groupBy("area").agg(
            year_qbtu.alias("year_qbtu"), F.count("*").alias("records")
        )
    )
    return salted_join(monthly_df, totals_df.drop("records"), ["area"], sizes=totals_df)


def build_calendar(national_df: DataFrame, step: int = 5) -> DataFrame:
    """List the year starts in each area's date range at ``step``-year intervals, with the period keys the feeds use."""
    spine_df = (
        filter_valid_months(national_df)
        .groupBy("area")
        .agg(year_spine(F.min("month"), F.max("month"), step).alias("years"))
    )
    return spine_df.select("area", F.explode("years").alias("year")).withColumns(
        year_to_period_keys("year")
    )


def find_series_gaps(national_df: DataFrame) -> DataFrame:
    """Find runs of consecutive months with no numeric value within each series."""
    return find_month_gaps(
        drop_null_keys(parse_monthly_values(national_df), ["value"]), SERIES_KEY
    )


def detect_anomalies(
    national_df: DataFrame, threshold: float = 3.5, min_years: int = 5
) -> DataFrame:
    """Find outliers among usable months by modified z-score, computed per series and calendar month across years."""
    season_keys = [*SERIES_KEY, "season"]
    monthly_df = get_usable_months(national_df).withColumn("season", F.month("month"))
    counted_df = monthly_df.withColumn(
        "years", F.count("*").over(Window.partitionBy(*season_keys))
    )
    scored_df = add_modified_z_scores(counted_df, season_keys, "value")
    outliers_df = scored_df.filter(
        (F.col("years") >= min_years) & (F.abs("score") > threshold)
    )
    return outliers_df.select(*SERIES_KEY, "month", "value", "typical", "score")
