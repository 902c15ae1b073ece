"""Jobs for the monthly consumption feed. A month is *usable* if it has exactly one row and its value is numeric."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridtally.execution import get_or_materialize, checkpoint_to_table
from gridtally.models import forecast, gap_filling
from gridtally.operators.filters import filter_equals, filter_isin
from gridtally.operators.quality import audit_units
from gridtally.plans import consumption
from gridtally.sinks.store import Store
from gridtally.sources.feeds import NATIONAL_CONSUMPTION, Entities, read_feed
from gridtally.taxonomy import FOSSIL_COLUMNS


def monthly_fossil_consumption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    series: Mapping[str, str] = FOSSIL_COLUMNS,
    start: str = consumption.FIRST_MONTH,
    end: str | None = None,
    strict: bool = False,
    entities: Entities = None,
) -> DataFrame:
    """Pivot each area's monthly coal, gas and petroleum consumption into one column per fuel, in trillion Btu.

    ``series`` maps series codes to column names, and ``start`` and ``end`` are ``YYYY-MM`` bounds. A key with
    multiple rows gets a null value and its output row is flagged ``duplicate``. The duplicate rows are written
    to ``quarantine`` and fail the job in ``strict`` mode. Rows with an invalid period are written to ``undated``,
    and ``units`` lists the units of each series.
    """
    consumption_df = filter_isin(
        read_feed(spark, data_dir, NATIONAL_CONSUMPTION, entities), "msn", series
    )
    period_sums = get_or_materialize(consumption.sum_by_period(consumption_df, "unit"))
    invalid_rows = checkpoint_to_table(
        consumption.get_invalid_rows(consumption_df, period_sums, start, end)
    )
    return Store(spark, out_dir, "monthly_fossil_consumption").publish(
        consumption.pivot_series(period_sums, series, start, end),
        quarantine=filter_equals(invalid_rows, "reason", "repeated_key"),
        undated=filter_equals(invalid_rows, "reason", "invalid_period"),
        units=audit_units(period_sums, ["msn"], "records"),
        strict=strict,
    )


def resample_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample monthly series to annual sums in quadrillion Btu, zero-filling missing years in each area's range."""
    return consumption.compute_annual_sums(
        read_feed(spark, data_dir, NATIONAL_CONSUMPTION)
    )


def preview_rows(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Return the first raw rows of each area for spot-checking a load."""
    return consumption.preview_raw_rows(
        read_feed(spark, data_dir, NATIONAL_CONSUMPTION), rows
    )


def lookup_period(
    spark: SparkSession, data_dir: str, *, year: int = 2020, msn: str = "NNTCBUS"
) -> DataFrame:
    """Return each area's monthly values for one series and year, with the annual total in quadrillion Btu."""
    return consumption.get_monthly_drilldown(
        read_feed(spark, data_dir, NATIONAL_CONSUMPTION), year, msn
    )


def year_spine(spark: SparkSession, data_dir: str, *, step: int = 5) -> DataFrame:
    """Build a date spine of January 1 every ``step`` years over each area's reporting range, e.g. for axis ticks."""
    return consumption.build_calendar(
        read_feed(spark, data_dir, NATIONAL_CONSUMPTION), step
    )


def consumption_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing months within each series, which annual sums would silently treat as zero."""
    return consumption.find_series_gaps(
        read_feed(spark, data_dir, NATIONAL_CONSUMPTION)
    )


def consumption_anomalies(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.5
) -> DataFrame:
    """Detect outliers among usable months, using a robust z-score against the median of the same calendar month."""
    return consumption.detect_anomalies(
        read_feed(spark, data_dir, NATIONAL_CONSUMPTION), threshold
    )


def consumption_gap_filling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing months from each series' annual level and seasonality, so that all years are comparable.

    Imputed values are flagged ``filled``. Series whose fit did not converge are listed in ``unconverged``.
    """
    fits = checkpoint_to_table(
        gap_filling.fit_seasonality(read_feed(spark, data_dir, NATIONAL_CONSUMPTION))
    )
    store = Store(spark, out_dir, "consumption_gap_filling")
    return store.publish(
        gap_filling.fill_gaps(fits),
        unconverged=gap_filling.get_unconverged_series(fits),
    )


def consumption_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, year: int = 2024
) -> DataFrame:
    """Forecast the twelve months of ``year`` for each series from the preceding years.

    Each forecast is joined to the actual value and the prior-year baseline. The ``errors`` output compares the
    forecast with that baseline.
    """
    monthly_values = checkpoint_to_table(
        forecast.get_months_through_year(
            read_feed(spark, data_dir, NATIONAL_CONSUMPTION), year
        )
    )
    store = Store(spark, out_dir, "consumption_forecast")
    forecasts_with_actuals = store.publish(
        forecast.join_actuals(
            forecast.fit_forecasts(monthly_values, year), monthly_values, year
        )
    )
    store.write("errors", forecast.compute_forecast_errors(forecasts_with_actuals))
    return forecasts_with_actuals
