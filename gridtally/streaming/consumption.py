"""Streaming job for monthly consumption."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.units import convert_units
from gridtally.operators.filters import drop_null_keys, filter_isin
from gridtally.plans import consumption
from gridtally.sinks.journal import Journal, latest_batch_resolver
from gridtally.sinks.store import RESULT, Store
from gridtally.sources.feeds import NATIONAL_CONSUMPTION, stream_feed
from gridtally.streaming.runner import run_stream
from gridtally.taxonomy import FOSSIL_SERIES

_SERIES_YEAR_KEY = [*consumption.SERIES_KEY, "year"]


def stream_consumption_year_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit an area's annual fossil consumption once all twelve months have arrived, and update it on restatements.

    Each month uses its most recently fetched value. ``completed_at`` is when the last missing month was first
    fetched, and restatements do not change it.
    """
    fossil_df = filter_isin(
        stream_feed(spark, data_dir, NATIONAL_CONSUMPTION, files_per_batch),
        "msn",
        FOSSIL_SERIES,
    )
    complete_years_df = aggregate_complete_years(fossil_df)
    store = Store(spark, out_dir, "stream_consumption_year_close")
    journal = Journal(store, RESULT, latest_batch_resolver(_SERIES_YEAR_KEY))
    run_stream(
        complete_years_df, store, lambda batch_df, _: journal.append(batch_df), interval
    )
    return journal.read(complete_years_df.schema)


def aggregate_complete_years(national: DataFrame) -> DataFrame:
    """Total the years that have a value for every month, using one stateful aggregation with twelve slots per year."""

    def aggregate_by_month(agg_expr: str, alias: str) -> Column:
        monthly_aggs = [
            F.expr(f"{agg_expr} FILTER (WHERE season = {month})")
            for month in range(1, 13)
        ]
        return F.array_compact(F.array(*monthly_aggs)).alias(alias)

    monthly_df = drop_null_keys(
        consumption.parse_monthly_values(national), ["value"]
    ).withColumn("season", F.month("month"))
    annual_df = monthly_df.groupBy(*_SERIES_YEAR_KEY).agg(
        aggregate_by_month("max(struct(fetched_at, value))", "latest"),
        aggregate_by_month("min(fetched_at)", "first_fetched"),
    )
    total = F.aggregate("latest", F.lit(0.0), lambda acc, month: acc + month["value"])
    return annual_df.filter(F.array_size("latest") == 12).select(
        *_SERIES_YEAR_KEY,
        convert_units(total, "TBTU", "QBTU").alias("qbtu"),
        F.array_max("first_fetched").alias("completed_at"),
    )
