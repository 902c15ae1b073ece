"""Impute missing months in consumption series from their annual level and seasonal pattern."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.periods import period_start_date
from gridtally.models.fitting import fit_seasonal_factors
from gridtally.plans.consumption import SERIES_KEY, get_usable_months


def fit_seasonality(
    national: DataFrame, tolerance: float = 1e-13, max_sweeps: int = 100_000
) -> DataFrame:
    """Return one row per series with its observed ``years``, twelve monthly ``factors`` and a ``converged`` flag.

    Only positive values count as observed. A series needs at least one complete year, which links all months
    and makes the solution unique.
    """
    observed = (
        get_usable_months(national)
        .filter("value > 0")
        .withColumn("season", F.month("month"))
    )
    values = F.array(
        *[
            F.expr(f"max(value) FILTER (WHERE season = {season})")
            for season in range(1, 13)
        ]
    )
    series = (
        observed.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, F.year("month").alias("year"))
        .agg(values.alias("values"), F.count("*").alias("months"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("year", "values"))).alias("years"),
            F.max("months").alias("months"),
        )
        .filter("months = 12")
    )

    @F.arrow_udf("struct<factors: array<double>, converged: boolean>")
    def fit_udf(years: pa.Array) -> pa.Array:
        return fit_seasonal_factors(years, tolerance, max_sweeps)

    return series.select(*SERIES_KEY, "years", fit_udf("years").alias("fit")).select(
        *SERIES_KEY, "years", "fit.*"
    )


def fill_gaps(fits: DataFrame) -> DataFrame:
    """Return all twelve months of each observed year. Gaps are imputed as level times factor and marked ``filled``."""
    observed_sum = "aggregate(array_compact(values), 0D, (sum, value) -> sum + value)"
    observed_weight = "aggregate(sequence(0, 11), 0D, (sum, at) -> sum + if(values[at] IS NULL, 0D, factors[at]))"
    return (
        fits.select(*SERIES_KEY, "factors", F.inline_outer("years"))
        .withColumn(
            "level", F.try_divide(F.expr(observed_sum), F.expr(observed_weight))
        )
        .select(
            *SERIES_KEY,
            "year",
            "factors",
            "level",
            F.posexplode("values").alias("at", "observed"),
        )
        .select(
            *SERIES_KEY,
            period_start_date("year", F.col("at") + 1).alias("month"),
            F.expr("coalesce(observed, level * factors[at])").alias("value"),
            F.isnull("observed").alias("filled"),
        )
    )


def get_unconverged_series(fits: DataFrame) -> DataFrame:
    return fits.filter("NOT converged").select(*SERIES_KEY)
