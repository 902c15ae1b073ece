"""Logistic adoption curves for wind and solar."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.models.fitting import fit_logistic
from gridtally.plans.countries import build_mix_vectors


def adoption_curves(
    countries: DataFrame, first_year: int = 2000, min_years: int = 10
) -> DataFrame:
    """Fit a logistic curve to each country's combined wind and solar share, with its sum of squared errors ``sse``.

    Countries with fewer than ``min_years`` years of data, or with no wind or solar in any year, are excluded.
    """
    shares = build_mix_vectors(countries, first_year).select(
        "country", "year", (F.col("Wind") + F.col("Solar")).alias("share")
    )
    series = shares.groupBy("country").agg(
        F.sort_array(F.collect_list(F.struct("year", "share"))).alias("points"),
        F.count("*").cast("int").alias("years"),
        F.max("share").alias("peak"),
    )

    @F.arrow_udf("struct<ceiling: double, rate: double, midpoint: double, sse: double>")
    def fit_udf(points: pa.Array) -> pa.Array:
        return fit_logistic(points)

    fitted = series.filter(
        (F.col("years") >= min_years) & (F.col("peak") > 0)
    ).withColumn("curve", fit_udf("points"))
    return fitted.select("country", "years", "curve.*")
