"""Reconcile generation by category with the published monthly totals."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.base import string_array
from gridtally.functions.numbers import to_number
from gridtally.models.fitting import fit_ipf
from gridtally.operators.classify import Lookup, classify_with_default
from gridtally.operators.filters import filter_valid_months
from gridtally.plans.generation import filter_all_sector_rows
from gridtally.taxonomy import ALL_FUELS


def balance_generation(
    monthly: DataFrame, fuel_lookup: Lookup, num_iterations: int = 20
) -> DataFrame:
    """Scale each location-year's cells to the published monthly totals while preserving its annual fuel mix.

    Only positive values can be scaled, and months without a published total are excluded. A location-year
    has at most twelve cells per category, so all its iterations run in one task with no shuffle between them.
    """
    classified = classify_with_default(
        filter_valid_months(filter_all_sector_rows(monthly)),
        fuel_lookup,
        "fueltypeid",
        default=None,
    )
    value = F.col("value")
    category = F.col("category")
    parsed = classified.withColumn("value", to_number("generation")).withColumn(
        "value", F.when(value > 0, value)
    )
    reported = F.array(
        *[F.sum(F.when(category == name, value)) for name in fuel_lookup.categories]
    )
    monthly_totals = parsed.groupBy("location", "month").agg(
        F.max(F.when(F.col("fueltypeid") == ALL_FUELS, value)).alias("target"),
        reported.cast("array<double>").alias("reported"),
    )
    location_years = (
        monthly_totals.filter("target IS NOT NULL AND array_max(reported) IS NOT NULL")
        .groupBy("location", F.year("month"))
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "target", "reported"))).alias(
                "given"
            )
        )
    )

    @F.arrow_udf("array<array<double>>")
    def balance_udf(years: pa.Array) -> pa.Array:
        return fit_ipf(years, num_iterations)

    return (
        location_years.withColumn("balanced", balance_udf("given"))
        .select("location", F.inline_outer(F.arrays_zip("given", "balanced")))
        .select(
            "*",
            F.posexplode(string_array(fuel_lookup.categories)).alias("at", "category"),
        )
        .selectExpr(
            "location",
            "given.month",
            "category",
            "given.reported[at] AS reported",
            "balanced[at] AS balanced",
        )
        .filter("reported IS NOT NULL")
    )
