"""Forecast monthly consumption from a level per calendar month and one linear trend per series.

A seasonal naive forecast repeats last year's noise. Averaging each calendar month across years removes most of that
noise, and the trend projects the average to the forecast year. All earlier years contribute, with exponentially
decaying weights. Outliers are removed first so that they do not distort the fit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.numbers import finite, coalesce_zero
from gridtally.functions.periods import period_start_date
from gridtally.plans.consumption import SERIES_KEY, get_usable_months

# A series is forecast only if it has at least MIN_RECENT_MONTHS usable months in the preceding RECENT_YEARS years.
RECENT_YEARS = 5
MIN_RECENT_MONTHS = 24

# Weight of each year relative to the following year.
_DECAY = 0.7

# An outlier deviates from its calendar month's median by more than this multiple of the series' median absolute
# deviation (MAD). Both are computed over five-year blocks, so that a long-term trend does not mask outliers.
_OUTLIER_THRESHOLD = 8.0


def get_months_through_year(national: DataFrame, year: int) -> DataFrame:
    """Return the usable months up to and including the forecast year."""
    months = get_usable_months(national, end=f"{year}-12")
    return months.select(
        *SERIES_KEY,
        F.year("month").alias("year"),
        F.month("month").alias("season"),
        "value",
    )


def fit_forecasts(months: DataFrame, year: int) -> DataFrame:
    """Return each series' ``forecast`` for each ``season`` (calendar month) of ``year``, using earlier years only."""
    block_window = Window.partitionBy(*SERIES_KEY, "era")
    season_window = Window.partitionBy(*SERIES_KEY, "era", "season")
    abs_deviation = F.abs(F.col("value") - F.col("typical"))
    age = year - F.col("year")
    recent_count = F.count_if(age <= RECENT_YEARS).over(Window.partitionBy(*SERIES_KEY))
    inliers = (
        months.filter(age > 0)
        .withColumn("era", F.ceil(age / RECENT_YEARS))
        .repartition(*SERIES_KEY)
        .withColumn("typical", F.median("value").over(season_window))
        .withColumns(
            {
                "usual": F.median(abs_deviation).over(block_window),
                "recent": recent_count,
            }
        )
        .filter(
            (F.col("recent") >= MIN_RECENT_MONTHS)
            & (abs_deviation <= _OUTLIER_THRESHOLD * F.col("usual"))
        )
        .withColumn("weight", F.pow(_DECAY, age))
    )

    def weighted_mean(col: Column) -> Column:
        return F.try_divide(F.sum(F.col("weight") * col), F.sum("weight"))

    value = F.col("value")
    season_stats = inliers.groupBy(*SERIES_KEY, "season").agg(
        weighted_mean(value).alias("level"),
        weighted_mean(age).alias("age"),
        (
            F.sum("weight")
            * (weighted_mean(value) * weighted_mean(age) - weighted_mean(value * age))
        ).alias("sxy"),
        (
            F.sum("weight")
            * F.round(weighted_mean(age * age) - weighted_mean(age) ** 2, 9)
        ).alias("sxx"),
    )
    models = season_stats.groupBy(*SERIES_KEY).agg(
        F.map_from_entries(
            F.collect_list(F.struct("season", F.struct("level", "age")))
        ).alias("seasons"),
        F.struct(F.avg("level").alias("level"), F.avg("age").alias("age")).alias(
            "any_season"
        ),
        coalesce_zero(F.try_divide(F.sum("sxy"), F.sum("sxx"))).alias("trend"),
    )
    baseline = F.coalesce(F.try_element_at("seasons", "season"), "any_season")
    forecast = coalesce_zero(
        finite(baseline["level"] + F.col("trend") * baseline["age"])
    )
    forecast_months = models.withColumn(
        "season", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    return forecast_months.select(*SERIES_KEY, "season", forecast.alias("forecast"))


def join_actuals(forecasts: DataFrame, months: DataFrame, year: int) -> DataFrame:
    """Left join each forecast to its ``actual`` and ``last_year`` values."""
    actuals = (
        months.filter(F.col("year") >= year - 1)
        .groupBy(*SERIES_KEY, "season")
        .agg(
            F.max(F.when(F.col("year") == year, F.col("value"))).alias("actual"),
            F.max(F.when(F.col("year") == year - 1, F.col("value"))).alias("last_year"),
        )
    )
    return forecasts.join(actuals, [*SERIES_KEY, "season"], "left").select(
        *SERIES_KEY,
        period_start_date(F.lit(year), "season").alias("month"),
        "forecast",
        "actual",
        "last_year",
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median relative errors of the forecast and the last-year baseline on the same months."""
    errors = [
        F.percentile_approx(
            F.try_divide(F.abs(F.col(pred_col) - F.col("actual")), "actual"), 0.5
        ).alias(f"{pred_col}_error")
        for pred_col in ("forecast", "last_year")
    ]
    return forecasts.filter("actual > 0 AND last_year IS NOT NULL").agg(
        F.count("*").alias("months"), *errors
    )
