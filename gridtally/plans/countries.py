"""Analyses of the wide country table, which has one row per country and year and one column per source.

Totals and shares are computed row-wise, and the table is unpivoted only at the end. Most of these analyses
therefore avoid a shuffle, and the rest shuffle wide rows instead of nine times as many long-format rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.base import named, sum_columns
from gridtally.functions.numbers import finite, snap_to_zero, to_number
from gridtally.functions.text import format_measure
from gridtally.functions.units import convert_units
from gridtally.operators.aggregate import get_positive_period_range
from gridtally.operators.columns import (
    fill_missing,
    rename_series,
    require_columns,
    select_by_pattern,
)
from gridtally.operators.filters import (
    drop_empty_rows,
    drop_null_keys,
    filter_equals,
    filter_years,
)
from gridtally.operators.neighbours import find_nearest_neighbours
from gridtally.operators.ordering import rank_entities
from gridtally.operators.reshape import melt, add_row_total
from gridtally.operators.shares import flag_active_series, stack_bands
from gridtally.operators.versions import get_latest_rows
from gridtally.taxonomy import COUNTRY_SOURCES, RENEWABLES, STACK_ORDER, WORLD

# The first year with generation by source for most countries.
FIRST_YEAR = 1985

COUNTRY_YEAR_KEY = ["country", "year"]

COAL_ALTERNATIVES = ("Gas", "Wind", "Solar")


def select_sources(
    countries_df: DataFrame, first_year: int | None = FIRST_YEAR
) -> DataFrame:
    """Select the key columns and the available source columns, renaming each source to its category."""
    return rename_series(
        filter_years(countries_df, first_year),
        COUNTRY_SOURCES,
        keep=[*COUNTRY_YEAR_KEY, "iso_code"],
    )


def get_source_columns(wide_df: DataFrame) -> list[str]:
    return [name for name in wide_df.columns if name in COUNTRY_SOURCES.values()]


def with_total(wide_df: DataFrame) -> DataFrame:
    """Fill missing source values with 0 and add their ``total``, which may differ from the published total."""
    sources = get_source_columns(wide_df)
    return add_row_total(fill_missing(wide_df, sources), sources)


def convert_to_shares(wide_df: DataFrame) -> DataFrame:
    return wide_df.withColumns(
        {
            source: F.try_divide(source, "total")
            for source in get_source_columns(wide_df)
        }
    )


def compute_wide_shares(
    countries_df: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return ``year``, ``country`` and a share column per source, dropping rows where all sources are missing."""
    wide_df = select_sources(countries_df, first_year)
    sources = get_source_columns(wide_df)
    return convert_to_shares(with_total(drop_empty_rows(wide_df, sources))).select(
        "year", "country", *sources
    )


def unpivot_shares(shares_df: DataFrame) -> DataFrame:
    return melt(shares_df, COUNTRY_YEAR_KEY, get_source_columns(shares_df), share=named)


def generation_totals(
    countries_df: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return ``twh`` by country, year and source (0 if missing), flagging sources that are ever ``active``."""
    wide_df = with_total(select_sources(countries_df, first_year)).repartition(
        "country"
    )
    return flag_active_series(
        melt(wide_df, COUNTRY_YEAR_KEY, get_source_columns(wide_df), twh=named),
        ["country", "category"],
        "twh",
    )


def build_mix_vectors(countries_df: DataFrame, first_year: int | None) -> DataFrame:
    """Build feature vectors of source shares, clipping negatives to 0 and dropping years with no generation."""
    wide_df = select_sources(countries_df, first_year)
    sources = get_source_columns(wide_df)
    clipped_df = wide_df.withColumns(
        {source: F.greatest(finite(source), F.lit(0.0)) for source in sources}
    )
    return convert_to_shares(
        add_row_total(clipped_df, sources).filter("total > 0")
    ).select(*COUNTRY_YEAR_KEY, *sources)


def coverage(countries_df: DataFrame) -> DataFrame:
    """Return each country's first and last year with data, and its first year with positive coal generation."""
    wide_df = select_sources(countries_df, None)
    coal = finite("Coal") if "Coal" in wide_df.columns else F.lit(None)
    return (
        drop_empty_rows(wide_df, get_source_columns(wide_df))
        .groupBy("country")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min(F.when(coal > 0, F.col("year"))).alias("first_coal_year"),
        )
    )


def get_first_positive_years(countries_df: DataFrame) -> DataFrame:
    """Return the first reported year and the first and last years with positive generation, per country and source."""
    wide_df = select_sources(countries_df, None)
    ranges_df = get_positive_period_range(
        melt(wide_df, COUNTRY_YEAR_KEY, get_source_columns(wide_df), twh=finite),
        ["country", "category"],
        "year",
        "twh",
    )
    return ranges_df.withColumn("active", F.isnotnull("first_positive_year"))


def compute_measure_coverage(
    countries_df: DataFrame, pattern: str = "elec"
) -> DataFrame:
    """Count the countries with a numeric value for each year and each column whose name matches ``pattern``."""
    wide_df = select_by_pattern(countries_df, pattern, keep=["year"])
    measures = wide_df.columns[1:]
    count_exprs = [
        F.count(to_number(named(name).cast("string"))).alias(name) for name in measures
    ]
    counts_df = wide_df.groupBy("year").agg(
        F.count("*").alias("countries"), *count_exprs
    )
    long_df = melt(
        counts_df, ["year", "countries"], measures, "measure", reported=named
    )
    return long_df.select(
        "year",
        "measure",
        "countries",
        "reported",
        F.expr("reported / countries AS fraction"),
    )


def bands(countries_df: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Compute the lower and upper bounds of each source's band in a stacked share chart."""
    shares_df = convert_to_shares(
        with_total(select_sources(countries_df, first_year)).filter("total != 0")
    )
    return stack_bands(
        shares_df,
        COUNTRY_YEAR_KEY,
        [source for source in STACK_ORDER if source in shares_df.columns],
    )


def format_report_labels(countries_df: DataFrame) -> DataFrame:
    """Format the published total, in TWh and in billions of MWh (PWh), and coal's percentage as text labels."""
    total = finite("electricity_generation")
    coal = finite("coal_electricity")
    coal_percent = F.when(coal >= 0, F.try_divide(F.abs(coal), total) * 100)
    return countries_df.filter(total > 0).select(
        *COUNTRY_YEAR_KEY,
        format_measure(total, 2, grouped=True).alias("total_text"),
        format_measure(convert_units(total, "TWh", "PWh"), 1, suffix="B").alias(
            "billions_text"
        ),
        format_measure(coal_percent, 1, prefix="Coal: ", suffix="%").alias("coal_text"),
    )


def share_changes(countries_df: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Compute each source's year-over-year share change and growth. Only consecutive calendar years are compared."""
    wide_df = with_total(select_sources(countries_df, first_year)).filter("total > 0")
    sources = get_source_columns(wide_df)
    previous_row = F.lag(F.struct("year", "total", *sources)).over(
        Window.partitionBy("country").orderBy("year")
    )
    consecutive_df = wide_df.withColumn("before", previous_row).filter(
        "before.year = year - 1"
    )
    long_df = melt(
        consecutive_df.withColumn("total_before", F.col("before.total")),
        [*COUNTRY_YEAR_KEY, "total", "total_before"],
        sources,
        twh=named,
        twh_before=lambda source: F.col(f"before.{source}"),
    )
    share = F.try_divide("twh", "total")
    previous_share = F.try_divide("twh_before", "total_before")
    return long_df.select(
        *COUNTRY_YEAR_KEY,
        "category",
        share.alias("share"),
        snap_to_zero(100 * (share - previous_share), below=1e-7).alias("change_points"),
        F.when(F.col("twh_before") > 0, F.try_divide("twh", "twh_before") - 1).alias(
            "growth"
        ),
    )


def rank_by_renewable_share(
    countries_df: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Rank countries by renewable share per year and add the world share. Aggregates (no ISO code) are excluded."""
    wide_df = with_total(
        select_sources(require_columns(countries_df, ["iso_code"]), first_year)
    ).filter("total > 0")
    renewable_twh = sum_columns(
        source for source in RENEWABLES if source in wide_df.columns
    )
    shares_df = wide_df.select(
        *COUNTRY_YEAR_KEY,
        "iso_code",
        F.try_divide(renewable_twh, "total").alias("renewable_share"),
    )
    world_df = filter_equals(shares_df, "country", WORLD).select(
        "year", F.col("renewable_share").alias("world_share")
    )
    country_shares_df = (
        drop_null_keys(shares_df, ["iso_code"])
        .filter(F.col("country") != WORLD)
        .drop("iso_code")
    )
    ranked_df = rank_entities(
        country_shares_df, ["year"], F.round("renewable_share", 12)
    )
    return ranked_df.join(world_df, "year", "left").select(
        *COUNTRY_YEAR_KEY,
        "renewable_share",
        "rank",
        F.col("entities").alias("countries"),
        "world_share",
    )


def find_coal_crossovers(
    countries_df: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Find when each of ``COAL_ALTERNATIVES`` overtook coal, considering only years in which both have a value."""
    wide_df = require_columns(
        select_sources(countries_df, first_year), ["Coal", *COAL_ALTERNATIVES]
    ).repartition("country")
    comparisons_df = melt(
        wide_df,
        COUNTRY_YEAR_KEY,
        COAL_ALTERNATIVES,
        "challenger",
        leads=lambda source: finite(source) > finite("Coal"),
    )
    previously_led = F.lag("leads").over(
        Window.partitionBy("country", "challenger").orderBy("year")
    )
    crossover_year = F.when(F.col("leads") & ~previously_led, F.col("year"))
    crossovers_df = drop_null_keys(comparisons_df, ["leads"]).withColumn(
        "crossover", crossover_year
    )
    summary_df = crossovers_df.groupBy("country", "challenger").agg(
        F.min("crossover").alias("first_crossover"),
        F.count("crossover").cast("int").alias("crossovers"),
        F.when(F.max_by("leads", "year"), F.max("crossover")).alias("leading_since"),
    )
    return summary_df.filter("crossovers > 0")


def share_trends(
    countries_df: DataFrame,
    first_year: int = 2000,
    target_year: int = 2030,
    min_years: int = 5,
) -> DataFrame:
    """Fit a least-squares trend to each source's share, returning its annual ``slope`` and value at ``target_year``."""
    shares_df = unpivot_shares(
        convert_to_shares(
            with_total(select_sources(countries_df, first_year)).filter("total > 0")
        )
    )
    year_offset = F.col("year") - target_year
    trends_df = shares_df.groupBy("country", "category").agg(
        F.count("*").cast("int").alias("years"),
        snap_to_zero(F.regr_slope("share", year_offset), below=1e-9).alias("slope"),
        snap_to_zero(F.regr_intercept("share", year_offset), below=1e-9).alias(
            f"share_{target_year}"
        ),
    )
    return trends_df.filter(F.col("years") >= min_years)


def find_similar_mixes(countries_df: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each country's nearest neighbours by latest generation mix."""
    latest_df = get_latest_rows(
        build_mix_vectors(countries_df, None), ["country"], ["year"]
    )
    return find_nearest_neighbours(
        latest_df, "country", get_source_columns(latest_df), num_neighbours
    )
