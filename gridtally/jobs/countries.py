"""Jobs for the wide country table. Shares are relative to the sum of the sources, not the published total."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.execution import run_concurrently
from gridtally.models import adoption, clusters
from gridtally.operators.columns import column_name, normalize_headers, require_columns
from gridtally.operators.ordering import rank_categories
from gridtally.plans import countries
from gridtally.plans.countries import FIRST_YEAR
from gridtally.sinks.exports import write_csv
from gridtally.sinks.store import Store
from gridtally.sources.feeds import COUNTRY_ENERGY, Entities, read_as_stored, read_feed


def world_generation_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    entities: Entities = None,
) -> DataFrame:
    """Compute generation shares by source for the world and each country, using the available source columns.

    Years with no values are dropped, and other missing values are treated as 0. Also writes ``wide_csv`` (the
    shares in wide format), ``coverage`` (each country's year range and first year with coal generation) and
    ``latest_ranking`` (its sources ranked in the latest year).
    """
    country_energy = read_feed(spark, data_dir, COUNTRY_ENERGY, entities)
    wide_shares = countries.compute_wide_shares(country_energy, first_year)
    store = Store(spark, out_dir, "world_generation_shares")
    shares = store.publish(
        countries.unpivot_shares(wide_shares),
        coverage=countries.coverage(country_energy),
    )
    run_concurrently(
        lambda: write_csv(wide_shares, store, "wide_csv"),
        lambda: store.write(
            "latest_ranking", rank_categories(shares, "country", "share")
        ),
    )
    return shares


def world_generation_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    entities: Entities = None,
) -> DataFrame:
    """Compute generation in TWh by source for the world and each country, using the available source columns.

    Missing values are treated as 0, so years with no values are kept. ``active`` flags sources with positive
    generation in any year, and ``latest_ranking`` ranks the sources in each country's latest year.
    """
    country_energy = read_feed(spark, data_dir, COUNTRY_ENERGY, entities)
    store = Store(spark, out_dir, "world_generation_totals")
    totals = store.publish(countries.generation_totals(country_energy, first_year))
    store.write("latest_ranking", rank_categories(totals, "country", "twh"))
    return totals


def shares_csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Export the wide shares table to the CSV folder ``wide_csv`` and return the data read back from it.

    Every file has the header ``year, country, Coal, ...``. Names and shares round-trip unchanged.
    """
    wide_shares = countries.compute_wide_shares(
        read_feed(spark, data_dir, COUNTRY_ENERGY), first_year
    )
    exported = write_csv(
        wide_shares, Store(spark, out_dir, "shares_csv_export"), "wide_csv"
    )
    return exported.toDF(*map(column_name, exported.columns))


def stack_bands(
    spark: SparkSession, data_dir: str, *, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Compute the lower and upper bounds of each source's band in a stacked share chart, per country and year."""
    return countries.bands(read_feed(spark, data_dir, COUNTRY_ENERGY), first_year)


def format_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format report labels per country and year, e.g. ``1,234.50`` (TWh), ``1.2B`` (MWh) and ``Coal: 34.3%``."""
    return countries.format_report_labels(read_feed(spark, data_dir, COUNTRY_ENERGY))


def first_positive_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last year with positive generation per country and source, and whether there is one."""
    return countries.get_first_positive_years(
        read_feed(spark, data_dir, COUNTRY_ENERGY)
    )


def electricity_measure_coverage(
    spark: SparkSession, data_dir: str, *, pattern: str = "elec"
) -> DataFrame:
    """Count the countries reporting each electricity column per year, to show which years are comparable.

    Includes every stored column whose name matches ``pattern``, even if no analysis uses it.
    """
    raw_df = normalize_headers(
        read_as_stored(spark, data_dir, COUNTRY_ENERGY), lower=True
    )
    typed_df = require_columns(raw_df, ["year"], COUNTRY_ENERGY.name).withColumn(
        "year", raw_df["year"].try_cast("int")
    )
    return countries.compute_measure_coverage(typed_df, pattern)


def share_changes(
    spark: SparkSession, data_dir: str, *, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Compute each source's year-over-year share change in percentage points and its generation growth rate."""
    return countries.share_changes(
        read_feed(spark, data_dir, COUNTRY_ENERGY), first_year
    )


def renewable_share_ranking(
    spark: SparkSession, data_dir: str, *, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Rank countries by renewable share of generation in each year, including the world share for comparison."""
    return countries.rank_by_renewable_share(
        read_feed(spark, data_dir, COUNTRY_ENERGY), first_year
    )


def coal_crossover_years(
    spark: SparkSession, data_dir: str, *, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Find when gas, wind and solar first overtook coal in each country, and when any current lead began."""
    return countries.find_coal_crossovers(
        read_feed(spark, data_dir, COUNTRY_ENERGY), first_year
    )


def share_trends(
    spark: SparkSession, data_dir: str, *, first_year: int = 2000, horizon: int = 2030
) -> DataFrame:
    """Fit a linear trend to each country's share of each source and project it to ``horizon`` without clipping."""
    return countries.share_trends(
        read_feed(spark, data_dir, COUNTRY_ENERGY), first_year, horizon
    )


def similar_mix_countries(
    spark: SparkSession, data_dir: str, *, peers: int = 5
) -> DataFrame:
    """Find each country's nearest neighbours by latest generation mix."""
    return countries.find_similar_mixes(
        read_feed(spark, data_dir, COUNTRY_ENERGY), peers
    )


def mix_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    types: int = 6,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Cluster country-years by generation mix, to track how countries move between clusters.

    ``distance`` is the distance from a mix to its cluster centroid. Centroids and sizes are written to ``clusters``.
    """
    mix_vectors = countries.build_mix_vectors(
        read_feed(spark, data_dir, COUNTRY_ENERGY), first_year
    )
    feature_columns = countries.get_source_columns(mix_vectors)
    clustered = clusters.cluster_points(mix_vectors, feature_columns, types)
    store = Store(spark, out_dir, "mix_clusters")
    return store.publish(
        clustered.drop(*feature_columns),
        clusters=clusters.describe_clusters(clustered, feature_columns),
    )


def adoption_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an S-curve to each country's wind and solar share to estimate saturation level, growth rate and timing."""
    return adoption.adoption_curves(read_feed(spark, data_dir, COUNTRY_ENERGY))
