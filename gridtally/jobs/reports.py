"""Jobs that process published CSV reports: historical shares, generation mix by source and regional balances.

Pass ``folder`` to read from it instead of the landed files; each file's area is taken from its parent directory name.
``entities`` restricts a job to the files for the given areas.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.execution import checkpoint_to_table
from gridtally.operators.joins import semi_join
from gridtally.operators.ordering import add_category_ordinal
from gridtally.plans import balances, generation, history, source_mix
from gridtally.sinks.store import Store
from gridtally.sources.csv_documents import get_rejected_documents
from gridtally.sources.feeds import Entities, read_generation
from gridtally.sources.landed import read_csv_files
from gridtally.taxonomy import BALANCE_FUELS


def historical_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
    ranking_year: int = history.LAST_YEAR,
    entities: Entities = None,
) -> DataFrame:
    """Load published historical generation shares from files with a 19-line preamble into a long-format table.

    Files without the expected header and lines without a year are written to ``quarantine``. ``ranking`` ranks each
    file's categories for ``ranking_year``.
    """
    files_df = read_csv_files(
        spark, data_dir, history.KIND, history.LAYOUT, folder, entities
    )
    store = Store(spark, out_dir, "historical_shares")
    shares_df = store.publish(
        history.parse_published_shares(files_df).drop("landed_at"),
        quarantine=history.get_rejected_files_and_lines(files_df),
    )
    store.write("ranking", history.rank_shares(shares_df, ranking_year))
    return shares_df


def long_run_generation_shares(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Build a time series of shares per area by extending its latest published history with the monthly feed."""
    published_df = history.parse_published_shares(
        read_csv_files(spark, data_dir, history.KIND, history.LAYOUT, folder)
    )
    return history.extend_published_shares(
        published_df,
        generation.compute_annual_shares(*read_generation(spark, data_dir)),
    )


def latest_generation_mix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
    ignore_case: bool = False,
    entities: Entities = None,
) -> DataFrame:
    """Compute and rank the latest year's generation mix, in percent, for each by-source file.

    Three minor sources are excluded by matching their lowercase names, case-insensitively if ``ignore_case`` is set.
    Files missing a required column are written to ``quarantine``.
    """
    files_df = read_csv_files(
        spark, data_dir, source_mix.KIND, source_mix.LAYOUT, folder, entities
    )
    store = Store(spark, out_dir, "latest_generation_mix")
    return store.publish(
        source_mix.rank_latest_mix(files_df, ignore_case),
        quarantine=get_rejected_documents(files_df),
    )


def mix_segments(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Compute each file's stacked bar segments (start, midpoint, label flag), excluding minor sources in any casing."""
    return source_mix.build_bar_segments(
        read_csv_files(spark, data_dir, source_mix.KIND, source_mix.LAYOUT, folder)
    )


def in_state_generation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
    region: str | None = None,
    entities: Entities = None,
) -> DataFrame:
    """Extract in-state generation by fuel and year from each balance file, writing invalid files to ``quarantine``.

    In-state rows are those whose region matches ``region`` if set, or the file's ``area_name`` otherwise. Files with
    no matching rows are listed in ``without_figures``; use ``balance_folder_intake`` to infer their region.
    """
    files_df = _read_balance_files(spark, data_dir, folder, entities, region)
    return _publish_scope(files_df, out_dir, balances.IN_STATE)


def imported_generation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
    entities: Entities = None,
) -> DataFrame:
    """Sum imports from both regions by fuel and year for each balance file, writing invalid files to ``quarantine``."""
    return _publish_scope(
        _read_balance_files(spark, data_dir, folder, entities),
        out_dir,
        balances.IMPORTED,
    )


def combined_generation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
    entities: Entities = None,
) -> DataFrame:
    """Extract each balance file's published in-state plus imported totals, writing invalid files to ``quarantine``."""
    return _publish_scope(
        _read_balance_files(spark, data_dir, folder, entities),
        out_dir,
        balances.COMBINED,
    )


def regional_balance_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
    first_year: int = balances.FIRST_YEAR,
    last_year: int = balances.LAST_YEAR,
    region: str | None = None,
    entities: Entities = None,
) -> DataFrame:
    """Parse the balance files once, write ``in_state``, ``imported`` and ``combined``, and reconcile them.

    ``gap_gwh`` is the published combined value minus the other two. Invalid files are written to ``quarantine``.
    """
    files_df = _read_balance_files(spark, data_dir, folder, entities, region)
    balances_df = checkpoint_to_table(
        balances.parse_regional_balances(files_df, first_year, last_year)
    )
    return Store(spark, out_dir, "regional_balance_report").publish(
        balances.reconcile_scopes(balances_df),
        quarantine=get_rejected_documents(files_df),
        **{
            scope: balances.get_fuel_breakdown(balances_df, scope)
            for scope in balances.SCOPES
        },
    )


def balance_folder_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Ingest ad hoc balance files, infer each file's home region from its content, and report a per-file outcome.

    The home region is ``region`` if set, or else the only region other than the imports and the total. The outcome is
    ``loaded``, ``unusable``, ``ambiguous`` or ``no_region``. Rows from loaded files are written to ``in_state``. All
    other files go to ``quarantine`` with the reason and the regions they contain. File and folder names are ignored.
    """
    files_df = _read_balance_files(spark, data_dir, folder)
    candidates_df = checkpoint_to_table(balances.parse_home_region_candidates(files_df))
    outcomes_df = checkpoint_to_table(
        balances.get_ingestion_outcomes(files_df, candidates_df, region)
    )
    in_state_df = semi_join(candidates_df, outcomes_df.select("file_id", "region"))
    return Store(spark, out_dir, "balance_folder_intake").publish(
        outcomes_df.select("file_id", "outcome", "region", "row_count", "gwh"),
        in_state=add_category_ordinal(in_state_df, "fuel", BALANCE_FUELS),
        quarantine=outcomes_df.filter("outcome != 'loaded'").select(
            "file_id", "file_path", "reason", "regions"
        ),
    )


def _read_balance_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    entities: Entities = None,
    region: str | None = None,
) -> DataFrame:
    files_df = read_csv_files(
        spark, data_dir, balances.FILE_KIND, balances.build_layout(), folder, entities
    )
    return (
        files_df if region is None else files_df.withColumn("area_name", F.lit(region))
    )


def _publish_scope(files_df: DataFrame, out_dir: str | None, scope: str) -> DataFrame:
    store = Store(files_df.sparkSession, out_dir, f"{scope}_generation")
    breakdown_df = store.publish(
        balances.get_fuel_breakdown(balances.parse_regional_balances(files_df), scope),
        quarantine=get_rejected_documents(files_df),
    )
    if scope == balances.IN_STATE:
        store.write(
            "without_figures",
            balances.find_files_missing_scope(files_df, breakdown_df, scope),
        )
    return breakdown_df
