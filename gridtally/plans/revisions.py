"""Apply revisions to the monthly generation feed.

Versions of a record are ranked by latest fetch, then revision over base row, then highest revision id, then largest
value. This is a total order, so merging is idempotent and independent of arrival order and batching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.execution import checkpoint_to_table
from gridtally.functions.numbers import coalesce_zero, to_number
from gridtally.functions.periods import is_valid_period
from gridtally.operators.aggregate import sum_by_key
from gridtally.operators.classify import Lookup, classify_strict
from gridtally.operators.filters import (
    drop_null_keys,
    filter_months_by_year_range,
    filter_valid_months,
)
from gridtally.operators.joins import semi_join
from gridtally.operators.quality import get_rejected_rows
from gridtally.operators.versions import get_latest_rows
from gridtally.plans.generation import ANNUAL_KEY, filter_all_sector_rows

RECORD_KEY = ["location", "period", "sectorid", "fueltypeid"]

_VERSION_ORDER = ["fetched_at", "revision_id", "generation"]


def normalize_versions(df: DataFrame) -> DataFrame:
    """Cast base rows or revisions to a common schema, dropping invalid keys. Base rows get a null ``revision_id``."""
    is_base = "revision_id" not in df.columns
    return drop_null_keys(filter_valid_months(df), RECORD_KEY).select(
        *RECORD_KEY,
        to_number("generation").alias("generation"),
        "fetched_at",
        (F.lit(None).cast("bigint") if is_base else F.col("revision_id")).alias(
            "revision_id"
        ),
        F.lit(is_base).alias("in_base"),
        "year",
    )


def get_invalid_key_rows(df: DataFrame) -> DataFrame:
    return get_rejected_rows(
        df,
        invalid_period=~is_valid_period("period"),
        no_fuel_code=F.isnull("fueltypeid"),
    )


def current_figures(candidates: DataFrame) -> DataFrame:
    """Return the latest version of each key; ``in_base`` flags keys that ever appeared in the base feed."""
    return get_latest_rows(
        candidates, RECORD_KEY, _VERSION_ORDER, in_base=F.bool_or("in_base")
    )


def classify_changes(current_df: DataFrame) -> DataFrame:
    """Label each current record as ``kept``, ``updated`` or ``inserted`` relative to the base feed."""
    change = (
        F.when(F.isnull("revision_id"), "kept")
        .when(F.col("in_base"), "updated")
        .otherwise("inserted")
    )
    return current_df.select(
        *RECORD_KEY, "generation", "fetched_at", "revision_id", change.alias("change")
    )


def get_eligible_versions(df: DataFrame, fuels: Lookup) -> DataFrame:
    """Return the normalized versions that count towards annual totals: all-sector rows with a known fuel code."""
    return _with_category(normalize_versions(filter_all_sector_rows(df)), fuels).drop(
        "category"
    )


def compute_annual_totals(candidates: DataFrame, fuels: Lookup) -> DataFrame:
    """Deduplicate the ``get_eligible_versions`` output by key and sum it per year, location and category."""
    current_df = _with_category(current_figures(candidates), fuels)
    return sum_by_key(current_df, ANNUAL_KEY, "generation").withColumnRenamed(
        "generation", "value"
    )


def recompute_affected_totals(
    base_df: DataFrame, revisions_df: DataFrame, incoming_df: DataFrame, fuels: Lookup
) -> DataFrame:
    """Recompute the annual totals affected by ``incoming_df``, before and after applying all of ``revisions_df``.

    The base feed is read only for the affected year range, and only rows of affected totals are aggregated.
    """
    affected_keys = checkpoint_to_table(
        _with_category(incoming_df, fuels).select(*ANNUAL_KEY).distinct()
    )
    pruned_base_df = filter_months_by_year_range(
        base_df, *affected_keys.agg(F.min("year"), F.max("year")).first()
    )
    candidates = semi_join(
        _with_category(
            get_eligible_versions(pruned_base_df, fuels).unionByName(revisions_df),
            fuels,
        ),
        affected_keys,
    )
    latest_base_version = F.max(F.when(F.col("in_base"), F.struct(*_VERSION_ORDER)))
    current_df = get_latest_rows(
        candidates, RECORD_KEY, _VERSION_ORDER, before=latest_base_version
    )
    return current_df.groupBy(*ANNUAL_KEY).agg(
        F.sum(F.when(F.isnotnull("before"), coalesce_zero("before.generation"))).alias(
            "value_before"
        ),
        coalesce_zero(F.sum("generation")).alias("value_after"),
        F.count("revision_id").alias("revised_keys"),
    )


def _with_category(df: DataFrame, fuels: Lookup) -> DataFrame:
    return classify_strict(df, fuels, "fueltypeid")
