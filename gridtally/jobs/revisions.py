"""Jobs that apply revisions to stored generation tables. See ``plans.revisions`` for version precedence."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.execution import run_concurrently
from gridtally.operators.columns import union_batches
from gridtally.plans import revisions
from gridtally.plans.generation import ANNUAL_KEY
from gridtally.sinks.journal import Journal
from gridtally.sinks.store import QUARANTINE, RESULT, Store
from gridtally.sources.feeds import (
    GENERATION_REVISIONS,
    MONTHLY_GENERATION,
    get_feed_fingerprint,
    read_feeds,
    read_labels,
)


def generation_revision_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert revisions and new months into the stored monthly table, keeping the latest value per key.

    The table is partitioned by year, and the base feed is merged into it whenever the feed's files have changed.
    Otherwise a run rewrites only the partitions that have revisions, and is safe to retry after an interruption.
    Rows without a valid period or a fuel code are written to ``quarantine``. The ``change`` column indicates
    whether a value was ``kept``, ``updated`` or ``inserted``.
    """
    base_df, revisions_df = read_feeds(
        spark, data_dir, MONTHLY_GENERATION, GENERATION_REVISIONS
    )
    store = Store(spark, out_dir, "generation_revision_merge")
    updates = revisions.normalize_versions(revisions_df)
    with store.absorbing(
        RESULT, get_feed_fingerprint(spark, data_dir, MONTHLY_GENERATION)
    ) as base_changed:
        updates = (
            updates.unionByName(revisions.normalize_versions(base_df))
            if base_changed
            else updates
        )
        merged_df, _ = run_concurrently(
            lambda: store.upsert(
                RESULT,
                updates,
                revisions.RECORD_KEY,
                "year",
                resolve=revisions.current_figures,
            ),
            lambda: store.write(
                QUARANTINE,
                revisions.get_invalid_key_rows(union_batches(revisions_df, base_df)),
            ),
        )
    return revisions.classify_changes(merged_df)


def generation_totals_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the annual totals affected by revisions, and return their before and after values.

    The latest revision per key across all batches is stored in ``revisions``, and ``totals`` is fully recomputed
    whenever the base feed's files have changed. An affected total is recomputed from its monthly values rather than
    adjusted by a delta, so batches can be replayed or arrive out of order. ``value_before`` is the total with no
    revisions applied.
    """
    base_df, revisions_df = read_feeds(
        spark, data_dir, MONTHLY_GENERATION, GENERATION_REVISIONS
    )
    fuel_labels = read_labels(spark, data_dir, "generation")
    store = Store(spark, out_dir, "generation_totals_refresh")
    incoming_revisions = revisions.get_eligible_versions(revisions_df, fuel_labels)
    journal = Journal(store, "revisions", revisions.current_figures)
    journal.append(revisions.current_figures(incoming_revisions))
    latest_revisions = journal.read(incoming_revisions.schema)

    affected_totals = store.write(
        RESULT,
        revisions.recompute_affected_totals(
            base_df, latest_revisions, incoming_revisions, fuel_labels
        ),
    )
    with store.absorbing(
        "totals", get_feed_fingerprint(spark, data_dir, MONTHLY_GENERATION)
    ) as base_changed:
        if base_changed:
            all_versions = revisions.get_eligible_versions(
                base_df, fuel_labels
            ).unionByName(latest_revisions)
            store.write(
                "totals",
                revisions.compute_annual_totals(all_versions, fuel_labels),
                "year",
            )
        else:
            store.upsert(
                "totals",
                affected_totals.selectExpr(*ANNUAL_KEY, "value_after AS value"),
                ANNUAL_KEY,
                "year",
            )
    return affected_totals
