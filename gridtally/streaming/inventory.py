"""Streaming jobs for the generating-unit inventory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.execution import run_concurrently
from gridtally.functions.base import any_of
from gridtally.functions.periods import is_valid_period
from gridtally.operators.filters import drop_null_keys, filter_valid_months
from gridtally.operators.partitioning import (
    count_bucket_sizes,
    find_skewed_buckets,
    reduce_by_key,
)
from gridtally.operators.quality import get_rejected_rows
from gridtally.plans.capacity import with_capacity
from gridtally.plans.fleet import UNIT_KEY
from gridtally.sinks.journal import Journal
from gridtally.sinks.store import QUARANTINE, RESULT, Store
from gridtally.sources.feeds import PLANT_INVENTORY, stream_feed
from gridtally.streaming.runner import run_stream

# Deduplication key: rows that match on these columns are duplicates.
RECORD_KEY = [*UNIT_KEY, "period", "fetched_at"]

# Output tables of the intake job, mapped to their partition columns.
_INTAKE_TABLES = {"on_time": "year", "late": "year", QUARANTINE: None}

_MICROS_PER_DAY = 86_400_000_000


def stream_current_fleet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track every unit's latest state and its last known capacity as snapshots arrive in any order.

    A row with a non-numeric capacity still updates the unit, but does not overwrite its previous capacity.
    """
    inventory_df = with_capacity(
        filter_valid_months(
            stream_feed(spark, data_dir, PLANT_INVENTORY, files_per_batch)
        )
    )
    units_df = inventory_df.select(*RECORD_KEY, "stateid", "technology", "capacity_mw")
    store = Store(spark, out_dir, "stream_current_fleet")
    journal = Journal(
        store,
        RESULT,
        lambda versions_df: reduce_by_key(
            versions_df, UNIT_KEY, _merge_unit_observations
        ),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        journal.append(
            reduce_by_key(
                batch_df,
                UNIT_KEY,
                lambda df: _merge_unit_observations(_to_unit_observations(df)),
            )
        )

    run_stream(units_df, store, process_batch, interval)
    return journal.read(_to_unit_observations(units_df).schema).selectExpr(
        *UNIT_KEY,
        "first_period",
        "latest.period AS last_period",
        "latest.stateid",
        "latest.technology",
        "rating.capacity_mw",
        "rating.period AS capacity_period",
    )


def _to_unit_observations(rows: DataFrame) -> DataFrame:
    return rows.select(
        *UNIT_KEY,
        F.col("period").alias("first_period"),
        F.struct("period", "fetched_at", "stateid", "technology").alias("latest"),
        F.when(
            F.isnotnull("capacity_mw"), F.struct("period", "fetched_at", "capacity_mw")
        ).alias("rating"),
    )


def _merge_unit_observations(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*UNIT_KEY).agg(
        F.min("first_period").alias("first_period"),
        F.max("latest").alias("latest"),
        F.max("rating").alias("rating"),
    )


def stream_inventory_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    grace_days: int = 120,
) -> DataFrame:
    """Ingest the inventory, drop duplicates caused by overlapping pages, and count the records per snapshot.

    Records fetched within ``grace_days`` of their period's start go to ``on_time``, the others to ``late``, and
    those without a state or a valid period to ``quarantine``. Duplicates are detected no matter how late they
    arrive, since each micro-batch is checked against the stored records for its own periods and fetch times.
    """
    store = Store(spark, out_dir, "stream_inventory_intake")
    reject_rules = {
        "invalid_period": ~is_valid_period("period"),
        "no_state": F.isnull("stateid"),
    }
    cutoff_day = F.unix_date(F.col("period").try_cast("date")) + grace_days
    is_late = F.unix_micros("fetched_at") > cutoff_day * F.lit(_MICROS_PER_DAY)
    target_table = (
        F.when(any_of(reject_rules.values()), QUARANTINE)
        .when(~is_late, "on_time")
        .when(is_late, "late")
    )

    def filter_for_table(table: str, source_df: DataFrame) -> DataFrame:
        if table == QUARANTINE:
            return get_rejected_rows(source_df, **reject_rules)
        return drop_null_keys(filter_valid_months(source_df), ["stateid"]).filter(
            is_late if table == "late" else ~is_late
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bucket_sizes = count_bucket_sizes(batch_df, RECORD_KEY, target_table)

        def write_table(table: str, source_df: DataFrame) -> None:
            df = filter_for_table(table, source_df)
            partition_col = _INTAKE_TABLES[table]
            range_cols = ["period", "fetched_at"]
            store.append_new(
                table,
                df,
                RECORD_KEY,
                batch_id,
                partition_col,
                range_cols,
                drop_copies=True,
                sizes=bucket_sizes[table],
            )

        # Filters are not pushed down to the micro-batch scan, so stage the smaller tables in one pass (none if empty).
        # Skewed tables are not staged: duplicates compress so well that only a few tasks would read them all back.
        small_tables = sorted(
            _INTAKE_TABLES, key=lambda table: sum(bucket_sizes[table].values())
        )[:-1]
        staged_tables = [
            table
            for table in small_tables
            if not find_skewed_buckets(bucket_sizes[table])
        ]
        non_empty_tables = [table for table in staged_tables if bucket_sizes[table]]
        with store.working_copy(
            batch_df.filter(target_table.isin(non_empty_tables))
        ) as staged_df:
            run_concurrently(
                *[
                    partial(
                        write_table,
                        table,
                        staged_df if table in staged_tables else batch_df,
                    )
                    for table in _INTAKE_TABLES
                ]
            )

    run_stream(
        stream_feed(spark, data_dir, PLANT_INVENTORY, files_per_batch),
        store,
        process_batch,
        interval,
    )
    on_time_df, late_df = (
        store.read(table, "stateid string, period string")
        for table in ("on_time", "late")
    )
    records_df = on_time_df.withColumn("is_late", F.lit(False)).unionByName(
        late_df.withColumn("is_late", F.lit(True))
    )
    return records_df.groupBy("stateid", "period").agg(
        F.count_if(~F.col("is_late")).alias("on_time"),
        F.count_if("is_late").alias("late"),
    )
