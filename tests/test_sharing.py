"""Test that analyses write the same output whether they share intermediate tables or run standalone."""

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from gridtally.catalog import JOBS
from gridtally.execution import run_concurrently, materialize_if_sharing, sharing_scope
from gridtally.jobs.publish import publish_all_analyses
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.feeds import read_rows, write_feeds

PAIRED_JOBS = [
    *(
        f"{subject}_{kind}"
        for subject in ("generation", "capacity", "world_capacity")
        for kind in ("shares", "totals")
    ),
    "monthly_fossil_consumption",
    "world_vs_national_consumption",
]

# Column overrides applied to duplicates of sampled rows, per feed. An empty dict gives exact duplicates.
DUPLICATE_ROW_OVERRIDES = {
    "monthly_generation": [
        {"location": None},
        {"period": None},
        {"generation_units": None},
        {"generation": None},
    ],
    "plant_inventory": [{"stateid": None}, {"technology": None}, {}],
    "capacity_breakdown": [{"entity": None}, {"series": None}, {}],
    "national_consumption": [
        {"area": None},
        {"period": None},
        {"unit": None},
        {"unit": "therms"},
        {},
    ],
    "world_consumption": [{}],
}


def to_comparable_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows, replacing NaN with the string "NaN" because NaN never compares equal."""
    return [
        tuple(value if value == value else "NaN" for value in row)
        for row in collect_rows(df)
    ]


def test_materialized_table_is_reused_only_for_same_plan_and_scope(spark):
    df = spark.range(3)
    with sharing_scope(spark):
        materialized_df = materialize_if_sharing(df)
        assert materialize_if_sharing(spark.range(3)) is materialized_df
        assert materialize_if_sharing(spark.range(4)).count() == 4
        assert [materialize_if_sharing(df.toDF(name)).columns for name in "ab"] == [
            ["a"],
            ["b"],
        ]
    assert materialize_if_sharing(df) is df
    with sharing_scope(spark):
        assert (
            materialize_if_sharing(df) is not materialized_df
            and materialize_if_sharing(df).count() == 3
        )


def test_shared_run_matches_standalone_with_null_keys_duplicates_and_mixed_units(
    spark, odd_dir, tmp_path
):
    feeds = {name: read_rows(odd_dir, name) for name in DUPLICATE_ROW_OVERRIDES}
    for name, rows in feeds.items():
        rows += [
            row | overrides
            for i, overrides in enumerate(DUPLICATE_ROW_OVERRIDES[name])
            for row in rows[i * 20 :: 101]
        ]
    input_dir = write_feeds(tmp_path, **feeds)
    standalone_dir = tmp_path / "alone"
    shared_dir = tmp_path / "together"
    run_concurrently(
        *[
            partial(JOBS[name], spark, input_dir, str(standalone_dir))
            for name in PAIRED_JOBS
        ]
    )
    publish_all_analyses(spark, input_dir, str(shared_dir), analyses=PAIRED_JOBS)

    table_paths = [
        marker.parent.relative_to(standalone_dir)
        for marker in standalone_dir.glob("*/*/_SUCCESS")
    ]
    assert len(table_paths) == 21
    for table_path in table_paths:
        actual_df, expected_df = (
            spark.read.parquet(str(base_dir / table_path))
            for base_dir in (shared_dir, standalone_dir)
        )
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(to_comparable_rows(actual_df), to_comparable_rows(expected_df))
