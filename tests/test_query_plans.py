"""Test the physical plan properties that jobs rely on to scale, such as pushdown and shuffle counts."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from gridtally.catalog import JOBS
from gridtally.execution import checkpoint_to_table
from gridtally.plans import (
    balances,
    capacity,
    consumption,
    countries,
    fleet,
    fossil,
    generation,
    history,
    responses,
)
from gridtally.sources import feeds
from gridtally.sources.csv_documents import split_documents_into_blocks
from gridtally.sources.landed import read_responses
from tests.support.settings import spark_settings


@pytest.fixture(autouse=True)
def as_if_the_feeds_were_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with spark_settings(spark, settings):
        yield


@pytest.fixture
def sample(data_dirs) -> str:
    return data_dirs["sample"]


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_generation_shares_push_down_filters_and_aggregate_before_shuffle(
    spark, sample, plan_of
):
    plan = plan_of(
        generation.compute_annual_shares(*feeds.read_generation(spark, sample))
    )
    assert "EqualTo(sectorid,99)" in plan and "In(fueltypeid" in plan
    assert "generation_units" not in plan and "fetched_at" not in plan
    assert count_shuffles(plan) == 2 and "partial_sum" in plan and "Join" not in plan


def test_december_snapshot_filter_is_pushed_down(spark, sample, plan_of):
    plan = plan_of(
        capacity.compute_december_shares(*feeds.read_inventory(spark, sample))
    )
    assert (
        "StringEndsWith(period,-12)" in plan
        and "GreaterThanOrEqual(period,2008-01)" in plan
    )
    assert count_shuffles(plan) == 2 and "plant_name" not in plan


def test_wide_table_shares_require_no_shuffle(spark, sample, plan_of):
    wide_df = feeds.read_feed(spark, sample, feeds.COUNTRY_ENERGY)
    assert (
        count_shuffles(
            plan_of(countries.unpivot_shares(countries.compute_wide_shares(wide_df)))
        )
        == 0
    )
    assert count_shuffles(plan_of(countries.bands(wide_df))) == 0
    assert count_shuffles(plan_of(countries.generation_totals(wide_df))) == 1


def test_pivot_uses_single_aggregation(spark, sample, plan_of):
    sums_df = checkpoint_to_table(
        consumption.sum_by_period(
            feeds.read_feed(spark, sample, feeds.NATIONAL_CONSUMPTION)
        )
    )
    assert count_shuffles(plan_of(consumption.pivot_series(sums_df))) == 1


def test_duplicate_units_are_aggregated_before_first_shuffle(spark, sample, plan_of):
    plan = plan_of(
        fleet.build_unit_history(feeds.read_feed(spark, sample, feeds.PLANT_INVENTORY))
    )
    assert "partial_max" in plan.split("Exchange ")[-1]


def test_csv_documents_are_decoded_and_split_once_in_jvm(spark, sample, plan_of):
    blocks_df = split_documents_into_blocks(
        feeds.read_feed(spark, sample, feeds.CSV_FILES), history.LAYOUT
    )
    for df, num_aggregations in (
        (history.parse_published_shares(blocks_df), 0),
        (balances.parse_regional_balances(blocks_df), 1),
    ):
        plan = plan_of(df)
        assert (
            plan.count("isValid") == plan.count("regexp_extract_all(concat(line") == 1
        )
        assert count_shuffles(plan) == 1 + num_aggregations and "Python" not in plan


@pytest.mark.parametrize(
    "name, most_scans",
    [
        (
            "world_vs_national_consumption",
            {"national_consumption": 2, "world_consumption": 1},
        ),
        ("monthly_fossil_consumption", {"national_consumption": 2}),
        ("world_fossil_consumption", {"world_consumption": 2}),
        ("historical_shares", {"csv_files": 1}),
        ("in_state_generation", {"csv_files": 1}),
        ("capacity_breakdown_csv_load", {"csv_files": 1}),
        ("monthly_capacity_csv_merge", {"csv_files": 1}),
        ("country_csv_download", {"api_responses": 2}),
        # For each of the first two feeds, two of the scans are only emptiness checks.
        (
            "publish_all_analyses",
            {
                "monthly_generation": 4,
                "plant_inventory": 3,
                "capacity_breakdown": 4,
                "national_consumption": 3,
            },
        ),
    ],
)
def test_job_scans_each_feed_expected_number_of_times(
    spark, sample, monkeypatch, name, most_scans
):
    df_class, plans = type(spark.range(0)), []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df, *args)

        return wrapper

    for action in ("collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(
            df_class, action, with_plan_capture(getattr(df_class, action))
        )
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    JOBS[name](spark, sample)
    assert {
        feed: "".join(plans).count(f"/{feed}.parquet") for feed in most_scans
    } == most_scans


def test_json_body_matching_schema_is_parsed_once(spark, sample, plan_of):
    plan = plan_of(
        responses.parse_consumption_records(
            read_responses(spark, sample, "consumption")
        )
    )
    assert plan.count("ArrayType(StructType(StructField(period") == 1


def test_world_and_national_comparison_avoids_cross_join(spark, sample, plan_of):
    world_df, national_df = feeds.read_feeds(
        spark, sample, feeds.WORLD_CONSUMPTION, feeds.NATIONAL_CONSUMPTION
    )
    comparison_df = fossil.compare_world_and_national(
        fossil.get_world_fossil_rows(world_df),
        fossil.aggregate_fossil_months(national_df),
    )
    assert not re.search("Cartesian|NestedLoop", plan_of(comparison_df))


@pytest.mark.parametrize(
    "name",
    [
        "sort_rows",
        "top_plants",
        "similar_mix_countries",
        "fossil_cost_as_of",
        "number_parse_audit",
        "period_extent",
        "generation_rollup",
        "national_share_of_world",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, sample, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BatchEvalPython",
        plan_of(JOBS[name](spark, sample)),
    )


@pytest.mark.parametrize("name", ["preview_rows", "rank_categories"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample, plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(JOBS[name](spark, sample)))
