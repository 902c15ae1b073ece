"""Test that rows sorted per task and shuffles per row stay bounded as the batch size grows."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridtally.streaming import inventory
from tests.support.compare import assert_same_rows
from tests.support.feeds import utc_day, records, write_feeds
from tests.support.stages import recorded_stages

ROWS_PER_SORT = 500
PERIODS = ["2020-01", "2020-02", "2021-01", "2021-02"]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the per-task row limits so that a few thousand rows simulate a large batch."""
    monkeypatch.setattr("gridtally.operators.partitioning.ROWS_PER_SORT", ROWS_PER_SORT)
    monkeypatch.setattr("gridtally.operators.partitioning.ROWS_PER_TASK", 100)


def make_snapshots(num_units: int, periods: list[str] = PERIODS) -> list[dict]:
    rows = [
        (plant_id, period, str(plant_id))
        for period in periods
        for plant_id in range(num_units)
    ]
    return records(
        "plantid period net_summer_capacity_mw",
        *rows,
        unitid="1",
        stateid="S",
        fetched_at=utc_day(0),
    )


def expected_fleet(num_units: int) -> list[tuple]:
    return [
        (plant_id, "1", "2020-01", "2021-02", "S", None, float(plant_id), "2021-02")
        for plant_id in range(num_units)
    ]


@pytest.mark.parametrize("units", [500, 2500])
def test_fleet_sort_task_count_scales_with_batch_size(spark, tmp_path, out_dir, units):
    rows = make_snapshots(units)
    with recorded_stages(spark) as stages:
        fleet_df = inventory.stream_current_fleet(
            spark, write_feeds(tmp_path, plant_inventory=rows), out_dir
        )
    assert stages[-1].tasks == len(rows) / ROWS_PER_SORT
    assert_same_rows(fleet_df, expected_fleet(units))


def test_fleet_merge_partition_count_scales_with_stored_rows(spark, tmp_path, out_dir):
    for periods in (PERIODS[2:], PERIODS[:2]):
        input_dir = write_feeds(tmp_path, plant_inventory=make_snapshots(1000, periods))
    fleet_df = inventory.stream_current_fleet(
        spark, input_dir, out_dir, files_per_batch=1
    )
    assert (
        fleet_df.select(F.spark_partition_id()).distinct().count()
        == 2000 / ROWS_PER_SORT
    )
    assert_same_rows(fleet_df, expected_fleet(1000))


def test_fleet_aggregates_skewed_unit_before_shuffle(spark, tmp_path, out_dir):
    rows = make_snapshots(200)
    input_dir = write_feeds(tmp_path, plant_inventory=rows + rows[:1] * 5000)
    with recorded_stages(spark) as stages:
        fleet_df = inventory.stream_current_fleet(spark, input_dir, out_dir)
    assert max(stage.rows_shuffled for stage in stages) <= len(rows)
    assert_same_rows(fleet_df, expected_fleet(200))


@pytest.mark.parametrize(
    "table_name, fetched_at", [("on_time", utc_day(0)), ("late", utc_day(1000))]
)
def test_intake_shuffles_once_and_limits_output_files(
    spark, tmp_path, out_dir, table_name, fetched_at
):
    unique_rows = [{**row, "fetched_at": fetched_at} for row in make_snapshots(3000)]
    rows = unique_rows + unique_rows[::12]
    with recorded_stages(spark) as stages:
        counts_df = inventory.stream_inventory_intake(
            spark, write_feeds(tmp_path, plant_inventory=rows), out_dir
        )
    assert [
        stage.rows_shuffled
        for stage in stages
        if stage.rows_shuffled >= len(unique_rows)
    ] == [len(rows)]
    assert_same_rows(
        counts_df.select("period", table_name), [(period, 3000) for period in PERIODS]
    )
    num_tasks = len(rows) // ROWS_PER_SORT
    assert len(
        list(Path(out_dir, "stream_inventory_intake", table_name).rglob("*.parquet"))
    ) in (num_tasks, num_tasks + 1)


def test_intake_deduplicates_skewed_keys_before_shuffle_and_across_batches(
    spark, tmp_path, out_dir
):
    for num_units in (100, 200):
        rows = make_snapshots(num_units)
        input_dir = write_feeds(
            tmp_path, plant_inventory=rows + [rows[0], rows[-1]] * 5000
        )
        with recorded_stages(spark) as stages:
            counts_df = inventory.stream_inventory_intake(spark, input_dir, out_dir)
        assert max(stage.rows_shuffled for stage in stages) <= len(rows)
        assert_same_rows(counts_df, [("S", period, num_units, 0) for period in PERIODS])


@pytest.mark.parametrize(
    "usual, other",
    [(utc_day(0), utc_day(1000)), (utc_day(1000), utc_day(0))],
    ids=["on_time", "late"],
)
@pytest.mark.parametrize("strays, passes", [(0, 3), (10, 4)])
def test_smaller_intake_tables_share_one_scan(
    spark, tmp_path, out_dir, usual, other, strays, passes
):
    rows = [row | {"fetched_at": usual} for row in make_snapshots(500)]
    rows += [
        row | overrides
        for row in rows[:strays]
        for overrides in ({"fetched_at": other}, {"period": "n/a"})
    ]
    with recorded_stages(spark) as stages:
        counts_df = inventory.stream_inventory_intake(
            spark, write_feeds(tmp_path, plant_inventory=rows), out_dir
        )
    assert sum(stage.rows_read for stage in stages) // len(rows) == passes
    assert (
        sum(row.on_time + row.late for row in counts_df.collect()) == len(rows) - strays
    )
    assert not list(Path(out_dir, "stream_inventory_intake").glob("work/*"))


@pytest.mark.parametrize(
    "change",
    [{"fetched_at": utc_day(1000)}, {"stateid": None}],
    ids=["late", "quarantine"],
)
def test_smaller_intake_tables_are_deduplicated_before_shuffle(
    spark, tmp_path, out_dir, change
):
    rows = make_snapshots(500)
    input_dir = write_feeds(tmp_path, plant_inventory=rows + [rows[0] | change] * 1000)
    with recorded_stages(spark) as stages:
        inventory.stream_inventory_intake(spark, input_dir, out_dir)
    assert 1000 not in [stage.rows_shuffled for stage in stages] + [
        stage.rows_read for stage in stages
    ]
    table_paths = [
        f"{out_dir}/stream_inventory_intake/{name}" for name in ("late", "quarantine")
    ]
    assert (
        sum(
            spark.read.schema("plantid bigint").parquet(path).count()
            for path in table_paths
        )
        == 1
    )
