"""Test that streams produce the same final tables regardless of batching, late data or restarts."""

import itertools
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridtally.catalog import JOBS
from gridtally.sinks.journal import Journal
from gridtally.sinks.store import Store
from gridtally.streaming import generation, inventory, landings
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.feeds import utc_day, read_rows, records, write_feed, write_feeds
from tests.support.sql import STATEMENTS, run_sql

STREAMED_FEEDS = {
    "stream_generation_shares": "monthly_generation",
    "stream_revision_upsert": "generation_revisions",
    "stream_current_fleet": "plant_inventory",
    "stream_inventory_intake": "plant_inventory",
    "stream_consumption_year_close": "national_consumption",
    "stream_fetch_health": "api_responses",
    "stream_balance_editions": "csv_files",
}


def fail_after_first_write(patch: pytest.MonkeyPatch) -> None:
    """Fail a micro-batch after its first table write, but before Spark commits it to the checkpoint."""
    write_counter = itertools.count()
    for sink_class, method_name in ((Journal, "append"), (Store, "append_new")):

        def write_then_fail(
            *args, original_write=getattr(sink_class, method_name), **kwargs
        ):
            original_write(*args, **kwargs)
            if next(write_counter) == 0:
                raise InterruptedError("stopped for the test")

        patch.setattr(sink_class, method_name, write_then_fail)


@pytest.mark.parametrize("stream", STREAMED_FEEDS)
def test_stream_restarts_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch, stream
):
    feed = STREAMED_FEEDS[stream]
    input_dir = tmp_path / "arrivals"
    out_dir = str(tmp_path / "out")
    rows = read_rows(odd_dir, feed)
    random.Random(0).shuffle(rows)

    write_feed(input_dir, feed, rows[0::3])
    JOBS[stream](spark, str(input_dir), out_dir)
    write_feed(input_dir, feed, rows[1::3])
    write_feed(input_dir, feed, rows[2::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        fail_after_first_write(patch)
        JOBS[stream](spark, str(input_dir), out_dir, files_per_batch=1)
    result_df = JOBS[stream](spark, str(input_dir), out_dir, files_per_batch=1)

    assert len(list(Path(out_dir, stream, "_checkpoint", "commits").glob("[0-9]"))) == 3
    has_sql_reference = stream in STATEMENTS
    assert_same_rows(
        result_df,
        (
            run_sql(STATEMENTS[stream], odd_dir)
            if has_sql_reference
            else getattr(by_hand, stream)(odd_dir)
        ),
    )


def test_stream_can_start_before_first_input_file(spark, tmp_path, out_dir):
    assert landings.stream_fetch_health(spark, str(tmp_path), out_dir).isEmpty()
    write_feed(
        tmp_path,
        "api_responses",
        records("route attempt fetched_at", ("facets", 2, utc_day(0.01))),
    )
    assert collect_rows(
        landings.stream_fetch_health(spark, str(tmp_path), out_dir)
    ) == [("facets", utc_day(0), 1, 1, 1, 1)]


def test_intake_routes_each_record_to_one_table(spark, tmp_path, out_dir):
    fetches = [("2020-01", "S", utc_day(120)), ("2020-01", "S", utc_day(120.001))]
    fetches += [("2020-02", None, utc_day(0)), ("n/a", "S", utc_day(0))]
    rows = records("period stateid fetched_at", *fetches, plantid=1, unitid="1")
    input_dir = write_feeds(tmp_path, plant_inventory=rows * 2)
    assert collect_rows(
        inventory.stream_inventory_intake(spark, input_dir, out_dir)
    ) == [("S", "2020-01", 1, 1)]
    job_dir = f"{out_dir}/stream_inventory_intake"
    assert collect_rows(
        spark.read.parquet(f"{job_dir}/on_time").select("fetched_at")
    ) == [(utc_day(120),)]
    assert_same_rows(
        spark.read.parquet(f"{job_dir}/quarantine").select("reason"),
        [("no_state",), ("invalid_period",)],
    )


@pytest.mark.parametrize(
    "most",
    [{}, {"fetched_at": utc_day(500)}, {"stateid": None}],
    ids=["on_time", "late", "unplaced"],
)
def test_intake_handles_null_keys_consistently_regardless_of_largest_table(
    spark, tmp_path, out_dir, most
):
    edge_cases = [
        ("2020-01", "S", utc_day(0)),
        ("2020-01", "S", utc_day(500)),
        ("2020-01", "S", None),
        ("2020-01", None, None),
    ]
    edge_cases += [(None, None, None), ("999999", "S", utc_day(0))]
    rows = records("period stateid fetched_at", *edge_cases) * 2
    rows += [rows[0] | most | {"plantid": plant_id} for plant_id in range(20)]
    for _ in range(2):
        inventory.stream_inventory_intake(
            spark, write_feeds(tmp_path, plant_inventory=rows), out_dir
        )

    def read_null_key_rows(table_name: str, *columns: str):
        return spark.read.parquet(
            f"{out_dir}/stream_inventory_intake/{table_name}"
        ).filter("plantid IS NULL")[list(columns)]

    assert collect_rows(read_null_key_rows("on_time", "fetched_at")) == [(utc_day(0),)]
    assert collect_rows(read_null_key_rows("late", "fetched_at")) == [(utc_day(500),)]
    expected_reasons = [
        ("2020-01", "no_state"),
        (None, "invalid_period"),
        ("999999", "invalid_period"),
    ]
    assert_same_rows(
        read_null_key_rows("quarantine", "period", "reason"), expected_reasons
    )


def test_revisions_with_invalid_keys_are_quarantined(spark, tmp_path, out_dir):
    invalid_revisions = [(1, "2020-13", "NG"), (2, "2020-01", None)]
    rows = records(
        "revision_id period fueltypeid", *invalid_revisions, location="A", sectorid="99"
    )
    assert generation.stream_revision_upsert(
        spark, write_feeds(tmp_path, generation_revisions=rows), out_dir
    ).isEmpty()
    quarantine_df = spark.read.parquet(f"{out_dir}/stream_revision_upsert/quarantine")
    assert_same_rows(
        quarantine_df.select("revision_id", "reason"),
        [(1, "invalid_period"), (2, "no_fuel_code")],
    )


def test_only_newer_valid_edition_replaces_area_rows(spark, tmp_path, out_dir):
    def ingest_editions(*editions: tuple[int, str]) -> list[tuple]:
        files = [
            (file_id, utc_day(file_id), f"title\n{text}".encode())
            for file_id, text in editions
        ]
        rows = records(
            "file_id landed_at content", *files, kind="regional_balance", area="A"
        )
        write_feed(tmp_path, "csv_files", rows)
        return sorted(
            collect_rows(
                landings.stream_balance_editions(spark, str(tmp_path), out_dir)
            )
        )

    header = "Region,Fuel Type,2020\n"
    second_edition = [("A", 2020, "Coal", 1.0, 2), ("A", 2020, "Wind", 2.0, 2)]
    assert ingest_editions((2, f"{header}Total,Coal,1\nTotal,Wind,2")) == second_edition
    assert (
        ingest_editions(
            (1, f"{header}Total,Oil,9"),
            (4, "Region,2020"),
            (5, f"{header}Northwest,Oil,9"),
        )
        == second_edition
    )
    assert ingest_editions((3, f"{header}Total,Wind,5")) == [
        ("A", 2020, "Wind", 5.0, 3)
    ]
    quarantine_df = spark.read.parquet(
        f"{out_dir}/stream_balance_editions/quarantine"
    ).select("file_id", "reason")
    assert_same_rows(
        quarantine_df, [(4, "lacks_columns: Fuel Type"), (5, "no_combined_figures")]
    )
