"""Tests that incremental jobs produce the same tables as a single run over the full input."""

import random
import shutil
from pathlib import Path

import pytest

from gridtally.catalog import JOBS
from gridtally.errors import DataError, SchemaError
from gridtally.jobs import fleet, publish, responses, revisions
from gridtally.sinks.store import Store
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.feeds import (
    utc_day,
    build_envelope,
    read_rows,
    records,
    write_feed,
    write_feeds,
)
from tests.support.sql import STATEMENTS, run_sql


def list_data_files(*path_parts: str) -> set[Path]:
    return set(Path(*path_parts).rglob("*.parquet"))


def expected_rows(job: str, data_dir: str) -> list[tuple]:
    return collect_rows(
        run_sql(STATEMENTS[job], data_dir)
        if job in STATEMENTS
        else getattr(by_hand, job)(data_dir)
    )


@pytest.mark.parametrize(
    "name, arriving, base",
    [
        ("generation_revision_merge", "generation_revisions", ["monthly_generation"]),
        ("monthly_capacity_csv_merge", "csv_files", ["monthly_capacity"]),
        ("workbook_price_table", "price_workbooks", []),
        ("capacity_breakdown_csv_load", "csv_files", []),
    ],
)
def test_merges_overlapping_and_out_of_order_batches(
    spark, odd_dir, tmp_path, out_dir, name, arriving, base
):
    rows = read_rows(odd_dir, arriving)
    random.Random(0).shuffle(rows)
    for batch_id, batch in enumerate(
        (rows[: len(rows) * 2 // 3], rows[len(rows) // 3 :])
    ):
        feeds = {arriving: batch} | {feed: read_rows(odd_dir, feed) for feed in base}
        merged_df = JOBS[name](
            spark, write_feeds(tmp_path / str(batch_id), **feeds), out_dir
        )
    assert_same_rows(merged_df, expected_rows(name, odd_dir))


def test_totals_refresh_is_idempotent_and_matches_full_recompute(
    spark, odd_dir, out_dir
):
    recompute_sql = f"""
        SELECT location, category, sum(coalesce(generation, 0)), left(period, 4)::INTEGER
        FROM ({STATEMENTS["generation_revision_merge"]}) JOIN fuel_labels ON feed = 'generation' AND label = fueltypeid
        WHERE sectorid = '99' GROUP BY ALL
    """
    for _ in range(2):
        refreshed_df = revisions.generation_totals_refresh(spark, odd_dir, out_dir)
        assert_same_rows(
            refreshed_df, expected_rows("generation_totals_refresh", odd_dir)
        )
        totals_df = spark.read.parquet(f"{out_dir}/generation_totals_refresh/totals")
        assert_same_rows(totals_df, run_sql(recompute_sql, odd_dir))


def test_totals_refresh_keeps_earlier_revisions_and_picks_up_base_changes(
    spark, tmp_path, out_dir
):
    def apply_revisions(*revision_rows: tuple) -> list[tuple]:
        shutil.rmtree(tmp_path / "generation_revisions.parquet", ignore_errors=True)
        rows = records(
            "revision_id period generation",
            *revision_rows,
            **coal_key,
            fetched_at=utc_day(1),
        )
        revisions.generation_totals_refresh(
            spark, write_feeds(tmp_path, generation_revisions=rows), out_dir
        )
        return sorted(
            collect_rows(spark.read.parquet(totals_path).select("year", "value"))
        )

    coal_key = {"location": "A", "sectorid": "99", "fueltypeid": "COW"}
    totals_path = f"{out_dir}/generation_totals_refresh/totals"
    base_rows = records(
        "period",
        ("2019-01",),
        ("2020-01",),
        ("2020-02",),
        ("2019-02",),
        **coal_key,
        generation="10",
    )
    write_feed(
        tmp_path,
        "monthly_generation",
        [row | {"fetched_at": utc_day(0)} for row in base_rows[:3]],
    )
    assert apply_revisions((1, "2020-01", "100")) == [(2019, 10.0), (2020, 110.0)]
    files_before = list_data_files(totals_path, "year=2019")
    assert apply_revisions((2, "2020-02", "200")) == [(2019, 10.0), (2020, 300.0)]
    assert list_data_files(totals_path, "year=2019") == files_before
    write_feed(tmp_path, "monthly_generation", base_rows[3:])
    assert apply_revisions() == [(2019, 20.0), (2020, 300.0)]


@pytest.mark.parametrize(
    "name, arriving, base",
    [
        ("generation_revision_merge", "generation_revisions", "monthly_generation"),
        ("monthly_capacity_csv_merge", "csv_files", "monthly_capacity"),
    ],
)
def test_merge_picks_up_rows_appended_to_base_feed(
    spark, odd_dir, tmp_path, out_dir, name, arriving, base
):
    rows = read_rows(odd_dir, base)
    data_dir = write_feeds(
        tmp_path, **{arriving: read_rows(odd_dir, arriving), base: rows[::2]}
    )
    JOBS[name](spark, data_dir, out_dir)
    write_feed(tmp_path, base, rows[1::2])
    assert_same_rows(JOBS[name](spark, data_dir, out_dir), expected_rows(name, odd_dir))


def test_inventory_reload_overwrites_only_requested_year(spark, tmp_path, out_dir):
    def write_inventory(capacity_mw: str) -> str:
        unit = {
            "plantid": 1,
            "unitid": "1",
            "fetched_at": utc_day(0),
            "net_summer_capacity_mw": capacity_mw,
        }
        return write_feeds(
            tmp_path / capacity_mw,
            plant_inventory=records("period", ("2019-12",), ("2020-12",), **unit),
        )

    fleet.inventory_store_build(spark, write_inventory("1"), out_dir)
    reloaded_df = fleet.inventory_store_build(
        spark, write_inventory("2"), out_dir, years=[2020]
    )
    assert_same_rows(
        reloaded_df.select("year", "capacity_mw"), [(2019, 1.0), (2020, 2.0)]
    )


def test_restart_loads_only_new_or_changed_snapshots(
    spark, tmp_path, out_dir, monkeypatch
):
    def write_responses(*pages: tuple) -> None:
        rows = [
            (
                *page[:3],
                f"202{page[1]}-12",
                build_envelope([{"net-summer-capacity": page[3]}]),
            )
            for page in pages
        ]
        columns = "response_id scan_id http_status snapshot_period body"
        write_feed(
            tmp_path,
            "api_responses",
            records(columns, *rows, route="inventory", page_offset=0, page_length=2),
        )

    def load_snapshots() -> list[tuple]:
        outcomes_df = responses.inventory_snapshot_load(spark, str(tmp_path), out_dir)
        return sorted(
            collect_rows(outcomes_df.select("scan_id", "outcome", "capacity_mw"))
        )

    def spy_assemble_scans(pages, fields):
        parsed_scan_ids.append({row.scan_id for row in pages.collect()})
        return original_assemble_scans(pages, fields)

    parsed_scan_ids = []
    original_assemble_scans = responses.assemble_scans
    monkeypatch.setattr(responses, "assemble_scans", spy_assemble_scans)

    write_responses((1, 1, 200, 10), (2, 2, 503, 20), (3, 3, 200, 30))
    assert load_snapshots() == [
        (1, "loaded", 10.0),
        (2, "failed", 0.0),
        (3, "loaded", 30.0),
    ]
    write_responses((4, 2, 200, 21), (5, 3, 503, 31))
    assert (
        load_snapshots()
        == load_snapshots()
        == [(1, "loaded", 10.0), (2, "loaded", 21.0), (3, "failed", 0.0)]
    )
    assert parsed_scan_ids == [{1, 2, 3}, {2, 3}, set()]
    units_df = spark.read.parquet(f"{out_dir}/inventory_snapshot_load/records")
    assert_same_rows(units_df.select("scan_id", "capacity_mw"), [(1, 10.0), (2, 21.0)])
    with pytest.raises(DataError, match="http_503"):
        responses.inventory_snapshot_load(spark, str(tmp_path), out_dir, strict=True)


def test_publish_writes_all_analyses(spark, odd_dir, out_dir):
    counts = dict(collect_rows(publish.publish_all_analyses(spark, odd_dir, out_dir)))
    assert len(counts) == 18
    assert counts == {name: len(expected_rows(name, odd_dir)) for name in counts}
    assert all(Path(out_dir, name, "result", "_SUCCESS").exists() for name in counts)


def test_publish_reruns_only_incomplete_or_stale_analyses(
    spark, odd_dir, tmp_path, out_dir, monkeypatch
):
    analyses = ["world_generation_totals", "world_capacity_totals"]
    feeds = {
        feed: read_rows(odd_dir, feed)
        for feed in ("country_energy", "capacity_breakdown")
    }
    data_dir = write_feeds(tmp_path, **feeds)
    original_write = Store.write

    def fail_on_last_table(store, table, *args, **kwargs):
        if table == "latest_ranking":
            raise InterruptedError
        return original_write(store, table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "write", fail_on_last_table)
        publish.publish_all_analyses(spark, data_dir, out_dir, analyses=analyses)
    manifest_dir = Path(out_dir, "publish_all_analyses", "manifest")
    assert [entry.stem for entry in manifest_dir.glob("*.json")] == [
        "world_capacity_totals"
    ]

    files_before = list_data_files(out_dir, "world_capacity_totals")
    for _ in range(2):
        counts_df = publish.publish_all_analyses(
            spark, data_dir, out_dir, analyses=analyses
        )
        assert_same_rows(
            counts_df, [(name, len(expected_rows(name, data_dir))) for name in analyses]
        )
        write_feed(
            tmp_path,
            "country_energy",
            records("country year", (f"Newland {counts_df.first()}", 2020)),
        )
    assert list_data_files(out_dir, "world_capacity_totals") == files_before


def test_publish_validates_analysis_names_and_input_schemas_before_writing(
    spark, odd_dir, tmp_path, out_dir
):
    data_dir = write_feeds(
        tmp_path, country_energy=read_rows(odd_dir, "country_energy")
    )
    (tmp_path / "capacity_breakdown.csv").write_text("entity,date\n")
    with pytest.raises(ValueError, match="unknown analyses"):
        publish.publish_all_analyses(spark, data_dir, out_dir, analyses=["weather"])
    analyses = ["world_generation_totals", "world_capacity_totals"]
    with pytest.raises(SchemaError, match="capacity_breakdown lacks"):
        publish.publish_all_analyses(spark, data_dir, out_dir, analyses=analyses)
    assert not Path(out_dir).exists()
