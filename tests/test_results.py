"""Compare every job that has an exact result with an independent DuckDB SQL or plain Python reference."""

from collections import defaultdict

import pyarrow as pa
import pytest

from gridtally.catalog import JOBS
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.feeds import read_rows
from tests.support.sql import STATEMENTS, run_sql


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_sql_reference(job, data_dir, result):
    expected = run_sql(STATEMENTS[job], data_dir)
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", [name for name in JOBS if hasattr(by_hand, name)])
def test_job_matches_python_reference(job, data_dir, result):
    assert_same_rows(result, getattr(by_hand, job)(data_dir))


def to_feed_table(json_records: list, *fields: str) -> pa.Table:
    """Convert JSON records to an Arrow table with the stored feed's column names."""
    columns = {
        field.replace("-", "_"): [
            by_hand.get_field_text(record, field) for record in json_records
        ]
        for field in fields
    }
    return pa.table(columns, pa.schema([(name, pa.string()) for name in columns]))


@pytest.mark.parametrize("job", ["generation_shares_from_pages"])
def test_generation_shares_use_latest_complete_scan_per_area(data_dir, result):
    latest_by_area = {
        pages[0]["area"]: records
        for _, pages, records in by_hand.scans(data_dir, "generation")
        if records is not None
    }
    valid_records = [
        record
        for area, records in latest_by_area.items()
        for record in records
        if area is not None and by_hand.get_field_text(record, "location") is not None
    ]
    feed = to_feed_table(
        valid_records, "period", "location", "sectorid", "fueltypeid", "generation"
    )
    assert_same_rows(
        result,
        run_sql(STATEMENTS["generation_shares"], data_dir, monthly_generation=feed),
    )


@pytest.mark.parametrize("job", ["capacity_shares_from_pages"])
def test_capacity_shares_use_latest_complete_scan_per_snapshot(data_dir, result):
    latest_by_snapshot = {
        (
            by_hand.get_latest_response(pages)["area"],
            by_hand.get_latest_response(pages)["snapshot_period"],
        ): records
        for _, pages, records in by_hand.scans(data_dir, "inventory")
        if records is not None
    }
    units = [
        record
        for snapshot_key, records in latest_by_snapshot.items()
        if None not in snapshot_key
        for record in records
    ]
    feed = to_feed_table(
        units,
        "period",
        "stateid",
        "technology",
        "net-summer-capacity-mw",
        "net-summer-capacity",
    )
    assert_same_rows(
        result, run_sql(STATEMENTS["capacity_shares"], data_dir, plant_inventory=feed)
    )


@pytest.mark.parametrize("job", ["long_run_generation_shares"])
def test_computed_shares_extend_latest_published_history(data_dir, result):
    published_by_file = defaultdict(lambda: defaultdict(list))
    for file_id, area, year, category, _, share in by_hand.historical_shares(data_dir):
        published_by_file[file_id][area, year, category] += (
            [] if share is None else [share]
        )
    files = sorted(
        read_rows(data_dir, "csv_files"),
        key=lambda file: (file["landed_at"], file["file_id"]),
    )
    latest_by_area = {
        file["area"]: published_by_file[file["file_id"]]
        for file in files
        if file["file_id"] in published_by_file
    }

    expected = [
        (*key, max(shares, default=None), "published")
        for shares_by_key in latest_by_area.values()
        for key, shares in shares_by_key.items()
    ]
    for area, year, category, _, share in collect_rows(
        run_sql(STATEMENTS["generation_shares"], data_dir)
    ):
        if all(
            year > published_year
            for _, published_year, _ in latest_by_area.get(area, {})
        ):
            expected.append((area, year, category, share, "computed"))
    assert_same_rows(result, expected)
