"""Tests for journals: incremental writes, compaction and recovery from interrupted writes."""

from pathlib import Path

import pytest

from gridtally.sinks.journal import Journal, latest_batch_resolver
from gridtally.sinks.store import Store
from gridtally.streaming import inventory
from tests.support.compare import assert_same_rows
from tests.support.feeds import utc_day, records, write_feed

SCHEMA = "key string, v int"


@pytest.fixture
def journal(spark, out_dir) -> Journal:
    return Journal(
        Store(spark, out_dir, "job"),
        "t",
        latest_batch_resolver(["key"]),
        compact_after=3,
    )


def get_data_file_mtimes(folder: str) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("*.parquet")}


def test_small_batch_does_not_rewrite_existing_data(spark, tmp_path, out_dir):
    def ingest_batch(unit_count: int, period: str):
        rows = records(
            "plantid",
            *zip(range(unit_count)),
            unitid="1",
            period=period,
            fetched_at=utc_day(0),
        )
        write_feed(tmp_path, "plant_inventory", rows)
        return inventory.stream_current_fleet(spark, str(tmp_path), out_dir)

    ingest_batch(20_000, "2020-01")
    mtimes_before = get_data_file_mtimes(out_dir)
    assert_same_rows(
        ingest_batch(100, "2020-02").groupBy("last_period").count(),
        [("2020-01", 19_900), ("2020-02", 100)],
    )
    mtimes_after = get_data_file_mtimes(out_dir)
    assert mtimes_before.items() <= mtimes_after.items()
    assert (
        spark.read.parquet(
            *map(str, mtimes_after.keys() - mtimes_before.keys())
        ).count()
        == 100
    )


def test_compaction_limits_batch_count_and_preserves_rows(table, journal, out_dir):
    assert journal.read(SCHEMA).isEmpty()
    journal.append(table(SCHEMA))
    for batch_id in range(7):
        journal.append(
            table(SCHEMA, ("shared", batch_id), (f"own {batch_id}", batch_id))
        )
        assert_same_rows(
            journal.read(SCHEMA),
            [("shared", batch_id), *((f"own {n}", n) for n in range(batch_id + 1))],
        )
    assert sorted(folder.name for folder in Path(out_dir).rglob("batch=*")) == [
        f"batch={n}" for n in (3, 4, 5, 6)
    ]


@pytest.mark.parametrize(
    "batches, torn",
    [(2, "side=0/batch=1"), (4, "side=1")],
    ids=["append", "compaction"],
)
def test_uncommitted_write_is_ignored(table, journal, out_dir, batches, torn):
    for batch_id in range(batches):
        journal.append(table(SCHEMA, (str(batch_id), batch_id)))
    Path(out_dir, "job/t", torn, "_SUCCESS").unlink()
    committed_rows = [(str(batch_id), batch_id) for batch_id in range(batches - 1)]
    assert_same_rows(journal.read(SCHEMA), committed_rows)
    journal.append(table(SCHEMA, ("again", 9)))
    assert_same_rows(journal.read(SCHEMA), [*committed_rows, ("again", 9)])
