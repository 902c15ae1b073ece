"""Test Store overwrites, upserts, appends and recovery from interrupted writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from gridtally import execution
from gridtally.errors import DataError
from gridtally.sinks.store import Store
from tests.support.compare import assert_same_rows
from tests.support.settings import spark_settings

SCHEMA = "key string, year int, v int"


@pytest.fixture
def store(spark, out_dir) -> Store:
    return Store(spark, out_dir, "job")


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_directory_with_unmanaged_files_is_rejected_and_unchanged(spark, tmp_path):
    (tmp_path / "job" / "result").mkdir(parents=True)
    (tmp_path / "job" / "result" / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="did not write"):
        Store(spark, str(tmp_path), "job")
    assert (tmp_path / "job" / "result" / "precious.txt").read_text() == "keep"


def test_write_replaces_all_partitions_even_in_dynamic_overwrite_mode(
    spark, table, store
):
    store.write("t", table(SCHEMA, ("a", 2020, 1)), "year")
    with spark_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert_same_rows(
            store.write("t", table(SCHEMA, ("b", 2021, 2)), "year"), [("b", 2021, 2)]
        )


def test_strict_mode_failure_preserves_previous_result(table, store):
    store.publish(
        table(SCHEMA, ("a", 2020, 1)), quarantine=table("reason string"), strict=True
    )
    with pytest.raises(DataError, match="repeated_key"):
        store.publish(
            table(SCHEMA, ("b", 2020, 2)),
            quarantine=table("reason string", ("repeated_key",)),
            strict=True,
        )
    assert_same_rows(store.read("result", SCHEMA), [("a", 2020, 1)])


def test_upsert_rewrites_only_affected_partitions(table, store):
    store.upsert(
        "t",
        table(SCHEMA, ("a", 2019, 1), ("b", 2020, 1), ("c", 2020, 1)),
        ["key"],
        "year",
    )
    unaffected_files = list_data_files(store.path("t/year=2019"))
    for _ in range(2):
        merged_df = store.upsert(
            "t", table(SCHEMA, ("b", 2020, 2), ("d", 2021, 2)), ["key"], "year"
        )
        assert_same_rows(
            merged_df, [("a", 2019, 1), ("b", 2020, 2), ("c", 2020, 1), ("d", 2021, 2)]
        )
    assert store.upsert("t", table(SCHEMA), ["key"], "year").count() == 4
    assert (
        unaffected_files
        and list_data_files(store.path("t/year=2019")) == unaffected_files
    )
    assert not list_data_files(store.path("work"))


def test_upsert_recovers_partition_lost_in_interrupted_overwrite(
    table, store, monkeypatch
):
    def fail_mid_overwrite(df, partition, overwrite_mode):
        # Simulate a crash after the old partition is deleted but before the new one is committed.
        assert overwrite_mode == "dynamic"
        shutil.rmtree(store.path("t/year=2020"))
        raise InterruptedError

    store.write(
        "t", table(SCHEMA, ("a", 2019, 1), ("b", 2020, 1), ("c", 2020, 1)), "year"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("gridtally.sinks.store._writer", fail_mid_overwrite)
        store.upsert("t", table(SCHEMA, ("b", 2020, 2)), ["key"], "year")
    merged_df = store.upsert("t", table(SCHEMA, ("a", 2019, 3)), ["key"], "year")
    assert_same_rows(merged_df, [("a", 2019, 3), ("b", 2020, 2), ("c", 2020, 1)])


def test_upsert_discards_table_without_success_marker(table, store):
    store.write("t", table(SCHEMA, ("torn", 2019, 1)), "year")
    Path(store.path("t/_SUCCESS")).unlink()
    assert_same_rows(
        store.upsert("t", table(SCHEMA, ("a", 2020, 1)), ["key"], "year"),
        [("a", 2020, 1)],
    )


def test_replace_partitions_clears_partition_with_no_new_rows(table, store):
    store.write("t", table(SCHEMA, ("a", 2019, 1), ("b", 2020, 1)), "year")
    assert_same_rows(
        store.replace_partitions("t", table(SCHEMA, ("x", 2019, 9)), "year", [2020]),
        [("a", 2019, 1)],
    )


def test_append_new_skips_existing_keys_and_is_idempotent(table, store):
    store.append_new(
        "t", table(SCHEMA, ("a", 2020, 1), (None, 2020, 1)), ["key"], 0, "year"
    )
    for _ in range(2):
        store.append_new(
            "t",
            table(SCHEMA, ("a", 2020, 2), (None, 2020, 2), ("b", 2021, 2)),
            ["key"],
            1,
            "year",
        )
        assert_same_rows(
            store.read("t", SCHEMA), [("a", 2020, 1), (None, 2020, 1), ("b", 2021, 2)]
        )


def test_note_can_be_written_overwritten_and_deleted(store):
    note = store.note("notes/one")
    assert note.read() is None
    for content in ({"n": 1}, {"n": "é"}):
        note.post(content)
        assert note.read() == content
    note.withdraw()
    assert note.read() is None


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master: str, **settings: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        execution.shared_folder(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert Path(execution.shared_folder(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.shared_folder(make_fake_session("yarn"))
