"""Tests for scratch table cleanup and repartitioning of small scans."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridtally.execution import (
    checkpoint_to_table,
    run_concurrently,
    scratch_scope,
    repartition_small_scan,
)
from gridtally.jobs.publish import publish_all_analyses
from tests.support.settings import spark_settings


@pytest.fixture
def shared(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> Path:
    """Replace the cluster's shared directory with an empty temporary directory."""
    folder = tmp_path / "shared"
    folder.mkdir()
    monkeypatch.setattr("gridtally.execution.shared_folder", lambda spark: str(folder))
    return folder


def count_tables(folder: Path) -> int:
    return len(list(folder.rglob("_SUCCESS")))


def test_scratch_scope_cleans_up_own_and_worker_thread_tables(spark, shared):
    unscoped_df = checkpoint_to_table(spark.range(1))
    with scratch_scope(spark):
        outer_df = checkpoint_to_table(spark.range(2))
        with scratch_scope(spark):
            run_concurrently(
                lambda: checkpoint_to_table(spark.range(3)),
                lambda: checkpoint_to_table(spark.range(4)),
            )
            assert count_tables(shared) == 4
        assert (count_tables(shared), outer_df.count()) == (2, 2)
    assert (count_tables(shared), unscoped_df.count()) == (1, 1)


def test_scratch_scope_cleans_up_on_error(spark, shared):
    with pytest.raises(RuntimeError), scratch_scope(spark):
        checkpoint_to_table(spark.range(1))
        raise RuntimeError
    assert not any(shared.iterdir())


def test_publish_cleans_up_scratch_tables(spark, shared, data_dirs, out_dir):
    name = "monthly_fossil_consumption"
    published_df = publish_all_analyses(
        spark, data_dirs["sample"], out_dir, analyses=[name]
    )
    assert not any(shared.iterdir())
    assert (
        published_df.first().row_count
        == spark.read.parquet(f"{out_dir}/{name}/result").count()
        > 0
    )


def test_repartitions_only_scans_with_few_splits(spark, out_dir):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(1000, numPartitions=1).write.parquet(f"{out_dir}/one_file")
    spark.range(1000, numPartitions=2 * parallelism).write.parquet(
        f"{out_dir}/many_files"
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        small_df, large_df = (
            spark.read.parquet(f"{out_dir}/{name}")
            for name in ("one_file", "many_files")
        )
        assert repartition_small_scan(large_df) is large_df
        assert (
            repartition_small_scan(small_df).agg(F.count_distinct("id")).first()[0]
            == 1000
        )
        assert (
            repartition_small_scan(small_df)
            .select(F.spark_partition_id())
            .distinct()
            .count()
            == parallelism
        )
