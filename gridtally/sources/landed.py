"""Read raw documents as rows, from their landing tables or directly from a directory of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.execution import checkpoint_to_table, repartition_small_scan
from gridtally.operators.filters import filter_by_entities, filter_equals
from gridtally.sources.csv_documents import CsvLayout, split_documents_into_blocks
from gridtally.sources.feeds import (
    API_RESPONSES,
    CSV_FILES,
    PRICE_WORKBOOKS,
    Entities,
    Feed,
    read_feed,
)


def read_csv_files(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    layout: CsvLayout,
    folder: str | None = None,
    entities: Entities = None,
) -> DataFrame:
    """Read landed CSV files of one kind, or every ``.csv`` file in ``folder`` if given, as checkpointed blocks."""
    if folder is None:
        files_df = filter_equals(read_feed(spark, data_dir, CSV_FILES), "kind", kind)
    else:
        scanned_df = scan_folder(spark, folder, "csv").withColumnsRenamed(
            {"id": "file_id", "modified_at": "landed_at"}
        )
        files_df = scanned_df.withColumns(
            {"kind": F.lit(kind), "area_name": F.col("area")}
        ).select(*CSV_FILES.columns)
    return checkpoint_to_table(
        split_documents_into_blocks(
            filter_by_entities(files_df, CSV_FILES.entity, entities), layout
        )
    )


def read_workbooks(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    entities: Entities = None,
) -> DataFrame:
    """Read the landed price workbooks, or every ``.xlsx`` file in ``folder`` if given."""
    if folder is None:
        return repartition_small_scan(
            read_feed(spark, data_dir, PRICE_WORKBOOKS, entities)
        )
    scanned_df = scan_folder(spark, folder, "xlsx").withColumnsRenamed(
        {"id": "workbook_id", "modified_at": "published_at"}
    )
    return filter_by_entities(
        scanned_df.select(*PRICE_WORKBOOKS.columns), PRICE_WORKBOOKS.entity, entities
    )


def read_responses(
    spark: SparkSession, data_dir: str, route: str, feed: Feed = API_RESPONSES
) -> DataFrame:
    """Read the recorded HTTP responses for one route."""
    return filter_equals(read_feed(spark, data_dir, feed), "route", route)


def scan_folder(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read ``folder`` recursively, one row per file, using each file's parent directory name as its ``area``.

    A file's ``id`` is a hash of its path and content, so it is stable across runs.
    """
    case_insensitive_glob = "".join(
        f"[{char.lower()}{char.upper()}]" for char in extension
    )
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{case_insensitive_glob}"
    )
    return reader.load(str(folder)).select(
        F.xxhash64("path", "content").alias("id"),
        F.split_part("path", F.lit("/"), F.lit(-2)).alias("area"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )
