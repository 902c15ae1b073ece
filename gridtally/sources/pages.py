"""Assemble paginated responses into scans, each of which yields either all of its records or none.

A scan starts at offset 0 and advances by each page's length until it reaches a partial page. It fails if any
page in that sequence is missing or invalid. Pages outside the sequence are ignored, and only the latest attempt
at each page is used.

Bodies are parsed once and never grouped by scan. Before a scan is traversed, its pages are collapsed into *runs*
of consecutive pages with the same length, size and error, so a task handles only a few runs even for a long scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.execution import checkpoint_to_table
from gridtally.operators.filters import drop_null_keys
from gridtally.operators.versions import get_latest_rows
from gridtally.sources.envelopes import parse_envelopes

# Maximum pages per run, which also bounds the size of a window partition.
PAGES_PER_RUN = 8192

_PAGE_KEY = ["scan_id", "page_offset"]
_SCAN_COLUMNS = ["scan_id", "area", "snapshot_period", "outcome", "reason", "records"]

# Traverses a scan's runs in order of their last offset. A run of full pages is consumed to its end; any other
# run contributes one page and ends the traversal. Each consumed offset range is appended to ``legs``.
_PAGE_TRAVERSAL_SQL = """
aggregate(
    runs,
    named_struct(
        'next', 0L, 'records', 0L, 'ended', false, 'problem', cast(NULL AS string),
        'legs', cast(array() AS array<struct<first: long, last: long, length: long, size: long, before: long>>)
    ),
    (walk, run) -> if(
        walk.ended OR walk.next < run.first OR walk.next > run.last OR (run.last - walk.next) % run.length != 0,
        walk,
        named_struct(
            'next', if(run.full, run.last + run.length, walk.next),
            'records', walk.records + run.size * if(run.full, (run.last - walk.next) div run.length + 1, 1),
            'ended', NOT run.full,
            'problem', run.problem,
            'legs', array_append(walk.legs, named_struct(
                'first', walk.next, 'last', if(run.full, run.last, walk.next),
                'length', run.length, 'size', run.size, 'before', walk.records
            ))
        )
    )
)
"""


@dataclass(frozen=True)
class Scans:
    """Parsed pages and the outcome of each scan. Filtering ``verdicts`` also filters the records."""

    pages: DataFrame
    verdicts: DataFrame

    def outcomes(self) -> DataFrame:
        """Return one row per scan: ``loaded`` with a ``records`` count, ``empty``, or ``failed`` with a ``reason``."""
        return self.verdicts.select(*_SCAN_COLUMNS)

    def failures(self) -> DataFrame:
        return self.outcomes().filter("outcome = 'failed'").drop("outcome", "records")

    def latest(self, keys: Sequence[str]) -> "Scans":
        """Keep the latest successful scan per key, so refetches are not double-counted and failed ones lose no data.

        Valid keys are ``area`` and ``snapshot_period``, taken from a scan's last response, and ``first_area``,
        taken from its first page. Scans with a null key are dropped.
        """
        successful_df = drop_null_keys(
            self.verdicts.filter("outcome != 'failed'"), keys
        )
        return Scans(self.pages, get_latest_rows(successful_df, keys, ["scan_id"]))

    def records(
        self, *page_columns: str, scan_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per record of the loaded scans, with ``scan_id``, a zero-based ``position`` and its fields.

        ``page_columns`` adds columns from the record's page, such as ``area`` or ``fetched_at``. ``scan_columns``
        adds columns from its scan's row in ``verdicts``.
        """
        latest_attempts_df = _get_latest_attempts(
            self.pages.select(*_PAGE_KEY, "response_id")
        )
        traversed_pages_df = (
            self.verdicts.filter("outcome = 'loaded'")
            .selectExpr("scan_id", *scan_columns, "inline(legs)")
            .selectExpr(
                "*", "posexplode(sequence(first, last, length)) AS (nth, page_offset)"
            )
            .join(latest_attempts_df, _PAGE_KEY)
            .selectExpr("response_id", *scan_columns, "before + nth * size AS before")
        )
        records_df = self.pages.join(traversed_pages_df, "response_id").select(
            "*", F.posexplode("records")
        )
        position_expr = "cast(before + pos AS int) AS position"
        return records_df.selectExpr(
            "scan_id", position_expr, *page_columns, *scan_columns, "col.*"
        )


def assemble_scans(
    responses: DataFrame, fields: Sequence[str], pages_per_run: int = PAGES_PER_RUN
) -> Scans:
    """Parse one paginated route's responses into records with the given ``fields`` and compute each scan's outcome."""
    pages = checkpoint_to_table(
        parse_envelopes(filter_paged_responses(responses), fields).select(
            "scan_id",
            "response_id",
            "area",
            "snapshot_period",
            "fetched_at",
            F.col("page_offset").cast("bigint"),
            F.col("page_length").cast("bigint").alias("length"),
            F.zeroifnull(F.array_size("records")).cast("bigint").alias("size"),
            "problem",
            "records",
        )
    )
    runs = _group_consecutive_pages(
        _get_latest_attempts(pages.drop("records")), pages_per_run
    )
    return Scans(pages, checkpoint_to_table(_compute_scan_outcomes(runs)))


def filter_paged_responses(responses: DataFrame) -> DataFrame:
    """Keep responses that have a page offset and a positive page length."""
    return responses.filter("page_offset IS NOT NULL AND page_length > 0")


def _get_latest_attempts(pages: DataFrame) -> DataFrame:
    return get_latest_rows(pages, _PAGE_KEY, ["response_id"])


def _group_consecutive_pages(pages: DataFrame, pages_per_run: int) -> DataFrame:
    group_keys = ["scan_id", "length", "size", "problem", "phase", "block"]
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("page_offset")
    )
    return (
        pages.selectExpr(
            "*",
            "pmod(page_offset, length) AS phase",
            f"page_offset div (length * {pages_per_run}) AS block",
        )
        .withColumn("run", F.col("page_offset") - row_number * F.col("length"))
        .groupBy(*group_keys, "run")
        .agg(
            F.min("page_offset").alias("first"),
            F.max("page_offset").alias("last"),
            F.max(F.struct("response_id", "area", "snapshot_period")).alias("newest"),
            F.max(F.expr("if(page_offset = 0, area, NULL)")).alias("first_area"),
        )
        .withColumn("full", F.expr("problem IS NULL AND size >= length"))
    )


def _compute_scan_outcomes(runs: DataFrame) -> DataFrame:
    run_struct = F.struct("last", "first", "length", "size", "full", "problem")
    scans = runs.groupBy("scan_id").agg(
        F.sort_array(F.collect_list(run_struct)).alias("runs"),
        F.max("newest").alias("newest"),
        F.max("first_area").alias("first_area"),
    )
    is_failed = F.isnotnull("reason")
    return (
        scans.withColumn("walk", F.expr(_PAGE_TRAVERSAL_SQL))
        .withColumn("reason", _failure_reason())
        .select(
            "scan_id",
            "newest.area",
            "newest.snapshot_period",
            "first_area",
            F.when(is_failed, "failed")
            .when(F.expr("walk.records = 0"), "empty")
            .otherwise("loaded")
            .alias("outcome"),
            "reason",
            F.when(is_failed, 0).otherwise(F.col("walk.records")).alias("records"),
            "walk.legs",
        )
    )


def _failure_reason() -> Column:
    return F.expr(
        "concat(if(walk.ended, walk.problem, 'missing_page'), ' at offset ', walk.next)"
    )
