"""Diff the two latest complete scans of each region's annual fuel data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.execution import checkpoint_to_table
from gridtally.functions.numbers import to_number
from gridtally.functions.periods import parse_year
from gridtally.operators.filters import drop_null_keys
from gridtally.operators.ordering import preview_rows
from gridtally.sources.pages import Scans

# Key and value fields of a record, using the API's field names.
FIELDS = ("period", "productId", "activityId", "unit", "value")

_RECORD_KEY = ["area", "year", "product_id", "activity_id", "unit"]


def diff_scans(scans: Scans) -> DataFrame:
    """Return the ``added``, ``withdrawn`` and ``restated`` records. Duplicates within a scan use the maximum value."""
    complete_df = drop_null_keys(
        scans.verdicts.filter("outcome != 'failed'"), ["first_area"]
    )
    latest_df = preview_rows(
        complete_df, ["first_area"], [F.desc("scan_id")], 2, "recency"
    )
    paired_df = latest_df.withColumn(
        "scans", F.count("*").over(Window.partitionBy("first_area"))
    ).filter("scans = 2")
    records = Scans(scans.pages, checkpoint_to_table(paired_df)).records(
        scan_columns=["first_area", "recency"]
    )
    values_df = records.select(
        "first_area",
        parse_year("period"),
        "productId",
        "activityId",
        "unit",
        "value",
        "recency",
    )

    def build_scan_aggs(recency: int, label: str) -> tuple[Column, Column]:
        in_scan = F.col("recency") == recency
        return F.max(F.when(in_scan, to_number("value"))).alias(
            f"value_{label}"
        ), F.bool_or(in_scan).alias(label)

    keyed_df = drop_null_keys(
        values_df.toDF(*_RECORD_KEY, "value", "recency"), _RECORD_KEY
    )
    diff_df = keyed_df.groupBy(*_RECORD_KEY).agg(
        *build_scan_aggs(2, "before"), *build_scan_aggs(1, "after")
    )
    change = (
        F.when(~F.col("before"), "added")
        .when(~F.col("after"), "withdrawn")
        .when(~F.col("value_before").eqNullSafe(F.col("value_after")), "restated")
    )
    return drop_null_keys(
        diff_df.select(
            *_RECORD_KEY, change.alias("change"), "value_before", "value_after"
        ),
        ["change"],
    )


def find_unverified_areas(scans: Scans) -> DataFrame:
    """Return areas whose latest scan failed (see ``failure``) or that have fewer than two ``complete_scans``."""
    scans_by_area = drop_null_keys(scans.verdicts, ["first_area"]).groupBy(
        F.col("first_area").alias("area")
    )
    area_stats = scans_by_area.agg(
        F.count_if(F.isnull("reason")).alias("complete_scans"),
        F.max_by("reason", "scan_id").alias("failure"),
    )
    return area_stats.filter("complete_scans < 2 OR failure IS NOT NULL")
