"""Parse recorded API responses and downloads into typed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.numbers import coalesce_zero, to_number
from gridtally.functions.periods import parse_period, parse_year, year_prefix
from gridtally.operators.columns import column_name, rename_series
from gridtally.operators.filters import drop_null_keys
from gridtally.operators.ordering import preview_rows
from gridtally.plans.capacity import with_capacity
from gridtally.sources.csv_documents import CsvLayout, melt_measures, scan_csv_documents
from gridtally.sources.envelopes import HTTP_OK, scan_json_envelope
from gridtally.sources.pages import Scans

# Record fields for each route, using the API's field names.
GENERATION_FIELDS = ("period", "location", "sectorid", "fueltypeid", "generation")
INVENTORY_FIELDS = (
    "period",
    "stateid",
    "plantid",
    "unitid",
    "technology",
    "net-summer-capacity-mw",
    "net-summer-capacity",
)
CONSUMPTION_FIELDS = ("period", "msn", "value", "unit")

COUNTRY_LAYOUT = CsvLayout(
    columns={"country": "country", "year": "year"},
    required=("country", "year"),
    measures=lambda name: name.contains("elec"),
)

_DOWNLOAD_SUCCEEDED = f"http_status <=> {HTTP_OK} AND body IS NOT NULL"


def parse_generation_records(scans: Scans) -> DataFrame:
    return scans.records().withColumn("generation", to_number("generation"))


def extract_inventory_rows(scans: Scans) -> DataFrame:
    """Return records with the inventory feed's column names, leaving capacity as a string."""
    return rename_series(
        scans.records("snapshot_period"),
        {field: column_name(field) for field in INVENTORY_FIELDS},
    )


def parse_inventory_records(scans: Scans) -> DataFrame:
    """Return typed inventory records with the ``year`` of the requested snapshot."""
    typed_df = with_capacity(extract_inventory_rows(scans)).withColumn(
        "plantid", F.col("plantid").try_cast("bigint")
    )
    return _with_snapshot_year(typed_df)


def summarise_snapshots(scans: Scans, records: DataFrame) -> DataFrame:
    """Return each scan's outcome, ``year`` and total ``capacity_mw``, given the ``parse_inventory_records`` output."""
    capacities = records.groupBy("scan_id").agg(
        F.sum("capacity_mw").alias("capacity_mw")
    )
    summaries = _with_snapshot_year(scans.outcomes()).join(
        capacities, "scan_id", "left"
    )
    return summaries.withColumn("capacity_mw", coalesce_zero("capacity_mw"))


def compute_scan_fingerprints(pages: DataFrame) -> DataFrame:
    """Compute a per-scan fingerprint that changes with each new response, without reading response bodies."""
    return pages.groupBy("scan_id").agg(
        F.count("*").alias("responses"), F.max("response_id").alias("newest")
    )


def get_scan_years(scans: Scans) -> DataFrame:
    """Return each distinct ``year`` in a scan's responses, i.e. every year the scan may have been stored under."""
    return _with_snapshot_year(scans.pages).select("scan_id", "year").distinct()


def _with_snapshot_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.zeroifnull(year_prefix("snapshot_period")))


def parse_consumption_records(responses: DataFrame) -> DataFrame:
    return scan_json_envelope(responses, CONSUMPTION_FIELDS).select(
        "response_id",
        "position",
        "area",
        parse_period("record.period").alias("month"),
        "record.msn",
        to_number("record.value").alias("value"),
        "record.unit",
        "truncated",
    )


def get_downloaded_files(responses: DataFrame) -> DataFrame:
    """Return the ``content`` of each download's first successful attempt."""
    successful_df = responses.filter(_DOWNLOAD_SUCCEEDED).select(
        "scan_id", "attempt", "response_id", "url", "body"
    )
    first_success_df = preview_rows(
        successful_df, ["scan_id"], ["attempt", "response_id"], 1
    )
    return first_success_df.select(
        "scan_id", "url", F.col("body").cast("binary").alias("content")
    )


def get_failed_downloads(responses: DataFrame) -> DataFrame:
    """Return the URL and last HTTP status of each download that has no successful attempt."""
    downloads = responses.groupBy("scan_id").agg(
        F.max_by("url", "response_id").alias("url"),
        F.max_by("http_status", "response_id").alias("last_status"),
        F.bool_or(F.expr(_DOWNLOAD_SUCCEEDED)).alias("downloaded"),
    )
    return downloads.filter("NOT downloaded").drop("downloaded")


def parse_electricity_measures(files: DataFrame) -> DataFrame:
    """Unpivot downloaded country files to one row per line and electricity column. Schemas may differ by file."""
    lines = drop_null_keys(
        scan_csv_documents(files, COUNTRY_LAYOUT).withColumn(
            "year", parse_year("year")
        ),
        ["year"],
    )
    return melt_measures(lines).select(
        "scan_id",
        "line_number",
        "measure",
        "country",
        "year",
        to_number("cell").alias("value"),
    )
