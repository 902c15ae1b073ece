"""Input feed definitions, their declared schemas, and readers that load them from a data directory."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally import taxonomy
from gridtally.errors import SchemaError
from gridtally.execution import run_concurrently
from gridtally.filesystem import Location
from gridtally.operators.classify import Lookup
from gridtally.operators.columns import (
    normalize_headers,
    require_columns,
    union_batches,
)
from gridtally.operators.filters import filter_by_entities, filter_equals

logger = logging.getLogger(__name__)

# Area codes or names to filter a job by; ``None`` selects all areas.
Entities = Sequence[str] | None

_CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_NUMERIC_TYPES = (*_INTEGER_TYPES, "float", "double", "decimal")

# Maps each declared type to the other source types that may be cast to it.
_CASTABLE_TYPES = {
    "string": _NUMERIC_TYPES,
    "double": _NUMERIC_TYPES,
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "timestamp": ("timestamp_ntz",),
}


@dataclass(frozen=True)
class Feed:
    """An input table definition. ``optional`` columns may be missing; at least one of ``alternatives`` is required.

    The ``entity`` columns hold the area code or name of each row.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    alternatives: tuple[str, ...] = ()
    entity: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def required(self) -> list[str]:
        return [
            name
            for name in self.columns
            if name not in (*self.optional, *self.alternatives)
        ]

    def path(self, data_dir: str, extension: str = "parquet") -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.{extension}"


PLANT_INVENTORY = Feed(
    "plant_inventory",
    {
        "plantid": "bigint",
        "unitid": "string",
        "period": "string",
        "stateid": "string",
        "plant_name": "string",
        "entityid": "bigint",
        "technology": "string",
        "energy_source_code": "string",
        "prime_mover_code": "string",
        **dict.fromkeys(taxonomy.CAPACITY_COLUMNS, "string"),
        "fetched_at": "timestamp",
    },
    optional=(
        "plantid",
        "unitid",
        "plant_name",
        "entityid",
        "energy_source_code",
        "prime_mover_code",
        "fetched_at",
    ),
    alternatives=taxonomy.CAPACITY_COLUMNS,
    entity=("stateid",),
)

MONTHLY_GENERATION = Feed(
    "monthly_generation",
    {
        "location": "string",
        "period": "string",
        "sectorid": "string",
        "fueltypeid": "string",
        "generation": "string",
        "generation_units": "string",
        "fetched_at": "timestamp",
    },
    optional=("fetched_at",),
    entity=("location",),
)

GENERATION_REVISIONS = Feed(
    "generation_revisions", {"revision_id": "bigint", **MONTHLY_GENERATION.columns}
)

MONTHLY_CAPACITY = Feed(
    "monthly_capacity",
    {
        "area": "string",
        "yyyymm": "int",
        "value": "string",
        "description": "string",
        "unit": "string",
    },
    optional=("unit",),
    entity=("area",),
)

COUNTRY_ENERGY = Feed(
    "country_energy",
    {
        "country": "string",
        "year": "int",
        "iso_code": "string",
        "population": "bigint",
        "electricity_generation": "double",
        "net_elec_imports": "double",
        **dict.fromkeys(taxonomy.COUNTRY_SOURCES, "double"),
    },
    optional=("iso_code", "population", "electricity_generation", "net_elec_imports"),
    alternatives=tuple(taxonomy.COUNTRY_SOURCES),
    entity=("country", "iso_code"),
)

CAPACITY_BREAKDOWN = Feed(
    "capacity_breakdown",
    {
        "entity": "string",
        "date": "int",
        "series": "string",
        "is_aggregate_series": "boolean",
        "capacity_gw": "double",
        "capacity_share_pct": "double",
    },
    entity=("entity",),
)

NATIONAL_CONSUMPTION = Feed(
    "national_consumption",
    {
        "area": "string",
        "period": "string",
        "msn": "string",
        "value": "string",
        "unit": "string",
        "fetched_at": "timestamp",
    },
    optional=("fetched_at",),
    entity=("area",),
)

WORLD_CONSUMPTION = Feed(
    "world_consumption",
    {
        "country_region_id": "string",
        "country_region_name": "string",
        "period": "string",
        "product_id": "string",
        "product_name": "string",
        "activity_id": "string",
        "activity_name": "string",
        "unit": "string",
        "value": "string",
    },
    entity=("country_region_id", "country_region_name"),
)

API_RESPONSES = Feed(
    "api_responses",
    {
        "response_id": "bigint",
        "scan_id": "bigint",
        "route": "string",
        "url": "string",
        "area": "string",
        "snapshot_period": "string",
        "page_offset": "int",
        "page_length": "int",
        "attempt": "int",
        "http_status": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
)

# Responses of the annual fuel feed, when they are stored in a separate table with their own ID sequence.
INTERNATIONAL_RESPONSES = Feed("international_responses", API_RESPONSES.columns)

CSV_FILES = Feed(
    "csv_files",
    {
        "file_id": "bigint",
        "kind": "string",
        "area": "string",
        "area_name": "string",
        "file_path": "string",
        "landed_at": "timestamp",
        "content": "binary",
    },
    entity=("area", "area_name"),
)

PRICE_WORKBOOKS = Feed(
    "price_workbooks",
    {
        "workbook_id": "bigint",
        "area": "string",
        "file_path": "string",
        "published_at": "timestamp",
        "content": "binary",
    },
    entity=("area",),
)

FUEL_LABELS = Feed(
    "fuel_labels", {"label": "string", "feed": "string", "category": "string"}
)


def locate_feed(spark: SparkSession, data_dir: str, feed: Feed) -> str | None:
    """Return the feed's file or directory path, trying ``<name>.parquet`` then ``<name>.csv``, or ``None``."""
    paths = (feed.path(data_dir, extension) for extension in ("parquet", "csv"))
    return next((path for path in paths if Location(spark, path).exists()), None)


def read_feed(
    spark: SparkSession, data_dir: str, feed: Feed, entities: Entities = None
) -> DataFrame:
    """Read a feed with its declared schema, matching columns by name and ignoring case and surrounding whitespace.

    Raises ``SchemaError`` if a required column is missing or a column cannot be cast to its declared type.
    Missing optional columns are omitted rather than filled with nulls, so a job that needs one fails explicitly.
    """
    path = _require_feed_path(spark, data_dir, feed)
    df = (
        scan_csv(spark, path, feed)
        if path.endswith(".csv")
        else scan_parquet(spark, path, feed)
    )
    return filter_by_entities(df, feed.entity, entities)


def read_feeds(spark: SparkSession, data_dir: str, *feeds: Feed) -> list[DataFrame]:
    """Call ``read_feed`` for several feeds, listing their files concurrently."""
    return run_concurrently(
        *[partial(read_feed, spark, data_dir, feed) for feed in feeds]
    )


def read_as_stored(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed with the source files' own columns and types, without schema validation."""
    path = _require_feed_path(spark, data_dir, feed)
    if path.endswith(".csv"):
        return union_batches(*_scan_csv_by_header(spark, path))
    return spark.read.parquet(path, mergeSchema=True)


def scan_parquet(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read Parquet files as a feed, allowing only the casts in ``_CASTABLE_TYPES``, such as numeric widening."""
    raw_df = normalize_headers(spark.read.parquet(path), lower=True)
    if not set(feed.columns) <= set(raw_df.columns):
        # The schema was inferred from a single footer, so other files may contain the missing columns.
        raw_df = normalize_headers(
            spark.read.parquet(path, mergeSchema=True), lower=True
        )
    for name, source_type in raw_df.dtypes:
        declared_type = feed.columns.get(name, source_type)
        if source_type != declared_type and source_type.split("(")[0] not in (
            "void",
            *_CASTABLE_TYPES.get(declared_type, ()),
        ):
            raise SchemaError(
                f"{feed.name}.{name} is stored as {source_type}, but must be {declared_type}"
            )
    return _cast_to_feed_schema(raw_df, feed)


def scan_csv(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read CSV files of any size, whose headers may differ. Values that fail to cast become null.

    Spark applies an explicit schema by position, so values are read as strings and then cast by column name.
    """
    raw_dfs = (
        normalize_headers(df, lower=True) for df in _scan_csv_by_header(spark, path)
    )
    return union_batches(*[_cast_to_feed_schema(df, feed) for df in raw_dfs])


def _scan_csv_by_header(spark: SparkSession, path: str) -> list[DataFrame]:
    """Return one DataFrame per distinct header. Collects only headers and file paths, which Spark lists anyway."""
    first_blocks_df = spark.read.text(path).filter("_metadata.file_block_start = 0")
    lines_df = first_blocks_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    headers_df = (
        lines_df.filter("trim(value) != ''")
        .groupBy("file_path")
        .agg(F.min_by("value", "place").alias("header"))
    )
    header_groups = sorted(
        headers_df.groupBy("header").agg(F.collect_list("file_path")).collect()
    )
    escaped_path_groups = [
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files]
        for _, files in header_groups
    ]
    return [
        spark.read.csv(files, **_CSV_OPTIONS) for files in escaped_path_groups or [path]
    ]


def get_feed_fingerprint(spark: SparkSession, data_dir: str, feed: Feed) -> list | None:
    """Return a fingerprint of the feed's files for change detection, or ``None`` if the feed is missing."""
    path = locate_feed(spark, data_dir, feed)
    return None if path is None else [path, *Location(spark, path).fingerprint()]


def _require_feed_path(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    if path := locate_feed(spark, data_dir, feed):
        return path
    raise FileNotFoundError(
        f"{data_dir} has neither {feed.name}.parquet nor {feed.name}.csv"
    )


def _cast_to_feed_schema(raw_df: DataFrame, feed: Feed) -> DataFrame:
    source_types = dict(require_columns(raw_df, feed.required, feed.name).dtypes)
    if feed.alternatives and not source_types.keys() & feed.alternatives:
        raise SchemaError(
            f"{feed.name} has none of the columns {list(feed.alternatives)}; it has {list(source_types)}"
        )

    def build_cast_expr(name: str, declared_type: str) -> str:
        # Interpret timestamp_ntz values as UTC, regardless of the session time zone.
        source_expr = (
            f"concat(`{name}`, 'Z')"
            if source_types[name] == "timestamp_ntz"
            else f"`{name}`"
        )
        return (
            source_expr
            if source_types[name] == declared_type
            else f"try_cast({source_expr} AS {declared_type}) AS `{name}`"
        )

    return raw_df.selectExpr(
        *[
            build_cast_expr(name, dtype)
            for name, dtype in feed.columns.items()
            if name in source_types
        ]
    )


def stream_feed(
    spark: SparkSession, data_dir: str, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed's Parquet files as a stream, using its declared schema."""
    reader = spark.readStream.schema(feed.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory. A glob pattern can also match a single file or a path not yet created.
    return reader.parquet(feed.path(data_dir, "{parquet}"))


def read_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``fuel_labels`` table from ``data_dir``, falling back to the built-in labels."""
    if locate_feed(spark, data_dir, FUEL_LABELS):
        return read_feed(spark, data_dir, FUEL_LABELS)
    rows = [
        (label, feed, labels[label])
        for feed, labels in taxonomy.DEFAULT_LABELS.items()
        for label in labels
    ]
    return spark.createDataFrame(rows, FUEL_LABELS.schema)


def read_labels(spark: SparkSession, data_dir: str, feed: str) -> Lookup:
    """Read the lookup for ``generation`` codes, ``technology`` names or capacity ``description`` values."""
    return Lookup.from_table(
        filter_equals(read_label_table(spark, data_dir), "feed", feed)
    )


def read_generation(
    spark: SparkSession, data_dir: str, entities: Entities = None
) -> tuple[DataFrame, Lookup]:
    """Read the monthly generation feed and its fuel code lookup."""
    return _read_feed_with_labels(
        spark, data_dir, MONTHLY_GENERATION, "generation", entities
    )


def read_inventory(
    spark: SparkSession, data_dir: str, entities: Entities = None
) -> tuple[DataFrame, Lookup]:
    """Read the unit inventory and its technology lookup."""
    return _read_feed_with_labels(
        spark, data_dir, PLANT_INVENTORY, "technology", entities
    )


def read_published_capacity(
    spark: SparkSession, data_dir: str, entities: Entities = None
) -> tuple[DataFrame, Lookup]:
    """Read the published monthly capacity and its description lookup."""
    return _read_feed_with_labels(
        spark, data_dir, MONTHLY_CAPACITY, "description", entities
    )


def _read_feed_with_labels(
    spark: SparkSession, data_dir: str, feed: Feed, labels: str, entities: Entities
) -> tuple[DataFrame, Lookup]:
    read_tasks = partial(read_feed, spark, data_dir, feed, entities), partial(
        read_labels, spark, data_dir, labels
    )
    return tuple(run_concurrently(*read_tasks))


def warn_if_empty(df: DataFrame, description: str) -> DataFrame:
    """Return ``df`` unchanged, logging a warning if it is empty. The scan stops at the first row."""
    if df.isEmpty():
        logger.warning("no rows in %s", description)
    return df
