"""Rebuild the stored feeds from harvested responses, so that every analysis can run on the fetched data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.errors import DataError
from gridtally.functions.numbers import to_number
from gridtally.functions.periods import parse_year
from gridtally.operators.columns import column_name
from gridtally.operators.filters import drop_null_keys
from gridtally.operators.versions import get_latest_rows
from gridtally.plans.responses import COUNTRY_LAYOUT
from gridtally.sources import api_requests, feeds
from gridtally.sources.csv_documents import get_document_headers, scan_csv_documents
from gridtally.sources.pages import Scans

# Feed columns that come from response metadata rather than from the record.
_PAGE_COLUMNS = ("area", "fetched_at")

_COUNTRY_KEY = ("country", "year")

# Maximum number of distinct columns across all downloaded country files.
_MAX_COLUMNS = 2_000


@dataclass(frozen=True)
class PagedFeed:
    """A feed served by a paginated API route.

    Attributes:
        feed: The stored feed.
        route: The route that serves it.
        scan_key: The columns that identify a scan's scope. A later complete scan with the same key replaces it.
        spellings: The source fields for each column, coalesced in order. Defaults to the column's own name.
    """

    feed: feeds.Feed
    route: api_requests.Route
    scan_key: Sequence[str]
    spellings: Mapping[str, Sequence[str]]

    @property
    def fields(self) -> list[str]:
        columns = [
            column for column in self.feed.columns if column not in _PAGE_COLUMNS
        ]
        return [
            field
            for column in columns
            for field in self.spellings.get(column, [column])
        ]

    def rows(self, scans: Scans) -> DataFrame:
        """Return the records of the latest complete scans, cast to the feed's schema. Measures remain strings."""
        columns = [
            F.coalesce(*self.spellings.get(column, [column]))
            .try_cast(data_type)
            .alias(column)
            for column, data_type in self.feed.columns.items()
        ]
        return scans.latest(self.scan_key).records(*_PAGE_COLUMNS).select(*columns)


# The paginated feeds, with the field names that the API uses for their columns.
PAGED_FEEDS = (
    PagedFeed(
        feeds.MONTHLY_GENERATION,
        api_requests.GENERATION,
        ["first_area"],
        {"generation_units": ["generation-units"]},
    ),
    PagedFeed(
        feeds.PLANT_INVENTORY,
        api_requests.INVENTORY,
        ["area", "snapshot_period"],
        {
            "unitid": ["unitid", "generatorid"],
            "plant_name": ["plantName"],
            "net_summer_capacity_mw": ["net-summer-capacity-mw"],
            "net_summer_capacity": ["net-summer-capacity"],
        },
    ),
    PagedFeed(feeds.NATIONAL_CONSUMPTION, api_requests.CONSUMPTION, ["area"], {}),
    PagedFeed(
        feeds.WORLD_CONSUMPTION,
        api_requests.INTERNATIONAL,
        ["area"],
        {
            "country_region_id": ["countryRegionId"],
            "country_region_name": ["countryRegionName"],
            "product_id": ["productId"],
            "product_name": ["productName"],
            "activity_id": ["activityId"],
            "activity_name": ["activityName"],
        },
    ),
)


def build_country_table(files: DataFrame) -> DataFrame:
    """Parse opened downloads and deduplicate by country and year, keeping the last line of the latest download.

    Columns that are not in the feed's schema are also kept, cast to double.
    """
    valid_headers = get_document_headers(files).filter(F.isnull("reason"))
    header_names = sorted(
        name
        for (name,) in valid_headers.select(F.explode("header"))
        .distinct()
        .take(_MAX_COLUMNS + 1)
    )
    if len(header_names) > _MAX_COLUMNS:
        raise DataError(
            f"the country files have more than {_MAX_COLUMNS} different columns"
        )
    declared_columns = feeds.COUNTRY_ENERGY.columns
    reserved_names = {*declared_columns, *files.columns, "line", "line_number", ""}
    extra_columns = {
        column_name(name): name
        for name in header_names
        if column_name(name) not in reserved_names
    }
    column_types = {**declared_columns, **dict.fromkeys(extra_columns, "double")}
    layout = replace(
        COUNTRY_LAYOUT,
        columns={name: name for name in declared_columns} | extra_columns,
        measures=None,
    )
    numeric_casts = {
        name: to_number(name).try_cast(data_type)
        for name, data_type in column_types.items()
        if data_type in ("double", "bigint")
    }
    lines = scan_csv_documents(files, layout).withColumns(
        {"year": parse_year("year"), **numeric_casts}
    )
    valid_df = drop_null_keys(lines, _COUNTRY_KEY).select(
        "scan_id", "line_number", *column_types
    )
    return get_latest_rows(valid_df, _COUNTRY_KEY, ["scan_id", "line_number"]).select(
        *column_types
    )
