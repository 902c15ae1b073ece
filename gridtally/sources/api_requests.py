"""Build request DataFrames for the statistics API and CSV URLs, with one row per scan to fetch.

``PLAN_COLUMNS`` describe each request, with ``url`` pointing to its first page. Responses are landed under the
request's ``area`` and ``snapshot_period``. Other input columns are passed through, and no API key is included.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally import taxonomy
from gridtally.functions.base import string_array

# Maximum number of records the API returns per request.
PAGE_LENGTH = 5000

CSV_ROUTE = "country_csv"

# Unresolvable base URL for request plans that are inspected but never executed.
PLACEHOLDER_URL = "https://api.example.invalid/v2"

PLAN_COLUMNS = [
    "route",
    "target",
    "start_period",
    "end_period",
    "frequency",
    "measure",
    "facets",
    "page_length",
    "url",
]


@dataclass(frozen=True)
class Route:
    """An API endpoint and its query parameters.

    Attributes:
        name: The ``route`` under which responses are landed.
        path: Endpoint path relative to the API's base URL.
        area_facet: Facet used to filter by area; ``None`` if the route covers a single area.
        facets: Additional facets and their values, as a list or an array column.
        frequency: ``monthly`` or ``annual``; ``None`` for a catalog, which has no measure or pagination.
        measure: The measure to fetch.
        order: Sort columns that define a total order, without which pages may overlap or skip rows.
        first_period: Default start period for ingestion.
    """

    name: str
    path: str
    area_facet: str | None
    facets: Mapping[str, Sequence[str] | Column] = field(default_factory=dict)
    frequency: str | None = None
    measure: str | None = None
    order: Sequence[str] = ()
    first_period: str | None = None

    def query(self) -> str:
        """Return the query string shared by all requests to this route, excluding facets."""
        params = (
            [("frequency", self.frequency), ("data[0]", self.measure)]
            if self.frequency
            else []
        )
        for index, column in enumerate(self.order):
            params += [
                (f"sort[{index}][column]", column),
                (f"sort[{index}][direction]", "asc"),
            ]
        return urlencode(params)


# Route definitions. Paths, facet names and measures are dictated by the API.
GENERATION = Route(
    "generation",
    "electricity/electric-power-operational-data/data",
    area_facet="location",
    facets={"sectorid": [taxonomy.ALL_SECTORS]},
    frequency="monthly",
    measure="generation",
    order=["period", "fueltypeid"],
)
INVENTORY = Route(
    "inventory",
    "electricity/operating-generator-capacity/data",
    area_facet="stateid",
    facets={"technology": list(taxonomy.TECHNOLOGIES)},
    frequency="monthly",
    measure="net-summer-capacity-mw",
    order=["period", "plantid", "generatorid"],
)
CONSUMPTION = Route(
    "consumption",
    "total-energy/data/",
    area_facet="area",
    facets={"msn": list(taxonomy.FOSSIL_SERIES)},
    frequency="monthly",
    measure="value",
    order=["period", "msn"],
    first_period="1973-01",
)
INTERNATIONAL = Route(
    "international",
    "international/data/",
    area_facet="countryRegionId",
    facets={
        "activityId": [taxonomy.CONSUMPTION_ACTIVITY],
        "unit": [taxonomy.QUADRILLION_BTU],
    },
    frequency="annual",
    measure="value",
    order=["period", "productId"],
)
PRODUCT_CATALOG = Route(
    "facets",
    "international/data/facet/productId",
    area_facet="countryRegionId",
    facets={"activityId": [taxonomy.CONSUMPTION_ACTIVITY]},
)


def build_faceted_requests(
    areas: DataFrame,
    base_url: str,
    route: Route,
    start: str | Column | None = None,
    end: str | Column | None = None,
    page_length: int | Column = PAGE_LENGTH,
) -> DataFrame:
    """Build one ``route`` request per ``area``, with optional period bounds. Data routes are always paginated."""
    facets = (
        {**route.facets, route.area_facet: F.array("area")}
        if route.area_facet
        else route.facets
    )
    requests_df = _with_request_columns(
        areas,
        route.name,
        target=F.col("area"),
        start_period=start,
        end_period=end,
        frequency=route.frequency,
        measure=route.measure,
        facets=F.sort_array(
            F.array_distinct(
                F.concat(
                    string_array([]),
                    *[_format_facet_params(*item) for item in facets.items()],
                )
            )
        ),
        page_length=page_length if route.frequency else None,
        area=F.col("area"),
    )

    def encode_facet(facet: Column) -> Column:
        name, value = (F.url_encode(F.split(facet, "=", 2)[index]) for index in (0, 1))
        return F.concat(F.lit("facets%5B"), name, F.lit("%5D%5B%5D="), value)

    columns_by_prefix = {
        "start=": "start_period",
        "end=": "end_period",
        "offset=0&length=": "page_length",
    }
    params = [
        F.concat(F.lit(prefix), column) for prefix, column in columns_by_prefix.items()
    ]
    query = F.concat_ws(
        "&", F.lit(route.query() or None), F.transform("facets", encode_facet), *params
    )
    return requests_df.withColumn(
        "url", F.concat(F.lit(f"{base_url.rstrip('/')}/{route.path}?"), query)
    )


def build_snapshot_requests(
    areas: DataFrame,
    base_url: str,
    route: Route = INVENTORY,
    first_year: int | Column = 2008,
    last_year: int | Column = 2025,
    page_length: int | Column = PAGE_LENGTH,
) -> DataFrame:
    """Build one paginated request per ``area`` and December snapshot, so a failure affects only one snapshot."""
    start_year = F.lit(first_year)
    end_year = F.lit(last_year)
    area_years = areas.withColumn(
        "_year",
        F.explode(F.when(start_year <= end_year, F.sequence(start_year, end_year))),
    )
    snapshot_period = F.format_string("%d-12", "_year")
    requests_df = build_faceted_requests(
        area_years, base_url, route, snapshot_period, snapshot_period, page_length
    )
    return requests_df.withColumn("snapshot_period", snapshot_period).drop("_year")


def build_download_requests(urls: DataFrame) -> DataFrame:
    """Build one download request per CSV ``url``."""
    return _with_request_columns(urls, CSV_ROUTE, target=F.col("url"), facets=F.array())


def strip_paging_params() -> Column:
    """Return the request ``url`` without its first-page pagination parameters."""
    stripped_url = F.regexp_replace("url", r"&offset=0&length=\d+\z", "")
    return F.when(F.isnull("page_length"), F.col("url")).otherwise(stripped_url)


def _format_facet_params(name: str, values: Sequence[str] | Column) -> Column:
    values = values if isinstance(values, Column) else string_array(values)
    return F.transform(values, lambda value: F.concat(F.lit(f"{name}="), value))


def _with_request_columns(df: DataFrame, route: str, **values: object) -> DataFrame:
    """Set all request columns except ``url``. Unspecified columns default to null."""
    column_types = dict.fromkeys(
        [*PLAN_COLUMNS[:-1], "area", "snapshot_period"], "string"
    )
    column_types |= {"facets": "array<string>", "page_length": "int"}
    values["route"] = route
    return df.withColumns(
        {
            name: F.lit(values.get(name)).cast(dtype)
            for name, dtype in column_types.items()
        }
    )
