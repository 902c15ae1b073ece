"""Build the API requests for a full harvest."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally import taxonomy
from gridtally.plans.fossil import REGION_COLUMN
from gridtally.sources import api_requests
from gridtally.sources.api_requests import Route


@dataclass(frozen=True)
class HarvestScope:
    """The API URL and optional ``YYYY-MM`` bounds that override each route's default range."""

    api_url: str
    start: str | None = None
    end: str | None = None

    def monthly(self, areas: DataFrame, route: Route) -> DataFrame:
        return api_requests.build_faceted_requests(
            areas, self.api_url, route, self.start or route.first_period, self.end
        )

    def decembers(
        self,
        states: DataFrame,
        route: Route,
        technologies: Sequence[str] = tuple(taxonomy.TECHNOLOGIES),
    ) -> DataFrame:
        """Build snapshot requests for units with the given technologies, for every December within the bounds."""
        year_bounds = {"first_year": int(self.start[:4])} if self.start else {}
        year_bounds |= (
            {"last_year": int(self.end[:4]) - (not self.end.endswith("-12"))}
            if self.end
            else {}
        )
        route = replace(route, facets={"technology": technologies})
        return api_requests.build_snapshot_requests(
            states, self.api_url, route, **year_bounds
        )

    def catalogs(self, regions: DataFrame) -> DataFrame:
        return api_requests.build_faceted_requests(
            regions, self.api_url, api_requests.PRODUCT_CATALOG
        )

    def annual(self, products: DataFrame) -> DataFrame:
        """Build annual data requests from ``resolve_regional_products`` output, skipping regions with no products."""
        regions = products.groupBy(F.col(REGION_COLUMN).alias("area")).agg(
            F.collect_set("product_id").alias("ids")
        )
        route = api_requests.INTERNATIONAL
        route = replace(route, facets={**route.facets, "productId": F.col("ids")})
        year_bounds = [bound and bound[:4] for bound in (self.start, self.end)]
        return api_requests.build_faceted_requests(
            regions.filter("size(ids) > 0"), self.api_url, route, *year_bounds
        ).drop("ids")
