"""Tests for API harvesting: request tables, retries, API key handling, batched pagination and resuming."""

import io
import json
import urllib.error
import urllib.request
from email.message import Message
from urllib.parse import parse_qs, urlsplit

import pytest

from gridtally.errors import DataError
from gridtally.jobs import capacity, countries, fetch, fossil, generation, responses
from gridtally.sinks.store import Store
from gridtally.sources import api_requests, http_client
from gridtally.sources.harvest import get_required_pages
from gridtally.sources.http_client import HttpClient, HttpResponse
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.fake_api import FakeApi
from tests.support.feeds import records, write_feeds
from tests.support.stages import recorded_stages

API_URL = "https://api.example.invalid/v2"

# Dummy value for tests, not a real key.
API_KEY = "made-up key"


def harvest(table, out_dir: str, api: FakeApi, edition: str = ""):
    areas_df = table("area string", *[(area,) for area in api.sizes])
    requests_df = api_requests.build_faceted_requests(
        areas_df, API_URL, api_requests.GENERATION, page_length=2
    )
    return fetch.harvest_requests(
        requests_df,
        out_dir,
        HttpClient(transport=api, attempts=2, backoff=0),
        3,
        edition,
    )


def load_harvested_records(spark, out_dir: str):
    return responses.generation_paged_load(spark, f"{out_dir}/api_harvest").select(
        "location", "position", "generation"
    )


def expected_records(sizes: dict[str, int]) -> list[tuple]:
    return [
        (location, position, float(position))
        for location, size in sizes.items()
        for position in range(size)
    ]


def test_requests_include_facets_period_bounds_and_deterministic_sort(table):
    requests_df = api_requests.build_snapshot_requests(
        table("area string", ("A&B",)), API_URL, first_year=2019, last_year=2020
    )
    first, second = requests_df.orderBy("snapshot_period").collect()
    query = parse_qs(urlsplit(first.url).query)
    assert (first.snapshot_period, second.snapshot_period, first.page_length) == (
        "2019-12",
        "2020-12",
        5000,
    )
    assert query["start"] == query["end"] == ["2019-12"]
    assert (
        query["facets[stateid][]"] == ["A&B"]
        and len(query["facets[technology][]"]) == 21
    )
    assert query["data[0]"] == ["net-summer-capacity-mw"] and query[
        "sort[1][column]"
    ] == ["plantid"]


def test_retries_only_transient_failures_with_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(http_client.time, "sleep", delays.append)

    def fetch_statuses(*stub_responses: HttpResponse) -> list:
        queue = iter(stub_responses)
        return [
            response.status
            for response in HttpClient(transport=lambda *_: next(queue)).fetch(
                "https://host.invalid", {}
            )
        ]

    assert fetch_statuses(HttpResponse(400), HttpResponse(200)) == [400]
    assert fetch_statuses(
        HttpResponse(None),
        HttpResponse(503),
        HttpResponse(429, retry_after=30),
        HttpResponse(200),
    ) == [None, 503, 429, 200]
    assert delays == [1, 2, 30]
    assert fetch_statuses(*[HttpResponse(500)] * 9) == [500] * 4


def test_api_key_is_sent_only_to_api_and_redacted_from_responses(monkeypatch):
    requested_urls = []
    client = HttpClient(
        API_URL,
        transport=lambda url, _: requested_urls.append(url)
        or HttpResponse(200, f"you sent {url} with {API_KEY}"),
    )
    with pytest.raises(RuntimeError, match=http_client.API_KEY_ENV_VAR):
        list(client.fetch(f"{API_URL}/data", {}))
    monkeypatch.setenv(http_client.API_KEY_ENV_VAR, API_KEY)
    (response,) = client.fetch(f"{API_URL}/data?a=1", {"offset": 0})
    list(client.fetch(f"{API_URL}.elsewhere.invalid/file.csv", {}))
    assert requested_urls == [
        f"{API_URL}/data?a=1&offset=0&api_key=made-up+key",
        f"{API_URL}.elsewhere.invalid/file.csv",
    ]
    assert "made-up" not in response.body


def test_default_transport_converts_errors_to_responses(monkeypatch):
    headers = Message()
    headers["Retry-After"] = "7"
    errors = iter(
        [
            urllib.error.HTTPError(
                API_URL, 429, "", headers, io.BytesIO(b"slow \x96 down")
            ),
            TimeoutError(),
        ]
    )

    def raise_next_error(url: str, timeout: float) -> None:
        raise next(errors)

    monkeypatch.setattr(urllib.request, "urlopen", raise_next_error)
    assert http_client.urllib_transport(API_URL, 1) == HttpResponse(
        429, "slow – down", 7.0
    )
    assert http_client.urllib_transport(API_URL, 1) == HttpResponse(None)
    assert http_client.urllib_transport("file:///etc/hostname", 1).status == 400


@pytest.mark.parametrize(
    "total_factor", [1, None, 1e9], ids=["true_total", "no_total", "wild_total"]
)
def test_fetches_each_record_once_regardless_of_reported_total(
    spark, table, out_dir, total_factor
):
    sizes = {"none": 0, "short": 1, "exact": 4, "long": 9}
    landed_df = harvest(
        table, out_dir, FakeApi(sizes, flaky=True, total_factor=total_factor)
    )
    assert_same_rows(load_harvested_records(spark, out_dir), expected_records(sizes))
    assert landed_df.count() == landed_df.select("response_id").distinct().count()
    assert_same_rows(
        landed_df.select("attempt", "http_status").distinct(), [(1, None), (2, 200)]
    )


def test_large_page_batch_is_written_in_chunks(spark, table, out_dir, monkeypatch):
    monkeypatch.setattr("gridtally.sources.harvest._PAGES_PER_PORTION", 2)
    sizes = {"A": 3, "B": 1, "C": 1}
    assert harvest(table, out_dir, FakeApi(sizes)).count() == 4
    assert_same_rows(load_harvested_records(spark, out_dir), expected_records(sizes))


def test_rerun_fetches_only_failed_pages_and_new_edition_refetches_all(
    spark, table, out_dir
):
    sizes = {"A": 5, "B": 1}
    first_run_count = harvest(table, out_dir, FakeApi(sizes, down=(("A", 2),))).count()
    unfetched_df = spark.read.parquet(f"{out_dir}/api_harvest/unfetched")
    assert collect_rows(
        unfetched_df.select("area", "page_offset", "attempts", "last_status")
    ) == [("A", 2, 2, 503)]
    assert_same_rows(load_harvested_records(spark, out_dir), expected_records({"B": 1}))

    assert harvest(table, out_dir, FakeApi(sizes)).count() == first_run_count + 1
    assert_same_rows(load_harvested_records(spark, out_dir), expected_records(sizes))

    harvest(table, out_dir, FakeApi({"A": 3}), edition="next day")
    shares_df = responses.generation_shares_from_pages(
        spark, f"{out_dir}/api_harvest"
    ).filter("category = 'Coal'")
    assert_same_rows(shares_df.select("location", "value"), [("A", 3.0), ("B", 0.0)])


def test_each_harvest_step_scans_landed_responses_once(spark, table, out_dir):
    api = FakeApi({"A": 99})
    landed_count = harvest(table, out_dir, api).count()
    with recorded_stages(spark) as stages:
        harvest(table, out_dir, api)
    # One scan each to find the next ID, the pending pages and the failed pages.
    assert sum(stage.rows_read for stage in stages) // landed_count == 3
    with recorded_stages(spark) as stages:
        assert (
            len(get_required_pages(Store(spark, out_dir, "api_harvest")).collect())
            == landed_count
        )
    assert sum(stage.rows_read for stage in stages) // landed_count == 1


def test_resumes_duplicate_and_unpaginated_requests_with_null_area(
    spark, table, out_dir
):
    request_specs = [("A", None), ("B", None), ("C", 2)] * 2
    rows = [
        ("generation", f"{API_URL}/data?facets[location][]={area}", None, None, length)
        for area, length in request_specs
    ]
    requests_df = table(
        "route string, url string, area string, snapshot_period string, page_length int",
        *rows,
    )

    def harvest_pages(*failing_pages: tuple[str, int]):
        api = FakeApi({"A": 1, "B": 1, "C": 5}, down=failing_pages)
        fetch.harvest_requests(
            requests_df, out_dir, HttpClient(transport=api, attempts=2, backoff=0), 2
        )
        pages_df = get_required_pages(Store(spark, out_dir, "api_harvest"))
        return pages_df.selectExpr("right(url, 1)", "page_offset", "statuses")

    first_run_pages = [("A", None, [200]), ("C", 0, [200])]
    assert_same_rows(
        harvest_pages(("B", 0), ("C", 2)),
        [*first_run_pages, ("B", None, [503, 503]), ("C", 2, [503, 503])],
    )
    resumed_pages = [
        ("B", None, [503, 503, 200]),
        ("C", 2, [503, 503, 200]),
        ("C", 4, [200]),
    ]
    assert_same_rows(harvest_pages(), [*first_run_pages, *resumed_pages])


def test_analyses_run_on_feeds_built_from_default_harvest(spark, out_dir):
    unit_record = {
        "period": "2020-12",
        "stateid": "S",
        "plantid": "9",
        "generatorid": "G1",
        "technology": "Nuclear",
    }
    world_record = {
        "period": "2020",
        "countryRegionId": "WORL",
        "activityId": "2",
        "unit": "QBTU",
        "value": 150,
    }
    stub_records = {
        "start=2020-12": [unit_record | {"net-summer-capacity-mw": 1500}],
        "total-energy": [{"period": "2020-01", "msn": "CLTCBUS", "value": "2000"}],
        "international/data/?": [
            world_record | {"productId": "7", "productName": "Coal"}
        ],
    }
    client = HttpClient(transport=FakeApi({"US": 3}, answers=stub_records))
    csv_urls = ["https://files.example.invalid/energy.csv"]
    landed_df = fetch.api_harvest(
        spark, out_dir, api_url=API_URL, csv_urls=csv_urls, client=client
    )
    expected_counts = [
        (route, 1)
        for route in (
            "generation",
            "consumption",
            "international",
            "facets",
            "country_csv",
        )
    ]
    assert_same_rows(
        landed_df.groupBy("route").count(), [*expected_counts, ("inventory", 18)]
    )
    assert landed_df.filter("url LIKE '%stateid%'").isEmpty()
    annual_url = landed_df.filter("route = 'international'").first().url
    assert parse_qs(urlsplit(annual_url).query)["facets[productId][]"] == [
        "26",
        "5",
        "7",
    ]

    fetch.feeds_from_responses(spark, f"{out_dir}/api_harvest", out_dir)
    data_dir = f"{out_dir}/feeds_from_responses"
    assert collect_rows(generation.rank_categories(spark, data_dir)) == [
        ("US", "Coal", 2020, 3.0, 1)
    ]
    assert collect_rows(capacity.capacity_totals(spark, data_dir).filter("active")) == [
        ("S", 2020, "Nuclear", 1.5, True)
    ]
    assert collect_rows(
        spark.read.parquet(f"{data_dir}/plant_inventory.parquet").select(
            "plantid", "unitid"
        )
    ) == [(9, "G1")]
    assert collect_rows(fossil.world_fossil_consumption(spark, data_dir)) == [
        ("WORL", 2020, "Coal", 150.0, False)
    ]
    assert collect_rows(fossil.world_vs_national_consumption(spark, data_dir)) == [
        ("US", "Coal", 2020, 150.0, 2.0, False)
    ]
    assert (
        countries.world_generation_totals(spark, data_dir).filter("active").first().twh
        == 7
    )


def test_retries_truncated_or_invalid_json_body():
    queue = iter(
        [
            HttpResponse(200, '{"response": {"da'),
            HttpResponse(200, "NaN"),
            HttpResponse(200),
            HttpResponse(200, "{}"),
            HttpResponse(500),
        ]
    )
    client = HttpClient(transport=lambda *_: next(queue), attempts=9, backoff=0)
    assert [response.body for response in client.fetch(API_URL, {}, wants_json=True)][
        3:
    ] == ["{}"]


def test_strict_mode_raises_on_failed_page(table, out_dir):
    requests_df = api_requests.build_faceted_requests(
        table("area string", ("A",)), API_URL, api_requests.GENERATION
    )
    client = HttpClient(transport=FakeApi({"A": 1}, down=(("A", 0),)), backoff=0)
    with pytest.raises(DataError, match="http_503"):
        fetch.harvest_requests(requests_df, out_dir, client, strict=True)


def test_csv_download_loads_all_columns_from_any_successful_attempt(
    spark, tmp_path, out_dir
):
    csv_text = "country,year,coal_electricity,GDP (2011 $)\nWorld,2020,7,9\n"
    attempts = (
        (1, 1, 1, 503, "busy"),
        (2, 1, 2, None, None),
        (3, 1, 3, 200, csv_text),
        (4, 2, 1, 404, "gone"),
    )
    rows = records(
        "response_id scan_id attempt http_status body", *attempts, route="country_csv"
    )
    fetch.feeds_from_responses(
        spark, write_feeds(tmp_path, api_responses=rows), out_dir
    )
    feed_df = spark.read.parquet(
        f"{out_dir}/feeds_from_responses/country_energy.parquet"
    )
    assert collect_rows(feed_df.select("country", "coal_electricity", "gdp_2011_")) == [
        ("World", 7.0, 9.0)
    ]
    failed_df = spark.read.parquet(f"{out_dir}/feeds_from_responses/failed/country_csv")
    assert collect_rows(failed_df.select("scan_id", "last_status")) == [(2, 404)]


def test_request_plan_uses_catalog_products_and_period_bounds_and_can_be_harvested(
    spark, tmp_path, out_dir
):
    def build_catalog_body(*names: str) -> str:
        return json.dumps(
            {
                "response": {
                    "facets": [{"id": len(name), "name": name} for name in names]
                }
            }
        )

    response_rows = [
        (route, "A", None)
        for route in (
            "generation",
            "generation",
            "inventory",
            "consumption",
            "country_csv",
        )
    ]
    response_rows += [
        ("facets", "A", build_catalog_body("Peat", "Hard coal")),
        ("facets", "B", build_catalog_body("Peat")),
    ]
    response_rows += [("generation", None, None)]
    data_dir = write_feeds(
        tmp_path,
        api_responses=records(
            "route area body",
            *response_rows,
            http_status=200,
            url="https://files.example.invalid/a.csv",
        ),
        international_responses=records(
            "area", ("A",), ("B",), ("C",), route="international"
        ),
    )
    plan = {
        (row.route, row.target, row.start_period): row
        for row in fetch.harvest_request_plan(spark, data_dir).collect()
    }
    assert len(plan) == 1 + 18 + 1 + 1 + 2 + 2
    assert plan["generation", "A", None][3:8] == (
        None,
        "monthly",
        "generation",
        ["location=A", "sectorid=99"],
        5000,
    )
    assert plan["consumption", "A", "1973-01"].facets == [
        "area=A",
        "msn=CLTCBUS",
        "msn=NNTCBUS",
        "msn=PMTCBUS",
    ]
    assert plan["facets", "B", None][3:8] == (
        None,
        None,
        None,
        ["activityId=2", "countryRegionId=B"],
        None,
    )
    assert plan["international", "A", None].facets == [
        "activityId=2",
        "countryRegionId=A",
        "productId=9",
        "unit=QBTU",
    ]
    assert plan["international", "C", None].facets[2:5] == [
        "productId=26",
        "productId=5",
        "productId=7",
    ]

    routes = ["generation", "inventory", "international"]
    fetch.harvest_request_plan(
        spark,
        data_dir,
        out_dir,
        routes=routes,
        targets=["A", "B"],
        start="2019-03",
        end="2020-06",
    )
    unresolved_df = spark.read.parquet(
        f"{out_dir}/harvest_request_plan/unresolved_products"
    )
    assert_same_rows(
        unresolved_df.groupBy("country_region_id").count(), [("A", 2), ("B", 3)]
    )
    plan_path = f"{out_dir}/harvest_request_plan/result"
    client = HttpClient(transport=FakeApi({"A": 3}))
    landed_rows = fetch.api_harvest(
        spark, out_dir, api_url=API_URL, plan=plan_path, client=client
    ).collect()
    bounds = {
        row.route: [
            parse_qs(urlsplit(row.url).query)[param][0] for param in ("start", "end")
        ]
        for row in landed_rows
    }
    assert bounds == dict(
        zip(routes, [["2019-03", "2020-06"], ["2019-12", "2019-12"], ["2019", "2020"]])
    )
    assert_same_rows(load_harvested_records(spark, out_dir), expected_records({"A": 3}))
