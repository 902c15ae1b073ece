"""Tests for job side effects and options: validation, quarantine, reports and reruns."""

import datetime as dt
import logging
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridtally.catalog import JOBS
from gridtally.errors import DataError, SchemaError
from gridtally.jobs import (
    audits,
    capacity,
    consumption,
    countries,
    fleet,
    fossil,
    generation,
    prices,
    reports,
)
from gridtally.jobs import responses as response_jobs
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.feeds import (
    utc_day,
    build_envelope,
    read_rows,
    records,
    build_workbook,
    write_feeds,
)


@pytest.fixture
def stored(spark, out_dir):
    """Return a function that reads a job's output table, optionally selecting columns."""
    return lambda table, *columns: spark.read.parquet(f"{out_dir}/{table}").select(
        *columns or "*"
    )


def test_generation_shares_quarantines_undated_rows_and_ranks_latest_year(
    spark, tmp_path, out_dir, stored
):
    months = [
        ("2020-01", "COW", "9"),
        ("2021-01", "COW", "30"),
        ("2021/02", "NG", "60"),
        ("2021-01", "OOG", "10"),
    ]
    rows = records(
        "period fueltypeid generation",
        *months,
        ("n/a", "COW", "5"),
        location="US",
        sectorid="99",
    )
    generation.generation_shares(
        spark, write_feeds(tmp_path, monthly_generation=rows), out_dir
    )
    assert collect_rows(stored("generation_shares/quarantine", "period", "reason")) == [
        ("n/a", "unreadable_year")
    ]
    ranking = stored(
        "generation_shares/latest_ranking", "rank", "year", "category", "share"
    ).filter("rank <= 3")
    assert_same_rows(
        ranking,
        [(1, 2021, "Gas", 0.7), (2, 2021, "Coal", 0.3), (3, 2021, "Geothermal", 0.0)],
    )


def test_empty_input_logs_warning_and_overwrites_previous_result(
    spark, data_dirs, out_dir, stored, caplog
):
    generation.generation_totals(spark, data_dirs["odd"], out_dir)
    with caplog.at_level(logging.WARNING):
        generation.generation_totals(spark, data_dirs["empty"], out_dir)
    assert "no rows in monthly_generation" in caplog.messages
    assert (
        stored("generation_totals/result").isEmpty()
        and stored("generation_totals/quarantine").isEmpty()
    )


def test_capacity_column_name_can_differ_between_files(spark, tmp_path):
    (folder := tmp_path / "plant_inventory.parquet").mkdir()
    units = [
        ("Nuclear", "net_summer_capacity", "1500"),
        ("Batteries", "net_summer_capacity_mw", "500"),
    ]
    for technology, column, mw in units:
        unit = {
            "period": ["2020-12"],
            "stateid": ["S"],
            "technology": [technology],
            column: [mw],
        }
        pq.write_table(pa.table(unit), folder / f"{column}.parquet")
    shares = capacity.capacity_shares(spark, str(tmp_path)).filter("share > 0")
    assert_same_rows(
        shares.select("category", "share"), [("Nuclear", 0.75), ("Battery", 0.25)]
    )


@pytest.mark.parametrize(
    "present, named",
    [("technology", "net_summer_capacity_mw"), ("net_summer_capacity", "technology")],
)
def test_capacity_jobs_raise_on_missing_technology_or_capacity_column(
    spark, tmp_path, present, named
):
    pq.write_table(
        pa.table({"period": [""], "stateid": [""], present: [""]}),
        tmp_path / "plant_inventory.parquet",
    )
    with pytest.raises(SchemaError, match=rf"columns \['{named}'"):
        capacity.capacity_totals(spark, str(tmp_path))


def test_national_area_option_aggregates_all_states(spark, tmp_path):
    units = [
        ("A", "Nuclear", "1000"),
        ("B", "Nuclear", "500"),
        (None, "Batteries", "500"),
    ]
    rows = records(
        "stateid technology net_summer_capacity_mw", *units, period="2020-12"
    )
    input_dir = write_feeds(tmp_path, plant_inventory=rows)
    shares = capacity.capacity_shares(spark, input_dir, national_area="US").filter(
        "share > 0"
    )
    assert_same_rows(
        shares, [("US", 2020, "Nuclear", 0.75), ("US", 2020, "Battery", 0.25)]
    )
    totals = (
        capacity.capacity_totals(spark, input_dir, national_area="US")
        .filter("active")
        .drop("active")
    )
    assert_same_rows(
        totals, [("US", 2020, "Nuclear", 1.5), ("US", 2020, "Battery", 0.5)]
    )


def test_last_observed_shares_can_be_read_from_csv_exports(
    spark, tmp_path, out_dir, stored
):
    rows = [
        (202011, 60, "Coal"),
        (202012, "Withheld", "Coal"),
        (202012, 5, "Wood"),
        (202013, 10, "Wood"),
    ]
    rows += [
        (202012, 30, "Waste"),
        (202012, "Not Available", "Wind"),
        (202012, 999, "Total"),
        (199912, 70, "Coal"),
    ]
    lines = [
        f'{month},{value},"{name} Electric Power Sector, Net Summer Capacity "'
        for month, value, name in rows
    ]
    (area_dir := tmp_path / "exports" / "US").mkdir(parents=True)
    (area_dir / "capacity.csv").write_text(
        "\n".join(["YYYYMM,Value,Description", *lines])
    )
    shares = capacity.capacity_shares_last_observed(
        spark, str(tmp_path), out_dir, folder=str(area_dir.parent)
    )
    assert_same_rows(
        shares, [("US", 2020, "Coal", 0.6), ("US", 2020, "Wood/Waste", 0.4)]
    )
    coal_series = stored("capacity_shares_last_observed/series_found").filter(
        "description LIKE 'Coal%'"
    )
    assert collect_rows(coal_series.drop("description")) == [(1999, 2020, 2)]


def test_world_shares_use_available_source_columns(spark, tmp_path, out_dir, stored):
    lines = [
        "country,year,coal_electricity,gas_electricity",
        "World,1984,0,10",
        "World,1985,75,25",
        "World,1986,,",
    ]
    (tmp_path / "country_energy.csv").write_text("\n".join(lines))
    shares = countries.world_generation_shares(spark, str(tmp_path), out_dir)
    assert_same_rows(
        shares, [("World", 1985, "Coal", 0.75), ("World", 1985, "Gas", 0.25)]
    )
    assert collect_rows(stored("world_generation_shares/coverage")) == [
        ("World", 1984, 1985, 1985)
    ]
    (csv_path,) = Path(out_dir, "world_generation_shares", "wide_csv").glob("*.csv")
    assert csv_path.read_text() == "year,country,Coal,Gas\n1985,World,0.75,0.25\n"
    assert (
        countries.world_generation_totals(spark, str(tmp_path))
        .filter("year = 1986 AND twh = 0")
        .count()
        == 2
    )


def test_csv_export_preserves_precision_and_writes_nulls_as_empty(
    spark, tmp_path, out_dir
):
    rows = records(
        "year coal_electricity gas_electricity",
        (2000, 1e-9, 3.0),
        (2001, 0.0, 0.0),
        country=' "A", B ',
    )
    exported = countries.shares_csv_export(
        spark, write_feeds(tmp_path, country_energy=rows), out_dir
    )
    assert collect_rows(exported.select("country", "coal")) == [
        (' "A", B ', 1e-9 / (1e-9 + 3.0)),
        (' "A", B ', None),
    ]
    (csv_path,) = Path(out_dir, "shares_csv_export", "wide_csv").glob("*.csv")
    header, _, zero_total_line = csv_path.read_text().splitlines()
    assert (
        header
        == "year,country,Coal,Oil,Gas,Nuclear,Hydro,Wind,Solar,Bioenergy,Other Renewables"
    )
    assert zero_total_line == '2001," ""A"", B ",,,,,,,,,'


@pytest.mark.parametrize(
    "name",
    [
        "world_capacity_shares",
        "world_capacity_totals",
        "monthly_fossil_consumption",
        "world_fossil_consumption",
        "world_vs_national_consumption",
        "generation_paged_load",
        "generation_shares_from_pages",
        "inventory_snapshot_load",
    ],
)
def test_strict_mode_raises_before_writing_result(
    spark, odd_dir, out_dir, stored, name
):
    with pytest.raises(DataError, match="strict mode"):
        JOBS[name](spark, odd_dir, out_dir, strict=True)
    assert not stored(f"{name}/quarantine", "reason").isEmpty()
    assert not Path(out_dir, name, "result").exists()


def test_monthly_consumption_accepts_series_and_date_range_options(
    spark, tmp_path, out_dir, stored
):
    months = [
        ("2019-12", "1"),
        ("2020-01", "2"),
        ("2020-02", "3"),
        ("2020-02", "3"),
        ("2020-03", "4"),
        ("20-1", "5"),
    ]
    input_dir = write_feeds(
        tmp_path,
        national_consumption=records(
            "period value", *months, area="A", msn="BM", unit="TBtu"
        ),
    )
    options = {"series": {"BM": "biomass"}, "start": "2020-01"}
    assert_same_rows(
        consumption.monthly_fossil_consumption(
            spark, input_dir, out_dir, end="2020-02", **options
        ).drop("area"),
        [(dt.date(2020, 1, 1), 2.0, False), (dt.date(2020, 2, 1), None, True)],
    )
    assert (
        collect_rows(stored("monthly_fossil_consumption/quarantine", "period"))
        == [("2020-02",)] * 2
    )
    assert collect_rows(stored("monthly_fossil_consumption/undated", "period")) == [
        ("20-1",)
    ]
    assert collect_rows(stored("monthly_fossil_consumption/units")) == [
        ("BM", "TBtu", 6, False)
    ]
    assert (
        consumption.monthly_fossil_consumption(
            spark, input_dir, end="2020-01", strict=True, **options
        ).count()
        == 1
    )


def test_consumption_comparison_is_partitioned_by_fuel_and_verified(
    spark, tmp_path, out_dir, stored, caplog
):
    months = [("2020-01", "1500"), ("2020-02", "2500"), ("2020-03", "Not Available")]
    months += [("2022-01", "1000"), ("2025-01", "9")]
    national_rows = records("period value", *months, area="US", msn="NNTCBUS")
    with caplog.at_level(logging.INFO, "gridtally"):
        input_dir = write_feeds(
            tmp_path, national_consumption=national_rows, world_consumption=[]
        )
        fossil.world_vs_national_consumption(spark, input_dir, out_dir)
    assert_same_rows(
        stored(
            "world_vs_national_consumption/result/folder=natural_gas",
            "year",
            "national_qbtu",
        ),
        [(2020, 4.0), (2021, 0.0), (2022, 1.0), (2023, 0.0), (2024, 0.0)],
    )
    assert (
        collect_rows(stored("world_vs_national_consumption/verification", "ok"))
        == [(True,)] * 5
    )
    assert "no rows in the world's fossil consumption" in caplog.messages
    assert "every annual figure agrees with the sum of its months" in caplog.messages


def test_products_report_shows_where_fallback_was_used(
    spark, tmp_path, out_dir, stored
):
    catalog = '{"response": {"facets": [{"id": "90", "name": "Metallurgical coal"}, {"id": "7", "name": "Coal"}]}}'
    input_dir = write_feeds(
        tmp_path,
        api_responses=records(
            "response_id route area http_status body", (1, "facets", "A", 200, catalog)
        ),
        world_consumption=records(
            "country_region_id product_id", ("A", "90"), ("B", "7")
        ),
    )
    fossil.world_fossil_consumption(spark, input_dir, out_dir)
    assert_same_rows(
        stored(
            "world_fossil_consumption/products",
            "country_region_id",
            "resolved_by",
            "product_id",
        ),
        [
            ("A", "catalog", "90"),
            *[("A", "none", None)] * 2,
            *[("B", "fallback", key) for key in ("7", "26", "5")],
        ],
    )


def test_product_export_round_trips_all_rows(spark, odd_dir, out_dir, stored):
    slug_count = fossil.product_folder_export(spark, odd_dir, out_dir).count()
    named_rows = [
        row for row in read_rows(odd_dir, "world_consumption") if row["product_name"]
    ]
    assert_same_rows(
        stored("product_folder_export/products", *named_rows[0]),
        [tuple(row.values()) for row in named_rows],
    )
    partitions = {
        path.name
        for path in Path(out_dir, "product_folder_export", "products").glob("folder=*")
    }
    assert len(partitions) == slug_count and "folder=dry_natural_gas" in partitions


def test_reports_can_be_read_from_per_area_subfolders(spark, tmp_path, out_dir, stored):
    (area_dir := tmp_path / "files" / "New Land").mkdir(parents=True)
    lines = [
        "title – GWh",
        "Region , Fuel Type,2012",
        ' New Land ,Solar,"1,200"',
        "Northwest,Wind,10",
        "Total,Wind,16",
    ]
    (area_dir / "balance.CSV").write_bytes("\r\n".join(lines).encode("cp1252"))
    (area_dir / "other.csv").write_text("title\nRegion,2012\n")
    (area_dir / "notes.txt").write_text("not a report")
    report = reports.regional_balance_report(
        spark, "unused", out_dir, folder=str(tmp_path / "files")
    )
    assert collect_rows(report.drop("file_id")) == [
        (2012, 1200.0, 10.0, 16.0, -1194.0, 0.625)
    ]
    assert collect_rows(
        stored("regional_balance_report/in_state", "area", "fuel", "gwh")
    ) == [("New Land", "Solar", 1200.0)]
    assert collect_rows(stored("regional_balance_report/quarantine", "reason")) == [
        ("lacks_columns: Fuel Type",)
    ]


def test_historical_shares_quarantines_bad_files_and_lines_and_ranks_latest_year(
    spark, tmp_path, out_dir, stored
):
    text = (
        "\n" * 19
        + "Year,Coal,Hydro,Gas,Oil,Nuclear,Wind,Solar,Wood/Waste,Geothermal\n2021,0.2,0.1,0.7\nEnd\n"
    )
    files = records(
        "file_id content",
        (1, text.encode()),
        (2, text[1:].encode()),
        kind="historical_shares",
        area="A",
    )
    reports.historical_shares(spark, write_feeds(tmp_path, csv_files=files), out_dir)
    assert_same_rows(
        stored("historical_shares/quarantine", "file_id", "line"),
        [(1, "End"), (2, None)],
    )
    ranking = stored("historical_shares/ranking", "rank", "category").filter(
        "rank <= 4"
    )
    assert_same_rows(
        ranking, enumerate(["Gas", "Coal", "Hydro", "Geothermal"], start=1)
    )


def test_workbooks_in_folder_are_parsed_quarantined_or_flagged(
    spark, tmp_path, out_dir, stored
):
    (area_dir := tmp_path / "books" / "World").mkdir(parents=True)
    cells = {"A8": "1960M01", "B8": 58, "H8": "2.5", "I8": ".."}
    (area_dir / "renamed.xlsx").write_bytes(build_workbook({"Prices": cells}))
    (area_dir / "blank.xlsx").write_bytes(
        build_workbook({"Notes": cells, "Monthly Prices": {"A7": "1960M01"}})
    )
    (area_dir / "torn.xlsx").write_bytes(b"made up for the test: not a workbook")
    parity = prices.energy_price_parity(
        spark, "unused", out_dir, folder=str(tmp_path / "books")
    )
    assert collect_rows(parity.drop("workbook_id")) == [
        ("World", dt.date(1960, 1, 1), 2.5, None, 58.0, 10.0)
    ]
    irregular = stored(
        "energy_price_parity/irregular", "sheet", "lacks_named_sheet", "months"
    )
    assert_same_rows(irregular, [("Prices", True, 1), ("Monthly Prices", False, 0)])
    assert (
        stored("energy_price_parity/quarantine").first().file_path.endswith("torn.xlsx")
    )


def test_failed_responses_and_downloads_are_reported(spark, tmp_path, out_dir, stored):
    rows = [
        (1, 1, "consumption", 1, 200, build_envelope([{}])),
        (2, 2, "consumption", 1, 200, "<html>"),
        (3, 3, "country_csv", 1, None, None),
        (4, 3, "country_csv", 2, 404, "Not found"),
        (5, 4, "country_csv", 1, 200, "year\n2020"),
    ]
    responses = records(
        "response_id scan_id route attempt http_status body",
        *rows,
        url="https://host.invalid/",
    )
    input_dir = write_feeds(tmp_path, api_responses=responses)
    assert (
        response_jobs.consumption_response_load(spark, input_dir, out_dir).count() == 1
    )
    assert collect_rows(
        stored("consumption_response_load/quarantine", "response_id", "reason")
    ) == [(2, "invalid_json")]
    assert response_jobs.country_csv_download(spark, input_dir, out_dir).isEmpty()
    assert collect_rows(
        stored("country_csv_download/failed_urls", "scan_id", "last_status")
    ) == [(3, 404)]
    assert collect_rows(
        stored("country_csv_download/quarantine", "scan_id", "reason")
    ) == [(4, "lacks_columns: country")]


def test_dropped_rows_are_counted_per_feed(spark, tmp_path, out_dir, stored):
    valid_row = {
        "location": "A",
        "sectorid": "99",
        "period": "2020-01",
        "fueltypeid": "NG",
        "generation": "1",
    }
    overrides = [
        {},
        {},
        {"sectorid": "1"},
        {"period": "n/a"},
        {"fueltypeid": "ALL"},
        {"generation": "--"},
    ]
    empty_feeds = dict.fromkeys(
        ["plant_inventory", "national_consumption", "capacity_breakdown"], []
    )
    input_dir = write_feeds(
        tmp_path,
        monthly_generation=[valid_row | override for override in overrides],
        **empty_feeds,
    )
    assert audits.canonical_observations(spark, input_dir, out_dir).count() == 1
    assert collect_rows(stored("canonical_observations/losses")) == [
        ("generation", 6, 2, 4)
    ]


def test_top_plants_uses_earlier_period_when_latest_rows_moved_to_another_state(
    spark, tmp_path
):
    fetches = [
        ("2019-12", "A", utc_day(0)),
        ("2020-12", "A", utc_day(1)),
        ("2020-12", "B", utc_day(2)),
    ]
    rows = records(
        "period stateid fetched_at",
        *fetches,
        plantid=1,
        unitid="1",
        net_summer_capacity="5",
    )
    top_plants = fleet.top_plants(spark, write_feeds(tmp_path, plant_inventory=rows))
    assert_same_rows(
        top_plants,
        [("A", 1, "2019-12", 1, 1, 5.0, 1.0), ("B", 1, "2020-12", 1, 1, 5.0, 1.0)],
    )


def test_inventory_store_supports_years_1000_to_9999(spark, tmp_path):
    rows = records(
        "period",
        ("1000-01",),
        ("9999-12",),
        plantid=1,
        unitid="1",
        fetched_at=utc_day(0),
    )
    months = fleet.inventory_store_build(
        spark, write_feeds(tmp_path, plant_inventory=rows)
    ).select("month")
    assert_same_rows(months, [(dt.date(1000, 1, 1),), (dt.date(9999, 12, 1),)])


def test_product_export_partitions_by_slug_and_rejects_overlong_names(
    spark, tmp_path, out_dir
):
    def export_product(name: str) -> None:
        rows = records("product_name", (name,), country_region_id="A")
        fossil.product_folder_export(
            spark, write_feeds(tmp_path, world_consumption=rows), out_dir
        )

    export_product("Kérosène")
    export_product("Long " * 40)
    with pytest.raises(DataError, match="too long"):
        export_product("/" * 90)
    partitions = {
        path.name
        for path in Path(out_dir, "product_folder_export", "products").glob("folder=*")
    }
    assert partitions == {"folder=kérosène", "folder=" + "long_" * 40}


def test_coverage_includes_columns_unused_by_other_jobs(spark, tmp_path):
    (tmp_path / "country_energy.csv").write_text(
        "country,year,electricity_demand,gdp\nA,2020,5,1\nB,2020,--,1\n"
    )
    coverage = countries.electricity_measure_coverage(spark, str(tmp_path))
    assert_same_rows(coverage, [(2020, "electricity_demand", 2, 1, 0.5)])
