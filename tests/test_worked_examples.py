"""Test jobs on small inputs against hand-calculated expected values."""

from datetime import date

import pytest

from gridtally.catalog import JOBS
from tests.support.compare import assert_same_rows
from tests.support.feeds import utc_day, records, write_feeds

WIND_SERIES = "Wind Electric Power Sector, Net Summer Capacity"


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **feeds: JOBS[job](spark, write_feeds(tmp_path, **feeds))


def make_generation_rows(*rows: tuple) -> list[dict]:
    return records("location period fueltypeid generation", *rows, sectorid="99")


def make_country_rows(*rows: tuple) -> list[dict]:
    return records("year coal_electricity gas_electricity", *rows, country="X")


def make_coal_consumption_rows(*rows: tuple) -> list[dict]:
    return records("area period value", *rows, msn="CLTCBUS")


def make_world_coal_rows(*rows: tuple) -> list[dict]:
    return records(
        "country_region_id period value",
        *rows,
        product_id="7",
        activity_id="2",
        unit="QBTU",
    )


def test_trailing_mix_excludes_rows_outside_twelve_month_window(run):
    rows = make_generation_rows(
        ("A", "2020-01", "COW", "30"),
        ("A", "2020-12", "NG", "10"),
        ("A", "2021-01", "OOG", "5"),
    )
    expected = [
        ("A", date(2020, 1, 1), "Coal", 30.0, 1, 1.0),
        ("A", date(2020, 12, 1), "Coal", 30.0, 1, 0.75),
        ("A", date(2020, 12, 1), "Gas", 10.0, 1, 0.25),
        ("A", date(2021, 1, 1), "Gas", 15.0, 2, 1.0),
    ]
    assert_same_rows(
        run("trailing_twelve_month_mix", monthly_generation=rows), expected
    )


def test_rollup_aggregates_every_grouping_level(run):
    rows = make_generation_rows(
        ("A", "2020-01", "COW", "3"),
        ("A", "2020-02", "COW", "--"),
        ("B", "2020-01", "COW", "4"),
    )
    expected = [
        ("location_year_category", "A", 2020, "Coal", 3.0, 2, 1),
        ("location_year_category", "B", 2020, "Coal", 4.0, 1, 1),
        ("location_year", "A", 2020, None, 3.0, 2, 1),
        ("location_year", "B", 2020, None, 4.0, 1, 1),
        ("year_category", None, 2020, "Coal", 7.0, 3, 2),
        ("year", None, 2020, None, 7.0, 3, 2),
        ("all", None, None, None, 7.0, 3, 2),
    ]
    assert_same_rows(run("generation_rollup", monthly_generation=rows), expected)


def test_capacity_factor_accounts_for_leap_year_hours(run):
    rows = make_generation_rows(
        ("A", "2020-01", "NUC", "4000"),
        ("A", "2020-02", "NUC", "392"),
        ("A", "2021-01", "NUC", "1"),
    )
    units = records(
        "net_summer_capacity_mw",
        ("600",),
        ("400",),
        stateid="A",
        period="2020-12",
        technology="Nuclear",
    )
    actual_df = run("capacity_factors", monthly_generation=rows, plant_inventory=units)
    assert_same_rows(actual_df, [("A", 2020, "Nuclear", 4392.0, 2, 1000.0, 0.5)])


def test_total_unit_capacity_is_compared_with_latest_published_value(run):
    unit_capacities = ("Onshore Wind Turbine", "1500"), ("Nuclear", "900")
    units = records(
        "technology net_summer_capacity_mw",
        *unit_capacities,
        stateid="A",
        period="2020-12",
    )
    published_values = (202011, "9"), (202012, "2"), (202013, "Not Available")
    published_rows = records(
        "yyyymm value", *published_values, area="A", description=WIND_SERIES
    )
    actual_df = run(
        "capacity_source_comparison",
        plant_inventory=units,
        monthly_capacity=published_rows,
    )
    assert_same_rows(
        actual_df,
        [("A", 2020, "Wind", 1.5, 2.0, 0.75), ("A", 2020, "Nuclear", 0.9, None, None)],
    )


def test_unit_category_change_counts_as_retirement_and_addition(run):
    units = [
        ("1", "2019-12", "Nuclear", "50"),
        ("1", "2020-12", "Batteries", "20"),
        ("3", "2022-12", "Nuclear", "1"),
    ]
    units += [("2", "2019-12", "Nuclear", "7"), ("2", "2020-12", "Nuclear", "8")]
    rows = records(
        "unitid period technology net_summer_capacity_mw",
        *units,
        plantid=1,
        stateid="A",
        fetched_at=utc_day(0),
    )
    expected = [
        ("A", 2020, "Nuclear", 0, 0.0, 1, 50.0),
        ("A", 2020, "Battery", 1, 20.0, 0, 0.0),
    ]
    assert_same_rows(run("fleet_additions_retirements", plant_inventory=rows), expected)


def test_stacked_bands_are_contiguous(run):
    bands_df = run(
        "stack_bands",
        country_energy=make_country_rows((2020, 1.0, 3.0), (1984, 1.0, 1.0)),
    ).filter("ordinal <= 4")
    expected = [
        ("Coal", 1, 0.0, 0.25),
        ("Hydro", 2, 0.25, 0.25),
        ("Gas", 3, 0.25, 1.0),
        ("Oil", 4, 1.0, 1.0),
    ]
    assert_same_rows(bands_df, [("X", 2020, *band) for band in expected])


def test_share_changes_require_consecutive_years(run):
    changes_df = run(
        "share_changes",
        country_energy=make_country_rows(
            (2018, 8.0, 0.0), (2019, 6.0, 4.0), (2021, 1.0, 1.0)
        ),
    )
    expected = [
        ("X", 2019, "Coal", 0.6, -40.0, -0.25),
        ("X", 2019, "Gas", 0.4, 40.0, None),
    ]
    assert_same_rows(changes_df.filter("share > 0"), expected)


def test_share_trend_is_projected_without_clipping(run):
    rows = make_country_rows(
        *[(2010 + offset, 9.0 - offset, 1.0 + offset) for offset in range(5)],
        (1999, 0.0, 5.0),
    )
    trends_df = run("share_trends", country_energy=rows).filter("slope != 0")
    assert_same_rows(
        trends_df, [("X", "Coal", 5, -0.1, -1.1), ("X", "Gas", 5, 0.1, 2.1)]
    )


def test_coal_crossover_resets_on_tie_and_excludes_first_year(run):
    gas_by_year = {2000: 6.0, 2001: 4.0, 2002: 6.0, 2003: 5.0, 2004: None, 2005: 7.0}
    rows = make_country_rows(
        *[(year, 5.0, value) for year, value in gas_by_year.items()]
    )
    assert_same_rows(
        run("coal_crossover_years", country_energy=rows), [("X", "Gas", 2002, 2, 2005)]
    )


def test_non_numeric_value_does_not_split_gap_across_year_boundary(run):
    rows = make_coal_consumption_rows(
        ("A", "2019-11", "1"),
        ("A", "2020-01", "--"),
        ("A", "2020-03", "1"),
        ("A", "2020-04", "1"),
    )
    expected = [("A", "CLTCBUS", date(2019, 12, 1), date(2020, 2, 1), 3)]
    assert_same_rows(run("consumption_gaps", national_consumption=rows), expected)


def test_anomaly_score_uses_calendar_month_median(run):
    # The median is 12, and the absolute deviations are 2, 1, 0, 1 and 10.
    rows = make_coal_consumption_rows(
        *[
            ("A", f"{2015 + offset}-07", value)
            for offset, value in enumerate(["10", "11", "12", "13", "22"])
        ]
    )
    expected = [("A", "CLTCBUS", date(2019, 7, 1), 22.0, 12.0, 6.745)]
    assert_same_rows(run("consumption_anomalies", national_consumption=rows), expected)


def test_annual_totals_reconcile_only_within_tolerance(run):
    monthly_rows = make_coal_consumption_rows(
        ("A", "2020-01", "1500"), ("A", "2020-02", "500"), ("A", "2021-01", "1000")
    )
    annual_rows = make_world_coal_rows(
        ("A", "2020", "2.00009"), ("A", "2021", "1.0001"), ("A", "2022", "3")
    )
    expected = [
        (2020, 2.0, 2, 2.00009, True),
        (2021, 1.0, 1, 1.0001, False),
        (2022, None, 0, 3.0, False),
    ]
    actual_df = run(
        "reconcile_rollup",
        national_consumption=monthly_rows,
        world_consumption=annual_rows,
    )
    assert_same_rows(actual_df, [("A", "Coal", *row) for row in expected])


def test_world_share_excludes_incomplete_years_and_ranks_ties_equally(run):
    areas = ("A", "500", 12), ("B", "500", 12), ("C", "250", 12), ("D", "900", 11)
    monthly_rows = make_coal_consumption_rows(
        *[
            (area, f"2020-{i + 1:02d}", value)
            for area, value, num_months in areas
            for i in range(num_months)
        ]
    )
    world_rows = make_world_coal_rows(("WORL", "2020", "24"))
    expected = [(area, "Coal", 2020, 6.0, 0.25, 1) for area in "AB"] + [
        ("C", "Coal", 2020, 3.0, 0.125, 3)
    ]
    assert_same_rows(
        run(
            "national_share_of_world",
            national_consumption=monthly_rows,
            world_consumption=world_rows,
        ),
        expected,
    )


def test_sector_reconciliation_uses_latest_fetch(run):
    fetches = [
        ("2020-01", "99", "10", 0),
        ("2020-01", "1", "9", 0),
        ("2020-01", "1", "4", 1),
        ("2020-01", "2", "6", 0),
    ]
    fetches += [
        ("2020-02", "99", "10", 0),
        ("2020-02", "1", "4", 0),
        ("2020-02", "2", "5", 0),
    ]
    fetches += [("2020-03", "99", "1", 0)]
    timestamped_fetches = [(*fetch[:3], utc_day(fetch[3])) for fetch in fetches]
    rows = records(
        "period sectorid generation fetched_at",
        *timestamped_fetches,
        location="A",
        fueltypeid="NG",
    )
    assert_same_rows(
        run("sector_reconciliation", monthly_generation=rows),
        [("A", "2020-02", "NG", 10.0, 9.0, 2)],
    )
