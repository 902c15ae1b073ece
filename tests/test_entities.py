"""Tests for entity filtering and entity fact sheets."""

import inspect
from collections import defaultdict

import pytest

from gridtally.jobs import fact_sheets, publish, reports
from gridtally.sources import feeds
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.feeds import read_rows
from tests.support.settings import spark_settings
from tests.support.sql import STATEMENTS, run_sql

JOBS_FILTERED_BY_CODE = [
    "generation_totals",
    "capacity_totals",
    "world_fossil_consumption",
]
JOBS_FILTERED_BY_NAME = ["world_generation_totals", "world_capacity_totals"]


def expected_sheets(data_dir: str) -> list[tuple]:
    code_name_pairs = [
        (row["country_region_id"], row["country_region_name"])
        for row in read_rows(data_dir, "world_consumption")
    ]
    names_by_code = dict(
        sorted((pair for pair in code_name_pairs if pair[1] is not None), reverse=True)
    )
    measures = defaultdict(lambda: defaultdict(dict))
    for analysis in JOBS_FILTERED_BY_CODE + JOBS_FILTERED_BY_NAME:
        for entity, year, category, measure, *_ in collect_rows(
            run_sql(STATEMENTS[analysis], data_dir)
        ):
            if measure is not None:
                measures[analysis, entity][year][category] = measure
    sheets = []
    for (analysis, entity), by_year in measures.items():
        latest, name = by_year[max(by_year)], (
            names_by_code.get(entity, entity)
            if analysis in JOBS_FILTERED_BY_CODE
            else entity
        )
        top_category = min(
            (-round(measure, 6), category) for category, measure in latest.items()
        )[1]
        sheets.append(
            (
                analysis,
                entity,
                name,
                min(by_year),
                max(by_year),
                sum(latest.values()),
                top_category,
            )
        )
    return sheets


@pytest.mark.parametrize("job", ["entity_fact_sheets"])
def test_fact_sheets_summarize_source_analyses(data_dir, result):
    assert_same_rows(result, expected_sheets(data_dir))


def test_fact_sheets_filter_by_entity_code_or_name(spark, data_dirs, out_dir):
    sheets = expected_sheets(data_dirs["sample"])
    (_, code, *_), (_, _, name, *_) = sheets[:2]
    entities = [code, name, "World", "Atlantis"]
    actual_df = fact_sheets.entity_fact_sheets(
        spark, data_dirs["sample"], out_dir, entities=entities
    )
    assert_same_rows(
        actual_df, [sheet for sheet in sheets if set(sheet[1:3]) & set(entities)]
    )
    assert collect_rows(
        spark.read.parquet(f"{out_dir}/entity_fact_sheets/unknown")
    ) == [("Atlantis",)]


def test_entity_filter_is_pushed_down_to_scan(spark, data_dirs, capsys):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        feeds.read_feed(
            spark, data_dirs["sample"], feeds.COUNTRY_ENERGY, ["World"]
        ).explain()
    assert (
        "PushedFilters: [Or(EqualTo(country,World),EqualTo(iso_code,World))]"
        in capsys.readouterr().out
    )


def test_all_core_analyses_apply_entity_filter(spark, data_dirs, out_dir):
    assert all(
        "entities" in inspect.signature(analysis).parameters
        for analysis in publish.ANALYSES
    )
    counts = dict(
        collect_rows(
            publish.publish_all_analyses(
                spark, data_dirs["sample"], out_dir, entities=["World"]
            )
        )
    )
    non_empty = {name for name, count in counts.items() if count}
    assert non_empty == {
        *JOBS_FILTERED_BY_NAME,
        "world_generation_shares",
        "world_capacity_shares",
        "world_fossil_consumption",
    }


def test_reports_filter_by_area(spark, data_dirs):
    all_rows = list(by_hand.in_state_generation(data_dirs["sample"]))
    area = all_rows[0][1]
    actual_df = reports.in_state_generation(spark, data_dirs["sample"], entities=[area])
    assert_same_rows(actual_df, [row for row in all_rows if row[1] == area])


def test_standalone_balance_file_uses_explicit_or_inferred_region(
    spark, tmp_path, out_dir
):
    (folder := tmp_path / "data").mkdir()
    header = "title\nRegion,Fuel Type,2020\n"
    (folder / "one.csv").write_text(
        f"{header}California,Wind,5\nCalifornia,Wind,1\nNorthwest,Wind,2\nTotal,Wind,8"
    )
    (folder / "two.csv").write_text(f"{header}Nevada,Wind,3\nUtah,Coal,4")
    (folder / "old.csv").write_text("title\nRegion,Fuel Type,1999\nCalifornia,Wind,1")

    def read_output(table: str, *columns: str) -> list[tuple]:
        return sorted(
            collect_rows(spark.read.parquet(f"{out_dir}/{table}").select(*columns))
        )

    explicit_df = reports.in_state_generation(
        spark, "unused", out_dir, folder=str(folder), region="California"
    )
    assert collect_rows(explicit_df.select("year", "fuel", "gwh")) == [
        (2020, "Wind", 6.0)
    ]
    assert (
        read_output("in_state_generation/without_figures", "reason")
        == [("no_in_state_figures",)] * 2
    )

    inferred_df = reports.balance_folder_intake(
        spark, "unused", out_dir, folder=str(folder)
    ).drop("file_id")
    assert_same_rows(
        inferred_df,
        [
            ("loaded", "California", 1, 6.0),
            ("ambiguous", None, 0, 0.0),
            ("unusable", None, 0, 0.0),
        ],
    )
    quarantined = read_output("balance_folder_intake/quarantine", "reason", "regions")
    assert quarantined == [("ambiguous", ["Nevada", "Utah"]), ("no_year_columns", None)]
    reports.balance_folder_intake(
        spark, "unused", out_dir, folder=str(folder), region="Utah"
    )
    assert read_output("balance_folder_intake/in_state", "region", "fuel", "gwh") == [
        ("Utah", "Coal", 4.0)
    ]
    assert read_output("balance_folder_intake/quarantine", "reason") == [
        ("no_region",),
        ("no_year_columns",),
    ]
