"""Tests for the command-line interface."""

import pytest

from gridtally import cli
from gridtally.catalog import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def parse_cli_args(command_line: str) -> dict:
    return vars(
        cli.build_parser().parse_args(
            [*command_line.split(), "--data-dir", "in", "--out-dir", "out"]
        )
    )


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)
    assert "read_generation" not in JOBS and "harvest_requests" not in JOBS


def test_keyword_parameters_become_typed_options():
    options = parse_cli_args(
        "monthly_fossil_consumption --series BMTCBUS=biomass --end 2020-12 --strict"
    )
    assert (options["series"], options["end"], options["strict"]) == (
        {"BMTCBUS": "biomass"},
        "2020-12",
        True,
    )
    assert "start" not in options
    assert parse_cli_args("inventory_store_build --years 2020 2021")["years"] == [
        2020,
        2021,
    ]
    assert parse_cli_args("consumption_anomalies --threshold 2.5")["threshold"] == 2.5


def test_query_result_is_written_and_printed(spark, odd_dir, out_dir, capsys):
    assert (
        cli.main(
            [
                "preview_rows",
                "--data-dir",
                odd_dir,
                "--out-dir",
                out_dir,
                "--rows",
                "2",
                "--show",
                "3",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{out_dir}/preview_rows/result").count() == 8
    assert "position" in capsys.readouterr().out


def test_missing_input_logs_error_and_exits_nonzero(tmp_path, out_dir, caplog):
    assert (
        cli.main(
            ["generation_shares", "--data-dir", str(tmp_path), "--out-dir", out_dir]
        )
        == 1
    )
    assert "neither monthly_generation.parquet" in caplog.text
