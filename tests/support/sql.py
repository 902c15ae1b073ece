"""Helpers for running the library's DuckDB SQL statements against a data directory."""

from pathlib import Path

import duckdb
import pyarrow as pa

from gridtally.jobs import (
    audits_sql,
    capacity_sql,
    consumption_sql,
    countries_sql,
    fleet_sql,
    fossil_sql,
    generation_sql,
    revisions_sql,
)
from gridtally.streaming import results_sql
from tests.support.feeds import FEEDS

_MODULES = (
    audits_sql,
    capacity_sql,
    consumption_sql,
    countries_sql,
    fleet_sql,
    fossil_sql,
    generation_sql,
    revisions_sql,
    results_sql,
)

STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in _MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}


def run_sql(statement: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run a statement against the feeds in `data_dir`. Tables in `overrides` replace feeds of the same name."""
    with duckdb.connect() as connection:
        for name in FEEDS:
            path = Path(data_dir, f"{name}.parquet")
            if name in overrides:
                connection.register(name, overrides[name])
            elif path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()
