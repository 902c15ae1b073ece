"""Shared fixtures. ``TEST_DATA_DIR`` must contain the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from gridtally.catalog import JOBS
from gridtally.session import create_local_session
from tests.support.feeds import FEEDS, write_feeds
from tests.support.odd_feeds import write_edge_case_feeds


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
    }
    session = create_local_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: spark.createDataFrame(list(rows), schema)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the dataset directories for end-to-end job tests: sample data, synthetic edge cases and empty feeds."""
    empty_feeds = {name: [] for name in FEEDS}
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")),
        "odd": write_edge_case_feeds(
            tmp_path_factory.mktemp("odd"), seed=int(os.environ.get("TEST_SEED", 1))
        ),
        "empty": write_feeds(tmp_path_factory.mktemp("empty"), **empty_feeds),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest, data_dirs: dict[str, str]) -> str:
    return data_dirs[request.param]


@pytest.fixture
def odd_dir(data_dirs: dict[str, str]) -> str:
    return data_dirs["odd"]


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def job_runs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dirs: dict[str, str]
) -> Iterator[dict]:
    """Run the jobs for a module's selected tests in a thread pool, since one small job leaves most cores idle."""
    futures: dict[tuple[str, str], Future] = {}
    pool = ThreadPoolExecutor(4)
    for item in request.session.items:
        if item.module is request.module and "result" in item.fixturenames:
            run_key = (
                item.callspec.params["job"],
                data_dirs[item.callspec.params["data_dir"]],
            )
            if run_key not in futures:
                futures[run_key] = pool.submit(
                    lambda job, input_dir: JOBS[job](spark, input_dir).toArrow(),
                    *run_key
                )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs: dict, job: str, data_dir: str) -> pa.Table:
    """Return the output of the test's ``job`` on its dataset."""
    return job_runs[job, data_dir].result()
