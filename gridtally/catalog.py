"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridtally.jobs import (
    audits,
    capacity,
    consumption,
    countries,
    fact_sheets,
    fetch,
    fleet,
    fossil,
    generation,
    prices,
    publish,
    reports,
    responses,
    revisions,
)
from gridtally.streaming import consumption as consumption_streams
from gridtally.streaming import generation as generation_streams
from gridtally.streaming import inventory as inventory_streams
from gridtally.streaming import landings as landing_streams

Job = Callable[..., DataFrame]

_MODULES = (
    publish,
    fact_sheets,
    generation,
    revisions,
    capacity,
    fleet,
    countries,
    consumption,
    fossil,
    prices,
    reports,
    fetch,
    responses,
    audits,
    generation_streams,
    inventory_streams,
    consumption_streams,
    landing_streams,
)


def _is_job(name: str, member: object, module_name: str) -> bool:
    """Check for a public function defined in the module that takes ``spark`` first and returns a DataFrame."""
    if (
        name.startswith("_")
        or not inspect.isfunction(member)
        or member.__module__ != module_name
    ):
        return False
    signature = inspect.signature(member)
    return (
        next(iter(signature.parameters)) == "spark"
        and signature.return_annotation is DataFrame
    )


JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(name, member, module.__name__)
}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "`")
