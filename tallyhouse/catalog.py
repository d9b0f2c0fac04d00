"""Registry of jobs that can be run by name on a directory of input tables, and the SQL for their expected results."""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("tallyhouse.plans", "tallyhouse.streaming")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function that takes ``(spark, data_dir)`` as a job under its own name."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def load_expected_sql(function: Job) -> str | None:
    """Return the DuckDB query for a job's expected result, or None if the job's result is an estimate.

    The query is stored as ``<job>.sql`` next to the job's module.
    """
    sql_file = (
        resources.files(function.__module__.rpartition(".")[0])
        / f"{function.__name__}.sql"
    )
    return (
        with_input_relations(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_input_relations(query: str) -> str:
    """Prefix a DuckDB query with the relations in ``plans/inputs.sql``, which parse the input tables."""
    inputs_sql = (resources.files("tallyhouse.plans") / "inputs.sql").read_text(
        encoding="utf-8"
    )
    return f"{inputs_sql}SELECT * FROM (\n{query})"
