"""Job registry, with DuckDB reference queries that define the expected output of most jobs."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from gaugelake.plans import (
    analytics,
    estimates,
    ingest,
    learning,
    live,
    maintenance,
    operations,
    producing,
    quality,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    ingest,
    producing,
    quality,
    maintenance,
    operations,
    analytics,
    live,
    estimates,
    learning,
)
_SQL_DIR = files(__package__) / "sql"


def get_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by function name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(job_name: str) -> bool:
    """Return whether a job has a reference query. Estimates, models and timings cannot have one."""
    return (_SQL_DIR / f"{job_name}.sql").is_file()


def get_sql(job_name: str) -> str:
    """Return a job's DuckDB reference query, which reads views named after the input tables."""
    return with_shared_ctes((_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prefix ``query`` with the shared CTEs that parse payloads and select usable readings."""
    shared_ctes = (_SQL_DIR / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query})"
