"""Look up jobs and their reference SQL by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

import streamlens.jobs

Job = Callable[..., DataFrame]

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def all_jobs() -> dict[str, Job]:
    """Return all jobs by name. Jobs are the public functions defined in the subpackages of ``streamlens.jobs``."""
    jobs = {}
    for module_info in pkgutil.walk_packages(
        streamlens.jobs.__path__, "streamlens.jobs."
    ):
        if module_info.name == __name__:
            continue
        for name, member in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if member.__module__ == module_info.name and not name.startswith("_"):
                jobs[name] = member
    return jobs


def summary(job: Job) -> str:
    """Return the first line of a job's docstring as plain text."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default parameters, or ``None`` if it has no SQL equivalent.

    The query reads the raw tables. A ``-- uses: a, b`` line lists the CTEs in ``shared_sql`` that it depends on.
    """
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    statement = sql_file.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_sql_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_sql_dependencies(statement: str) -> dict[str, str]:
    """Return the shared CTEs that a statement transitively depends on, in topological order."""
    dependencies: dict[str, str] = {}
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            cte_sql = (
                resources.files(streamlens.jobs) / "shared_sql" / f"{name}.sql"
            ).read_text(encoding="utf-8")
            dependencies |= _resolve_sql_dependencies(cte_sql) | {name: cte_sql}
    return dependencies
