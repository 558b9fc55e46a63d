"""Job discovery and the reference SQL that defines each job's expected output."""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

# Every public function in these packages' ``jobs`` modules takes a session and a data directory.
SUBJECTS = {
    "quality": "tallyloom.plans.quality",
    "feed": "tallyloom.plans.feed",
    "messenger": "tallyloom.plans.messenger",
    "app": "tallyloom.plans.app",
    "bookings": "tallyloom.plans.bookings",
    "purchases": "tallyloom.plans.purchases",
    "experiments": "tallyloom.plans.experiments",
    "models": "tallyloom.models",
    "streaming": "tallyloom.streaming",
}

Job = Callable[..., DataFrame]


def jobs(subject: str | None = None) -> dict[str, Job]:
    """Return jobs keyed by name, optionally limited to one subject area."""
    packages = [SUBJECTS[subject]] if subject else SUBJECTS.values()
    return {
        name: job
        for package in packages
        for name, job in get_package_jobs(package).items()
    }


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the public functions defined in a package's ``jobs`` module, keyed by name."""
    module = import_module(f"{package}.jobs")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(names: Iterable[str] | None = None) -> dict[str, str]:
    """Return an equivalent DuckDB query over the raw tables for each job with an exact result.

    These queries cross-check the jobs and favor readability over scalability. They are stored in
    the ``sql`` directory next to each job and can include other queries with ``${name}``.
    """
    sql_paths = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}

    def render_query(name: str) -> str:
        sql = sql_paths[name].read_text(encoding="utf-8")
        includes = {ref: render_query(ref) for ref in sql_paths if f"${{{ref}}}" in sql}
        return Template(sql).safe_substitute(includes)

    return {name: render_query(name) for name in names or jobs() if name in sql_paths}
