"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tieout import plans

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return this package's public functions that take ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if (
                is_public_definition
                and has_job_params
                and signature.return_annotation == "DataFrame"
            ):
                jobs[name] = function
    return jobs


def equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over views named after the tables, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / f"{job.__name__}.sql" if package else None
    return (
        sql_file.read_text(encoding="utf-8")
        if sql_file and sql_file.is_file()
        else None
    )
