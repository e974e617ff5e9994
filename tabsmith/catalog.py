"""Registry of jobs, with reference SQL for those that have an exact SQL equivalent."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tabsmith.plans import (
    cleaning,
    correlations,
    distributions,
    encoding,
    evaluation,
    features,
    importance,
    profiling,
    sampling,
    studies,
    training,
)
from tabsmith.streaming import jobs as streaming

_JOB_MODULES = (
    profiling,
    distributions,
    correlations,
    cleaning,
    features,
    encoding,
    sampling,
    training,
    studies,
    evaluation,
    importance,
    streaming,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql() -> dict[str, str]:
    """Return equivalent DuckDB SQL by job name. The queries read views named after the tables."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("tabsmith.plans", "tabsmith.streaming")
        for file in sorted(
            (files(package) / "sql").iterdir(), key=lambda file: file.name
        )
    }
