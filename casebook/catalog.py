"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from casebook.plans import (
    backfills,
    cleaning,
    correlation,
    encoding,
    evaluation,
    full_analysis,
    ingest,
    loads,
    modelling,
    publishing,
    quality,
    reports,
    updates,
    warehouse_reports,
)

Job = Callable[..., DataFrame]

# Listed in pipeline order.
MODULES = (
    ingest,
    cleaning,
    quality,
    reports,
    loads,
    warehouse_reports,
    updates,
    publishing,
    encoding,
    correlation,
    modelling,
    evaluation,
    backfills,
    full_analysis,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_options(job: Job) -> dict[str, int | float | str]:
    """Return the job's optional scalar parameters, mapped to their default values."""
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    return {
        name: value
        for name, value in defaults.items()
        if isinstance(value, int | float | str)
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}
