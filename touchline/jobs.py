"""Registry of jobs that the CLI can run by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "touchline.plans",
    "touchline.analytics",
    "touchline.models",
    "touchline.streaming",
)

_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function that takes ``(spark, data_dir)`` as a job under its own name."""
    _job_registry[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))
