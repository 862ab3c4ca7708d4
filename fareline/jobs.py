"""Job registry that discovers jobs from the modules defining them."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from fareline.plans import (
    closing,
    corrections,
    demand,
    duplicates,
    efficiency,
    extracts,
    fleet,
    ingest,
    layers,
    modelling,
    monthly_run,
    outliers,
    quality,
    refresh,
    release,
    routes,
    yearly_run,
    zones,
)
from fareline.steps import deriving, filtering, reading, summarizing
from fareline.streaming import activity, amendments, dashboards, feed, trusted

Job = Callable[..., DataFrame]

JOB_MODULES = (
    yearly_run,
    monthly_run,
    layers,
    refresh,
    closing,
    release,
    ingest,
    zones,
    extracts,
    quality,
    outliers,
    corrections,
    duplicates,
    demand,
    efficiency,
    fleet,
    routes,
    modelling,
    feed,
    trusted,
    dashboards,
    activity,
    amendments,
    reading,
    filtering,
    deriving,
    summarizing,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public ``(spark, data_dir)`` functions defined in a module, in source order."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all registered jobs, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }
