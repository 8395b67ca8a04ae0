"""Catalog of the built-in jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from layered_mart.jobs import (
    checks,
    core,
    full_loads,
    increments,
    ingest,
    mart,
    repairs,
    reports,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in (
            full_loads,
            increments,
            streams,
            ingest,
            core,
            mart,
            repairs,
            checks,
            reports,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
