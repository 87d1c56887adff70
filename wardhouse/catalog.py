"""Catalog of built-in jobs, discovered from the public functions in each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each takes a SparkSession and a data directory, followed by job-specific options."""
    packages = sorted(
        file.parent.name for file in Path(__file__).parent.glob("*/queries.py")
    )
    modules = [import_module(f"wardhouse.{package}.queries") for package in packages]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
