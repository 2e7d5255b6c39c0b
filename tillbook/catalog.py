"""All ready-made queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "ingest",
    "analytics",
    "reporting",
    "quality",
    "cleaning",
    "streaming",
    "models",
    "synthetic",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of each package's `queries`. All take a session and a folder."""
    modules = (import_module(f"tillbook.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
