"""Discovery of runnable jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from clipwatch import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions in ``clipwatch.plans``, keyed by name."""
    names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}")
        for name in names
        if not name.startswith("_")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
