"""Job discovery for the CLI."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from mapweave import plans

type Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if info.name not in ("index", "inputs")
    ]
    return {
        name: function
        for module in (
            import_module(f"{plans.__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
