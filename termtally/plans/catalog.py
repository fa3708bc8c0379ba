"""Look up predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termtally import plans


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in map(importlib.import_module, (info.name for info in modules))
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
