"""Discovery of analyses: public functions whose first parameters are (spark, data_dir)."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from arbordex import jobs, models, plans


def analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return all analyses that run on a table directory, keyed by function name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, jobs, models)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
