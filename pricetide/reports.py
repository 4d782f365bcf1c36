"""Discovery of the queries that run on an archived dataset."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricetide import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the price jobs' `queries` modules, keyed by name."""
    packages = (models, plans, streaming)
    module_infos = (
        info
        for package in packages
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    modules = [
        importlib.import_module(info.name)
        for info in module_infos
        if info.name.endswith(".queries")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
