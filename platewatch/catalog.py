"""Discovery of the built-in queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewatch import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query functions that require only ``spark`` and ``data_dir``, keyed and sorted by name."""
    queries = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), _is_query
            )
            queries.update(
                (name, query)
                for name, query in functions
                if query.__module__ == module_info.name
            )
    return dict(sorted(queries.items()))


def discover_streaming_queries() -> dict[str, Query]:
    """Return the built-in streaming queries, which can resume from an ``output`` directory."""
    queries = discover_queries()
    return {
        name: query
        for name, query in queries.items()
        if query.__module__.startswith(streaming.__name__)
    }


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )
