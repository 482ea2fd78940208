"""Let bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, which is evaluated once however often it is referenced, even in nested lambdas."""
    return F.transform(F.array(value), func)[0]
