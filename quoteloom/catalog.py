"""Registry of queries from all packages, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import queries as analytics
from quoteloom.models import queries as models
from quoteloom.plans import queries as plans
from quoteloom.quality import queries as quality
from quoteloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (plans, quality, streaming, analytics, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
