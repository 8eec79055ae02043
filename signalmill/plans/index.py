"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from signalmill.plans.exports import queries as exports
from signalmill.plans.live import queries as live
from signalmill.plans.messages import queries as messages
from signalmill.plans.models import queries as models
from signalmill.plans.reports import queries as reports
from signalmill.plans.sampling import queries as sampling
from signalmill.plans.services import queries as services
from signalmill.plans.wide import queries as wide

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            sampling,
            messages,
            services,
            wide,
            live,
            reports,
            exports,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
