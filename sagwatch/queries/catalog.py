"""Registry that maps job names to their query functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sagwatch.queries import (
    cleaning,
    exports,
    forecasts,
    loading,
    roads,
    series,
    spatial,
    streams,
    summaries,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        cleaning,
        loading,
        summaries,
        series,
        spatial,
        roads,
        exports,
        forecasts,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
