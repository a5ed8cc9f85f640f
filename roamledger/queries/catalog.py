"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roamledger.queries import costs, forecasts, prices, purchases, streams, usage

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for package in (usage, costs, prices, forecasts, purchases, streams)
    for name, function in inspect.getmembers(package, inspect.isfunction)
    if function.__module__ == package.__name__ and not name.startswith("_")
}
