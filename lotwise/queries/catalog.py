"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotwise.queries import (
    demand,
    lots,
    materials,
    planning,
    predictions,
    routes,
    shop_floor,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        demand,
        routes,
        lots,
        materials,
        planning,
        shop_floor,
        streams,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
