"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postpulse.queries import (
    feed,
    learned,
    live,
    points,
    retweets,
    sentiment,
    states,
    trends,
    words,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        trends,
        retweets,
        words,
        sentiment,
        states,
        points,
        feed,
        learned,
        live,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
