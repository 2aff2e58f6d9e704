"""Registry of named queries, built from the public functions in each ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlake.analytics import queries as analytics
from orderlake.models import queries as models
from orderlake.plans import queries as plans
from orderlake.quality import queries as quality
from orderlake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, analytics, quality, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
