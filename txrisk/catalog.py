"""Registry of all queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txrisk.analytics import queries as analytics
from txrisk.graphs import queries as graphs
from txrisk.models import queries as models
from txrisk.monitoring import queries as monitoring
from txrisk.plans import queries as plans
from txrisk.sketches import queries as sketches
from txrisk.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

# Register every public function defined in one of the ``queries`` modules.
QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, streaming, monitoring, analytics, graphs, sketches, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
