"""Registry of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staywatch.plans.evaluation import queries as evaluation
from staywatch.plans.preparation import queries as preparation
from staywatch.plans.reports import queries as reports
from staywatch.plans.scoring import queries as scoring
from staywatch.plans.streams import queries as streams
from staywatch.plans.training import queries as training


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (preparation, training, scoring, streams, reports, evaluation)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def run_query(spark: SparkSession, name: str, warehouse: str) -> DataFrame:
    """Run a named query on a warehouse."""
    return named_queries()[name](spark, warehouse)
