"""Query registry: discover queries and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodework.plans.abstracts import queries as abstracts
from lodework.plans.contest import queries as contest
from lodework.plans.games import queries as games
from lodework.plans.survey import queries as survey
from lodework.plans.uploads import queries as uploads
from lodework.plans.vectors import queries as vectors
from lodework.sources.writers import write_table
from lodework.streaming import queries as streams


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the registered ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (survey, uploads, games, contest, abstracts, vectors, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a query on a data directory, writing the result under the query's name if an output directory is given."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"there is no query {name!r}; `lodework list` shows them all")
    result_df = queries[name](spark, data_dir)
    return write_table(result_df, output, name) if output else result_df
