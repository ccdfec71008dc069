"""Registry of built-in queries and jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.plans import (
    baskets,
    brands,
    dashboards,
    ingest,
    loads,
    matched,
    models,
    products,
    quality,
    sql_reports,
    stores,
    studies,
    trends,
    upkeep,
)
from shelfgauge.streaming import jobs

QueryFunction = Callable[..., DataFrame]


def _get_public_functions(module: ModuleType) -> dict[str, QueryFunction]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


QUERY_GROUPS = {
    "Loading": _get_public_functions(loads),
    "Steps of a load": _get_public_functions(ingest),
    "Definitions and catalogue": _get_public_functions(upkeep),
    "Views and SQL": _get_public_functions(sql_reports),
    "Data quality": _get_public_functions(quality),
    "Products and categories": _get_public_functions(products),
    "Stores": _get_public_functions(stores),
    "Trends": _get_public_functions(trends),
    "Matched products": _get_public_functions(matched),
    "Basket": _get_public_functions(baskets),
    "Brands": _get_public_functions(brands),
    "Studies": _get_public_functions(studies),
    "Anomalies, segments and forecasts": _get_public_functions(models),
    "Dashboards": _get_public_functions(dashboards),
    "Incremental jobs": _get_public_functions(jobs),
}

QUERIES = {
    name: query for group in QUERY_GROUPS.values() for name, query in group.items()
}


def run(spark: SparkSession, location: str, name: str, **options) -> DataFrame:
    """Run the report or job called `name` on the tables at `location`."""
    if name not in QUERIES:
        raise ValueError(f"there is no report or job called {name}")
    return QUERIES[name](spark, location, **options)
