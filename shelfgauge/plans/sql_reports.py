"""Analyst-facing reports: denormalised views, SQL access and warehouse summaries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.functions.sql import literal
from shelfgauge.operators import views
from shelfgauge.operators.observations import get_all_prices
from shelfgauge.operators.ranking import union_with_label, top_n
from shelfgauge.sources.warehouse import Warehouse

# Default query for `adhoc_warehouse_sql`: each store's monthly mean price per category, indexed
# against the mean across all stores.
CATEGORY_PRICE_INDEX = """
    WITH months AS (
        SELECT CAST(date_trunc('month', price_date) AS DATE) AS month_start, category_name,
               store_name, count(*) AS observations, sum(price) AS total
        FROM price_details
        WHERE price > 0 AND category_name IS NOT NULL
        GROUP BY ALL)
    SELECT month_start, category_name, store_name, observations,
           total / observations AS avg_price,
           100 * (total / observations) / (sum(total) OVER market / sum(observations) OVER market)
               AS price_index
    FROM months
    WINDOW market AS (PARTITION BY month_start, category_name)
"""

_SIZE_METRICS = {
    "Total Price Observations": "fact_prices",
    "Unique Products": "dim_products",
    "Stores": "dim_stores",
    "Categories": "dim_categories",
    "Date Range (Days)": "dim_dates",
}


def price_details(spark: SparkSession, location: str) -> DataFrame:
    """Flatten the star schema into one row per observation with a known date, store and product."""
    return views.price_details(Warehouse.open(spark, location), all_days=True)


def daily_store_prices(spark: SparkSession, location: str) -> DataFrame:
    """Summarise each store's prices by collection date, regardless of load time."""
    return views.daily_store_prices(Warehouse.open(spark, location))


def product_store_prices(spark: SparkSession, location: str) -> DataFrame:
    """Summarise prices by product, category and store name, combining ids that share a name."""
    return views.product_store_prices(Warehouse.open(spark, location))


def price_details_preview(
    spark: SparkSession, location: str, *, count: int = 20
) -> DataFrame:
    """Return the first loaded observations with all columns, for spot-checking a load."""
    return views.preview_price_details(Warehouse.open(spark, location), count)


def latest_daily_prices(
    spark: SparkSession, location: str, *, count: int = 30
) -> DataFrame:
    """Return the latest available daily store summaries, regardless of their age."""
    return top_n(
        daily_store_prices(spark, location), count, "price_date", ["store_name"]
    )


def well_observed_listings(
    spark: SparkSession, location: str, *, min_observations: int = 6
) -> DataFrame:
    """Return the product listings with enough observations to compare their mean prices."""
    listings = product_store_prices(spark, location)
    return listings.where(f"observations >= {literal(min_observations)}")


def warehouse_table_sizes(spark: SparkSession, location: str) -> DataFrame:
    """List the warehouse's tables with their row counts."""
    return views.count_table_rows(Warehouse.open(spark, location))


def warehouse_sql_report(spark: SparkSession, location: str) -> DataFrame:
    """Register the warehouse's temp views and return a summary of its row counts and date range.

    The five tables and three views are logged and can then be queried by name with `spark.sql`.
    'Unique Products' counts catalogue rows, while 'Total Products' counts distinct observed names.
    Use `catalog.run` or the CLI to run any other report by name.
    """
    warehouse = Warehouse.open(spark, location)
    views.register_temp_views(warehouse)
    observed_products = get_all_prices(warehouse, categories=False).summary(
        "product_name"
    )
    tables_by_metric = {
        metric: warehouse[name] for metric, name in _SIZE_METRICS.items()
    }
    metrics = {
        metric: df.selectExpr("string(count(*)) AS metric_value")
        for metric, df in (
            tables_by_metric | {"Total Products": observed_products}
        ).items()
    }
    metrics["Date Range"] = warehouse["dim_dates"].selectExpr(
        "concat(max(price_date), ' to ', min(price_date)) AS metric_value"
    )
    return union_with_label("metric", **metrics)


def adhoc_warehouse_sql(
    spark: SparkSession,
    location: str,
    *,
    sql: str = CATEGORY_PRICE_INDEX,
    parameters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run an ad hoc Spark SQL query against the warehouse's tables and views.

    `parameters` binds named parameter markers such as `:store`, avoiding string interpolation.
    """
    return views.run_query(Warehouse.open(spark, location), sql, parameters or {})
