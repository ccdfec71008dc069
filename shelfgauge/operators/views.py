"""The warehouse's three standard views and helpers for querying it with Spark SQL."""

import logging
import re
import threading
from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from shelfgauge.functions.numbers import format_decimal
from shelfgauge.operators.joins import can_broadcast, lookup
from shelfgauge.operators.observations import get_all_prices, summarise_by_store_day
from shelfgauge.operators.ranking import union_with_label, top_n
from shelfgauge.operators.summaries import PRICE_STAT_COLUMNS, merge
from shelfgauge.schemas import WAREHOUSE_TABLES
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LISTING_KEYS = ("product_name", "category_name", "store_name")

_CALENDAR_COLUMNS = (
    "price_date",
    "year_no",
    "month_no",
    "quarter_no",
    "week_of_year",
    "day_of_week",
    "month_name",
    "is_weekend",
)
_PRODUCT_COLUMNS = ("product_name", "category_name", "unit", "quantity", "pack_size")
_DETAIL_COLUMNS = (
    "price_id",
    *_CALENDAR_COLUMNS,
    "store_name",
    *_PRODUCT_COLUMNS,
    "price",
    "source_file",
)
# Grouping the columns that are constant within a source sheet improves shuffle compression.
_FACT_SHUFFLE_COLUMNS = (
    "date_id",
    "store_name",
    "source_file",
    "price",
    "product_id",
    "price_id",
)

# Preview facts pass through a single task. If more than this are needed, join all facts instead.
_MAX_PREVIEW_FACTS = 100_000

# Temp views are session-scoped, and threads querying different warehouses may share a session.
_TEMP_VIEW_LOCK = threading.RLock()


def price_details(warehouse: Warehouse, *, all_days: bool = False) -> DataFrame:
    """Return one row per observation with its calendar, store, product and category columns.

    Set `all_days` when no date filter follows, so calendar columns can stay out of the fact
    shuffle. Otherwise they are joined first, so that a date filter reduces the shuffle size.
    """
    dates = warehouse["dim_dates"]
    defer_date_join = all_days and can_broadcast(dates)
    pack_size_expr = f"concat({format_decimal('quantity')}, unit) AS pack_size"
    observations = get_all_prices(
        warehouse, dated=not defer_date_join
    ).with_product_columns(pack_size_expr)
    if not defer_date_join:
        return observations.rows(*_DETAIL_COLUMNS)
    projected = replace(
        observations, facts=observations.facts.select(*_FACT_SHUFFLE_COLUMNS)
    )
    details = projected.rows(*_FACT_SHUFFLE_COLUMNS, *_PRODUCT_COLUMNS)
    return lookup(details, dates, ["date_id"], spread_by="price_id").select(
        *_DETAIL_COLUMNS
    )


def preview_price_details(warehouse: Warehouse, num_rows: int) -> DataFrame:
    """Return the `num_rows` rows of `price_details` with the lowest price_id.

    Only the lowest-id facts are joined. The limit grows if too few match all their dimensions.
    """
    facts = warehouse["fact_prices"]
    catalogue = warehouse["dim_products"]
    fact_limit = 2 * num_rows + 10
    while fact_limit <= _MAX_PREVIEW_FACTS:
        preview_facts = materialize(
            facts.orderBy("price_id").limit(fact_limit), "first-facts"
        )
        preview_products = lookup(
            catalogue, preview_facts, ["product_id"], "left_semi", spread_by=None
        )
        preview_warehouse = warehouse.with_tables(
            fact_prices=preview_facts,
            dim_products=materialize(preview_products, "products"),
        )
        if (
            price_details(preview_warehouse).count() >= num_rows
            or preview_facts.count() < fact_limit
        ):
            warehouse = preview_warehouse
            break
        fact_limit *= 30
    return top_n(price_details(warehouse), num_rows, "price_id", [], lowest=True)


def daily_store_prices(warehouse: Warehouse) -> DataFrame:
    """Return price statistics per date and store."""
    keys = ("price_date", "store_name")
    return merge(summarise_by_store_day(warehouse), keys).selectExpr(
        *keys, *PRICE_STAT_COLUMNS
    )


def product_store_prices(warehouse: Warehouse) -> DataFrame:
    """Return price statistics per listing (product name, category and store)."""
    return (
        get_all_prices(warehouse, dated=False)
        .summary(*LISTING_KEYS)
        .selectExpr(*LISTING_KEYS, *PRICE_STAT_COLUMNS)
    )


VIEWS = {
    view.__name__: view
    for view in (price_details, daily_store_prices, product_store_prices)
}
SQL_NAMES = (*WAREHOUSE_TABLES, *VIEWS)


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each of the five warehouse tables."""
    counts = {
        name: warehouse[name].selectExpr("count(*) AS row_count")
        for name in WAREHOUSE_TABLES
    }
    return union_with_label("table_name", **counts)


def register_temp_views(
    warehouse: Warehouse, names: Collection[str] = SQL_NAMES
) -> None:
    """Register warehouse tables and views as temp views, replacing any with the same names."""
    with _TEMP_VIEW_LOCK:
        for name in names:
            df = VIEWS[name](warehouse) if name in VIEWS else warehouse[name]
            df.createOrReplaceTempView(name)
    log.info("available to SQL: %s", ", ".join(names))


def run_query(
    warehouse: Warehouse, sql: str, parameters: Mapping[str, object]
) -> DataFrame:
    """Run SQL against the warehouse, registering only the tables and views that it references."""
    referenced_names = set(re.findall(r"\w+", sql.lower())).intersection(SQL_NAMES)
    with _TEMP_VIEW_LOCK:
        register_temp_views(warehouse, referenced_names)
        return warehouse.spark.sql(sql, args=dict(parameters))
