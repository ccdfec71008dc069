"""Product and category search and ranking reports.

Products are identified by exact name, since one name may map to several ids. A listing is a
product name and category at one store. All rankings break ties by name.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.functions.numbers import EPSILON, float_sort_key, percent
from shelfgauge.functions.sql import literal
from shelfgauge.functions.text import contains_phrase
from shelfgauge.operators import market, views
from shelfgauge.operators.filters import PriceFilter
from shelfgauge.operators.observations import (
    FLAT_COLUMNS,
    get_all_prices,
    get_shelf_prices,
)
from shelfgauge.operators.ranking import union_with_label, top_n
from shelfgauge.operators.significance import STORE_A, STORE_B
from shelfgauge.operators.summaries import PRICE_STAT_COLUMNS, merge
from shelfgauge.operators.views import LISTING_KEYS
from shelfgauge.sources.warehouse import Warehouse

_LISTING_TIEBREAKERS = ("product_name", "store_name", "category_name")

# Default filter for `filtered_prices`.
WINTER_STAPLES = PriceFilter(
    first_date=date(2025, 12, 1),
    last_date=date(2026, 2, 15),
    store=STORE_B,
    name_pattern="flour|milk|ri[cs]e",
    min_price=100.0,
    max_price=1000.0,
)


def dearest_and_cheapest_products(
    spark: SparkSession, location: str, *, count: int = 20
) -> DataFrame:
    """Return the listings with the highest mean prices and the lowest positive mean prices."""
    listings = views.product_store_prices(Warehouse.open(spark, location))
    listings = listings.selectExpr(*LISTING_KEYS, "observations", "avg_price")
    sort_key = float_sort_key("avg_price")
    return union_with_label(
        "ranking",
        dearest=top_n(listings, count, sort_key, _LISTING_TIEBREAKERS),
        cheapest=top_n(
            listings.where("avg_price > 0"),
            count,
            sort_key,
            _LISTING_TIEBREAKERS,
            lowest=True,
        ),
    )


def most_observed_products(
    spark: SparkSession, location: str, *, count: int = 30
) -> DataFrame:
    """Return the most frequently observed products, with the number of stores that list them."""
    keys = ("product_name", "category_name")
    listings = get_all_prices(Warehouse.open(spark, location)).summary(*LISTING_KEYS)
    products = merge(listings, keys, "count(*) AS stores").selectExpr(
        *keys, "observations", "stores", "avg_price", "min_price", "max_price"
    )
    return top_n(products, count, "observations", keys)


def price_range_volatility(
    spark: SparkSession, location: str, *, count: int = 30, min_observations: int = 6
) -> DataFrame:
    """Return the listings with the widest price range relative to their mean price."""
    listings = get_all_prices(Warehouse.open(spark, location)).summary(*LISTING_KEYS)
    is_eligible = (
        f"observations >= {literal(min_observations)} AND abs(avg_price) >= {EPSILON}"
    )
    price_ranges = listings.where(is_eligible).selectExpr(
        *LISTING_KEYS,
        *PRICE_STAT_COLUMNS,
        "max_price - min_price AS price_range",
        f"{percent('price_range', 'avg_price')} AS volatility_pct",
    )
    return top_n(
        price_ranges, count, float_sort_key("volatility_pct"), _LISTING_TIEBREAKERS
    )


def price_variation_ranking(
    spark: SparkSession, location: str, *, count: int = 20
) -> DataFrame:
    """Rank the most volatile products across all stores by coefficient of variation."""
    products = get_shelf_prices(Warehouse.open(spark, location)).summary("product_name")
    return market.rank_by_price_variation(products, count)


def product_search(
    spark: SparkSession, location: str, *, term: str = "Maize", count: int = 50
) -> DataFrame:
    """Return the latest observations of products whose name contains `term` (case-insensitive)."""
    prices = get_all_prices(Warehouse.open(spark, location))
    matches = prices.where_product(contains_phrase("product_name", term)).rows(
        *FLAT_COLUMNS
    )
    return top_n(matches, count, "price_date", ["store_name", "price_id"])


def product_price_history(
    spark: SparkSession, location: str, *, phrase: str = "Maize Meal"
) -> DataFrame:
    """Return all observations of products whose name contains `phrase` (case-insensitive)."""
    prices = get_all_prices(Warehouse.open(spark, location), categories=False)
    matches = prices.where_product(contains_phrase("product_name", phrase))
    return matches.rows("price_id", "price_date", "store_name", "product_name", "price")


def filtered_prices(
    spark: SparkSession, location: str, *, filters: PriceFilter = WINTER_STAPLES
) -> DataFrame:
    """Filter shelf prices by date range, store, category, name pattern and price range."""
    warehouse = filters.prune(Warehouse.open(spark, location))
    return filters.apply(get_shelf_prices(warehouse)).rows(*FLAT_COLUMNS)


def store_assortment(
    spark: SparkSession, location: str, *, store: str = STORE_A
) -> DataFrame:
    """List every product a store has offered, with its observation count."""
    store_prices = get_all_prices(Warehouse.open(spark, location)).where(
        f"store_name = {literal(store)}"
    )
    keys = ("product_name", "category_name")
    return store_prices.summary(*keys).selectExpr(*keys, "observations")


def category_price_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return the product count and price statistics for each category."""
    return _summarise_categories(spark, location).selectExpr(
        "category_name", "products", *PRICE_STAT_COLUMNS, "std_price"
    )


def category_store_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return the product count and price statistics for each category and store."""
    return _summarise_categories(spark, location, "store_name").selectExpr(
        "category_name", "store_name", "products", *PRICE_STAT_COLUMNS
    )


def category_leaders(
    spark: SparkSession, location: str, *, count: int = 10
) -> DataFrame:
    """Rank the top categories by observation count ('largest') and mean shelf price ('dearest')."""
    categories = get_shelf_prices(Warehouse.open(spark, location)).summary(
        "category_name"
    )
    return market.category_leaders(categories, count)


def _summarise_categories(spark: SparkSession, location: str, *keys: str) -> DataFrame:
    listings = get_all_prices(Warehouse.open(spark, location)).summary(
        "product_name", "category_name", *keys
    )
    categorised_listings = listings.where("category_name IS NOT NULL")
    return merge(categorised_listings, ["category_name", *keys], "count(*) AS products")
