"""Like-for-like price comparisons across all products.

A store's mean price changes with its assortment. These queries control for that by comparing only
prices of the same product, extending the same-brand comparison beyond the basket.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.functions.dates import week_start
from shelfgauge.functions.numbers import snap_to_zero, percent
from shelfgauge.functions.sql import exprs
from shelfgauge.operators.observations import Observations, get_shelf_prices
from shelfgauge.operators.significance import StorePair
from shelfgauge.operators.summaries import summarise
from shelfgauge.sources.warehouse import Warehouse


def matched_product_comparison(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Compare two stores per category on the products that both priced on the same day.

    Each such product-date pair is one match. price_index is the geometric mean of store A's price
    as a percentage of store B's, so expensive and cheap products have equal weight.
    """
    keys = ("category_name", "name_key", "price_date")
    prices = (
        _load_keyed_prices(spark, location)
        .where(stores.either)
        .rows(*keys, "store_name", "price")
    )
    price_diff = snap_to_zero("price_a - price_b")
    return (
        prices.groupBy(*keys)
        .agg(*exprs(*stores.each("avg(price)", "price")))
        .where("price_a IS NOT NULL AND price_b IS NOT NULL")
        .groupBy("category_name")
        .agg(
            *exprs(
                "count(*) AS matches",
                f"count_if({price_diff} < 0) AS cheaper_a",
                f"count_if({price_diff} > 0) AS cheaper_b",
                "100 * exp(avg(ln(price_a / price_b))) AS price_index",
            )
        )
    )


def store_price_index(spark: SparkSession, location: str) -> DataFrame:
    """Track each store's inflation with a weekly chained Jevons index that starts at 100.

    Each weekly link is the geometric mean of the price ratios for products also priced in the
    store's previous observed week, so price changes across missing weeks are still captured. The
    index is unchanged for a week with no matched products.
    """
    prices = _load_keyed_prices(spark, location).rows(
        "store_name", "name_key", "price_date", "price"
    )
    prices = prices.selectExpr("*", f"{week_start('price_date')} AS week_start")
    listing_window = "(PARTITION BY store_name, name_key ORDER BY week_start)"
    store_window = "PARTITION BY store_name ORDER BY week_start"
    preceding_frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cumulative_log_change = f"sum(link) OVER ({store_window})"
    return (
        summarise(prices, ["store_name", "name_key", "week_start"])
        .selectExpr(
            "store_name",
            "week_start",
            f"lag(week_start) OVER {listing_window} AS since",
            f"ln(avg_price / lag(avg_price) OVER {listing_window}) AS change",
        )
        .groupBy("store_name", "week_start", "since")
        .agg(*exprs("count(change) AS products", "avg(change) AS change"))
        .selectExpr(
            "*",
            f"since = max(week_start) OVER ({store_window} {preceding_frame}) AS is_link",
        )
        .groupBy("store_name", "week_start")
        .agg(
            *exprs(
                "sum(IF(is_link, products, 0)) AS matched_products",
                "max(change) FILTER (WHERE is_link) AS link",
            )
        )
        .selectExpr(
            "* EXCEPT (link)",
            f"{snap_to_zero('100 * expm1(link)')} AS pct_change",
            f"100 * exp(coalesce({cumulative_log_change}, 0)) AS price_index",
        )
    )


def price_change_frequency(spark: SparkSession, location: str) -> DataFrame:
    """Measure per store and category how often prices rise or fall from one collection to the next.

    Where prices rarely change, sheets could be collected less often.
    """
    listing_keys = ("store_name", "category_name", "name_key")
    previous_price = f"lag(avg_price) OVER (PARTITION BY {', '.join(listing_keys)} ORDER BY price_date)"
    price_change = snap_to_zero("avg_price - previous_price")
    abs_change_pct = percent(f"abs({price_change})", "previous_price")
    return (
        _load_keyed_prices(spark, location)
        .summary(*listing_keys, "price_date")
        .selectExpr("*", f"{previous_price} AS previous_price")
        .where("previous_price IS NOT NULL")
        .groupBy("store_name", "category_name")
        .agg(
            *exprs(
                "count(*) AS comparisons",
                f"count_if({price_change} > 0) AS rises",
                f"count_if({price_change} < 0) AS cuts",
                f"{percent('rises + cuts', 'comparisons')} AS changed_pct",
                f"avg({abs_change_pct}) FILTER (WHERE {price_change} != 0) AS avg_change_pct",
            )
        )
    )


def _load_keyed_prices(spark: SparkSession, location: str) -> Observations:
    prices, _ = get_shelf_prices(Warehouse.open(spark, location)).with_name_keys()
    return prices
