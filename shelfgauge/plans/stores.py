"""Store comparison reports across the full product range."""

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.functions.dates import month_start
from shelfgauge.functions.numbers import float_sort_key
from shelfgauge.functions.sql import exprs, literal
from shelfgauge.operators import distributions, market
from shelfgauge.operators.observations import get_all_prices, get_shelf_prices
from shelfgauge.operators.ranking import top_n
from shelfgauge.operators.significance import StorePair, pivot_store_pair
from shelfgauge.operators.summaries import count_by_price
from shelfgauge.operators.views import LISTING_KEYS
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.warehouse import Warehouse

# Limits the quantile sketch's relative rank error to 1/2000 per group.
_QUANTILE_ACCURACY = 2_000
# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
_DISTINCT_SKETCH_BITS = 14


def store_side_by_side(
    spark: SparkSession,
    location: str,
    *,
    stores: StorePair = StorePair(),
    count: int = 50,
    min_observations: int = 4,
) -> DataFrame:
    """Return the largest mean price gaps between two stores for sufficiently observed products."""
    keys = ("product_name", "category_name")
    prices = get_all_prices(Warehouse.open(spark, location), dated=False).where(
        stores.either
    )
    paired_stats = pivot_store_pair(prices.parts(*LISTING_KEYS), keys, stores)
    comparison = paired_stats.where(
        f"least(n_a, n_b) >= {literal(min_observations)}"
    ).selectExpr(
        *keys,
        "mean_a AS avg_a",
        "mean_b AS avg_b",
        "difference",
        f"{stores.cheaper('difference')} AS cheaper_store",
    )
    return top_n(comparison, count, float_sort_key("abs(difference)"), keys)


def top_product_gaps(
    spark: SparkSession,
    location: str,
    *,
    stores: StorePair = StorePair(),
    count: int = 10,
) -> DataFrame:
    """Return two stores' largest shelf price gaps, absolute and relative to the cheaper store."""
    prices = get_shelf_prices(Warehouse.open(spark, location)).where(stores.either)
    return market.product_gaps(
        prices.parts("product_name", "store_name"), stores, count
    )


def category_store_comparison(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Compare two stores' product counts and mean shelf prices by category."""
    prices = get_shelf_prices(Warehouse.open(spark, location)).where(stores.either)
    return market.category_comparison(prices.summary(*LISTING_KEYS), stores)


def store_price_ttest(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Test whether two stores' shelf prices differ, using Student's and Welch's t-tests."""
    prices = get_shelf_prices(Warehouse.open(spark, location)).where(stores.either)
    return market.run_price_t_tests(prices.parts("store_name"), stores)


def store_price_profile(spark: SparkSession, location: str) -> DataFrame:
    """Describe each store's shelf prices with exact quartiles; a null store means all stores."""
    prices = get_shelf_prices(Warehouse.open(spark, location)).rows(
        "store_name", "price"
    )
    price_counts = materialize(count_by_price(prices, ["store_name"]), "price-counts")
    return distributions.store_profile(price_counts)


def store_price_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank stores by overall mean price, including the median as a check for outliers."""
    prices = get_all_prices(Warehouse.open(spark, location), categories=False).rows(
        "store_name", "price"
    )
    price_counts = materialize(count_by_price(prices, ["store_name"]), "price-counts")
    return distributions.describe(price_counts, ["store_name"]).selectExpr(
        f"row_number() OVER (ORDER BY {float_sort_key('avg_price')}, store_name) AS rank_no",
        "store_name",
        "observations",
        "avg_price",
        "median_price",
    )


def store_volume_imbalance(spark: SparkSession, location: str) -> DataFrame:
    """Report the data volume imbalance between stores, which comparisons must account for."""
    return market.store_volume(
        get_all_prices(Warehouse.open(spark, location), categories=False)
    )


def store_price_correlation(spark: SparkSession, location: str) -> DataFrame:
    """Compute the pairwise correlation of stores' daily price levels on shared products."""
    prices = get_shelf_prices(Warehouse.open(spark, location))
    return market.store_correlation(prices, prices.parts("product_name", "store_name"))


def price_histogram(spark: SparkSession, location: str, *, bins: int = 50) -> DataFrame:
    """Count shelf prices in equal-width bins from the minimum to the maximum price."""
    prices = get_shelf_prices(Warehouse.open(spark, location)).rows("price")
    return distributions.histogram(
        materialize(count_by_price(prices), "price-counts"), bins
    )


def approx_price_quartiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute box-plot statistics per category and store in one pass with bounded-size sketches.

    The count, minimum and maximum are exact; each quartile has a rank error of at most 0.1%.
    """
    keys = ("category_name", "store_name")
    quartiles_expr = (
        f"percentile_approx(price, array(0.25D, 0.5D, 0.75D), {_QUANTILE_ACCURACY})"
    )
    prices = get_shelf_prices(Warehouse.open(spark, location)).rows(*keys, "price")
    return prices.groupBy(*keys).agg(
        *exprs(
            "count(*) AS observations",
            "min(price) AS min_price",
            *(
                f"{quartiles_expr}[{i}] AS {name}"
                for i, name in enumerate(distributions.QUARTILES)
            ),
            "max(price) AS max_price",
        )
    )


def approx_distinct_products(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the distinct product name count per store and month; a null month means all months.

    Only the monthly HyperLogLog sketches are shuffled; the overall estimate uses their union.
    """
    prices = get_all_prices(Warehouse.open(spark, location), categories=False)
    # The sketch ignores empty strings. Hashing makes empty names count and keeps the rows smaller.
    hashed = prices.with_product_columns("xxhash64(product_name) AS name_hash")
    monthly_sketches = (
        hashed.rows("store_name", "price_date", "name_hash")
        .groupBy(*exprs("store_name", f"{month_start('price_date')} AS month_start"))
        .agg(
            *exprs(
                "count(*) AS facts",
                f"hll_sketch_agg(name_hash, {_DISTINCT_SKETCH_BITS}) AS names",
            )
        )
    )
    rollup_sketches = monthly_sketches.selectExpr(
        "store_name",
        "explode(array(month_start, NULL)) AS month_start",
        "facts",
        "names",
    )
    return rollup_sketches.groupBy("store_name", "month_start").agg(
        *exprs(
            "sum(facts) AS observations",
            "hll_sketch_estimate(hll_union_agg(names)) AS approx_products",
        )
    )
