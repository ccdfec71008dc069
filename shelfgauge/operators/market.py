"""Market-wide comparisons of stores, categories and products.

`listings` is a price summary grouped by product_name, category_name and store_name. Functions that
require only a subset of these keys list them in their docstrings.
"""

from pyspark.sql import DataFrame

from shelfgauge.functions.numbers import EPSILON, float_sort_key, percent
from shelfgauge.functions.sql import exprs
from shelfgauge.operators.observations import Observations
from shelfgauge.operators.ranking import union_with_label, top_n
from shelfgauge.operators.significance import StorePair, pivot_store_pair, with_t_test
from shelfgauge.operators.summaries import merge
from shelfgauge.sources.scratch import materialize

# Store correlations are computed only if the shared product count exceeds this threshold.
MIN_SHARED_PRODUCTS = 5


def compute_kpis(listings: DataFrame) -> DataFrame:
    """Return one row of KPIs. Requires product_name, category_name, first_date and last_date."""
    return merge(
        listings,
        [],
        "count(DISTINCT product_name) AS products",
        "count(DISTINCT category_name) AS categories",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
    ).selectExpr(
        "observations",
        "products",
        "categories",
        "avg_price",
        "min_price",
        "max_price",
        "first_date",
        "last_date",
        "datediff(last_date, first_date) AS span_days",
    )


def category_leaders(category_summary: DataFrame, limit: int = 10) -> DataFrame:
    """Rank a summary per category_name by observation count and by average price."""
    category_stats = category_summary.selectExpr(
        "category_name", "observations", "avg_price"
    )
    return union_with_label(
        "ranking",
        largest=top_n(category_stats, limit, "observations", ["category_name"]),
        dearest=top_n(
            category_stats, limit, float_sort_key("avg_price"), ["category_name"]
        ),
    )


def rank_by_price_variation(product_summary: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top products by coefficient of variation from a summary per product_name."""
    variation = product_summary.selectExpr(
        "product_name",
        "avg_price",
        "std_price",
        f"{percent('std_price', 'avg_price')} AS cv_pct",
    )
    return top_n(variation, limit, float_sort_key("cv_pct"), ["product_name"])


def product_gaps(listings: DataFrame, stores: StorePair, limit: int = 10) -> DataFrame:
    """Rank products by the price gap between two stores. Requires product_name and store_name."""
    paired = pivot_store_pair(listings, ["product_name"], stores).where(
        "n_a > 0 AND n_b > 0"
    )
    gaps = paired.selectExpr(
        "product_name",
        "mean_a AS avg_a",
        "mean_b AS avg_b",
        "abs(difference) AS gap",
        f"{percent('gap', 'least(mean_a, mean_b)')} AS gap_pct",
    )
    return top_n(gaps, limit, float_sort_key("gap"), ["product_name"])


def category_comparison(listings: DataFrame, stores: StorePair) -> DataFrame:
    """Compare two stores' product counts and mean prices in every category that either carries."""
    return pivot_store_pair(listings, ["category_name"], stores).selectExpr(
        "category_name",
        "parts_a AS products_a",
        "parts_b AS products_b",
        "mean_a AS avg_a",
        "mean_b AS avg_b",
        "difference",
        f"{percent('difference', 'mean_b')} AS diff_pct",
    )


def run_price_t_tests(summary: DataFrame, stores: StorePair) -> DataFrame:
    """Run Student's and Welch's t-tests on two stores' prices. Requires store_name."""
    paired = pivot_store_pair(summary, [], stores)
    tests = union_with_label(
        "test_name",
        student=with_t_test(paired),
        welch=with_t_test(paired, pooled=False),
    )
    return tests.selectExpr(
        "test_name",
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "t_stat",
        "dof",
        "p_value",
        "significant",
    )


def store_correlation(observations: Observations, listings: DataFrame) -> DataFrame:
    """Correlate each store pair's daily mean prices, using products sold in more than one store.

    The facts are aggregated to one mean per store and day before the self-join. `listings`
    requires product_name and store_name.
    """
    store_counts = listings.groupBy("product_name").agg(
        *exprs("count(DISTINCT store_name) AS stores")
    )
    shared_products = materialize(
        store_counts.where("stores > 1").selectExpr("product_name"), "shared-products"
    )
    if shared_products.count() <= MIN_SHARED_PRODUCTS:
        shared_products = shared_products.where("false")
    daily = observations.of_names(shared_products).summary("store_name", "price_date")
    price_levels = materialize(
        daily.selectExpr("store_name", "price_date", "avg_price"), "store-levels"
    )
    return price_levels.sparkSession.sql(
        f"""
        WITH stores AS (SELECT sort_array(collect_set(store_name)) AS names FROM {{levels}}),
        pairs AS (
            SELECT store_a, explode(filter(names, name -> name > store_a)) AS store_b
            FROM (SELECT names, explode(names) AS store_a FROM stores)),
        together AS (
            SELECT a.store_name AS store_a, b.store_name AS store_b, count(*) AS common_days,
                   IF(max(a.avg_price) - min(a.avg_price) > {EPSILON}
                      AND max(b.avg_price) - min(b.avg_price) > {EPSILON},
                      covar_pop(a.avg_price, b.avg_price)
                          / (stddev_pop(a.avg_price) * stddev_pop(b.avg_price)),
                      NULL) AS correlation
            FROM {{levels}} a
            JOIN {{levels}} b ON a.price_date = b.price_date AND a.store_name < b.store_name
            GROUP BY a.store_name, b.store_name)
        SELECT store_a, store_b, coalesce(common_days, 0) AS common_days, correlation
        FROM pairs LEFT JOIN together USING (store_a, store_b)
        """,
        levels=price_levels,
    )


def store_volume(observations: Observations) -> DataFrame:
    """Compute each store's data volume, share of the total and ratio to the smallest store."""
    listings = observations.summary(
        "store_name", "product_name", extremes=["first_date", "last_date"]
    )
    store_totals = listings.groupBy("store_name").agg(
        *exprs(
            "sum(observations) AS observations",
            "count(*) AS products",
            "min(first_date) AS first_date",
            "max(last_date) AS last_date",
        )
    )
    return store_totals.selectExpr(
        "*",
        f"{percent('observations', 'sum(observations) OVER ()')} AS share_pct",
        "observations / min(observations) OVER () AS imbalance_ratio",
    )
