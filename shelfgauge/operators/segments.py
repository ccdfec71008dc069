"""Product segmentation by price behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfgauge.functions.numbers import float_sort_key
from shelfgauge.functions.sql import literal
from shelfgauge.operators.distributions import describe
from shelfgauge.operators.joins import lookup
from shelfgauge.operators.kmeans import with_clusters
from shelfgauge.operators.ranking import with_rank
from shelfgauge.operators.summaries import merge, count_by_price
from shelfgauge.sources.scratch import materialize

FEATURES = ("price_mean", "price_std", "price_range", "price_cv")

# Quantiles of mean product price used as upper bounds for the two lower tiers, and the coefficient
# of variation at or above which a segment is labelled volatile.
TIER_QUANTILES = {"budget_limit": 0.33, "mid_range_limit": 0.67}
VOLATILITY_CV_THRESHOLD = 0.2


def with_features(product_summary: DataFrame) -> DataFrame:
    """Add `FEATURES` to a summary per product_name; a single observation gets zero variance."""
    return product_summary.selectExpr(
        "*",
        "avg_price AS price_mean",
        "coalesce(std_price, 0D) AS price_std",
        "max_price - min_price AS price_range",
        "price_std / avg_price AS price_cv",
    )


def build_feature_table(listings: DataFrame) -> DataFrame:
    """Return features and first category per product_name. Requires category_name and first_id."""
    first_category = "min_by(category_name, first_id) AS category_name"
    return with_features(merge(listings, ["product_name"], first_category)).selectExpr(
        "product_name",
        "category_name",
        "observations",
        "price_mean",
        "price_std",
        "min_price AS price_min",
        "max_price AS price_max",
        "price_range",
        "price_cv",
    )


def cluster_products(
    features: DataFrame, num_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Assign each product a cluster_no by k-means on `FEATURES`, keeping its category if given."""
    name_columns = [
        name for name in ("product_name", "category_name") if name in features.columns
    ]
    materialized = materialize(
        features.selectExpr(*name_columns, *FEATURES), "features"
    )
    return with_clusters(materialized, "product_name", FEATURES, num_clusters, seed)


def get_cluster_members(
    products: DataFrame, cluster_no: int | None = None
) -> DataFrame:
    """Return `cluster_products` rows with their segment and descending price rank per cluster.

    If `cluster_no` is given, only that cluster is returned.
    """
    condition = "true" if cluster_no is None else f"cluster_no = {literal(cluster_no)}"
    offset = "sum(products) OVER (ORDER BY cluster_no) - products AS before"
    segments = (
        profile_clusters(products)
        .where(condition)
        .selectExpr("cluster_no", "segment", offset)
    )
    price_desc = expr(float_sort_key("price_mean")).desc()
    ranked = with_rank(
        products.where(condition), "cluster_no", price_desc, "product_name"
    )
    labelled = lookup(
        ranked, materialize(segments, "segments"), ["cluster_no"], spread_by="rank"
    )
    return labelled.selectExpr(
        "cluster_no",
        "segment",
        "rank - before + 1 AS rank_no",
        "product_name",
        "category_name",
        "price_mean",
        "price_std",
        "price_range",
    )


def profile_clusters(products: DataFrame) -> DataFrame:
    """Return each cluster's size, mean features and a label such as 'Budget - Stable'.

    `products` is the output of `cluster_products`.
    """
    price_counts = count_by_price(products.selectExpr("price_mean AS price"))
    return products.sparkSession.sql(
        """
        WITH segments AS (
            SELECT cluster_no, count(*) AS products,
                   IF(min(price_mean) = max(price_mean), min(price_mean), avg(price_mean))
                       AS avg_price,
                   avg(price_std) AS avg_std, avg(price_range) AS avg_range, avg(price_cv) AS avg_cv
            FROM {products} GROUP BY cluster_no)
        SELECT * EXCEPT (tiers), concat(
            CASE WHEN avg_price < tiers.budget_limit THEN 'Budget'
                 WHEN avg_price < tiers.mid_range_limit THEN 'Mid-Range' ELSE 'Premium' END,
            IF(avg_cv < :volatile, ' - Stable', ' - Volatile')) AS segment
        FROM (SELECT *, (SELECT struct(budget_limit, mid_range_limit) FROM {limits}) AS tiers
              FROM segments)
        """,
        args={"volatile": VOLATILITY_CV_THRESHOLD},
        products=products,
        limits=describe(price_counts, [], TIER_QUANTILES, bound=products),
    )
