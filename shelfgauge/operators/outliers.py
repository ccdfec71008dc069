"""Price outlier detection using IQR fences, z-scores and isolation forests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfgauge.functions.numbers import EPSILON, float_sort_key, snap_to_zero, percent
from shelfgauge.functions.sql import exprs, literal
from shelfgauge.operators.distributions import describe
from shelfgauge.operators.isolation import IsolationForest
from shelfgauge.operators.joins import can_broadcast, lookup
from shelfgauge.operators.observations import FLAT_COLUMNS, Observations
from shelfgauge.operators.ranking import top_n, top_n_per_group
from shelfgauge.operators.summaries import counts_to_summary, merge, count_by_price
from shelfgauge.sources.scratch import materialize

IQR_MULTIPLIER = 1.5
MIN_IQR_GROUP_SIZE = 4
Z_THRESHOLD = 2.5


class TukeyFences:
    """Tukey's fences for each group's prices. Groups with fewer than four prices have no fences.

    Construction scans `facts` once and materializes the price frequencies per group. Inlier and
    outlier summaries are derived from these counts, avoiding a second scan.
    """

    def __init__(
        self, facts: DataFrame, keys: Sequence[str], multiplier: float = IQR_MULTIPLIER
    ):
        self._facts = facts
        self._keys = keys
        self._counts = materialize(count_by_price(facts, keys), "price-counts")
        margin = f"IF(observations < {MIN_IQR_GROUP_SIZE}, NULL, {literal(multiplier)} * (q3 - q1))"
        self._limits = describe(
            self._counts, keys, {"q1": 0.25, "q3": 0.75}
        ).selectExpr(
            *keys, f"q1 - {margin} AS lower_fence", f"q3 + {margin} AS upper_fence"
        )
        self._bound = self._counts
        if not can_broadcast(self._counts):
            self._limits = self._bound = materialize(self._limits, "fences")

    def kept_facts(self) -> DataFrame:
        """Return the facts within their group's fences (the inliers)."""
        return (
            self._fenced(self._facts, "price_id")
            .where("NOT is_outlier")
            .drop("is_outlier")
        )

    def removed_facts(self) -> DataFrame:
        """Return the facts outside their group's fences, with lower_fence and upper_fence."""
        return (
            self._fenced(self._facts, "price_id").where("is_outlier").drop("is_outlier")
        )

    def kept_summary(self) -> DataFrame:
        """Summarise prices per group, excluding outliers."""
        return merge(counts_to_summary(self._kept_counts()), self._keys)

    def highest_kept(self, keys: Sequence[str], limit: int) -> DataFrame:
        """Return the top `limit` inliers by price per `keys`, with all inliers' mean and median.

        `keys` is a subset of the grouping keys. The price counts give a cutoff price for each
        group, so only facts at or above it are ranked.
        """
        inlier_counts = self._kept_counts()
        stats = describe(inlier_counts, keys, {"median_price": 0.5}, bound=self._counts)
        top_prices = top_n_per_group(inlier_counts, keys, limit, "price DESC").groupBy(
            *keys
        )
        cutoffs = stats.join(
            top_prices.agg(*exprs("min(price) AS entry_price")), list(keys)
        )
        cutoffs = cutoffs.selectExpr(*keys, "entry_price", "avg_price", "median_price")
        facts = lookup(
            self._facts,
            cutoffs,
            keys,
            spread_by="price_id",
            bound=self._counts,
            remeasure=True,
        )
        candidates = self._fenced(facts.where("price >= entry_price"), "price_id")
        return top_n_per_group(
            candidates.where("NOT is_outlier"), keys, limit, "price DESC, price_id"
        )

    def removed_summary(self) -> DataFrame:
        """Return the count, minimum and maximum price of outliers for each group that has any."""
        outlier_counts = self._fenced(self._counts, "price").where("is_outlier")
        return outlier_counts.groupBy(*self._keys).agg(
            *exprs(
                "sum(observations) AS outliers",
                "min(price) AS min_price",
                "max(price) AS max_price",
            )
        )

    def tally(self, key: str) -> DataFrame:
        """Count inliers and outliers per low-cardinality `key`, with its share of all inliers."""
        grouped = self._fenced(self._counts, "price").groupBy(key)
        return grouped.agg(
            *exprs(
                "sum(IF(is_outlier, 0, observations)) AS kept",
                "sum(IF(is_outlier, observations, 0)) AS removed",
            )
        ).selectExpr("*", f"{percent('kept', 'sum(kept) OVER ()')} AS kept_share_pct")

    def _kept_counts(self) -> DataFrame:
        return self._fenced(self._counts, "price").where("NOT is_outlier")

    def _fenced(self, df: DataFrame, spread_by: str) -> DataFrame:
        is_outlier = (
            f"price < lower_fence - {EPSILON} OR price > upper_fence + {EPSILON}"
        )
        joined = lookup(
            df, self._limits, self._keys, spread_by=spread_by, bound=self._bound
        )
        return joined.selectExpr("*", f"coalesce({is_outlier}, false) AS is_outlier")


def z_score(price: str = "price") -> str:
    """Build a SQL expression for the z-score of `price` from the row's avg_price and std_price."""
    return f"try_divide({price} - avg_price, std_price)"


def exceeds_threshold_expr(score: str, threshold: float) -> str:
    """Build a SQL predicate for an absolute z-score above `threshold`, allowing for rounding."""
    return f"abs({score}) > {literal(threshold + 1e-9)}"


def get_price_baselines(product_summary: DataFrame) -> DataFrame:
    """Return avg_price and std_price for each product name with a non-constant price."""
    varying = product_summary.where("min_price < max_price")
    return varying.selectExpr("product_name", "avg_price", "std_price")


def detect_z_score_anomalies(
    observations: Observations,
    product_summary: DataFrame,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Return observations whose absolute z-score within their product_name exceeds `threshold`."""
    # Only products with an anomalous minimum or maximum price need to be joined back to the facts.
    conditions = (
        exceeds_threshold_expr(z_score(price), threshold)
        for price in ("min_price", "max_price")
    )
    candidates = get_price_baselines(product_summary.where(" OR ".join(conditions)))
    df = observations.of_names(candidates).rows(*FLAT_COLUMNS, "avg_price", "std_price")
    return df.selectExpr("*", f"{z_score()} AS z_score").where(
        exceeds_threshold_expr("z_score", threshold)
    )


def detect_isolation_anomalies(
    observations: Observations, product_summary: DataFrame, forest: IsolationForest
) -> DataFrame:
    """Return observations flagged by `forest`, with the schema of `detect_z_score_anomalies`."""
    baselines = product_summary.selectExpr("product_name", "avg_price", "std_price")
    df = (
        observations.where(forest.flags)
        .of_names(baselines)
        .rows(*FLAT_COLUMNS, *baselines.columns[1:])
    )
    return df.selectExpr("*", f"coalesce({snap_to_zero(z_score())}, 0D) AS z_score")


def summarise_anomalies(anomalies: DataFrame) -> DataFrame:
    """Return the anomaly count, share and maximum absolute z-score per category and per store."""
    groups = "stack(2, 'category', category_name, 'store', store_name) AS (breakdown, group_name)"
    share = percent("anomalies", "sum(anomalies) OVER (PARTITION BY breakdown)")
    return (
        anomalies.selectExpr(groups, "z_score")
        .groupBy("breakdown", "group_name")
        .agg(*exprs("count(*) AS anomalies", "max(abs(z_score)) AS max_abs_z"))
        .selectExpr(
            "breakdown", "group_name", "anomalies", f"{share} AS share_pct", "max_abs_z"
        )
    )


def get_top_anomalies(anomalies: DataFrame, limit: int = 20) -> DataFrame:
    """Return the anomalies with the largest absolute z-scores."""
    return top_n(anomalies, limit, float_sort_key("abs(z_score)"), ["price_id"])
