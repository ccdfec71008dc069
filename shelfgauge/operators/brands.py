"""Brand-level store comparisons.

The base input is `offers`, the price summary per item_name, store_name and brand.
"""

from pyspark.sql import DataFrame

from shelfgauge.functions.numbers import snap_to_zero, percent
from shelfgauge.functions.sql import exprs, literal
from shelfgauge.functions.statistics import SIGNIFICANCE_LEVEL
from shelfgauge.operators.ranking import top_n_per_group
from shelfgauge.operators.significance import StorePair, pivot_store_pair, with_t_test

OFFER_KEYS = ("item_name", "store_name", "brand")

TIE_LABEL = "Neither (tied)"

# Below this overlap, the same-brand comparison is not representative of the item as a whole.
LOW_OVERLAP_PCT = 30


def _counts_per_store(offers: DataFrame, stores: StorePair) -> DataFrame:
    count_exprs = (
        f"sum(IF({condition}, observations, 0)) AS observations_{side}"
        for side, condition in stores.sides.items()
    )
    return (
        offers.where(stores.either)
        .groupBy("item_name", "brand")
        .agg(*exprs(*count_exprs))
    )


def brand_availability(offers: DataFrame, stores: StorePair) -> DataFrame:
    """Count observations per item and brand at both stores, and label which stores carry it."""
    return _counts_per_store(offers, stores).selectExpr(
        "*",
        f"""CASE WHEN observations_b = 0 THEN {literal(f"{stores.a} Only")}
                 WHEN observations_a = 0 THEN {literal(f"{stores.b} Only")}
                 ELSE 'Both Stores' END AS availability""",
    )


def availability_classes(availability_df: DataFrame, stores: StorePair) -> DataFrame:
    """Count item-brand pairs in each of the three `brand_availability` classes, including zeros."""
    counts = availability_df.selectExpr(
        "count_if(observations_b = 0) AS a",
        "count_if(observations_a = 0) AS b",
        "count(*) AS n",
    )
    only_a, only_b = (literal(f"{store} Only") for store in (stores.a, stores.b))
    unpivot_expr = f"stack(3, 'Both Stores', n - a - b, {only_a}, a, {only_b}, b)"
    return counts.selectExpr(f"{unpivot_expr} AS (availability, brands)")


def overlap(offers: DataFrame, stores: StorePair) -> DataFrame:
    """Count each item's brands that are common to both stores or exclusive to one."""
    is_common = "observations_a > 0 AND observations_b > 0"
    brand_list_expr = (
        f"array_join(sort_array(collect_list(IF({is_common}, brand, NULL))), ', ')"
    )
    return (
        _counts_per_store(offers, stores)
        .groupBy("item_name")
        .agg(
            *exprs(
                f"count_if({is_common}) AS common_brands",
                "count_if(observations_b = 0) AS only_a",
                "count_if(observations_a = 0) AS only_b",
                "count(*) AS total_brands",
                f"{percent('common_brands', 'total_brands')} AS overlap_pct",
                f"IF(common_brands = 0, 'None', {brand_list_expr}) AS common_list",
            )
        )
    )


def summarize_overlap(overlaps: DataFrame) -> DataFrame:
    """Aggregate `overlap` to one row with the mean overlap and the number of low-overlap items."""
    return overlaps.selectExpr(
        "count(*) AS items",
        "avg(overlap_pct) AS avg_overlap_pct",
        f"count_if(100 * common_brands < {LOW_OVERLAP_PCT} * total_brands) AS low_overlap_items",
    )


def _compare_common_brands(offers: DataFrame, stores: StorePair) -> DataFrame:
    """Apply `pivot_store_pair` per item, using only the brands that both stores carry."""
    store_count_expr = "count(*) OVER (PARTITION BY item_name, brand) AS carriers"
    common_df = (
        offers.where(stores.either)
        .selectExpr("*", store_count_expr)
        .where("carriers = 2")
    )
    return pivot_store_pair(common_df, ["item_name"], stores)


def common_brand_prices(
    offers: DataFrame, stores: StorePair, *, count_brands: bool = False
) -> DataFrame:
    """Compare two stores' mean prices per item on common brands, using Student's t-test."""
    # Treat different means with zero variance as significant (p = 0), although t is undefined.
    constant_prices_differ = "std_a = 0 AND std_b = 0 AND mean_a != mean_b"
    p_value = f"IF({constant_prices_differ}, 0D, p_value)"
    return with_t_test(_compare_common_brands(offers, stores)).selectExpr(
        "item_name",
        *(["parts_a AS common_brands"] if count_brands else []),
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "difference",
        f"{percent('difference', 'mean_b')} AS diff_pct",
        f"{p_value} AS p_value",
        f"""CASE WHEN least(n_a, n_b) < 2 THEN 'N/A'
                 WHEN {p_value} < {SIGNIFICANCE_LEVEL} THEN 'Yes' ELSE 'No' END AS significant""",
    )


def summarize_wins(comparison: DataFrame, stores: StorePair) -> DataFrame:
    """Aggregate `common_brand_prices` to one row: cheaper item counts per store and the winner."""
    margin_expr = "IF(count(*) > 0, items_cheaper_b - items_cheaper_a, NULL)"
    return comparison.selectExpr(
        "count_if(difference < 0) AS items_cheaper_a",
        "count_if(difference > 0) AS items_cheaper_b",
        "count_if(significant = 'Yes') AS significant_items",
        f"{stores.cheaper(margin_expr, tie=TIE_LABEL)} AS brand_winner",
        "avg(abs(difference)) AS brand_gap",
    )


def weighted_prices(offers: DataFrame, stores: StorePair) -> DataFrame:
    """Return observation-weighted mean prices of common brands per item, and the overall winner."""
    items = _compare_common_brands(offers, stores).selectExpr(
        "*", "avg(difference) OVER () AS overall"
    )
    return items.selectExpr(
        "item_name",
        "parts_a AS brands",
        "mean_a AS weighted_a",
        "mean_b AS weighted_b",
        "difference",
        f"{percent('difference', 'mean_b')} AS diff_pct",
        f"{snap_to_zero('overall')} AS overall_difference",
        f"{stores.cheaper('overall_difference')} AS overall_winner",
    )


def mix_effect(offers: DataFrame, stores: StorePair) -> DataFrame:
    """Decompose each item's price gap into the common-brand gap and a residual brand mix effect."""

    def build_gap_expr(brand_filter: str) -> str:
        mean_a, mean_b = (
            f"sum(n_{side} * mean_{side}) FILTER (WHERE {brand_filter})"
            f" / sum(n_{side}) FILTER (WHERE {brand_filter} AND n_{side} > 0)"
            for side in stores.sides
        )
        return f"{mean_a} - {mean_b}"

    return (
        pivot_store_pair(offers, ["item_name", "brand"], stores)
        .groupBy("item_name")
        .agg(
            *exprs(
                f"{build_gap_expr('true')} AS overall",
                f"{build_gap_expr('n_a > 0 AND n_b > 0')} AS common",
            )
        )
        .where("overall IS NOT NULL")
        .selectExpr(
            "item_name",
            f"{snap_to_zero('overall')} AS all_brands_gap",
            f"{snap_to_zero('common')} AS same_brand_gap",
            f"{snap_to_zero('all_brands_gap - same_brand_gap')} AS mix_effect",
            "signum(all_brands_gap) * signum(same_brand_gap) < 0 AS reversed",
        )
    )


def sampling_imbalance(offers: DataFrame, top_n: int = 3) -> DataFrame:
    """Report each item's sampling imbalance across stores and its most observed brands.

    `offers` should be materialised.
    """
    total_expr = "sum(observations) AS observations"
    by_store = offers.groupBy("item_name", "store_name").agg(*exprs(total_expr))
    by_brand = offers.groupBy("item_name", "brand").agg(*exprs(total_expr))
    store_stats = by_store.groupBy("item_name").agg(
        *exprs(
            total_expr,
            "count(*) AS stores",
            "IF(count(*) > 1, max(observations) / min(observations), NULL) AS imbalance_ratio",
        )
    )
    brand_counts = by_brand.groupBy("item_name").agg(*exprs("count(*) AS brands"))
    top_brands_df = (
        top_n_per_group(by_brand, ["item_name"], top_n, "observations DESC, brand")
        .groupBy("item_name")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(rank_no, brand))).brand AS top_brands"
            )
        )
    )
    return (
        store_stats.join(brand_counts, "item_name")
        .join(top_brands_df, "item_name")
        .selectExpr(
            "item_name",
            "observations",
            "stores",
            "brands",
            "imbalance_ratio",
            "top_brands",
        )
    )


def variety(offers: DataFrame) -> DataFrame:
    """Count distinct brands per item and store, per item, per store and overall."""
    return offers.cube("item_name", "store_name").agg(
        *exprs("sum(observations) AS observations", "count(DISTINCT brand) AS brands")
    )


def top_brands(offers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each store's `top_n` most observed brands across all items."""
    totals = offers.groupBy("store_name", "brand").agg(
        *exprs("sum(observations) AS observations")
    )
    ranked = top_n_per_group(totals, ["store_name"], top_n, "observations DESC, brand")
    return ranked.selectExpr("store_name", "rank_no", "brand", "observations")
