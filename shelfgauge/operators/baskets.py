"""Cost analysis for the basket of staples.

The base input is `item_days`, the price summary per date, store and item. Its size is bounded by
the number of dates, stores and basket items, so windows and `percentile` are safe downstream.
"""

from pyspark.sql import DataFrame

from shelfgauge.functions.dates import week_label
from shelfgauge.functions.numbers import EPSILON, snap_to_zero, percent
from shelfgauge.functions.sql import exprs, literal
from shelfgauge.operators.distributions import bin_edge, with_empty_bins
from shelfgauge.operators.series import with_moving_average
from shelfgauge.operators.significance import StorePair, with_effect_size, with_t_test

ITEM_DAY_KEYS = ("price_date", "store_name", "item_name")

# To be comparable, a basket needs this percentage of the largest basket's items, and at least 4.
REQUIRED_ITEMS_PCT = 60
MIN_REQUIRED_ITEMS = 4

SHOPPING_TRIPS_PER_YEAR = 52


def daily_costs(item_days: DataFrame, *extra_aggs: str) -> DataFrame:
    """Compute basket cost per date and store as the sum of the available items' mean prices."""
    return item_days.groupBy("price_date", "store_name").agg(
        *exprs(*extra_aggs, "count(*) AS items_count", "sum(avg_price) AS basket_cost")
    )


def paired_costs(item_days: DataFrame, stores: StorePair) -> DataFrame:
    """Return two stores' daily costs and observation counts; is_common flags shared dates."""
    costs = daily_costs(
        item_days.where(stores.either), "sum(observations) AS observations"
    )
    return costs.selectExpr(
        "*", "count(*) OVER (PARTITION BY price_date) = 2 AS is_common"
    )


def common_date_report(paired_df: DataFrame) -> DataFrame:
    """Report how much of each store's `paired_costs` remains after filtering to common dates."""
    coverage = paired_df.groupBy("store_name").agg(
        *exprs(
            "count(*) AS all_days",
            "sum(observations) AS all_observations",
            "count_if(is_common) AS common_days",
            "sum(IF(is_common, observations, 0)) AS kept_observations",
            "min(price_date) FILTER (WHERE is_common) AS first_date",
            "max(price_date) FILTER (WHERE is_common) AS last_date",
        )
    )
    share_expr = percent("kept_observations", "sum(kept_observations) OVER ()")
    return coverage.selectExpr("*", f"{share_expr} AS share_pct")


def _with_required_items(paired_df: DataFrame) -> DataFrame:
    threshold_expr = f"(max(items_count) OVER () * {REQUIRED_ITEMS_PCT}) DIV 100"
    return paired_df.where("is_common").selectExpr(
        "price_date",
        "store_name",
        "items_count",
        f"greatest({MIN_REQUIRED_ITEMS}, {threshold_expr}) AS required_items",
        "basket_cost",
    )


def comparable_costs(paired_df: DataFrame) -> DataFrame:
    """Filter `paired_costs` to baskets on common dates that meet the required item count."""
    return _with_required_items(paired_df).where("items_count >= required_items")


def completeness_report(paired_df: DataFrame) -> DataFrame:
    """Count baskets on common dates by item count, flagging counts that meet the threshold."""
    return (
        _with_required_items(paired_df)
        .groupBy("items_count", "required_items")
        .agg(
            *exprs("count(*) AS baskets", "items_count >= required_items AS is_enough")
        )
    )


def like_for_like_costs(item_days: DataFrame, stores: StorePair) -> DataFrame:
    """Compute two stores' daily costs using only the items available at both on that day."""
    by_date_and_item = item_days.where(stores.either).groupBy("price_date", "item_name")
    return (
        by_date_and_item.agg(*exprs(*stores.each("max(avg_price)", "price")))
        .where("price_a IS NOT NULL AND price_b IS NOT NULL")
        .groupBy("price_date")
        .agg(
            *exprs(
                "count(*) AS items_count",
                "sum(price_a) AS cost_a",
                "sum(price_b) AS cost_b",
            )
        )
        .selectExpr("*", f"{snap_to_zero('cost_a - cost_b')} AS difference")
    )


def cost_trend(costs: DataFrame, window: int) -> DataFrame:
    """Add a moving average of each store's daily cost over `window` collection days."""
    return with_moving_average(
        costs, ["store_name"], "basket_cost", "smoothed_cost", window
    )


def item_trend(item_days: DataFrame, window: int) -> DataFrame:
    """Add a moving average of daily mean price per item and store over `window` collection days."""
    return with_moving_average(
        item_days, ["item_name", "store_name"], "avg_price", "smoothed_price", window
    )


def weekly_summary(costs: DataFrame) -> DataFrame:
    """Compute the count, mean and standard deviation of basket costs per week and store."""
    costs_with_week = costs.selectExpr(
        f"{week_label('price_date')} AS year_week", "store_name", "basket_cost"
    )
    return costs_with_week.groupBy("year_week", "store_name").agg(
        *exprs(
            "count(*) AS baskets",
            "avg(basket_cost) AS avg_cost",
            f"{snap_to_zero('stddev_samp(basket_cost)')} AS std_cost",
        )
    )


def cost_statistics(costs: DataFrame) -> DataFrame:
    """Compute summary statistics and quartiles of each store's daily costs."""
    quartiles = "percentile(basket_cost, array(0.25D, 0.5D, 0.75D))"
    return costs.groupBy("store_name").agg(
        *exprs(
            "count(*) AS days",
            "avg(basket_cost) AS avg_cost",
            f"{snap_to_zero('stddev_samp(basket_cost)')} AS std_cost",
            "min(basket_cost) AS min_cost",
            f"{quartiles}[0] AS p25",
            f"{quartiles}[1] AS median_cost",
            f"{quartiles}[2] AS p75",
            "max(basket_cost) AS max_cost",
        )
    )


def cost_histogram(costs: DataFrame, bins: int) -> DataFrame:
    """Build an equal-width histogram of daily costs over each store's own range.

    Values on a bin edge are assigned to the upper bin.
    """
    edge_predicate = f"edge -> {bin_edge('edge', bins)} <= basket_cost + {EPSILON}"
    bin_counts = (
        costs.selectExpr(
            "store_name",
            "basket_cost",
            "min(basket_cost) OVER (PARTITION BY store_name) AS low",
            "max(basket_cost) OVER (PARTITION BY store_name) AS high",
        )
        .selectExpr(
            "*",
            f"size(filter(sequence(0, {literal(bins - 1)}), {edge_predicate})) AS bin_no",
        )
        .groupBy("store_name", "low", "high", "bin_no")
        .agg(*exprs("count(*) AS days"))
    )
    return with_empty_bins(bin_counts, ["store_name"], bins, "days")


def head_to_head(costs: DataFrame, stores: StorePair) -> DataFrame:
    """Return the cheaper store and the cost difference for each date where both have a basket."""
    return (
        costs.groupBy("price_date")
        .agg(*exprs(*stores.each("max(basket_cost)", "cost")))
        .where("cost_a IS NOT NULL AND cost_b IS NOT NULL")
        .selectExpr(
            "*",
            f"{snap_to_zero('cost_a - cost_b')} AS difference",
            f"{stores.cheaper('difference', tie='Equal')} AS cheaper_store",
            "abs(difference) AS abs_difference",
            f"{percent('abs_difference', 'greatest(cost_a, cost_b)')} AS pct_difference",
        )
    )


def cheaper_days(comparison: DataFrame) -> DataFrame:
    """Aggregate `head_to_head` to one row: days each store is cheaper and gap statistics."""
    return comparison.selectExpr(
        "count(*) AS days",
        "count_if(difference < 0) AS days_a",
        "count_if(difference > 0) AS days_b",
        "count_if(difference = 0) AS days_equal",
        f"{percent('greatest(days_a, days_b, days_equal)', 'days')} AS win_pct",
        "avg(abs_difference) AS avg_gap",
        "max(abs_difference) AS max_gap",
        "avg(pct_difference) AS avg_gap_pct",
        "min(pct_difference) AS min_gap_pct",
        "max(pct_difference) AS max_gap_pct",
    )


def compare_mean_costs(costs: DataFrame, stores: StorePair) -> DataFrame:
    """Return one row with each store's daily cost n, mean and std, the cheaper store and savings."""
    sample_stats = costs.selectExpr(
        *stores.each("count(*)", "n"),
        *stores.each("avg(basket_cost)", "mean"),
        *stores.each("stddev_samp(basket_cost)", "std"),
    )
    return sample_stats.selectExpr(
        "* EXCEPT (std_a, std_b)",
        f"{snap_to_zero('std_a')} AS std_a",
        f"{snap_to_zero('std_b')} AS std_b",
        f"{snap_to_zero('mean_a - mean_b')} AS difference",
        f"{stores.cheaper('difference')} AS cheaper_store",
        "abs(difference) AS saving",
        f"{SHOPPING_TRIPS_PER_YEAR} * saving AS annual_saving",
    )


def cost_test(costs: DataFrame, stores: StorePair) -> DataFrame:
    """Return Student's t-test of two stores' daily costs as one row, with nulls where undefined."""
    t_test_df = with_t_test(compare_mean_costs(costs, stores))
    return t_test_df.selectExpr(
        "n_a", "n_b", "mean_a", "mean_b", "t_stat", "p_value", "significant"
    )


def summarize_cost_comparison(costs: DataFrame, stores: StorePair) -> DataFrame:
    """Return the cheaper store, savings, t-test and effect size; empty if a store has no basket."""
    means = compare_mean_costs(costs, stores).where("n_a > 0 AND n_b > 0")
    return with_effect_size(with_t_test(means)).selectExpr(
        "n_a AS days_a",
        "n_b AS days_b",
        "mean_a",
        "mean_b",
        "cheaper_store",
        "saving",
        f"{percent('saving', 'greatest(mean_a, mean_b)')} AS pct_of_dearer",
        f"{percent('saving', 'least(mean_a, mean_b)')} AS pct_of_cheaper",
        "annual_saving",
        "t_stat",
        "p_value",
        "significant",
        "cohens_d",
        "effect",
    )


def summarize_coverage(item_days: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row with the observation, item and brand counts and the date span in days."""
    combined_df = item_days.selectExpr("price_date").unionByName(
        offers, allowMissingColumns=True
    )
    return combined_df.selectExpr(
        "sum(observations) AS observations",
        "count(DISTINCT item_name) AS items_count",
        "count(DISTINCT brand) AS brands",
        "datediff(max(price_date), min(price_date)) AS span_days",
    )


def store_overview(
    costs: DataFrame, offers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute key metrics per store from daily costs and the brand and product summaries."""
    product_stats = products.groupBy("store_name").agg(
        *exprs("sum(observations) AS observations", "count(*) AS products")
    )
    brand_stats = offers.groupBy("store_name").agg(
        *exprs(
            "count(DISTINCT brand) AS brands",
            "count(DISTINCT item_name) AS items_count",
        )
    )
    cost_stats = costs.groupBy("store_name").agg(
        *exprs(
            "count(*) AS days",
            "datediff(max(price_date), min(price_date)) AS span_days",
            "avg(basket_cost) AS avg_basket_cost",
        )
    )
    return product_stats.join(brand_stats, "store_name").join(cost_stats, "store_name")


def summarize_basket_items(items: DataFrame, item_days: DataFrame) -> DataFrame:
    """Add the observation count to each basket item, defaulting to 0."""
    item_counts = item_days.groupBy("item_name").agg(
        *exprs("sum(observations) AS observations")
    )
    return items.join(item_counts, "item_name", "left").fillna(0, "observations")
