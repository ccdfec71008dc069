"""Queries for matching products to the basket of staples and computing its cost.

Queries over all stores match products with the 'broad' rules. Those that build comparable baskets
for two stores use the 'strict' rules. Prices outside an item's plausible range are always excluded.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.functions.sql import exprs
from shelfgauge.operators import baskets, distributions, inflation, pack_sizes, staples
from shelfgauge.operators.baskets import ITEM_DAY_KEYS
from shelfgauge.operators.observations import get_all_prices
from shelfgauge.operators.significance import StorePair
from shelfgauge.operators.staples import BROAD, STRICT
from shelfgauge.operators.summaries import merge, count_by_price, summarise
from shelfgauge.schemas import TABLES
from shelfgauge.sources.scratch import materialize, temporary_tables, coalesce_if_tiny
from shelfgauge.sources.snapshots import publishing, read_parquet
from shelfgauge.sources.warehouse import Warehouse

_ITEM_STORE_KEYS = ("item_name", "store_name")


def basket_item_match(spark: SparkSession, location: str) -> DataFrame:
    """Classify catalogue products as staples under every rule set.

    A rule matches if quantity and unit match and the lower-cased name contains all of its
    all_words, at least one of its any_words (if any) and none of its no_words, as substrings.
    """
    warehouse = Warehouse.open(spark, location)
    return staples.match_items(warehouse["dim_products"], warehouse["basket_rules"])


def basket_price_caps(
    spark: SparkSession, location: str, *, rule_set: str = STRICT
) -> DataFrame:
    """Count each staple's matched prices that are below, above or within its plausible range."""
    warehouse = Warehouse.open(spark, location)
    summary = summarise(
        staples.get_range_checked_facts(warehouse, rule_set),
        ["item_name", "range_check"],
    )
    return staples.build_price_range_report(summary, warehouse["basket_items"])


def bulk_pack_report(spark: SparkSession, location: str) -> DataFrame:
    """List the first observation of each fat over 1 kg and oil over 1 l, which baskets exclude."""
    pack_kind_expr = """CASE WHEN lower(unit) = 'kg' AND contains(lower(product_name), 'fat') THEN 'fat'
                   WHEN lower(unit) = 'l' AND contains(lower(product_name), 'oil') THEN 'oil' END"""
    detail_columns = ("quantity", "unit", "price", "price_date", "store_name")
    return (
        get_all_prices(Warehouse.open(spark, location), categories=False)
        .where("price > 0")
        .with_product_columns(f"{pack_kind_expr} AS pack_kind")
        .where_product("quantity > 1 AND pack_kind IS NOT NULL")
        .rows("pack_kind", "product_name", "price_id", *detail_columns)
        .groupBy("pack_kind", "product_name")
        .agg(
            *exprs(
                "min(struct(price_date, store_name, price_id, quantity, unit, price)) AS seen"
            )
        )
        .selectExpr(
            "pack_kind",
            "product_name",
            *(f"seen.{column}" for column in detail_columns),
        )
    )


def daily_basket_cost(
    spark: SparkSession, location: str, *, rule_set: str = BROAD
) -> DataFrame:
    """Compute the basket cost per store and day as the sum of its items' mean prices.

    Missing items add nothing to the total, so interpret basket_cost together with items_count.
    """
    return baskets.daily_costs(_summarise_item_days(spark, location, rule_set))


def basket_cost_stats(spark: SparkSession, location: str) -> DataFrame:
    """Describe the distribution of each store's daily basket cost."""
    return baskets.cost_statistics(daily_basket_cost(spark, location))


def basket_cost_histogram(
    spark: SparkSession, location: str, *, bins: int = 20
) -> DataFrame:
    """Build an equal-width histogram of daily basket costs over each store's own range."""
    return baskets.cost_histogram(daily_basket_cost(spark, location), bins)


def basket_cost_smoothed(
    spark: SparkSession, location: str, *, window: int = 7
) -> DataFrame:
    """Smooth each store's basket cost with a centred rolling mean over `window` collection days."""
    return baskets.cost_trend(daily_basket_cost(spark, location), window)


def item_price_trend(
    spark: SparkSession, location: str, *, window: int = 7
) -> DataFrame:
    """Return each staple's daily price per store, raw and smoothed over `window` observed days."""
    return baskets.item_trend(_summarise_item_days(spark, location, BROAD), window)


def basket_item_prices(
    spark: SparkSession, location: str, *, rule_set: str = BROAD
) -> DataFrame:
    """Compute price statistics and product counts per staple and store, across all brands."""
    facts = staples.get_basket_facts(
        Warehouse.open(spark, location), rule_set, names=True
    )
    product_summary = summarise(facts, [*_ITEM_STORE_KEYS, "product_name"])
    return merge(product_summary, _ITEM_STORE_KEYS, "count(*) AS products").selectExpr(
        *_ITEM_STORE_KEYS,
        "observations",
        "products",
        "avg_price",
        "min_price",
        "max_price",
    )


def basket_item_quartiles(
    spark: SparkSession, location: str, *, rule_set: str = BROAD
) -> DataFrame:
    """Compute the exact five-number summary of prices per staple and store."""
    facts = staples.get_basket_facts(Warehouse.open(spark, location), rule_set)
    price_counts = materialize(count_by_price(facts, _ITEM_STORE_KEYS), "price-counts")
    return distributions.describe(price_counts, _ITEM_STORE_KEYS).selectExpr(
        *_ITEM_STORE_KEYS,
        "observations",
        "min_price",
        *distributions.QUARTILES,
        "max_price",
    )


def like_for_like_basket(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Compare two stores daily on the staples both sell, so missing items do not bias the cost."""
    return baskets.like_for_like_costs(
        _summarise_item_days(spark, location, BROAD), stores
    )


def basket_common_dates(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Report how much basket data remains after filtering to the dates both stores cover."""
    return baskets.common_date_report(_compute_paired_costs(spark, location, stores))


@temporary_tables()
def complete_basket_cost(
    spark: SparkSession,
    location: str,
    *,
    stores: StorePair = StorePair(),
    output: str | None = None,
) -> DataFrame:
    """Compute two stores' costs on common dates for baskets that meet the completeness threshold.

    A basket needs at least four items and 60% of the largest basket's item count. The completeness
    table written to `output` counts baskets by number of items before filtering.
    """
    paired_costs = materialize(
        _compute_paired_costs(spark, location, stores), "baskets"
    )
    with publishing(spark, output, "complete_basket_cost") as draft:
        draft.write("completeness", baskets.completeness_report(paired_costs))
        costs_future = draft.write(
            "comparable_costs", baskets.comparable_costs(paired_costs)
        )
    return costs_future.result()


def basket_completeness(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Count two stores' baskets on common dates, grouped by number of items."""
    return baskets.completeness_report(_compute_paired_costs(spark, location, stores))


def weekly_basket_summary(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Summarise two stores' comparable basket costs by week, Monday to Sunday."""
    return baskets.weekly_summary(
        baskets.comparable_costs(_compute_paired_costs(spark, location, stores))
    )


def basket_head_to_head(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Return the cheaper store and the cost difference for each day with two comparable baskets."""
    costs = baskets.comparable_costs(_compute_paired_costs(spark, location, stores))
    return baskets.head_to_head(costs, stores)


def basket_cheaper_days(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Count the days each of two stores is cheaper, with typical and extreme cost differences."""
    return baskets.cheaper_days(basket_head_to_head(spark, location, stores=stores))


def unit_price_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Compare stores on each staple's price per kilogram or litre, across all pack sizes.

    other_sizes counts the observations excluded from the basket because of their pack size.
    premium_pct is the percentage by which a store's mean exceeds the cheapest store's.
    """
    warehouse = Warehouse.open(spark, location)
    rules = warehouse["basket_rules"].where(f"rule_set = '{BROAD}'")
    products = warehouse["dim_products"]
    unit_factors = warehouse["unit_factors"]
    matched_products = pack_sizes.match_staples_any_size(products, rules, unit_factors)
    products_with_ranges = staples.with_price_range(
        matched_products, warehouse["basket_items"]
    )
    return pack_sizes.compute_unit_prices(
        staples.get_facts_for_products(warehouse, products_with_ranges)
    )


@temporary_tables()
def basket_cpi_benchmark(
    spark: SparkSession,
    location: str,
    *,
    official_index: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compare each store's monthly basket cost with the official price index for the same staples.

    Both indices use the store's first month as the base (100) and weight items by base-month price.
    Official figures come from the Parquet table `official_index` (default: official_price_index).
    Missing official values are reported in left_out at `output`, with the intermediate item_months.
    """
    warehouse = Warehouse.open(spark, location)
    table_name = "official_price_index"
    paths = [official_index] if official_index else warehouse.paths(table_name)
    index_releases = read_parquet(spark, paths, TABLES[table_name])
    facts = staples.get_basket_facts(warehouse, BROAD)
    with publishing(spark, output, "basket_cpi_benchmark") as draft:
        monthly_prices = inflation.monthly_item_prices(
            facts, warehouse["basket_items"], index_releases
        )
        monthly_prices = coalesce_if_tiny(
            draft.write("item_months", monthly_prices).result()
        )
        draft.write("left_out", inflation.find_missing_official_values(monthly_prices))
    return inflation.basket_indices(monthly_prices)


def _summarise_item_days(
    spark: SparkSession, location: str, rule_set: str
) -> DataFrame:
    return summarise(
        staples.get_basket_facts(Warehouse.open(spark, location), rule_set),
        ITEM_DAY_KEYS,
    )


def _compute_paired_costs(
    spark: SparkSession, location: str, stores: StorePair
) -> DataFrame:
    return baskets.paired_costs(_summarise_item_days(spark, location, STRICT), stores)
