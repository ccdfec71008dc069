"""Reconcile the basket and same-brand methods of determining the cheaper store.

Basket cost measures what a shopper pays regardless of brand; same-brand prices measure what a store
charges for identical goods. A store with many budget brands can be cheaper by only one method.
"""

from pyspark.sql import DataFrame

from shelfgauge.operators import baskets, brands
from shelfgauge.operators.significance import StorePair


def compute_verdict(
    daily_costs: DataFrame, brand_comparison: DataFrame, stores: StorePair
) -> DataFrame:
    """Return one row with the cheaper store by basket cost and by brand, and whether they agree."""
    basket_result = baskets.compare_mean_costs(daily_costs, stores).selectExpr(
        "mean_a AS mean_cost_a",
        "mean_b AS mean_cost_b",
        "cheaper_store AS basket_winner",
        "saving AS basket_saving",
        "annual_saving",
    )
    combined = basket_result.unionByName(
        brands.summarize_wins(brand_comparison, stores), allowMissingColumns=True
    )
    return combined.selectExpr(
        *(f"max({column}) AS {column}" for column in combined.columns),
        "max(basket_winner) = max(brand_winner) AS agree",
    )


def unpivot_by_method(verdict: DataFrame) -> DataFrame:
    """Unpivot a `compute_verdict` result to one row per method that has a winner."""
    return verdict.selectExpr(
        """stack(2,
            'basket', 'all brands pooled', basket_winner, basket_saving,
            'brand', 'common brands only', brand_winner, brand_gap
        ) AS (method, compares, winner, saving)""",
        "agree",
    ).where("winner IS NOT NULL")


def build_recommendations(
    verdict: DataFrame, brand_comparison: DataFrame, stores: StorePair
) -> DataFrame:
    """Recommend a store for each shopper type and each item with a significant price difference."""
    per_shopper = verdict.selectExpr("""stack(3,
            'budget', string(NULL), basket_winner, basket_saving,
            'brand_loyal', NULL, brand_winner, brand_gap,
            'strategic', NULL, IF(NOT agree, 'Split', IF(agree, basket_winner, NULL)), NULL
        ) AS (shopper, item_name, shop_at, saving)""").where("shop_at IS NOT NULL")
    per_item = brand_comparison.where("significant = 'Yes'").selectExpr(
        "'brand_loyal' AS shopper",
        "item_name",
        f"{stores.cheaper('difference')} AS shop_at",
        "abs(difference) AS saving",
    )
    return per_shopper.unionByName(per_item)
