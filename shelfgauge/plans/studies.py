"""Three end-to-end studies that determine which store is cheaper.

Each aggregates the facts once into a small materialized summary, derives all of its tables from
that summary and publishes them together to `output`.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.operators import baskets, brands, market, staples, verdict
from shelfgauge.operators.baskets import ITEM_DAY_KEYS
from shelfgauge.operators.brands import OFFER_KEYS
from shelfgauge.operators.observations import get_all_prices
from shelfgauge.operators.outliers import TukeyFences
from shelfgauge.operators.significance import StorePair
from shelfgauge.operators.staples import BROAD, STRICT
from shelfgauge.operators.summaries import stored_summaries
from shelfgauge.sources.scratch import materialize, temporary_tables
from shelfgauge.sources.snapshots import publishing
from shelfgauge.sources.warehouse import Warehouse


@temporary_tables()
def basket_study(
    spark: SparkSession,
    location: str,
    *,
    stores: StorePair = StorePair(),
    output: str | None = None,
) -> DataFrame:
    """Determine which store's staples basket is cheaper, by how much, and whether significantly.

    Only comparable baskets are included: 'strict' items within their valid price range, on dates
    covered by both stores, with enough items present. The tables at `output` report what each
    filter retained.
    """
    warehouse = Warehouse.open(spark, location)
    with publishing(spark, output, "basket_study") as draft:
        draft.write(
            "store_volume",
            market.store_volume(get_all_prices(warehouse, categories=False)),
        )
        facts = staples.get_range_checked_facts(warehouse, STRICT)
        (item_day_summary,) = stored_summaries(facts, [*ITEM_DAY_KEYS, "range_check"])
        draft.write(
            "price_ranges",
            staples.build_price_range_report(
                item_day_summary, warehouse["basket_items"]
            ),
        )

        paired_costs = baskets.paired_costs(
            staples.filter_in_price_range(item_day_summary), stores
        )
        draft.write("common_dates", baskets.common_date_report(paired_costs))
        draft.write("completeness", baskets.completeness_report(paired_costs))

        costs = baskets.comparable_costs(paired_costs)
        daily_comparison = baskets.head_to_head(costs, stores)
        draft.write("daily_costs", costs)
        draft.write("weekly_summary", baskets.weekly_summary(costs))
        draft.write("cost_statistics", baskets.cost_statistics(costs))
        draft.write("head_to_head", daily_comparison)
        draft.write("cheaper_days", baskets.cheaper_days(daily_comparison))
        conclusion = draft.write(
            "conclusion", baskets.summarize_cost_comparison(costs, stores)
        )
    return conclusion.result()


@temporary_tables()
def brand_study(
    spark: SparkSession,
    location: str,
    *,
    stores: StorePair = StorePair(),
    output: str | None = None,
) -> DataFrame:
    """Compare two stores per staple on the single-pack brands both sell, excluding outliers.

    Writes the comparison, brand overlap, weighted comparison, removed outliers and three summary
    reports to `output` as CSV.
    """
    warehouse = Warehouse.open(spark, location)
    fences = TukeyFences(staples.get_single_pack_facts(warehouse), OFFER_KEYS)
    with publishing(spark, output, "brand_study") as draft:
        outliers = staples.with_product_names(fences.removed_facts(), warehouse)
        draft.write("removed_outliers", outliers, file_format="csv")
        draft.write("outlier_report", fences.tally("store_name"), file_format="csv")

        offers = materialize(fences.kept_summary(), "offers", lasting=True)
        overlap = brands.overlap(offers, stores)
        comparison = brands.common_brand_prices(offers, stores, count_brands=True)
        draft.write("brand_overlap", overlap, file_format="csv")
        draft.write(
            "overlap_report", brands.summarize_overlap(overlap), file_format="csv"
        )
        draft.write("common_brand_comparison", comparison, file_format="csv")
        draft.write(
            "winner_report",
            brands.summarize_wins(comparison, stores),
            file_format="csv",
        )
        draft.write(
            "weighted_comparison",
            brands.weighted_prices(offers, stores),
            file_format="csv",
        )
    return comparison


@temporary_tables()
def store_verdict(
    spark: SparkSession,
    location: str,
    *,
    stores: StorePair = StorePair(),
    output: str | None = None,
) -> DataFrame:
    """Determine the cheaper store by basket cost and by common brands, and whether the two agree.

    Writes the supporting tables to `output`: price ranges, basket cost statistics and their t-test,
    brand overlap and the common-brand comparison.
    """
    warehouse = Warehouse.open(spark, location)
    item_day_summary, offer_summary = stored_summaries(
        staples.get_range_checked_facts(warehouse, BROAD, brands=True),
        [*ITEM_DAY_KEYS, "range_check"],
        [*OFFER_KEYS, "range_check"],
    )
    with publishing(spark, output, "store_verdict") as draft:
        draft.write(
            "price_ranges",
            staples.build_price_range_report(
                item_day_summary, warehouse["basket_items"]
            ),
        )

        costs = baskets.daily_costs(staples.filter_in_price_range(item_day_summary))
        draft.write("cost_statistics", baskets.cost_statistics(costs))
        draft.write("cost_test", baskets.summarize_cost_comparison(costs, stores))

        offers = staples.filter_in_price_range(offer_summary)
        comparison = brands.common_brand_prices(offers, stores)
        draft.write("brand_overlap", brands.overlap(offers, stores))
        draft.write("common_brand_comparison", comparison)
        verdict_future = draft.write(
            "verdict", verdict.compute_verdict(costs, comparison, stores)
        )
    return verdict_future.result()


def method_reconciliation(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Return one verdict row per method: what it compares, the cheaper store and the saving."""
    verdict_df, _ = _compute_verdict_and_comparison(spark, location, stores)
    return verdict.unpivot_by_method(verdict_df)


def shopper_recommendations(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Build store recommendations for each shopper type from the verdict.

    Budget recommendations use basket cost. Brand-loyal ones use common-brand prices, overall and
    for each staple with a significant difference. Strategic shoppers get 'Split' if the two methods
    disagree.
    """
    return verdict.build_recommendations(
        *_compute_verdict_and_comparison(spark, location, stores), stores
    )


def _compute_verdict_and_comparison(
    spark: SparkSession, location: str, stores: StorePair
) -> tuple[DataFrame, DataFrame]:
    facts = staples.get_basket_facts(
        Warehouse.open(spark, location), BROAD, brands=True
    )
    item_day_summary, offers = stored_summaries(
        facts.where(stores.either), ITEM_DAY_KEYS, OFFER_KEYS
    )
    comparison = brands.common_brand_prices(offers, stores)
    return (
        verdict.compute_verdict(
            baskets.daily_costs(item_day_summary), comparison, stores
        ),
        comparison,
    )
