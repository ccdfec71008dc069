"""Queries for staple brands and same-brand store comparisons.

Two views of the data are used. The basket view has 'broad' items within their price ranges and
uses the short brand list. The single-pack view has 'piece' items at any positive price, uses the
long brand list, and detects outliers with Tukey (IQR) fences instead of fixed ranges.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.operators import brands, staples
from shelfgauge.operators.brands import OFFER_KEYS
from shelfgauge.operators.observations import (
    Observations,
    get_product_catalogue,
    join_fact_dimensions,
)
from shelfgauge.operators.outliers import IQR_MULTIPLIER, TukeyFences
from shelfgauge.operators.ranking import top_n
from shelfgauge.operators.significance import StorePair
from shelfgauge.operators.summaries import summarise
from shelfgauge.sources.scratch import materialize, temporary_tables
from shelfgauge.sources.snapshots import publishing
from shelfgauge.sources.warehouse import Warehouse


def product_brands(spark: SparkSession, location: str) -> DataFrame:
    """Extract each product's brand using both the short and the long list of known brands.

    If no listed brand matches, fall back to the name's first word, or 'Unknown' if it has none.
    """
    warehouse = Warehouse.open(spark, location)
    products = get_product_catalogue(warehouse)
    for brand_list in (staples.SHORT_LIST, staples.LONG_LIST):
        products = staples.with_brand(
            products, warehouse["brand_terms"], brand_list, f"{brand_list}_brand"
        )
    return products


def most_observed_brands(
    spark: SparkSession, location: str, *, count: int = 20
) -> DataFrame:
    """List the most observed brands across all products, to find gaps in the brand list."""
    warehouse = Warehouse.open(spark, location)
    branded_products = staples.with_brand(
        get_product_catalogue(warehouse), warehouse["brand_terms"], "long"
    )
    prices = Observations(
        join_fact_dimensions(warehouse).where("price > 0"), branded_products, warehouse
    )
    brand_summary = prices.summary("brand").selectExpr(
        "brand", "observations", "avg_price"
    )
    return top_n(brand_summary, count, "observations", ["brand"])


def common_brand_comparison(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Compare two stores per staple on the brands that both sell, with a t-test (basket view)."""
    return brands.common_brand_prices(_summarise_basket_offers(spark, location), stores)


def brand_mix_effect(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Decompose each staple's price gap into same-brand pricing and brand mix (basket view).

    `reversed` flags staples where the brand mix makes the more expensive store appear cheaper.
    """
    return brands.mix_effect(_summarise_basket_offers(spark, location), stores)


def brand_variety(spark: SparkSession, location: str) -> DataFrame:
    """Count the brands per staple and store; a null name marks a total row (basket view)."""
    return brands.variety(_summarise_basket_offers(spark, location))


def top_brands_per_store(
    spark: SparkSession, location: str, *, count: int = 10
) -> DataFrame:
    """List each store's most frequently observed staple brands (basket view)."""
    return brands.top_brands(_summarise_basket_offers(spark, location), count)


def brand_price_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Summarise observation counts and prices per staple, store and brand, including outliers."""
    offers = _summarise_single_pack_offers(spark, location)
    return offers.selectExpr(*OFFER_KEYS, "observations", "avg_price", "std_price")


def item_store_imbalance(spark: SparkSession, location: str) -> DataFrame:
    """Report each staple's sampling imbalance across stores and its top three brands."""
    return brands.sampling_imbalance(
        materialize(_summarise_single_pack_offers(spark, location), "offers")
    )


@temporary_tables()
def brand_price_outliers(
    spark: SparkSession,
    location: str,
    *,
    reach: float = IQR_MULTIPLIER,
    output: str | None = None,
) -> DataFrame:
    """Return the prices more than `reach` interquartile ranges outside their brand's quartiles.

    Fences are computed per staple, store and brand. The single-pack facts are split into the tables
    outliers and kept_facts, which are written to `output` along with outlier_summary.
    """
    warehouse = Warehouse.open(spark, location)
    fences = TukeyFences(staples.get_single_pack_facts(warehouse), OFFER_KEYS, reach)
    with publishing(spark, output, "brand_price_outliers") as draft:
        draft.write(
            "kept_facts", staples.with_product_names(fences.kept_facts(), warehouse)
        )
        draft.write("outlier_summary", fences.removed_summary())
        outliers = staples.with_product_names(fences.removed_facts(), warehouse)
        outliers_future = draft.write("outliers", outliers)
    return outliers_future.result().selectExpr(
        "price_id", *OFFER_KEYS, "price", "lower_fence", "upper_fence"
    )


def brand_outlier_summary(spark: SparkSession, location: str) -> DataFrame:
    """Report the count, minimum and maximum of price outliers per staple, store and brand."""
    return _build_tukey_fences(spark, location).removed_summary()


def brand_overlap(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Measure the overlap of two stores' single-pack brands per staple, excluding outliers.

    Tukey fences always retain a group's middle prices, so outlier removal never drops a brand from
    a store and can be skipped.
    """
    return brands.overlap(_summarise_single_pack_offers(spark, location), stores)


def weighted_brand_comparison(
    spark: SparkSession, location: str, *, stores: StorePair = StorePair()
) -> DataFrame:
    """Compare two stores on shared brands, weighted by observation count and excluding outliers."""
    return brands.weighted_prices(
        _build_tukey_fences(spark, location, stores).kept_summary(), stores
    )


def brand_availability_matrix(
    spark: SparkSession,
    location: str,
    *,
    stores: StorePair = StorePair(),
    output: str | None = None,
) -> DataFrame:
    """Tabulate which of two stores carry each brand of each staple, excluding outliers.

    The availability_classes table written to `output` holds the row count per class.
    """
    offers = _build_tukey_fences(spark, location, stores).kept_summary()
    with publishing(spark, output, "brand_availability_matrix") as draft:
        matrix = draft.write(
            "availability", brands.brand_availability(offers, stores)
        ).result()
        draft.write("availability_classes", brands.availability_classes(matrix, stores))
    return matrix


def unusual_item_prices(
    spark: SparkSession, location: str, *, count: int = 10
) -> DataFrame:
    """List the highest non-outlier prices per staple and store, with the mean and median price.

    This surfaces multipacks that pass the outlier check because they are a brand's only product.
    """
    keys = ["item_name", "store_name"]
    warehouse = Warehouse.open(spark, location)
    top_prices = TukeyFences(
        staples.get_single_pack_facts(warehouse), OFFER_KEYS
    ).highest_kept(keys, count)
    return staples.with_product_names(top_prices, warehouse).selectExpr(
        *keys,
        "rank_no",
        "price_id",
        "product_name",
        "brand",
        "price",
        "avg_price",
        "median_price",
    )


def _summarise_basket_offers(spark: SparkSession, location: str) -> DataFrame:
    facts = staples.get_basket_facts(
        Warehouse.open(spark, location), staples.BROAD, brands=True
    )
    return summarise(facts, OFFER_KEYS)


def _summarise_single_pack_offers(spark: SparkSession, location: str) -> DataFrame:
    return summarise(
        staples.get_single_pack_facts(Warehouse.open(spark, location)), OFFER_KEYS
    )


def _build_tukey_fences(
    spark: SparkSession, location: str, stores: StorePair | None = None
) -> TukeyFences:
    facts = staples.get_single_pack_facts(Warehouse.open(spark, location))
    return TukeyFences(facts.where(stores.either) if stores else facts, OFFER_KEYS)
