"""Anomaly detection, product segmentation and forecasting for shelf prices."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.functions.numbers import float_sort_key
from shelfgauge.functions.sql import is_in
from shelfgauge.operators import forecasts, outliers, segments, staples
from shelfgauge.operators.baskets import ITEM_DAY_KEYS
from shelfgauge.operators.forecasts import BAND_COLUMNS, MIN_DATES, MODEL_COLUMNS
from shelfgauge.operators.isolation import IsolationForest
from shelfgauge.operators.joins import lookup
from shelfgauge.operators.observations import (
    FLAT_COLUMNS,
    Observations,
    estimate_fact_partitions,
    get_shelf_prices,
)
from shelfgauge.operators.outliers import Z_THRESHOLD
from shelfgauge.operators.ranking import top_n_per_group
from shelfgauge.operators.summaries import count_by_price, summarise
from shelfgauge.sources.scratch import materialize, temporary_tables
from shelfgauge.sources.snapshots import publishing
from shelfgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def zscore_anomalies(
    spark: SparkSession, location: str, *, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Flag prices more than `threshold` standard deviations from their product's mean."""
    prices = _load_shelf_prices(spark, location)
    return outliers.detect_z_score_anomalies(
        prices, prices.summary("product_name"), threshold
    )


def strongest_anomalies(
    spark: SparkSession,
    location: str,
    *,
    threshold: float = Z_THRESHOLD,
    count: int = 20,
) -> DataFrame:
    """Return the most extreme z-score anomalies, to prioritise manual review."""
    return outliers.get_top_anomalies(
        zscore_anomalies(spark, location, threshold=threshold), count
    )


def anomaly_report(
    spark: SparkSession,
    location: str,
    *,
    threshold: float = Z_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Summarise z-score anomalies by category and by store.

    Writes the anomalies and strongest_anomalies (top 20) tables to `output`.
    """
    with publishing(spark, output, "anomaly_report") as draft:
        anomalies = zscore_anomalies(spark, location, threshold=threshold)
        anomalies = draft.write("anomalies", anomalies).result()
        draft.write("strongest_anomalies", outliers.get_top_anomalies(anomalies))
    return outliers.summarise_anomalies(anomalies)


def isolation_forest_anomalies(
    spark: SparkSession, location: str, *, contamination: float = 0.05, seed: int = 42
) -> DataFrame:
    """Score each price with an isolation forest and flag the top `contamination` fraction."""
    facts = _load_shelf_prices(spark, location).rows("price_id", "price")
    with temporary_tables():
        counts = materialize(count_by_price(facts), "price-counts")
        return IsolationForest.grow(counts, contamination, seed).scored(facts)


@temporary_tables()
def isolation_anomaly_report(
    spark: SparkSession,
    location: str,
    *,
    contamination: float = 0.05,
    seed: int = 42,
    output: str | None = None,
) -> DataFrame:
    """Return all isolation forest anomalies with counts by category and store.

    Each row has its z-score within its product, the anomaly counts for its category and store, and
    a top_rank if it is among the 20 most extreme. Writes the anomalies, by_category, by_store and
    strongest_anomalies tables to `output`.
    """
    _check_range("contamination", contamination, 0.01, 0.2)
    prices = _load_shelf_prices(spark, location)
    products, counts = prices.stored_summaries(["product_name"], ["price"])
    forest = IsolationForest.grow(
        counts.select("price", "observations"), contamination, seed
    )
    with publishing(spark, output, "isolation_anomaly_report") as draft:
        anomalies = outliers.detect_isolation_anomalies(prices, products, forest)
        anomalies = draft.write("anomalies", anomalies).result()
        draft.write("strongest_anomalies", outliers.get_top_anomalies(anomalies))
        for group in ("category", "store"):
            totals = anomalies.groupBy(f"{group}_name").count()
            draft.write(
                f"by_{group}", totals.withColumnRenamed("count", f"{group}_anomalies")
            )
    for group in ("category", "store"):
        anomalies = lookup(
            anomalies,
            draft.read(f"by_{group}"),
            [f"{group}_name"],
            spread_by="price_id",
        )
    ranks = draft.read("strongest_anomalies").selectExpr(
        "price_id", "rank_no AS top_rank"
    )
    return lookup(anomalies, ranks, ["price_id"], "left", spread_by=None).selectExpr(
        *FLAT_COLUMNS,
        "avg_price",
        "z_score",
        "category_anomalies",
        "store_anomalies",
        "top_rank",
    )


def product_price_features(spark: SparkSession, location: str) -> DataFrame:
    """Compute each product's clustering features: price level and variability."""
    partial_aggs = _load_shelf_prices(spark, location).parts(
        "product_name", "category_name", extremes=["first_id"]
    )
    return segments.build_feature_table(partial_aggs)


def product_segments(
    spark: SparkSession, location: str, *, clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Cluster all products by k-means on their standardised price level and variability."""
    products = _load_shelf_prices(spark, location).summary("product_name")
    return segments.cluster_products(segments.with_features(products), clusters, seed)


def segment_profiles(
    spark: SparkSession, location: str, *, clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Profile each product segment and label it by price tier and stability."""
    return segments.profile_clusters(
        product_segments(spark, location, clusters=clusters, seed=seed)
    )


def segment_top_products(
    spark: SparkSession,
    location: str,
    *,
    clusters: int = 4,
    seed: int = 42,
    count: int = 20,
) -> DataFrame:
    """List the most expensive products in each segment, to help interpret the segments."""
    members = product_segments(spark, location, clusters=clusters, seed=seed)
    order = f"{float_sort_key('price_mean')} DESC, product_name"
    return top_n_per_group(members, ["cluster_no"], count, order)


def segment_members(
    spark: SparkSession,
    location: str,
    *,
    clusters: int = 4,
    cluster: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """List the products in one or all segments with their category, most expensive first."""
    _check_range("clusters", clusters, 2, 8)
    _check_range("cluster", cluster or 0, 0, clusters - 1)
    features = product_price_features(spark, location)
    return segments.get_cluster_members(
        segments.cluster_products(features, clusters, seed), cluster
    )


def product_price_forecast(
    spark: SparkSession, location: str, *, horizon: int = 30
) -> DataFrame:
    """Forecast the price of every product observed on at least ten dates.

    Forecasts include trend, weekly seasonality and an error band. Each row includes its
    Holt-Winters model, so a forecast can be audited or extended.
    """
    predictions = forecasts.daily_forecasts(
        _fit_product_models(spark, location), horizon
    )
    return predictions.selectExpr("product_name", *BAND_COLUMNS, *MODEL_COLUMNS)


def product_price_outlook(
    spark: SparkSession, location: str, *, product: str | None = None, horizon: int = 30
) -> DataFrame:
    """Summarise the forecast for one or all products relative to their last observed week.

    Only products observed on at least ten dates are included.
    """
    _check_range("horizon", horizon, 7, 90)
    if product is None:
        return forecasts.summarize_forecasts(
            _fit_product_models(spark, location), ["product_name"], horizon
        )
    product_prices = _load_shelf_prices(spark, location).where_product(
        is_in("product_name", [product])
    )
    daily = product_prices.summary("product_name", "price_date")
    model = materialize(forecasts.fit_models(daily, ["product_name"]), "model")
    if model.isEmpty():
        log.warning(
            "%r has too few dates for a forecast; it needs %d", product, MIN_DATES
        )
    return forecasts.summarize_forecasts(model, ["product_name"], horizon)


def category_price_outlook(
    spark: SparkSession, location: str, *, horizon: int = 30, output: str | None = None
) -> DataFrame:
    """Forecast each category's mean price and summarise the change from its last observed week.

    Writes the models and daily_forecasts (with error bands) tables to `output`.
    """
    daily = _load_shelf_prices(spark, location).summary("category_name", "price_date")
    with publishing(spark, output, "category_price_outlook") as draft:
        models = draft.write(
            "models", forecasts.fit_models(daily, ["category_name"])
        ).result()
        predictions = forecasts.daily_forecasts(models, horizon)
        draft.write(
            "daily_forecasts", predictions.selectExpr("category_name", *BAND_COLUMNS)
        )
    return forecasts.summarize_forecasts(models, ["category_name"], horizon)


def category_forecast_backtest(
    spark: SparkSession, location: str, *, horizon: int = 14
) -> DataFrame:
    """Backtest each category's forecast, using its most recent days as a holdout set.

    A forecast is worth showing if it beats the naive baseline (forecast_error < naive_error).
    """
    daily = _load_shelf_prices(spark, location).summary("category_name", "price_date")
    return forecasts.backtest(
        materialize(daily, "category-days"), ["category_name"], horizon
    )


def item_store_forecast(
    spark: SparkSession, location: str, *, horizon: int = 14
) -> DataFrame:
    """Forecast each staple's price at every store that has offered it on at least 14 dates."""
    facts = staples.get_basket_facts(Warehouse.open(spark, location), staples.BROAD)
    return forecasts.item_forecasts(summarise(facts, ITEM_DAY_KEYS), horizon)


def _fit_product_models(spark: SparkSession, location: str) -> DataFrame:
    prices = get_shelf_prices(Warehouse.open_for_shuffle(spark, location))
    fit = partial(
        forecasts.fit_models, tasks=estimate_fact_partitions(prices.warehouse)
    )
    return prices.map_product_series(fit)


def _check_range(name: str, value: float, lowest: float, highest: float) -> None:
    if not lowest <= value <= highest:
        raise ValueError(f"{name} must be from {lowest} to {highest}, not {value}")


def _load_shelf_prices(spark: SparkSession, location: str) -> Observations:
    return get_shelf_prices(Warehouse.open(spark, location))
