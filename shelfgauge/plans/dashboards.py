"""Jobs that refresh the price and basket dashboard tables.

Each refresh publishes all of a dashboard's tables to `output` atomically, so its panels are always
consistent. Any tool that reads Parquet can be used for visualisation.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.concurrency import run_concurrently
from shelfgauge.functions.sql import literal, is_in
from shelfgauge.operators import (
    baskets,
    brands,
    cleaning,
    distributions,
    forecasts,
    market,
    outliers,
    segments,
    series,
    staples,
    verdict,
)
from shelfgauge.operators.baskets import ITEM_DAY_KEYS
from shelfgauge.operators.brands import OFFER_KEYS
from shelfgauge.operators.dimensions import IdBlock
from shelfgauge.operators.filters import BasketFilter, PriceFilter
from shelfgauge.operators.isolation import IsolationForest
from shelfgauge.operators.observations import Observations, get_shelf_prices
from shelfgauge.operators.ranking import union_with_label
from shelfgauge.operators.significance import StorePair
from shelfgauge.operators.summaries import PRICE_STAT_COLUMNS, merge, stored_summaries
from shelfgauge.operators.views import LISTING_KEYS
from shelfgauge.sources.master_files import read_master_file
from shelfgauge.sources.scratch import materialize, temporary_tables
from shelfgauge.sources.snapshots import Draft, publishing
from shelfgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default filter for `basket_dashboard_panels`.
WINTER_WITHOUT_TEA = BasketFilter(
    date(2025, 12, 1), date(2026, 2, 15), without=["Tea Leaves 250g"]
)


class NoDataError(RuntimeError):
    """Raised when a dashboard has no input data. Previously published tables are left unchanged."""


@dataclass(frozen=True)
class ForecastOptions:
    """Price dashboard forecast options for a category or product (default: the first category)."""

    category: str | None = None
    product: str | None = None
    horizon: int = 30

    def __post_init__(self):
        if self.category is not None and self.product is not None:
            raise ValueError("forecast either a category or a product")


@dataclass(frozen=True)
class AnomalyOptions:
    """Anomaly detection options: 'zscore' uses `threshold`, 'isolation' uses `contamination`."""

    method: str = "zscore"
    threshold: float = outliers.Z_THRESHOLD
    contamination: float = 0.05
    seed: int = 42

    def __post_init__(self):
        if self.method not in ("zscore", "isolation"):
            raise ValueError(
                f"anomalies are found by zscore or isolation, not {self.method}"
            )


@dataclass(frozen=True)
class TrendOptions:
    """Item and store for the basket dashboard's trend. None selects the first by name."""

    item: str | None = None
    store: str | None = None
    horizon: int = 14


@temporary_tables()
def price_dashboard_refresh(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    filters: PriceFilter = PriceFilter(),
    stores: StorePair = StorePair(),
    master_file: str | None = None,
    forecast: ForecastOptions = ForecastOptions(),
    anomalies: AnomalyOptions = AnomalyOptions(),
    clusters: int = 4,
) -> DataFrame:
    """Refresh the general price dashboard and return its headline KPIs.

    `filters` applies to every table. Falls back to the CSV `master_file` if the warehouse is
    missing or has no shelf prices. The facts are never materialised and are scanned three times:
    once each for the summaries, the store correlation and the anomalies.
    """
    prices = filters.apply(
        _load_dashboard_prices(spark, location, filters, master_file)
    )
    is_chosen = (
        "false"
        if forecast.product is None
        else is_in("product_name", [forecast.product])
    )
    days, listings, counts = prices.with_product_columns(
        f"{is_chosen} AS is_chosen"
    ).stored_summaries(
        ["price_date", "store_name", "category_name", "is_chosen"],
        LISTING_KEYS,
        ["store_name", "price"],
        extremes=["first_id", "first_date", "last_date"],
    )
    counts = counts.select("store_name", "price", "observations")
    # Only master file rows can have a null product name.
    named_listings = listings.where("product_name IS NOT NULL")
    products = merge(named_listings, ["product_name"])
    with publishing(spark, output, "price_dashboard") as draft:
        headline = draft.write("headline", market.compute_kpis(listings))
        run_concurrently(
            spark,
            lambda: _write_segments(draft, named_listings, clusters),
            lambda: _write_trends(draft, days),
            lambda: _write_comparisons(draft, prices, named_listings, days, stores),
            lambda: _write_anomalies(draft, prices, products, counts, anomalies),
            lambda: _write_distributions(draft, products, counts),
            lambda: _write_forecast(draft, days, forecast),
        )
    return headline.result()


@temporary_tables()
def basket_dashboard_refresh(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    items: Sequence[str] = (),
    stores: StorePair = StorePair(),
    trend: TrendOptions = TrendOptions(),
    window: int = 7,
) -> DataFrame:
    """Refresh the basket and brand dashboard and return its overview per store.

    The date range and `items` filter every table; an empty `items` selects all items. Trends are
    smoothed over `window` collection days.
    """
    warehouse = Warehouse.open(spark, location)
    if not warehouse.exists():
        raise NoDataError(f"there is no warehouse at {location}")
    warehouse = BasketFilter(first_date, last_date, items).prune(warehouse)
    item_days, offers, products = stored_summaries(
        staples.get_basket_facts(warehouse, staples.BROAD, brands=True, names=True),
        ITEM_DAY_KEYS,
        OFFER_KEYS,
        ["store_name", "product_name"],
    )
    if item_days.isEmpty():
        raise NoDataError(
            f"no price at {location} matches a chosen basket item and date"
        )

    costs = baskets.daily_costs(item_days)
    with publishing(spark, output, "basket_dashboard") as draft:
        draft.write(
            "basket_definition",
            baskets.summarize_basket_items(warehouse["basket_items"], item_days),
        )
        run_concurrently(
            spark,
            lambda: _write_verdict(draft, costs, offers, stores),
            lambda: _write_item_trend(draft, item_days, trend, window),
            lambda: _write_costs(draft, costs, window),
            lambda: _write_brands(draft, offers, stores),
            lambda: _write_panels(draft, costs, offers, stores),
            lambda: draft.write(
                "headline", baskets.summarize_coverage(item_days, offers)
            ),
            lambda: draft.write(
                "overview", baskets.store_overview(costs, offers, products)
            ),
        )
    return draft.read("overview")


@temporary_tables()
def basket_dashboard_panels(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    filters: BasketFilter = WINTER_WITHOUT_TEA,
    stores: StorePair = StorePair(),
) -> DataFrame:
    """Refresh only five of the basket dashboard's panels and return their metrics.

    Writes ttest, cost_histogram, item_prices, brand_counts and availability to `output`. Each
    returned row holds one metric of one panel, with nulls in the key columns that do not apply.
    """
    warehouse = filters.prune(Warehouse.open(spark, location))
    facts = staples.get_basket_facts(warehouse, staples.BROAD, brands=True)
    item_days, offers = stored_summaries(facts, ITEM_DAY_KEYS, OFFER_KEYS)
    with publishing(spark, output, "basket_dashboard_panels") as draft:
        _write_panels(draft, baskets.daily_costs(item_days), offers, stores)

    def unpivot_panel(panel: str, *metrics: str) -> DataFrame:
        table = draft.read(panel)
        key_exprs = (
            c if c in table.columns else f"string(NULL) AS {c}" for c in OFFER_KEYS[:2]
        )
        stack_expr = (
            f"stack({len(metrics)}, {', '.join(metrics)}) AS (metric, metric_value)"
        )
        return table.selectExpr(*key_exprs, stack_expr)

    panel_metrics = {
        "item_prices": ["'avg_price', avg_price"],
        "brand_counts": ["'brands', double(brands)"],
        "cost_histogram": ["concat('bin_', bin_no), double(days)"],
        "availability": ["availability, double(brands)"],
        "ttest": ["'t_stat', t_stat", "'p_value', p_value"],
    }
    return union_with_label(
        "panel",
        **{
            panel: unpivot_panel(panel, *metrics)
            for panel, metrics in panel_metrics.items()
        },
    )


def _load_dashboard_prices(
    spark: SparkSession, location: str, filters: PriceFilter, master_file: str | None
) -> Observations:
    warehouse = Warehouse.open(spark, location)
    if warehouse.exists() and not get_shelf_prices(warehouse).is_empty():
        return get_shelf_prices(filters.prune(warehouse))
    if master_file:
        log.warning("no prices in a warehouse at %s; using %s", location, master_file)
        df = cleaning.select_plain_prices(read_master_file(spark, master_file))
        df = df.dropna(subset=["price_date", "store_name"])
        df = materialize(
            df.selectExpr(f"{IdBlock().next_id} AS price_id", "*"), "master-rows"
        )
        if not df.isEmpty():
            return Observations(df)
    raise NoDataError(
        f"neither a warehouse at {location} nor a master file has any prices"
    )


def _write_trends(draft: Draft, days: DataFrame) -> None:
    categorised = days.where("category_name IS NOT NULL")
    store_daily = merge(days, ["store_name", "price_date"])
    draft.write("store_series", series.roll_up_time_grains(days, "store_name"))
    draft.write("category_series", series.get_top_category_series(categorised))
    draft.write(
        "seasonal_decomposition", series.decompose_series(store_daily, ["store_name"])
    )
    draft.write(
        "category_leaders",
        market.category_leaders(merge(categorised, ["category_name"])),
    )


def _write_comparisons(
    draft: Draft,
    prices: Observations,
    listings: DataFrame,
    days: DataFrame,
    stores: StorePair,
) -> None:
    categorised = listings.where("category_name IS NOT NULL")
    draft.write("store_tests", market.run_price_t_tests(days, stores))
    draft.write("category_comparison", market.category_comparison(categorised, stores))
    draft.write("product_gaps", market.product_gaps(listings, stores))
    draft.write("store_correlation", market.store_correlation(prices, listings))


def _write_anomalies(
    draft: Draft,
    prices: Observations,
    products: DataFrame,
    counts: DataFrame,
    how: AnomalyOptions,
) -> None:
    if how.method == "isolation":
        forest = IsolationForest.grow(counts, how.contamination, how.seed)
        anomalies = outliers.detect_isolation_anomalies(prices, products, forest)
    else:
        anomalies = outliers.detect_z_score_anomalies(prices, products, how.threshold)
    anomalies = draft.write("anomalies", anomalies).result()
    draft.write("anomaly_report", outliers.summarise_anomalies(anomalies))
    draft.write("strongest_anomalies", outliers.get_top_anomalies(anomalies))


def _write_distributions(draft: Draft, products: DataFrame, counts: DataFrame) -> None:
    draft.write("volatility", market.rank_by_price_variation(products))
    draft.write("store_profile", distributions.store_profile(counts))
    draft.write("price_histogram", distributions.histogram(counts, bins=50))


def _write_segments(draft: Draft, listings: DataFrame, clusters: int) -> None:
    members = segments.cluster_products(
        segments.build_feature_table(listings), clusters
    )
    draft.write("product_segments", members)
    draft.write("segment_profiles", segments.profile_clusters(members))


def _write_forecast(draft: Draft, days: DataFrame, options: ForecastOptions) -> None:
    if options.product is None:
        name_expr = "category_name"
        days = _filter_by_selection(days, category_name=options.category)
    else:
        name_expr = literal(options.product)
        days = days.where("is_chosen")
    daily = merge(
        days.selectExpr("*", f"{name_expr} AS series_name"),
        ["series_name", "price_date"],
    )
    model = materialize(forecasts.fit_models(daily, ["series_name"]), "model")
    predictions = forecasts.daily_forecasts(model, options.horizon)
    draft.write(
        "forecast",
        predictions.selectExpr("series_name", "current_avg", *forecasts.BAND_COLUMNS),
    )
    draft.write(
        "forecast_summary",
        forecasts.summarize_forecasts(model, ["series_name"], options.horizon),
    )
    if model.isEmpty():
        log.warning(
            "%s has too few dates for a forecast; it needs %d",
            options,
            forecasts.MIN_DATES,
        )


def _write_panels(
    draft: Draft, costs: DataFrame, offers: DataFrame, stores: StorePair
) -> None:
    item_prices = merge(offers, ["item_name", "store_name"])
    draft.write("ttest", baskets.cost_test(costs, stores))
    draft.write("cost_histogram", baskets.cost_histogram(costs, bins=20))
    draft.write(
        "item_prices",
        item_prices.selectExpr("item_name", "store_name", *PRICE_STAT_COLUMNS),
    )
    draft.write("brand_counts", brands.variety(offers))
    availability = brands.brand_availability(offers, stores)
    draft.write("availability", brands.availability_classes(availability, stores))


def _write_costs(draft: Draft, costs: DataFrame, window: int) -> None:
    draft.write("daily_costs", costs)
    draft.write("cost_statistics", baskets.cost_statistics(costs))
    draft.write("cost_trend", baskets.cost_trend(costs, window))


def _write_brands(draft: Draft, offers: DataFrame, stores: StorePair) -> None:
    draft.write("brand_overlap", brands.overlap(offers, stores))
    draft.write("top_brands", brands.top_brands(offers))


def _write_verdict(
    draft: Draft, costs: DataFrame, offers: DataFrame, stores: StorePair
) -> None:
    comparison = brands.common_brand_prices(offers, stores)
    comparison = draft.write("common_brand_comparison", comparison).result()
    verdict_df = verdict.compute_verdict(costs, comparison, stores)
    draft.write("verdict", verdict_df)
    draft.write(
        "recommendations", verdict.build_recommendations(verdict_df, comparison, stores)
    )


def _write_item_trend(
    draft: Draft, item_days: DataFrame, options: TrendOptions, window: int
) -> None:
    daily = _filter_by_selection(
        item_days, item_name=options.item, store_name=options.store
    )
    draft.write("item_forecast", forecasts.item_forecasts(daily, options.horizon))
    draft.write("item_trend", baskets.item_trend(daily, window))


def _filter_by_selection(df: DataFrame, **selections: str | None) -> DataFrame:
    """Filter to the selected value in each column. None selects the first value in sort order."""
    for column, value in selections.items():
        df = df.where(
            f"{column} IS NOT NULL" if value is None else is_in(column, [value])
        )
    columns = list(selections)
    return df.join(df.select(columns).orderBy(columns).limit(1), columns, "left_semi")
