"""Price trend reports. All means give equal weight to each observation rather than each day."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.functions.dates import calendar_attributes, week_start
from shelfgauge.functions.numbers import snap_to_zero, percent
from shelfgauge.functions.sql import literal
from shelfgauge.operators import series, views
from shelfgauge.operators.observations import get_shelf_prices, summarise_by_store_day
from shelfgauge.operators.summaries import PRICE_STAT_COLUMNS, merge
from shelfgauge.sources.scratch import materialize, coalesce_if_tiny
from shelfgauge.sources.warehouse import Warehouse


def recent_daily_prices(
    spark: SparkSession, location: str, *, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Summarise each store's daily prices from `days` days before `as_of` through `as_of`.

    `as_of` defaults to the warehouse's latest date rather than today, so results are reproducible.
    """
    warehouse = Warehouse.open(spark, location)
    end_date_expr = literal(as_of) if as_of else "max(price_date) OVER ()"
    dates_with_age = coalesce_if_tiny(warehouse["dim_dates"]).selectExpr(
        "*", f"datediff({end_date_expr}, price_date) AS age"
    )
    recent_dates = dates_with_age.where(f"age BETWEEN 0 AND {literal(days)}")
    return views.daily_store_prices(warehouse.on_dates(recent_dates))


def monthly_store_prices(spark: SparkSession, location: str) -> DataFrame:
    """Summarise each store's prices and observation counts by calendar month."""
    month_keys = ("year_no", "month_no", "month_name")
    attributes = calendar_attributes("price_date")
    daily_prices = summarise_by_store_day(Warehouse.open(spark, location)).selectExpr(
        f"* EXCEPT ({', '.join(month_keys)})",
        *(f"{attributes[name]} AS {name}" for name in month_keys),
    )
    return merge(daily_prices, [*month_keys, "store_name"]).selectExpr(
        *month_keys, "store_name", *PRICE_STAT_COLUMNS
    )


def week_over_week_growth(spark: SparkSession, location: str) -> DataFrame:
    """Compare each store's weekly mean price against its most recent prior week with data.

    Weeks are keyed by their Monday, so they neither merge across years nor split at New Year.
    """
    daily_prices = summarise_by_store_day(Warehouse.open(spark, location))
    daily_prices = daily_prices.selectExpr(
        "*", f"{week_start('price_date')} AS week_start"
    )
    weekly_prices = merge(daily_prices, ["store_name", "week_start"]).selectExpr(
        "store_name",
        "week_start",
        "avg_price AS current_avg",
        "lag(avg_price) OVER (PARTITION BY store_name ORDER BY week_start) AS previous_avg",
    )
    pct_change = snap_to_zero(percent("current_avg - previous_avg", "previous_avg"))
    return weekly_prices.where("previous_avg IS NOT NULL").selectExpr(
        "*", f"{pct_change} AS pct_change"
    )


def weekday_price_pattern(spark: SparkSession, location: str) -> DataFrame:
    """Summarise each store's prices by day of week and by 'Weekend' versus 'Weekday'."""
    day_group_expr = """explode(array(date_format(price_date, 'EEEE'),
                              IF(weekday(price_date) >= 5, 'Weekend', 'Weekday'))) AS day_group"""
    daily_prices = summarise_by_store_day(Warehouse.open(spark, location)).selectExpr(
        "*", day_group_expr
    )
    keys = ("store_name", "day_group")
    return merge(daily_prices, keys).selectExpr(*keys, *PRICE_STAT_COLUMNS)


def store_price_series(spark: SparkSession, location: str) -> DataFrame:
    """Build each store's mean shelf price series at daily, weekly and monthly grain."""
    return series.roll_up_time_grains(
        _summarise_daily_prices(spark, location, "store_name"), "store_name"
    )


def top_category_series(
    spark: SparkSession, location: str, *, count: int = 5
) -> DataFrame:
    """Build daily, weekly and monthly mean shelf price series for the most observed categories."""
    daily_prices = materialize(
        _summarise_daily_prices(spark, location, "category_name"), "category-days"
    )
    return series.get_top_category_series(daily_prices, count)


def daily_series_fill(
    spark: SparkSession, location: str, *, min_dates: int = 10
) -> DataFrame:
    """Forward-fill the daily price series of each product observed on at least `min_dates` dates.

    Missing days within a product's date range take the previous day's price and set `is_filled`.
    """
    prices = get_shelf_prices(Warehouse.open_for_shuffle(spark, location))
    return prices.map_product_series(partial(series.gapless, min_dates=min_dates))


def seasonal_decomposition(spark: SparkSession, location: str) -> DataFrame:
    """Decompose each store's daily shelf price level into trend, weekly seasonality and residual."""
    return series.decompose_series(
        _summarise_daily_prices(spark, location, "store_name"), ["store_name"]
    )


def _summarise_daily_prices(spark: SparkSession, location: str, key: str) -> DataFrame:
    return get_shelf_prices(Warehouse.open(spark, location)).summary(key, "price_date")
