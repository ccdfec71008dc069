"""Compare store basket costs with the official consumer price index (CPI)."""

from pyspark.sql import DataFrame

from shelfgauge.functions.dates import month_start
from shelfgauge.functions.numbers import snap_to_zero, percent
from shelfgauge.functions.sql import exprs
from shelfgauge.operators.joins import lookup
from shelfgauge.operators.summaries import summarise


def monthly_item_prices(
    facts: DataFrame, items: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return the mean price and CPI value per store, month and item, with their base-month values.

    The base month is the store's first month. The CPI value is the latest positive value released
    for the item code and month.
    """
    latest_value = exprs("max_by(index_value, release_id) AS official_value")
    cpi = (
        releases.where("index_value > 0")
        .groupBy("item_code", "month_start")
        .agg(*latest_value)
    )
    facts_with_month = facts.selectExpr(
        "*", f"{month_start('price_date')} AS month_start"
    )
    monthly = summarise(facts_with_month, ["store_name", "month_start", "item_name"])
    monthly = lookup(
        monthly, items.select("item_name", "item_code"), ["item_name"], spread_by=None
    )
    monthly = lookup(
        monthly, cpi, cpi.columns[:2], "left", spread_by=None, bound=releases
    )
    window_spec = "PARTITION BY store_name, item_name"
    base_month_template = (
        f"max(IF(month_start = base_month, {{}}, NULL)) OVER ({window_spec})"
    )
    return monthly.selectExpr(
        "store_name",
        "month_start",
        "min(month_start) OVER (PARTITION BY store_name) AS base_month",
        "item_name",
        "item_code",
        "avg_price",
        "official_value",
    ).selectExpr(
        "*",
        f"{base_month_template.format('avg_price')} AS base_price",
        f"{base_month_template.format('official_value')} AS base_value",
    )


def basket_indices(monthly: DataFrame) -> DataFrame:
    """Compute the basket and official indices per store and month from `monthly_item_prices`.

    Only items with a price and a CPI value in both that month and the base month are included.
    """
    expected_cost = "sum(base_price * official_value / base_value)"
    return (
        monthly.where("official_value IS NOT NULL AND base_value IS NOT NULL")
        .groupBy("store_name", "month_start", "base_month")
        .agg(
            *exprs(
                "count(*) AS items_count",
                "sum(avg_price) AS basket_cost",
                "sum(base_price) AS base_cost",
                f"{percent('basket_cost', 'base_cost')} AS basket_index",
                f"{percent(expected_cost, 'sum(base_price)')} AS official_index",
            )
        )
        .selectExpr("*", f"{snap_to_zero('basket_index - official_index')} AS gap")
    )


def find_missing_official_values(monthly: DataFrame) -> DataFrame:
    """Return the store, item and month combinations that have prices but no CPI value."""
    missing = monthly.where("official_value IS NULL")
    is_base_month = "month_start = base_month AS is_base_month"
    return missing.selectExpr(
        "store_name", "item_name", "item_code", "month_start", is_base_month
    )
