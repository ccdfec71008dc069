"""Data quality checks for a loaded warehouse. Violations are reported, never raised."""

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.functions.sql import exprs
from shelfgauge.operators.joins import lookup
from shelfgauge.operators.observations import (
    get_all_prices,
    sum_by_product,
    summarise_by_store_day,
)
from shelfgauge.sources.warehouse import Warehouse


def incomplete_products(spark: SparkSession, location: str) -> DataFrame:
    """List observed product names missing a category, unit or quantity, with affected fact counts.

    These products are excluded from category reports or cannot be matched to a basket item.
    """
    attributes = {"category": "category_name", "unit": "unit", "quantity": "quantity"}
    flagged_prices = get_all_prices(
        Warehouse.open(spark, location)
    ).with_product_columns(
        *(f"{column} IS NULL AS no_{name}" for name, column in attributes.items())
    )
    partial_aggs = flagged_prices.parts(
        "product_name", *(f"no_{name}" for name in attributes)
    )
    missing_count_exprs = (
        f"sum(IF(no_{name}, observations, 0)) AS missing_{name}" for name in attributes
    )
    return (
        partial_aggs.groupBy("product_name")
        .agg(*exprs("sum(observations) AS observations", *missing_count_exprs))
        .where("missing_category + missing_unit + missing_quantity > 0")
    )


def date_coverage_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Count the days without prices per store; the null-store row covers the date dimension."""
    warehouse = Warehouse.open(spark, location)
    calendar = warehouse["dim_dates"].selectExpr(
        "string(NULL) AS store_name", "price_date"
    )
    store_dates = (
        summarise_by_store_day(warehouse)
        .selectExpr("store_name", "price_date")
        .unionByName(calendar)
    )
    return store_dates.groupBy("store_name").agg(
        *exprs(
            "min(price_date) AS first_date",
            "max(price_date) AS last_date",
            "datediff(last_date, first_date) + 1L AS expected_days",
            "count(DISTINCT price_date) AS actual_days",
            "expected_days - actual_days AS missing_days",
        )
    )


def warehouse_integrity_check(spark: SparkSession, location: str) -> DataFrame:
    """Count orphaned foreign keys, duplicate names and observations, and non-positive prices.

    Parquet does not enforce keys, so this replaces database constraints. The facts are shuffled
    once, and their foreign keys are checked only after duplicates have been aggregated.
    """
    warehouse = Warehouse.open_for_shuffle(spark, location)

    def with_match_flag(
        df: DataFrame, dimension: str, join_key: str, spread_by: str | None
    ) -> DataFrame:
        dimension_keys = warehouse[dimension].selectExpr(
            join_key, f"true AS has_{join_key}"
        )
        return lookup(df, dimension_keys, [join_key], "left", spread_by=spread_by)

    def orphan_count_expr(key: str) -> str:
        return f"sum(IF(has_{key}, 0, facts))"

    measures = {"facts": "1L", "not_positive": "IF(price <= 0, 1L, 0L)"}
    product_counts = sum_by_product(
        warehouse, warehouse["fact_prices"], ["date_id", "store_id"], **measures
    )
    product_counts = with_match_flag(
        product_counts, "dim_products", "product_id", spread_by=None
    )
    daily_counts = product_counts.groupBy("date_id", "store_id", "has_product_id").agg(
        *exprs("count(*) AS cells", *(f"sum({name}) AS {name}" for name in measures))
    )
    daily_counts = with_match_flag(daily_counts, "dim_dates", "date_id", spread_by=None)
    fact_checks = with_match_flag(
        daily_counts, "dim_stores", "store_id", spread_by=None
    ).selectExpr(
        f"{orphan_count_expr('date_id')} AS unknown_date",
        f"{orphan_count_expr('store_id')} AS unknown_store",
        f"{orphan_count_expr('product_id')} AS unknown_product",
        "sum(facts - cells) AS repeated_observation",
        "sum(not_positive) AS price_not_positive",
    )
    product_checks = with_match_flag(
        warehouse["dim_products"], "dim_categories", "category_id", "product_id"
    )
    product_checks = product_checks.selectExpr(
        "count(category_id) - count(has_category_id) AS unknown_category",
        "count(product_name) - count(DISTINCT product_name) AS repeated_product_name",
    )
    category_checks = warehouse["dim_categories"].selectExpr(
        "count(category_name) - count(DISTINCT category_name) AS repeated_category_name"
    )
    fact_checks, product_checks, category_checks = (
        checks.unpivot([], None, "check_name", "violations")
        for checks in (fact_checks, product_checks, category_checks)
    )
    return fact_checks.union(product_checks).union(category_checks).fillna(0)
