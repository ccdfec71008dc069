"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest

from shelfgauge.plans import (
    baskets,
    brands,
    models,
    products,
    sql_reports,
    stores,
    trends,
)
from tests.helpers import physical_plan, plans_for_huge_tables


@pytest.fixture
def plan_of(spark, medium_tables, settings):
    def explain_query(query) -> str:
        with settings({"spark.sql.maxMetadataStringLength": "2000"}):
            return physical_plan(query(spark, medium_tables))

    return explain_query


def get_fact_scan(plan: str) -> str:
    """Return the plan's FileScan line for the fact table, requiring exactly one such scan."""
    (scan,) = re.findall(r"FileScan.*fact_prices.*", plan)
    return scan


def test_price_and_date_filters_are_pushed_down_to_fact_scan(plan_of):
    pushed_filters = get_fact_scan(plan_of(products.filtered_prices)).split(
        "PushedFilters"
    )[1]
    assert (
        "LessThanOrEqual(price,1000.0)" in pushed_filters
        and "GreaterThanOrEqual(date_id," in pushed_filters
    )
    assert "GreaterThanOrEqual(date_id," in get_fact_scan(
        plan_of(trends.recent_daily_prices)
    )


def test_summaries_prune_unused_columns(plan_of):
    scan = get_fact_scan(plan_of(trends.monthly_store_prices))
    assert scan.endswith("struct<date_id:bigint,store_id:bigint,price:double>")


def test_small_catalogue_star_join_avoids_shuffle(plan_of):
    plan = plan_of(sql_reports.price_details)
    assert plan.count("BroadcastHashJoin") == 4 and "hashpartitioning" not in plan


def test_large_catalogue_row_level_join_is_salted(plan_of, as_if_huge):
    plan = plan_of(sql_reports.price_details)
    assert re.search(r"SortMergeJoin \[product_id#\w+, salt#", plan)
    assert plan.count("BroadcastHashJoin") == 3


@pytest.mark.parametrize(
    "query", [sql_reports.product_store_prices, stores.store_side_by_side]
)
def test_facts_are_aggregated_before_large_catalogue_join(plan_of, as_if_huge, query):
    plan = plan_of(query)
    join_index = plan.index("SortMergeJoin [product_id")
    assert (
        join_index
        < plan.index("HashAggregate(keys=[product_id")
        < plan.index(get_fact_scan(plan))
    )


@pytest.mark.parametrize(
    "query",
    [
        baskets.basket_cheaper_days,
        brands.common_brand_comparison,
        trends.store_price_series,
    ],
)
def test_multi_step_queries_scan_facts_once_without_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert get_fact_scan(plan) and "Python" not in plan


def test_large_catalogue_forecast_shuffles_facts_once(spark, small_tables, settings):
    with (
        plans_for_huge_tables(spark, always_broadcast_bytes=0),
        settings({"spark.sql.adaptive.enabled": "false"}),
    ):
        plan = physical_plan(models.product_price_forecast(spark, small_tables))
    exchanges = re.findall(
        r"- (\w*Exchange).* hashpartitioning\(product_id.*REPARTITION_BY_COL", plan
    )
    assert exchanges == ["Exchange", "ReusedExchange"]


def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(brands.unusual_item_prices))


def test_preview_joins_only_candidate_rows(plan_of, as_if_huge):
    plan = plan_of(sql_reports.price_details_preview)
    assert "fact_prices" not in plan and "hashpartitioning" not in plan
