"""Tests for shuffles in the denormalized export when the catalogue is too large to broadcast."""

import re

import pytest

from shelfgauge.plans import sql_reports
from tests.helpers import assert_matches_plain_sql, physical_plan, write_table
from tests.samples import sample_date

pytestmark = pytest.mark.usefixtures("as_if_huge")


def test_facts_are_shuffled_once_without_date_attributes(spark, medium_tables, capsys):
    sql_reports.price_details(spark, medium_tables).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    (fact_columns,) = (
        re.findall(r"(\w+)#", columns)
        for columns in shuffle_inputs
        if "price_id" in columns
    )
    assert (
        sorted(fact_columns)
        == "date_id price price_id product_id salt source_file store_name".split()
    )


def test_sql_date_filter_is_applied_before_shuffle(spark, medium_tables):
    sql = "SELECT * FROM price_details WHERE is_weekend"
    plan = physical_plan(sql_reports.adhoc_warehouse_sql(spark, medium_tables, sql=sql))
    assert plan.index("hashpartitioning(product_id") < plan.index(
        "BroadcastHashJoin [date_id"
    )


def test_join_matches_plain_sql_for_null_unmatched_and_duplicate_keys(spark, tmp_path):
    keys = (1, 2, 2, None)
    write_table(
        tmp_path,
        "dim_dates",
        [{"date_id": key, "price_date": sample_date(key or 0)} for key in keys],
    )
    write_table(
        tmp_path,
        "dim_stores",
        [{"store_id": key, "store_name": f"S{key}"} for key in keys],
    )
    write_table(
        tmp_path, "dim_categories", [{"category_id": 1, "category_name": "Food"}]
    )
    write_table(
        tmp_path,
        "dim_products",
        [{"product_id": key, "category_id": key} for key in keys],
    )
    foreign_keys = [
        (d, s, p) for d in (*keys, 9) for s in (*keys, 9) for p in (*keys, 9)
    ]
    facts = [
        {
            "price_id": i // 2,
            "date_id": d,
            "store_id": s,
            "product_id": p,
            "price": i - 5.0,
        }
        for i, (d, s, p) in enumerate(foreign_keys)
    ]
    write_table(tmp_path, "fact_prices", facts)
    details_df = sql_reports.price_details(spark, str(tmp_path))
    assert details_df.count() == 125
    assert_matches_plain_sql(details_df, "price_details", tmp_path)
