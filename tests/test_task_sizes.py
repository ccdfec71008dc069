"""Tests that partitioning is driven by fact table size, not the session's partition count."""

import re
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from shelfgauge.operators import joins, observations
from shelfgauge.plans import models, quality, sql_reports, trends
from shelfgauge.sources import warehouse
from shelfgauge.sources.storage import estimated_bytes
from shelfgauge.sources.warehouse import Warehouse
from tests.helpers import (
    assert_matches_plain_sql,
    assert_same_rows,
    physical_plan,
    plans_for_huge_tables,
    write_table,
)
from tests.samples import sample_date

TASK_COUNT = 16


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    """Tables with skew (product 0 has a third of the facts), duplicate product names and date gaps."""
    folder = tmp_path_factory.mktemp("prices")
    write_table(folder, "dim_stores", [{"store_id": 1, "store_name": "StoreA"}])
    write_table(folder, "dim_categories", [{"category_id": 1, "category_name": "Food"}])
    write_table(
        folder,
        "dim_dates",
        [{"date_id": n, "price_date": sample_date(n)} for n in range(14)],
    )
    products = [
        {"product_id": n, "product_name": f"item {n % 390}", "category_id": 1}
        for n in range(400)
    ]
    write_table(folder, "dim_products", products)
    product_dates = [
        (p, d) for p in [*range(402), *[0] * 200] for d in range(14) if (p + d) % 7
    ]
    facts = [
        {
            "price_id": n,
            "date_id": d,
            "store_id": 1,
            "product_id": p,
            "price": float(n * n % 997),
        }
        for n, (p, d) in enumerate(product_dates)
    ]
    write_table(folder, "fact_prices", facts)
    return str(folder)


@pytest.fixture
def outgrown(spark, location, settings, monkeypatch):
    """A session with two shuffle partitions, where the fact table needs about `TASK_COUNT`."""
    fact_bytes = estimated_bytes(Warehouse.open(spark, location)["fact_prices"])
    monkeypatch.setattr(
        joins, "STORED_BYTES_PER_TASK", fact_bytes // TASK_COUNT, raising=False
    )
    with (
        plans_for_huge_tables(spark, always_broadcast_bytes=0),
        settings({"spark.sql.shuffle.partitions": "2"}),
    ):
        yield


@pytest.fixture
def large_file(location, tmp_path, monkeypatch):
    """The same tables with small row groups, so the facts span about `TASK_COUNT` input splits."""
    for path in Path(location).iterdir():
        pq.write_table(pq.read_table(path), tmp_path / path.name, row_group_size=100)
    fact_bytes = (tmp_path / "fact_prices.parquet").stat().st_size
    monkeypatch.setattr(
        warehouse, "SMALL_SPLIT_BYTES", fact_bytes // TASK_COUNT, raising=False
    )
    return str(tmp_path)


def get_max_task_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_shuffle_partitions_scale_with_stored_size_when_known(
    spark, location, outgrown
):
    facts = Warehouse.open(spark, location)["fact_prices"]
    assert joins.estimate_shuffle_partitions(facts) in (TASK_COUNT, TASK_COUNT + 1)
    assert joins.estimate_shuffle_partitions(facts, facts) in (
        2 * TASK_COUNT,
        2 * TASK_COUNT + 1,
    )
    assert joins.estimate_shuffle_partitions(spark.range(10)) is None
    assert (
        joins.estimate_shuffle_partitions(
            spark.createDataFrame(facts.rdd, facts.schema)
        )
        is None
    )


@pytest.mark.parametrize(
    "query", [models.product_price_forecast, models.product_price_outlook]
)
def test_model_fitting_is_distributed_across_tasks(
    spark, location, outgrown, monkeypatch, query
):
    columns = ("* EXCEPT (start_state)", *(f"start_state[{n}]" for n in range(9)))
    fitted = query(spark, location).selectExpr(*columns)
    assert get_max_task_share(fitted) < 3 / TASK_COUNT
    actual = fitted.toArrow()
    with monkeypatch.context() as patch:
        patch.setattr(joins, "STORED_BYTES_PER_TASK", 2**30)
        patch.setattr(joins, "ALWAYS_BROADCAST_BYTES", 2**30)
        assert_same_rows(actual, query(spark, location).selectExpr(*columns))


@pytest.mark.parametrize(
    "query",
    [
        models.product_price_outlook,
        models.product_price_forecast,
        trends.daily_series_fill,
        quality.warehouse_integrity_check,
    ],
)
def test_shuffle_input_is_distributed_across_tasks(spark, large_file, outgrown, query):
    with (
        # Stores and dates stay small enough to broadcast, so the facts come straight from the scan.
        plans_for_huge_tables(spark),
        mock.patch.object(
            observations, "partitioned", wraps=joins.partitioned
        ) as partitioned_spy,
    ):
        query(spark, large_file)
    facts, partition_keys, _ = partitioned_spy.call_args_list[0].args
    assert (
        partition_keys == ["product_id"] and get_max_task_share(facts) < 3 / TASK_COUNT
    )


def test_small_splits_preserve_results_and_session_config(spark, large_file, outgrown):
    original_conf = spark.conf.getAll
    filled = trends.daily_series_fill(spark, large_file)
    assert_matches_plain_sql(filled, "daily_series_fill", large_file)
    assert filled.sparkSession is spark and spark.conf.getAll == original_conf


def test_gap_filling_is_distributed_across_tasks(spark, location, outgrown):
    filled = trends.daily_series_fill(spark, location)
    assert get_max_task_share(filled) < 3 / TASK_COUNT
    assert_matches_plain_sql(filled, "daily_series_fill", location)


def test_fact_product_join_is_distributed_across_tasks(spark, location, outgrown):
    details = sql_reports.price_details(spark, location)
    assert get_max_task_share(details) < 3 / TASK_COUNT
    assert_matches_plain_sql(details, "price_details", location)


def test_duplicate_check_uses_single_shuffle_sized_to_fact_table(
    spark, location, outgrown
):
    checks = quality.warehouse_integrity_check(spark, location)
    plan = physical_plan(checks)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(product_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert int(num_partitions) >= TASK_COUNT
    assert_matches_plain_sql(checks, "warehouse_integrity_check", location)
