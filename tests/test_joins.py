"""Test lookup joins: equivalence to a regular join, strategy selection and hot key salting."""

import pytest

from shelfgauge.operators import joins
from shelfgauge.operators.joins import lookup
from shelfgauge.sources.scratch import materialize
from tests.helpers import physical_plan

ROWS = 120_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: a third share one join key, a sixth have a null key, some are unmatched."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE int(id % 30011) END"
    )
    return spark.range(ROWS).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture(scope="module")
def table(spark):
    keys_df = spark.range(20_000).union(spark.range(5, 9))
    return materialize(
        keys_df.selectExpr("id AS key", "md5(string(id)) AS label"), "table"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(rows, table, as_if_huge, how):
    salted_df = lookup(rows, table, ["key"], how, spread_by="id")
    expected_df = rows.join(table, "key", how)
    assert "salt" in physical_plan(salted_df) and "Broadcast" not in physical_plan(
        salted_df
    )
    assert salted_df.columns == expected_df.columns
    assert (
        salted_df.exceptAll(expected_df)
        .union(expected_df.exceptAll(salted_df))
        .isEmpty()
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    rows, table, as_if_huge, settings
):
    with settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    ):
        joined_df = lookup(rows, table, ["key"], "left", spread_by="id").where(
            "key IS DISTINCT FROM 0"
        )
        by_partition = (
            joined_df.selectExpr("spark_partition_id() AS task", "id")
            .distinct()
            .groupBy("task")
        )
        assert (
            max(row["count"] for row in by_partition.count().collect()) < 3 * ROWS / 40
        )


def test_hot_key_detection_finds_all_keys_that_skew_partitions(spark, settings):
    counts_df = (
        spark.range(1_500)
        .selectExpr("id AS key", "1000 AS n")
        .union(spark.sql("SELECT -1, 1"))
    )
    with settings({"spark.sql.shuffle.partitions": "400"}):
        assert len(joins.hot_key_shares(counts_df.coalesce(1), ["key"], "n")) == 1_500


def test_table_within_threshold_is_broadcast(rows, table):
    plan = physical_plan(lookup(rows, table, ["key"], spread_by="id"))
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_filtered_large_table_is_broadcast_after_remeasuring_size(
    rows, table, as_if_huge
):
    filtered_df = table.where("key < 10")
    assert not joins.can_broadcast(filtered_df)
    assert "Broadcast" in physical_plan(
        lookup(rows, filtered_df, ["key"], spread_by="id", remeasure=True)
    )
