"""Tests for shard assignment and the balance and stability of its lookup table."""

from collections import Counter
from pathlib import Path

import pytest

from shelfgauge.llm.queries import document_shards
from shelfgauge.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.helpers import physical_plan, to_records, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_clashing_columns


def test_slots_are_allocated_evenly_or_by_shard_weight():
    assert set(Counter(build_lookup_table(100)).values()) == {655, 656}
    assert Counter(build_lookup_table({4: 1, 9: 3}, 101)) == {4: 26, 9: 75}
    assert build_lookup_table([2, 0, 1], 13) == build_lookup_table(3, 13)


@pytest.mark.parametrize("changed", [range(51), [*range(20), *range(21, 50)]])
def test_adding_or_removing_shard_moves_few_slots_between_other_shards(changed):
    common_shards = set(range(50)) & set(changed)
    assignments = zip(build_lookup_table(50), build_lookup_table(changed))
    assert (
        sum(old != new for old, new in assignments if {old, new} <= common_shards)
        < 0.01 * 65_537
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_build_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_edge_case_rows_follow_lookup_table_and_round_trip_through_shards(
    spark, output
):
    ids = [None, None, 1, 1, -(2**63), *range(len(EDGE_CASE_TEXTS) - 5)]
    docs_df = with_clashing_columns(
        make_documents(spark, EDGE_CASE_TEXTS, doc_id=ids), "shard", "slot"
    )
    sharded_df = assign_shards(docs_df, 3, size=101)
    lookup_table = build_lookup_table(3, 101)
    assert sharded_df.columns == ["doc_id", "text", "lang", "slot", "shard"]
    assert all(
        row["shard"] == lookup_table[row["slot"]] for row in to_records(sharded_df)
    )
    assert len(set(to_sorted_tuples(sharded_df, "doc_id", "shard"))) == len(set(ids))
    write_shards(sharded_df, output)
    columns = ("doc_id", "text", "shard")
    assert to_sorted_tuples(spark.read.parquet(output), *columns) == to_sorted_tuples(
        sharded_df, *columns
    )
    assert (
        sharded_df.count() == len(ids) and len(list(Path(output).glob("shard=*"))) == 3
    )
    assert assign_shards(make_documents(spark, []), 3).isEmpty()


def test_distributes_rows_evenly_without_shuffle(spark, small_tables):
    shard_counts = (
        assign_shards(spark.range(80_000), 8, keys=["id"])
        .groupBy("shard")
        .count()
        .collect()
    )
    assert [count for _, count in shard_counts] == pytest.approx([10_000] * 8, rel=0.04)
    plan = physical_plan(document_shards(spark, small_tables))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
