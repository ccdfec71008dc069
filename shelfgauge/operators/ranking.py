"""Deterministic top-N and global ranking without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from shelfgauge.functions.sql import literal, partition_by
from shelfgauge.sources.scratch import materialize

# `monotonically_increasing_id` stores the row number in this many bits, below the partition id.
_ROW_BITS = 33


def top_n(
    df: DataFrame,
    limit: int,
    score: str,
    tiebreakers: Sequence[str],
    *,
    lowest: bool = False,
) -> DataFrame:
    """Return the `limit` rows with the highest or `lowest` score, with rank_no as the first column.

    Null scores sort last. Ties are broken by the `tiebreakers` columns, ascending with nulls first.
    """
    score_order = asc_nulls_last("score") if lowest else desc("score")
    top_df = (
        df.selectExpr("*", f"{score} AS score")
        .orderBy(score_order, *tiebreakers)
        .limit(limit)
    )
    order_by = ", ".join(
        [f"score {'ASC' if lowest else 'DESC'} NULLS LAST", *tiebreakers]
    )
    return top_df.selectExpr(
        f"row_number() OVER (ORDER BY {order_by}) AS rank_no", "* EXCEPT (score)"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], limit: int, order_by: str
) -> DataFrame:
    """Return the first `limit` rows of each group by an ORDER BY list, with their rank_no.

    Catalyst turns the filter into a group limit before the shuffle, so large groups cause no skew.
    """
    rank = f"row_number() OVER ({partition_by(keys)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank} AS rank_no").where(
        f"rank_no <= {literal(limit)}"
    )


def with_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a `rank` column with consecutive, zero-based row numbers sorted by `order_by`.

    Range partitions are numbered in parallel, and only their row counts are collected. Sampling the
    range boundaries evaluates `df` an extra time, so materialize it first if it is expensive.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        ordered.withColumn("rank", monotonically_increasing_id()), "ranks"
    )
    partition_id = shiftright("rank", _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset_array = expr("array(" + ", ".join(f"{offset}L" for offset in offsets) + ")")
    return numbered.withColumn(
        "rank", offset_array[partition_id] + col("rank") % 2**_ROW_BITS
    )


def union_with_label(column: str, **tables: DataFrame) -> DataFrame:
    """Union tables with the same schema, adding a leading `column` with each table's keyword."""
    result = None
    for label, table in tables.items():
        table = table.selectExpr(f"{literal(label)} AS {column}", "*")
        result = table if result is None else result.unionByName(table)
    return result
