"""Skew-aware joins of large DataFrames with dimension tables or group aggregates."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from shelfgauge.functions.sql import is_in, unique_column_name
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.storage import get_broadcast_threshold, estimated_bytes

# Tables this small, such as the store dimension, are broadcast regardless of the session threshold.
ALWAYS_BROADCAST_BYTES = 16 * 1024

# Parquet stores a fact in a few bytes, so this expands to 100 to 200 MB once sorted or hashed.
STORED_BYTES_PER_TASK = 4 * 2**20

# More tasks than this strain the scheduler, so only the session setting can raise the limit.
_MAX_TASKS = 100_000
# Catalyst reports exabytes when it has no size estimate.
_UNKNOWN_SIZE_BYTES = 2**56
_PROBE_FRACTION = 0.01
# Salt buckets are hash-partitioned, so they must be much smaller than a partition to balance out.
_PARTS_PER_PARTITION = 8


def can_broadcast(table: DataFrame) -> bool:
    """Whether a stored table is within `spark.sql.autoBroadcastJoinThreshold`."""
    size = estimated_bytes(table)
    return size <= ALWAYS_BROADCAST_BYTES or size <= get_broadcast_threshold(
        table.sparkSession
    )


def estimate_shuffle_partitions(*tables: DataFrame) -> int | None:
    """Estimate the shuffle partitions for materialized tables, at `STORED_BYTES_PER_TASK` each.

    Returns None to use the session default if that is sufficient or the size is unknown.
    """
    spark = tables[0].sparkSession
    size = sum(map(estimated_bytes, tables))
    tasks = math.ceil(size / STORED_BYTES_PER_TASK)
    default = _get_shuffle_partitions(tables[0])
    # Adaptive query execution (AQE) coalesces the default partitions to about one per core.
    if (
        tasks <= min(default, spark.sparkContext.defaultParallelism)
        or size >= _UNKNOWN_SIZE_BYTES
    ):
        return None
    return min(tasks, max(default, _MAX_TASKS))


def partitioned(rows: DataFrame, keys: Sequence[str], tasks: int | None) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions (never coalesced), or the session default."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None,
    bound: DataFrame | None = None,
    remeasure: bool = False,
    known_shares: Callable[[], Mapping[int, float]] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform a skew-aware `rows.join(table, keys, how)`.

    `table` is broadcast if it is small enough. Otherwise both sides are shuffled and hot keys are
    salted: their rows are split across tasks, and the matching `table` rows are replicated to each.

    Args:
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        spread_by: a column of `rows` that varies within a key, such as the row id. The salt is its
            hash rather than a random number, so task retries are deterministic. Pass None to skip
            salting when `rows` is already aggregated to a few rows per key.
        bound: a materialized table at least as large as `table`. Catalyst cannot estimate the size
            of joins and aggregates, so the broadcast check uses this upper bound instead.
        remeasure: if `bound` is too large to broadcast, materialize `table` and check its actual
            size. Useful when `table` may be much smaller than `bound`.
        known_shares: returns precomputed `hot_key_shares` for `rows`, which avoids sampling.
        tasks: the partition count for a shuffle join, from `estimate_shuffle_partitions` on both
            sides.
    """

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks:
            left = partitioned(left, on, tasks)
            right = partitioned(right, on, tasks)
        return left.join(right, on, how)

    keys = list(keys)
    use_broadcast = can_broadcast(table if bound is None else bound)
    if not use_broadcast and remeasure:
        table = materialize(table, "lookup")
        use_broadcast = can_broadcast(table)
    if use_broadcast:
        return rows.join(broadcast(table), keys, how)
    if spread_by is None:
        return shuffle_join(rows, table, keys)

    shares = (
        known_shares() if known_shares else probed_shares(rows, keys, spread_by, tasks)
    )
    num_buckets = _get_bucket_count(rows, tasks)
    keys_by_salt_count = defaultdict(list)
    for key, share in shares.items():
        if num_buckets * share > 1:
            # Round up to a power of two so the CASE needs only a few set lookups, regardless of the
            # number of hot keys.
            keys_by_salt_count[2 ** math.ceil(math.log2(num_buckets * share))].append(
                key
            )
    if not keys_by_salt_count:
        return shuffle_join(rows, table, keys)
    key_hash = _key_hash_expr(rows, keys)
    cases = (
        f"WHEN {is_in(key_hash, hashes)} THEN {n}"
        for n, hashes in keys_by_salt_count.items()
    )
    salt_count = f"CASE {' '.join(cases)} ELSE 1 END"
    salt_col = unique_column_name("salt", rows, table)
    salted = rows.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {salt_count})) AS {salt_col}"
    )
    replicated = table.selectExpr(
        "*", f"explode(sequence(0, {salt_count} - 1)) AS {salt_col}"
    )
    return shuffle_join(salted, replicated, [*keys, salt_col]).drop(salt_col)


def hot_key_shares(
    rows: DataFrame, keys: Sequence[str], weight: str = "1", tasks: int | None = None
) -> dict[int, float]:
    """Map the hash of each key that would skew a shuffle to its share of the rows.

    A key is hot if it has more than an eighth of a partition's rows, which bounds the result size.
    """
    num_buckets = _get_bucket_count(rows, tasks)
    weighted = rows.selectExpr(
        f"{_key_hash_expr(rows, keys)} AS key", f"{weight} AS weight"
    )
    totals = weighted.rollup("key").agg(F.sum("weight").alias("total"))
    top_counts = dict(totals.orderBy(desc("total")).limit(num_buckets + 1).collect())
    total = top_counts.pop(None, 0)
    return {
        key: count / total
        for key, count in top_counts.items()
        if num_buckets * count > total
    }


def probed_shares(
    rows: DataFrame, keys: Sequence[str], spread_by: str, tasks: int | None = None
) -> dict[int, float]:
    """Estimate `hot_key_shares` from a sample. Estimates affect query plans, never results."""
    # Unlike `sample`, a hash predicate is pushed down through upstream joins.
    sample = rows.where(
        f"xxhash64({spread_by}) < {int((_PROBE_FRACTION - 0.5) * 2**64)}"
    )
    return hot_key_shares(sample, keys, tasks=tasks)


def _get_bucket_count(rows: DataFrame, tasks: int | None) -> int:
    return _PARTS_PER_PARTITION * max(tasks or 0, _get_shuffle_partitions(rows))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash_expr(rows: DataFrame, keys: Sequence[str]) -> str:
    dtypes = dict(rows.dtypes)
    return (
        "xxhash64(" + ", ".join(f"CAST({key} AS {dtypes[key]})" for key in keys) + ")"
    )
