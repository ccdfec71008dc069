"""Consistent sharding with a Maglev hashing lookup table (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized table, and shards fill their next
free slot in round-robin order. Slot counts differ by at most one, and adding or removing a shard
remaps few keys among the others. Assigning a row takes one hash and one lookup.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import cycle

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

TABLE_SIZE = 65_537
# Caps the broadcast size while allowing 100 slots for each of 100,000 shards.
MAX_TABLE_SIZE = 10_000_019

type Shards = int | Sequence[int] | Mapping[int, int]


def build_lookup_table(shards: Shards, size: int = TABLE_SIZE) -> list[int]:
    """Return the shard id for each slot.

    `shards` is a count, a list of shard ids, or a mapping from id to integer weight (slots filled
    per round). Keep `size` fixed when the shards change, and well above the number of shards.
    """
    if not isinstance(shards, Mapping):
        shards = dict.fromkeys(range(shards) if isinstance(shards, int) else shards, 1)
    fill_order = [shard for shard in sorted(shards) for _ in range(shards[shard])]
    if not 0 < len(fill_order) <= size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"{len(fill_order)} turns do not fit {size} slots, of at most {MAX_TABLE_SIZE}"
        )
    if size < 2 or any(size % factor == 0 for factor in range(2, math.isqrt(size) + 1)):
        raise ValueError(
            f"the table size must be a prime, so that every stride reaches all {size}"
        )

    cursors = {
        shard: xxhash.xxh64_intdigest(b"%d" % shard, 1) % size for shard in shards
    }
    strides = {
        shard: xxhash.xxh64_intdigest(b"%d" % shard, 2) % (size - 1) + 1
        for shard in shards
    }
    table = [None] * size
    for _, shard in zip(range(size), cycle(fill_order)):
        slot = cursors[shard]
        while table[slot] is not None:
            slot = (slot + strides[shard]) % size
        table[slot], cursors[shard] = shard, slot
    return table


def assign_shards(
    df: DataFrame,
    shards: Shards,
    *,
    keys: Sequence[str] = ("doc_id",),
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Add `slot` and `shard` columns, using a broadcast join to avoid a shuffle.

    Only `keys` are read, so text length and source skew have no effect. Rows with equal keys,
    including null keys, share a shard. Empty input gives an empty result. Existing `slot` and
    `shard` columns are replaced.
    """
    shard_ids = pa.array(build_lookup_table(shards, size), pa.int32())
    table = pa.table({"slot": pa.array(range(size), pa.int32()), "shard": shard_ids})
    hashed_df = df.withColumn("slot", pmod(xxhash64(*keys), lit(size)).cast("int"))
    lookup_df = broadcast(df.sparkSession.createDataFrame(table))
    sharded_df = hashed_df.drop("shard").join(lookup_df, "slot")
    return sharded_df.selectExpr("* EXCEPT (slot, shard)", "slot", "shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new path, partitioned by shard; large shards are split."""
    sharded_df.drop("slot").hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
