"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards take turns claiming their
next free slot. This balances the shards and reassigns few slots when a shard is added or removed.
"""

import heapq
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from faremart.errors import BadParameter

# Limit the size of the lookup table because it is broadcast.
MAX_SLOTS = 2**20

Shards = Sequence[str] | Mapping[str, float]


def build_lookup_table(shards: Shards, slots: int = 65537) -> list[str]:
    """Return the shard name for each slot. The result does not depend on the order of ``shards``.

    ``shards`` is a sequence of distinct names or a mapping of names to weights; slots are allocated in proportion
    to weight. ``slots`` must be prime, ideally at least 100 times the number of shards.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not 0 < len(weights) == len(shards) or not all(
        0 < weight < math.inf for weight in weights.values()
    ):
        raise BadParameter(
            "there must be some shards, with distinct names and positive weights"
        )
    if not max(len(weights), 2) <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise BadParameter(
            f"slots must be a prime from the number of shards to {MAX_SLOTS}"
        )

    heap = []
    for name, weight in weights.items():
        stride, slot = divmod(
            xxhash.xxh3_128_intdigest(name.encode()) % (slots * (slots - 1)), slots
        )
        heapq.heappush(heap, (1 / weight, name, slot, stride + 1))
    table = [None] * slots
    for _ in range(slots):
        priority, name, slot, stride = heap[0]
        while table[slot] is not None:
            slot = (slot + stride) % slots
        table[slot] = name
        heapq.heapreplace(heap, (priority + 1 / weights[name], name, slot, stride))
    return table


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", slots: int = 65537
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any existing columns with those names.

    Only the key is hashed, as a string. Rows with equal keys are co-located, as are null keys. No rows are dropped.
    """
    shard_by_slot = build_lookup_table(shards, slots)
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"slot": range(slots), "shard": shard_by_slot})
    )
    slotted_df = df.withColumn(
        "slot", pmod(xxhash64(col(key).cast("string")), lit(slots))
    ).drop("shard")
    return slotted_df.join(
        broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(
    df: DataFrame, path: str, shards: Shards, key: str = "doc_id", slots: int = 65537
) -> DataFrame:
    """Write ``df`` to a new Parquet table partitioned by shard, and return a DataFrame that reads it back.

    Large shards, including those with a hot key, are written by multiple tasks.
    """
    sharded_df = assign_shards(df, shards, key, slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
