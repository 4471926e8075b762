"""Assigns documents to shards using Maglev consistent hashing.

See Eisenbud et al., "Maglev: a fast and reliable software network load balancer", 2016. Slot counts
per shard differ by at most one, and adding or removing a shard reassigns few of the other shards' slots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, pmod, posexplode, xxhash64

from ordertide.llm.frames import json_literal, pack_row, text, unpack_row

# The lookup table is broadcast. This limit caps it at 17 MB and allows 100 slots each for 10,000 shards.
MAX_SLOTS = 1 << 20


def build_slot_table(shards: Iterable[int], size: int) -> list[int]:
    """Build the slot-to-shard lookup table. In round-robin order, each shard takes its most preferred free slot."""
    shards = sorted(set(shards))
    if not 0 < len(shards) <= size <= MAX_SLOTS:
        raise ValueError(
            f"need at least one shard, a slot for each, and at most {MAX_SLOTS} slots"
        )
    if size < 2 or any(size % divisor == 0 for divisor in range(2, isqrt(size) + 1)):
        raise ValueError(f"the table size must be prime, and {size} is not")
    preferences = {shard: _slot_permutation(shard, size) for shard in shards}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shards), size):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def with_shards(
    docs: DataFrame,
    shards: Iterable[int],
    table_size: int = 65_537,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``slot``, a hash of the ``key`` column, and its assigned ``shard``, without a shuffle.

    Rows with equal keys, such as duplicates, go to the same shard. The text is hashed only when the
    key is null, so that null keys do not cause skew.
    """
    assignments = json_literal(build_slot_table(shards, table_size), "array<int>")
    lookup = docs.sparkSession.range(0, 1, numPartitions=1).select(
        posexplode(assignments).alias("slot", "shard")
    )
    slot = pmod(xxhash64(coalesce(col(key).cast("string"), text())), table_size).cast(
        "int"
    )
    return unpack_row(
        pack_row(docs, slot=slot).join(broadcast(lookup), "slot", "left"),
        "slot",
        "shard",
    )


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of ``with_shards`` to ``output_dir``, partitioned by shard, and read it back.

    Large shards are split across several tasks. Fails without overwriting if the directory already exists.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Generate the shard's slot preference order. Because ``size`` is prime, any step visits every slot."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:16]) % size
    step = int.from_bytes(digest[16:]) % (size - 1) + 1
    return (slot % size for slot in count(offset, step))
