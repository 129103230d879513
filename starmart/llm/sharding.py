"""Dealing records out to shards by rendezvous hashing.

Every shard bids for a record with a hash of the record's key and the shard's
number, and the highest bid wins. A record's shard depends on its key and the
list of weights alone, not on other records, their order or the number of
tasks. A new shard changes no other bid, so only the records it wins move;
taking away the last shard moves only the records it held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialise

_PLACED = ("_part", "_before")


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of the record with ``key``; each wins a share of the keys in proportion to its weight.

    Keys are compared by value and type. Records with a null key share one
    shard, as do records with equal keys.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")

    def bid(weight: Column, shard: Column) -> Column:
        # 53 bits of the hash as a number between 0 and 1, never either.
        chance = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) / 2.0**53
        return F.struct((-weight / F.ln(chance)).alias("bid"), (-shard).alias("shard"))

    return -F.array_max(F.transform(F.lit([float(w) for w in weights]), bid))["shard"]


def with_slots(placed: DataFrame, order: Sequence[str], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``placed`` with each row's place in its shard: from 0, without gaps.

    Rows are first numbered inside the part of a shard that one input
    partition holds, in ``order``, then moved up by the sizes of the parts
    before it. So no task has to hold a whole shard, however large it is.
    Rows equal in ``order`` take consecutive places in any order.
    """
    rows = materialise(placed.withColumn("_part", F.spark_partition_id()), "shard_parts")
    part = [shard, "_part"]
    earlier = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard and input partition.
    sizes = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(*part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*part).orderBy(*order)) - 1
    return rows.withColumn(slot, inside).join(starts, part).withColumn(slot, F.col("_before") + F.col(slot)).drop(*_PLACED)


def write_shards(records: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write ``records`` as Parquet to the new folder ``path``, one folder ``shard=N`` per shard.

    A large shard is written as several files by several tasks. A column
    ``shard`` of the records is replaced.
    """
    placed = records.withColumn("shard", shard_of(F.col(key), weights))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
