"""Weighted rendezvous sharding with stable keys, in built-in Spark expressions only.

Every key draws one score for each shard and goes to the highest. A shard's
scores depend on the key and the shard's number alone, so another shard takes
keys only into itself, and a shard's share follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Within a shard, slots are counted in so many hashed parts, side by side.
SLOT_PARTS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key: the highest of ``-weight / ln(u)``, u drawn from key and shard.

    The key is hashed as text, so an int and a bigint of one value agree. A null
    key counts as a key of its own. Equal scores go to the higher shard number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    text = key.cast("string")
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Repeated rows are counted first and spread again at the end, so neither a hot
    key nor a full shard has to pass through one task. The numbers depend on
    the rows' values alone, so a repeated task gives the same ones. An existing
    column named like ``slot`` is replaced.
    """
    rows = rows.drop(slot)
    columns = rows.columns
    part = F.pmod(F.xxhash64(*columns), F.lit(SLOT_PARTS)).cast("int")
    counted = rows.groupBy(*columns).agg(F.count("*").alias("__copies")).withColumn("__part", part)
    within = Window.partitionBy(shard, "__part").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(shard).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # At most SLOT_PARTS rows for each shard, whatever the input's size.
    offsets = (counted.groupBy(shard, "__part").agg(F.sum("__copies").alias("__rows"))
               .select(F.col(shard).alias("__shard"), F.col("__part").alias("__at"),
                       F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset")))
    placed = counted.withColumn("__before", F.coalesce(F.sum("__copies").over(within), F.lit(0)))
    joined = placed.join(F.broadcast(offsets), (F.col(shard) == F.col("__shard")) & (F.col("__part") == F.col("__at")), "left")
    copy = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__copies") - 1)).alias("__copy")
    return (joined.select(*columns, (F.col("__offset") + F.col("__before")).alias("__first"), copy)
            .select(*columns, (F.col("__first") + F.col("__copy")).alias(slot)))


def shard_documents(documents: DataFrame, shards: int = 8, weights: Sequence[float] | None = None) -> DataFrame:
    """Shard documents by ``doc_id``: shard, gapless slot, size and checksum of every row.

    ``grown_shard`` is the shard the row would have if one more of weight 1 were
    added. A null text has size 1 and the checksum of no bytes. Other columns are
    not carried, so they may have any name. No rows give no rows.
    """
    weights = list(weights or [1.0] * shards)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    rows = documents.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    rows = rows.select("*", rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
                       rendezvous_shard(F.col("doc_id"), [*weights, 1.0]).alias("grown_shard"))
    return number_slots(rows).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                                     "shard", "slot", "grown_shard")
