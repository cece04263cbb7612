"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard draws a pseudo-random number for a record from the hash of the
record's key and the shard's number; the record goes to the shard with the
smallest exponential variate -ln(u) / weight.  A shard thus receives records in
proportion to its weight, and adding one moves only the records it wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm.common import read, running_totals, stored


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that wins `key` among shards with these positive weights.

    Equal keys share a shard; so do all null keys.
    """
    draws = []
    for shard, weight in enumerate(weights):
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        draws.append(F.struct((-F.log(u) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def assign_shards(documents: DataFrame, weights: Sequence[float], extra_weight: float = 1.0) -> DataFrame:
    """Shard of every document, its place in the shard, and its shard after adding one more.

    Columns: doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law
    (`key`: only key and shards decide), shard, slot (from 0, without gaps in
    each shard), grown_shard.  A null text has size 16 and the checksum of no
    bytes.  Repeated rows each keep a slot.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, extra_weight]).alias("grown_shard"),
        F.lit(1).cast("long").alias("one"),
    )
    slots = running_totals(stored(placed, "shards"), "shard", ["doc_id", "text_crc32", "size"], "one", "slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 40 equal shards."""
    return assign_shards(read(spark, folder, "documents"), [1.0] * 40)
