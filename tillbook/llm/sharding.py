"""Stable shards for keyed rows by jump consistent hashing.

A key draws a fixed, growing sequence of landing points 0 = l0 < l1 < ...; with
``n`` shards it belongs to the last landing point below ``n``.  No ring or
lookup table is needed, shards are equal in expectation, and going from ``n`` to
``n + 1`` shards moves only the keys that land on the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import running_total, stored

# A key needs about ln(shards) jumps.  The bound is the same for every shard
# count, so growing stays consistent even for a key that would exceed it.
MAX_JUMPS = 128


def jump_shards(key: Column, shards: int) -> Column:
    """A struct of the key's ``shard`` among ``shards`` and its ``grown`` shard among one more.

    Null keys count as one key.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, step: Column) -> Column:
        at = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(2.0**31)
        return F.when(at <= shards, F.struct(
            F.when(at < shards, at).otherwise(state["shard"]).alias("shard"),
            at.alias("grown"),
            F.floor((at + 1) / draw).cast("long").alias("next"),
        )).otherwise(state)

    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("shard"), zero.alias("grown"), zero.alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards + 1, MAX_JUMPS)))
    return F.aggregate(steps, start, jump)


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row of ``docs`` in a shard and number the rows of each shard.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard``, ``grown_shard`` (with one shard more) and ``slot`` (from 0, no
    gaps).  A null text has no bytes.  Repeated rows each get a slot of the same
    shard.  Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = stored(docs.select(
        F.col(key),
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        jump_shards(F.col(key), shards).alias("_jump"),
        F.xxhash64(F.lit("slot"), F.col(key)).alias("_place"),
    ), "sharded")
    placed = placed.select("*", F.col("_jump.shard").alias("shard"),
                           F.col("_jump.grown").alias("grown_shard")).drop("_jump")
    numbered = running_total(placed, ["shard"], "_place", F.lit(1), "slot", [key, "text_crc32"])
    return numbered.select(key, "size", "text_crc32", F.col("shard").cast("int"),
                           F.col("slot").cast("long"), F.col("grown_shard").cast("int"))
