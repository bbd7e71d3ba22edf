"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source lays its documents end to end in a seeded order and offers them as
equal blocks of words.  Block ``m`` of a source with target ``t`` has the
quotient ``t / (m - 1/2)``; the mix takes the blocks with the highest quotients,
down to the one that equals the block size.  That gives each source its target
rounded to whole blocks, and the order of the quotients deals the blocks to the
shards of the mix, each with its own whole-number quota of every source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import WORD, ranked, running_total, stored

MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The words that each source should contribute.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources, in
    code point order with null last, take the ``weights`` in turn and share the
    total size by them.  A target stops at ``max_repeats`` times its source's
    size; the excess is shared again by weight until no target is above.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = stored(ranked(sizes, F.col("source").asc_nulls_last()).select(
        "source", "source_size", F.get(cycle, (F.col("rank") % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("cap"),
    ), "source-weights")
    total = float(rows.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        # Words per unit of weight once the sources full at this level are set aside.
        is_full = F.col("cap") <= F.col("weight") * level
        now = rows.agg(F.count_if(is_full).alias("full"),
                       F.sum(F.when(is_full, F.col("cap")).otherwise(0.0)).alias("held"),
                       F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if now["full"] == full or not now["open"]:
            break
        full, level = now["full"], (total - now["held"]) / now["open"]
    return rows.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def mix_documents(docs: DataFrame, seed: int = 0, block_words: int = 16, shards: int = 64,
                  weights: tuple[float, ...] = (1, 2, 3), key: str = "doc_id", text: str = "text",
                  source: str = "source") -> DataFrame:
    """How many words the mix takes from every document.

    Returns the key, ``size`` (words), ``source_size``, ``target`` (of the
    document's source), ``taken`` (words, repeats counted; 0 if left out) and
    ``mix_shard`` (the shard that its first taken block goes to, else null).
    Documents are taken whole as often as the source is gone through; only the
    last one of a source's quota may be taken in part.  Null sources are one
    source, null and empty texts have size 0, repeated rows count each, an empty
    table gives no rows, and other columns are ignored.
    """
    sized = stored(docs.select(
        F.col(key), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("_place"),
    ), "sized")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    sources = sources.withColumn("_quota", F.least(
        F.floor(F.col("target") / block_words + 0.5) * block_words,
        F.col("source_size") * MAX_REPEATS))
    named = [F.col("source").isNull().alias("_unnamed"), F.coalesce("source", F.lit("")).alias("_name")]
    laid = running_total(sized.select(key, "size", "_place", *named), ["_unnamed", "_name"], "_place",
                         F.col("size"), "_start", [key, "size"])
    whole = F.floor(F.col("_quota") / F.greatest("source_size", F.lit(1)))
    rest = F.col("_quota") - whole * F.col("source_size")
    part = F.greatest(F.least(rest - F.col("_start"), F.col("size")), F.lit(0))
    taken = (whole * F.col("size") + part).cast("long")
    block = F.floor(F.col("_start") / block_words) + 0.5
    shard = F.least(F.ceil(block * shards * block_words / F.greatest("target", F.lit(1.0))), F.lit(shards))
    return (laid.join(sources.select(*named, "source_size", "target", "_quota"), ["_unnamed", "_name"])
            .select(key, "size", "source_size", "target", taken.alias("taken"),
                    F.when(taken > 0, shard - 1).cast("int").alias("mix_shard")))


def draw_documents(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` takes them, rounded to whole documents.

    A document without words takes no room in the mix and is left out.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    times = (mixed.where(F.col("taken") > 0).groupBy(key).agg(F.max(copies).alias("_copies"))
             .where(F.col("_copies") > 0))
    drawn = docs.join(times, key).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return drawn.select(*docs.columns)
