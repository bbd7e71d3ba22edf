"""Removing lines that many documents share, as keep bitmaps.

The digests of all long lines are range-partitioned with a secondary sort by
document and line number, newest document first.  Streaming over a partition
yields each document's first occurrence of a line, and a count of those tells how
many documents share it.  The document is part of the range, so a line found in a
third of all documents is spread over many partitions.  The result is one sparse
bitmap per document, not text: 64 lines per entry, only for entries with a
dropped line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import WHITE_SPACE, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """All lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def shared_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which lines each document loses because other documents hold them too.

    Lines are compared without surrounding white space and with A-Z in lower
    case.  One of at least ``min_chars`` characters in at least ``min_docs``
    documents stays only in the document with the largest key.  Returns
    ``(key, n_dropped, dropped)`` for documents that lose lines; ``dropped`` maps
    ``line number / 64`` to the bits of the dropped lines.  Rows without a key
    lose nothing, and rows that share a key share a bitmap.
    """
    line = docs.select(F.col(key).alias("_doc"), F.posexplode(text_lines(F.col(text))).alias("_line", "_text"))
    trimmed = F.btrim("_text", F.lit(WHITE_SPACE))
    long_lines = line.select("_doc", "_line", trimmed.alias("_text")).where(F.length("_text") >= min_chars)
    same = F.translate("_text", UPPER, LOWER)
    # Two independent 64-bit hashes: no collisions to expect below 10^18 lines.
    digests = stored(long_lines.select("_doc", "_line", F.xxhash64(same).alias("_a"),
                                       F.xxhash64(F.lit("line"), same).alias("_b")), "line-digests")
    spread = (digests.repartitionByRange("_a", "_b", F.desc("_doc"))
              .sortWithinPartitions("_a", "_b", F.desc("_doc"), "_line"))
    firsts = spread.groupBy("_a", "_b", "_doc").agg(F.min("_line").alias("_line"))
    shared = (firsts.groupBy("_a", "_b").agg(F.count("*").alias("_docs"), F.max("_doc").alias("_keeper"))
              .where(F.col("_docs") >= min_docs).select("_a", "_b", "_keeper"))
    # Joined from a table of its own, the join can split a line that very many documents hold.
    shared = stored(shared, "shared-lines")
    dropped = digests.join(shared, ["_a", "_b"]).where(F.col("_doc") != F.col("_keeper"))
    word = F.floor(F.col("_line") / 64).cast("int").alias("_word")
    bit = F.expr("shiftleft(1L, _line % 64)")
    words = dropped.groupBy("_doc", word).agg(F.bit_or(bit).alias("_bits"))
    return words.groupBy("_doc").agg(
        F.sum(F.bit_count("_bits")).cast("long").alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("dropped"),
    ).withColumnRenamed("_doc", key)


def keep_lines(docs: DataFrame, bitmaps: DataFrame, key: str = "doc_id", text: str = "text",
               dropped_as: str | None = None) -> DataFrame:
    """``docs`` with the dropped lines taken out of the text, other lines joined as they were.

    Loses no row; texts of documents without a bitmap stay untouched, nulls
    included.  ``dropped_as`` names a column to add with the number of dropped lines.
    """
    marks = bitmaps.select(F.col(key).alias("_key"), F.col("n_dropped").alias("_count"),
                           F.col("dropped").alias("_dropped"))
    bitmap = marks["_dropped"]

    def stays(_: Column, at: Column) -> Column:
        bits = F.coalesce(F.try_element_at(bitmap, F.floor(at / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(bits, at % 64) == 0

    kept = F.array_join(F.filter(text_lines(docs[text]), stays), "\n")
    new_text = F.when(bitmap.isNull(), docs[text]).otherwise(kept)
    columns = [new_text.alias(text) if c == text else docs[c] for c in docs.columns]
    if dropped_as:
        columns.append(F.coalesce(marks["_count"], F.lit(0).cast("long")).alias(dropped_as))
    return docs.join(marks, docs[key] == marks["_key"], "left").select(*columns)
