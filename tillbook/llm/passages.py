"""Passages repeated across documents, found by hashing clauses.

Texts are cut at line ends and after punctuation.  A clause of few words is hashed
together with the clauses after it, and with those before it, so that lists and
dialogue are compared like any other text.  The digest of each unit's normalised
words is grouped over the whole corpus; the earliest occurrence, by key and
position, stays.  Later ones form a repeated passage where enough of them follow
each other, so a common short phrase alone removes nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.tables import stored

CLAUSE = re.compile(r"[^\n.,;:!?]+(?:[.,;:!?]+(?!\s)[^\n.,;:!?]+)*")
UNIT = "doc {kind}, start bigint, stop bigint, first_word bigint, end_word bigint, digest bigint"


def units_of(sizes: list[int], least: int) -> list[tuple[int, int]]:
    """First and last clause of every unit of a text whose clauses have ``sizes`` words.

    A clause of at least ``least`` words is a unit.  A shorter one starts a unit that
    takes in following clauses until it has as many words, and ends one that takes in
    those before it; what lies around a passage changes none of the units inside.
    """
    found = set()
    for at, size in enumerate(sizes):
        for step in (1, -1):
            end, words = at, size
            while words < least and 0 <= end + step < len(sizes):
                end += step
                words += sizes[end]
            if words >= least:
                found.add((min(at, end), max(at, end)))
    return sorted(found)


def clauses(docs: DataFrame, min_unit_words: int) -> DataFrame:
    """One row per unit of at least ``min_unit_words`` words: its characters and words in the text, and its digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, digests = [], [], []
            for row, value in enumerate(batch.column(1)):
                found = [(c.start(), c.end(), c[0].lower().split()) for c in CLAUSE.finditer(value.as_py() or "")]
                found = [c for c in found if c[2]]
                sizes = [len(words) for _, _, words in found]
                before = [0, *accumulate(sizes)]
                parts = [" ".join(words) for _, _, words in found]
                for at, until in units_of(sizes, min_unit_words):
                    rows.append(row)
                    places.append((found[at][0], found[until][1], before[at], before[until + 1]))
                    unit = parts[at] if at == until else " ".join(parts[at:until + 1])
                    digests.append(hashlib.blake2b(unit.encode(), digest_size=8).digest())
            numbers = np.array(places, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x) for x in numbers),
                 pa.array(np.frombuffer(b"".join(digests), np.int64))],
                names=["doc", "start", "stop", "first_word", "end_word", "digest"])

    return docs.mapInArrow(run, UNIT.format(kind=docs.schema["doc"].dataType.simpleString()))


def repeated_passages(docs: DataFrame, min_words: int = 20, min_clause_words: int = 4,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every passage that an earlier document, or an earlier place in its own, already holds.

    Returns ``(key, start, end, n_words, first_doc_id)``: offsets in the original
    text in characters, end exclusive, and the document that keeps the passage's
    first clause.  A passage is a run of repeated clauses of together at least
    ``min_words`` words, however short each is; clauses of fewer than
    ``min_clause_words`` words count where their neighbours repeat with them.  Null
    and empty texts have none; of repeated rows with the same key one place counts;
    rows without a key and other columns are ignored.

    Digests have 64 bits: among 10^12 units about one in 10^7 meets a false partner.
    """
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null")
    # Cutting the texts twice costs less than storing all units, which take more room than the texts.
    units = clauses(rows, min(min_clause_words, min_words))
    first = (units.groupBy("digest").agg(F.min(F.struct("doc", "first_word", "end_word")).alias("first"),
                                         F.count("*").alias("times"))
             .where("times > 1").select("digest", "first"))
    # Joined from a table of its own, the join can split a clause that very many documents hold.
    first = stored(first, "first-clauses")
    # Within one text a repeat starts after the first occurrence, so that cutting it leaves that whole.
    later = (F.col("doc") > F.col("first.doc")) | (
        (F.col("doc") == F.col("first.doc")) & (F.col("first_word") >= F.col("first.end_word")))
    again = units.join(first, "digest").where(later).select(
        "doc", "start", "stop", "first_word", "end_word", F.col("first.doc").alias("first_doc"))
    order = Window.partitionBy("doc").orderBy("first_word", "end_word", "start")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    again = again.withColumn("opens", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int"))
    passages = again.withColumn("run", F.sum("opens").over(order)).groupBy("doc", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("end"),
        (F.max("end_word") - F.min("first_word")).alias("n_words"),
        F.min_by("first_doc", F.struct("first_word", "end_word")).alias("first_doc_id"))
    return (passages.where(F.col("n_words") >= min_words)
            .select(F.col("doc").alias(key), "start", "end", "n_words", "first_doc_id"))


def without_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the given passages cut out of the texts; all rows and columns stay."""
    cuts = passages.groupBy(F.col(key).alias("_key")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    found = cuts["_cuts"]
    # Each kept piece runs from the end of one cut to the start of the next.
    starts = F.concat(F.array(F.lit(0).cast("long")), found["end"])
    ends = F.concat(found["start"], F.array(F.length(docs[text]).cast("long")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substr(docs[text], (a + 1).cast("int"), (b - a).cast("int")))
    kept = F.when(found.isNull(), docs[text]).otherwise(F.array_join(pieces, ""))
    return docs.join(cuts, docs[key] == cuts["_key"], "left").select(
        *[kept.alias(text) if c == text else docs[c] for c in docs.columns])
