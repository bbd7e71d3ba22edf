"""From raw documents to the token ids of a training mix.

Each stage works on the documents that its predecessor kept: toxic documents go,
lines shared by many documents stay in one of them, one document of every group
of near copies stays, sources are drawn to their target weights, and what is left
is encoded.  ``run`` writes every stage's result to the shared checkpoint folder
and reads it back, so a lost executor repeats one stage at most.

Document ids may be missing or repeated, so rows are told apart by a row id of
their own until the mix is drawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import jobs, lines, mixing, near_text, toxicity
from tillbook.llm.tables import read_table, stored


ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a row id that no other row has; kept if they already have one."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not call toxic, with their row ids."""
    model = jobs.fit_labelled_toxicity(docs, read_table(spark, sf_dir, "labels"))
    # Storing this stage's result fixes the ids.
    return toxicity.without_toxic(docs, model).withColumn(ROW, F.monotonically_increasing_id())


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without long lines that five or more hold, except in the newest one."""
    kept = lines.keep_lines(docs, lines.shared_line_bitmaps(docs), dropped_as="_dropped")
    changed = F.when(F.col("_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: that with the lowest id, if any has one."""
    docs = numbered(docs)
    groups = near_text.near_duplicates(docs, key=ROW).join(docs.select(ROW, "doc_id"), ROW)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    kept = groups.groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{ROW}")
    return docs.join(kept, ROW, "left_semi").select(*docs.columns)


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    docs = numbered(docs)
    return mixing.draw_documents(docs, mixing.mix_documents(docs, key=ROW), key=ROW).drop(ROW)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the text they decode to."""
    return jobs.encode_and_decode(docs, jobs.tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-copy dedup", drop_near_copies),
    ("source mix", draw_mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
