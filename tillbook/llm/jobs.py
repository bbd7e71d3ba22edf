"""Jobs ``(spark, folder)`` that apply each operator to its whole table.

They read ``documents``, ``labels``, ``pages`` or ``embeddings`` from ``folder`` and
return one row per document, page or vector: the decision and compact digests of what the
operator made, so that results can be stored and compared without the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    alignment, bpe, fingerprints, lines, mixing, near_text, page_text, passages, personal, sharding, toxicity, vectors, whitening,
)
from tillbook.llm.tables import read_table, stored
from tillbook.llm.toxicity import ToxicityModel

SHARDS = 40


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 40, by its id, with its slot in the shard."""
    docs = read_table(spark, folder, "documents")
    return sharding.shard_documents(docs, SHARDS).withColumn("law", F.lit("key"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at weights 1, 2, 3 takes from every document."""
    return mixing.mix_documents(read_table(spark, folder, "documents"))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, those dropped as shared, and the digest of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    bitmaps = lines.shared_line_bitmaps(docs)
    counted = docs.withColumn("n_lines", F.size(lines.text_lines(F.col("text"))).cast("long"))
    kept = lines.keep_lines(counted, bitmaps, dropped_as="n_dropped")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def fit_labelled_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The toxicity model of ``docs``; one id in five is never trained on."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    training = toxicity.training_rows(docs.select("doc_id", "text"), labels.where(~held_out).select("doc_id", "toxic"))
    return toxicity.fit_toxicity(training)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, from a model of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    model = fit_labelled_toxicity(docs, read_table(spark, folder, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def tokenizer_definition(tokenizer: str | None = None) -> str:
    """A tokenizer file's content, by default of the lower-case word BPE below ``TOKENIZER_DIR``."""
    return bpe.read_definition(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, ids, n_tokens, decoded)`` of every row of ``docs``; repeated rows stay."""
    rows = bpe.encode_documents(docs, definition, decode=True)
    return rows.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "decoded")


def round_trip_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    rows = encode_and_decode(read_table(spark, folder, "documents"), tokenizer_definition(tokenizer))
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, on shingles of four words."""
    return near_text.near_duplicates(read_table(spark, folder, "documents"), words=4)


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The links and component of every embedding among those with its label."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that an earlier document already holds, with its place in the original text."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy ends in text of the next document, by descending id, instead of its
    own last third.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Fingerprints outgrow their texts, so only the texts move.
    rows = fingerprints.with_next(docs, "doc_id", ["text"])
    length = F.length("text")
    replaced = F.floor(length / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), length - replaced), F.substr("next_text", F.lit(1), replaced))
    rows = (rows.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("print"),
                        fingerprints.fingerprint(F.col("next_text")).alias("next_print"),
                        length.cast("long").alias("n_chars"), edited.alias("edited"))
            .withColumn("edited_print", fingerprints.fingerprint(F.col("edited"))))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("print")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many personal details of each kind, and where all marked spans lie."""
    found = personal.find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("spans", "words")).alias("spans"))


def align_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how the tokens of two tokenizers group and link, and how usual its links are.

    ``tokenizers`` is the folder of both tokenizer files, by default ``TOKENIZER_DIR``.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    letters = bpe.read_definition(os.path.join(tokenizers, "byte_bpe_50k.json"))
    rows = alignment.align_documents(read_table(spark, folder, "documents"), letters, pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    rows = stored(rows.withColumn("groups_sha256", digest).drop("groups")
                  .withColumn("_row", F.monotonically_increasing_id()), "aligned")
    return rows.join(alignment.scored_links(rows, "_row"), "_row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    rows = page_text.main_text(read_table(spark, folder, "pages"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitening.whitened_components(read_table(spark, folder, "embeddings"))
