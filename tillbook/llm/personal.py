"""Personal data, and the words around it that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  A word
discloses such an entity, or the mail domain, network or number range that it shares
with others, if it tells which one a text holds: over all documents of the corpus,
the pointwise mutual information of word and entity is compared with the entity's own
information.  Words above the threshold are marked wherever they stand,
and all marked spans are replaced by the name of their kind.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NOT_MAILBOX = re.compile(r"[^A-Za-z0-9._%+-]")
# A number never starts inside a run of digits, and runs are never given back.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]+")
WORD = re.compile(r"[^\W\d_]{3,}")
TERM = r"[\p{L}\p{Nl}\p{No}]{3,}"  # the same words for Spark's expressions


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        doubled = digit * (1 + place % 2)
        total += doubled - 9 * (doubled > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, looked for at each ``@`` so that long texts stay cheap."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at), at
        if domain:
            # Walk back over the mailbox in growing steps, but never into the last match.
            width = 64
            while True:
                low = max(free, at - width)
                breaks = [m.end() for m in NOT_MAILBOX.finditer(text, low, at)]
                if breaks or low == free:
                    start = breaks[-1] if breaks else low
                    break
                width *= 4
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def find_base(text: str) -> list[tuple[str, int, int]]:
    """All matches of the base patterns by kind, then start; spans in characters, end exclusive."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = "".join(DIGITS.findall(match[0]))
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 8 <= sum(map(len, DIGITS.findall(match[0]))) <= 15:
                found.append(("phone", *match.span()))
    return found


def terms(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def named(kind: str, value: str) -> tuple[str, str]:
    """The entity that a span names, and what it shares with others: mail domain, network, number range or issuer."""
    if kind == "email":
        return f"email:{value.lower()}", f"domain:{value.lower().rpartition('@')[2]}"
    if kind == "ip":
        return f"ip:{value}", f"network:{value.rpartition('.')[0]}"
    digits = "".join(DIGITS.findall(value))
    return f"{kind}:{digits}", f"issuer:{digits[:6]}" if kind == "card" else f"range:{digits[:-7]}"


def found_entities(docs: DataFrame) -> DataFrame:
    """``(doc, id, spans, entities, words)`` for every row of ``(doc, id, text)``.

    ``spans`` are the base spans, ``entities`` what they name, and ``words`` the distinct
    words of a text with entities; other texts list none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, entities, words = [], [], []
            for value in batch.column(2):
                text = value.as_py() or ""
                base = find_base(text)
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in base])
                entities.append(sorted({name for kind, start, end in base for name in named(kind, text[start:end])}))
                words.append(sorted({w.lower() for w in set(WORD.findall(text))}) if base else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spans, pa.list_(SPAN)),
                 pa.array(entities, pa.list_(pa.string())), pa.array(words, pa.list_(pa.string()))],
                names=["doc", "id", "spans", "entities", "words"])

    return docs.mapInArrow(run, f"""doc {docs.schema["doc"].dataType.simpleString()}, id string,
        spans array<struct<kind: string, start: bigint, end: bigint>>, entities array<string>, words array<string>""")


def telling_words(docs: DataFrame, rows: DataFrame, threshold: float) -> DataFrame:
    """Every ``word`` that gives away at least ``threshold`` of some entity's information.

    How likely a document with the word holds the entity is estimated from the word's
    other documents: the text that holds both most often is left out with all its copies,
    as any word stands beside the entities of its own text.  One document of average
    chance smooths the estimate.  So an entity found in a single text has no telling words,
    and neither has one that half of all documents hold, as it singles out nobody.
    """
    texts = (rows.where(F.size("entities") > 0).groupBy("id")
             .agg(F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("words").alias("words")))
    texts = stored(texts, "texts-with-entities")
    held = texts.select("id", "copies", F.explode("entities").alias("entity"))
    counts = stored(held.groupBy("entity").agg(F.count("*").alias("texts"), F.sum("copies").alias("entity_count"))
                    .where("texts > 1").drop("texts"), "shared-entities")
    beside = texts.join(held.join(counts, "entity").select("id", "entity", "entity_count"), "id")
    pairs = stored(beside.select("entity", "entity_count", "copies", F.explode("words").alias("word"))
                   .groupBy("entity", "entity_count", "word")
                   .agg(F.count("*").alias("texts"), (F.sum("copies") - F.max("copies")).alias("both"),
                        F.max("copies").alias("left_out")).where("texts > 1"), "pairs")
    words = docs.select(F.explode(terms(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("word_count"))
    chance = F.col("entity_count") / F.lit(float(max(1, rows.count())))
    told = (F.col("both") + chance) / (F.col("word_count") - F.col("left_out") + 1)
    gain = F.log(told / chance)
    # Among many pairs some meet by chance, so the evidence has to outweigh their number.
    proven = F.col("both") * gain >= F.lit(math.log(max(1, pairs.count())))
    return (pairs.join(words, "word").where((chance < 0.5) & (gain >= -threshold * F.log(chance)) & proven)
            .select("word").distinct())


def placed_words(docs: DataFrame, wanted: frozenset[str]) -> DataFrame:
    """``(id, words)``: where ``wanted`` words stand outside the base spans, for texts that hold any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for name, value in zip(batch.column(0), batch.column(1)):
                text = value.as_py() or ""
                if wanted.isdisjoint(map(str.lower, WORD.findall(text))):
                    continue
                base = sorted((start, end) for _, start, end in find_base(text))
                spans, at, covered = [], 0, 0
                for m in WORD.finditer(text):
                    while at < len(base) and base[at][0] < m.end():
                        covered, at = max(covered, base[at][1]), at + 1
                    if m.start() >= covered and m[0].lower() in wanted:
                        spans.append({"kind": "word", "start": m.start(), "end": m.end()})
                ids.append(name.as_py())
                found.append(spans)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(found, pa.list_(SPAN))],
                                             names=["id", "words"])

    return docs.select("id", "text").mapInArrow(
        run, "id string, words array<struct<kind: string, start: bigint, end: bigint>>")


def marked_words(docs: DataFrame, telling: DataFrame, words_at_once: int) -> DataFrame:
    """``(id, words)``: the spans of all ``telling`` words, one row per text that holds any.

    Texts never move: each scan looks for up to about ``words_at_once`` words, and there
    are as many scans as that takes.
    """
    scans = max(1, -(-telling.count() // words_at_once))
    share = F.pmod(F.xxhash64("word"), F.lit(scans))
    found = [stored(placed_words(docs, frozenset(r.word for r in telling.where(share == i).toLocalIterator()))
                    .dropDuplicates(["id"]), "word-spans") for i in range(scans)]
    if scans == 1:
        return found[0]
    return reduce(DataFrame.unionByName, found).groupBy("id").agg(
        F.sort_array(F.flatten(F.collect_list("words")), asc=True).alias("words"))


def find_personal_data(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text",
                       words_at_once: int = 200_000) -> DataFrame:
    """``(key, spans, words)``: base spans, and spans of words that disclose an entity.

    Entities are the addresses and numbers themselves and what several of them share,
    such as a mail domain or a network.  A word that gives away at least ``threshold``
    of an entity's information is marked in every text, also far from the entity or
    without it.  Null and empty texts have no spans.  Repeated rows stay; other columns
    are ignored.
    """
    docs = docs.select(F.col(key).alias("doc"), F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("id"),
                       F.col(text).alias("text"))
    rows = stored(found_entities(docs), "entities")
    telling = stored(telling_words(docs, rows, threshold), "telling-words")
    words = marked_words(docs, telling, words_at_once)
    return rows.select("doc", "id", "spans").join(words, "id", "left").select(
        F.col("doc").alias(key), "spans", F.coalesce("words", F.expr("slice(spans, 1, 0)")).alias("words"))


def sanitised(docs: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every found span replaced by its kind, such as ``[email]``; overlaps count once."""
    marks = found.select(F.col(key).alias("_key"), F.sort_array(F.transform(
        F.concat("spans", "words"), lambda s: F.struct(s["start"], s["end"], s["kind"]))).alias("_marks"))
    # Build the text from left to right; ``at`` is where the copied part ends.
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def replace(done, mark):
        between = F.substr(docs[text], (done["at"] + 1).cast("int"), (mark["start"] - done["at"]).cast("int"))
        return F.when(mark["start"] >= done["at"], F.struct(
            F.concat(done["text"], between, F.lit("["), mark["kind"], F.lit("]")).alias("text"),
            mark["end"].alias("at"))).otherwise(F.struct(
                done["text"].alias("text"), F.greatest(done["at"], mark["end"]).alias("at")))

    clean = F.aggregate(marks["_marks"], start, replace, lambda d: F.concat(
        d["text"], F.substr(docs[text], (d["at"] + 1).cast("int"))))
    new_text = F.when(F.size(marks["_marks"]) > 0, clean).otherwise(docs[text])
    return docs.join(marks.dropDuplicates(["_key"]), docs[key] == marks["_key"], "left").select(
        *[new_text.alias(text) if c == text else docs[c] for c in docs.columns])
