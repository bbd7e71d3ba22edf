"""Aligns the tokens that two tokenizers make of the same texts.

Both token lists cover the same bytes.  Where tokens of both end at one byte, a
group ends, and all tokens of a group are linked.  The two ascending lists of ends are
merged in pieces of equal work: binary searches along the diagonals of their merge
grid say where each piece starts in both lists, so a text of any length is merged in
small steps, and an end that two pieces share is put together afterwards.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bpe import byte_letters
from tillbook.llm.tables import stored

PIECE = 8192  # ends merged in one step
CHARACTERS = 1_000_000  # texts of about this length in all are aligned together
LINKS = 2_000_000  # links held at once
# How byte-level BPE cuts a text before it merges.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def split_points(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where every ``piece``-th step of merging two ascending arrays stands in each of them.

    Of equal values, that of ``a`` comes first.
    """
    steps = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        # Take more of a while its next value is no larger than the last one taken of b.
        more = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(steps - middle - 1, 0, len(b) - 1)]
        low = np.where(open_ & more, middle + 1, low)
        high = np.where(open_ & ~more, middle, high)
    return low, steps - low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Indexes in ``a`` and in ``b`` of all values that both strictly ascending arrays hold."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    in_a, in_b = [], []
    starts_a, starts_b = split_points(a, b, piece)
    for i, j, next_i, next_j in zip(starts_a, starts_b, starts_a[1:], starts_b[1:]):
        if i and j < len(b) and a[i - 1] == b[j]:  # the piece before took only one of them
            in_a.append([i - 1])
            in_b.append([j])
        mine, other = a[i:next_i], b[j:next_j]
        if len(mine) and len(other):
            at = np.minimum(np.searchsorted(other, mine), len(other) - 1)
            same = np.flatnonzero(other[at] == mine)
            in_a.append(i + same)
            in_b.append(j + at[same])
    return np.concatenate(in_a), np.concatenate(in_b)


@dataclass(frozen=True)
class Aligned:
    """Tokens of several texts, one after the other, and the groups they fall into.

    Group ``g`` ends before token ``ends_a[g]`` and ``ends_b[g]``; ``text`` names its text.
    """

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    text: np.ndarray

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return np.diff(self.ends_a, prepend=0), np.diff(self.ends_b, prepend=0)


class TokenizerPair:
    """A byte-level BPE (content of its ``tokenizers`` file) and a sentencepiece BPE (bytes of its model)."""

    def __init__(self, first: str, second: bytes):
        spec = json.loads(first)
        special = {t["content"] for t in spec["added_tokens"]}
        letters = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or [spec["model"]["vocab"][m] for m in merged] != list(
                range(256, 256 + len(merged))):
            raise ValueError("the first tokenizer must be a byte-level BPE whose ids follow its merges")
        # The same encoder as the file's own library, several times as fast.
        self.first = tiktoken.Encoding("first", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.exact = tokenizers.Tokenizer.from_str(first)
        self.exact.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.bytes_a = {i: token for token, i in ranks.items()}
        self.bytes_b = {i: bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)}
        self.lengths_a, self.lengths_b = self.lengths(self.bytes_a), self.lengths(self.bytes_b)
        size = max(len(self.lengths_a), len(self.lengths_b))
        self.names = {mark: np.array([f"{i}{mark}" for i in range(size)], object) for mark in ",|;"}

    @staticmethod
    def lengths(tokens: dict[int, bytes]) -> np.ndarray:
        found = np.zeros(max(tokens) + 1, np.int64)
        found[list(tokens)] = [len(t) for t in tokens.values()]
        return found

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizers' ids of a space and ``text``; no ids where either loses a byte, or for no text."""
        spaced = " " + text
        try:
            a = self.first.encode_to_numpy(spaced, disallowed_special=()).tolist()
        except ValueError:  # about a million white-space characters in a row
            a = self.exact.encode(spaced, add_special_tokens=False).ids
        b = self.second.encode(text)
        joined = [b"".join(map(table.__getitem__, ids)) for table, ids in ((self.bytes_a, a), (self.bytes_b, b))]
        if not text or joined != [spaced.encode()] * 2:
            a = b = []
        return np.array(a, np.int64), np.array(b, np.int64)

    def align(self, texts: list[str]) -> tuple[Aligned, np.ndarray, np.ndarray]:
        """The groups of all ``texts``, and how many tokens of each kind every text has."""
        encoded = [self.encode(text) for text in texts]
        a, b = map(np.concatenate, zip(*encoded))
        counts = np.array([[len(side) for side in ids] for ids in encoded])
        # A text has as many bytes in both lists, so texts need no merging of their own.
        at_a, at_b = common_ends(np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b]))
        text = np.searchsorted(np.cumsum(counts[:, 0]), at_a, side="right")
        return Aligned(a, b, at_a + 1, at_b + 1, text), counts[:, 0], counts[:, 1]

    def written(self, found: Aligned, texts: int) -> list[str]:
        """Every text's groups as ``a1,a2|b1;a3|b2,b3``: the ids of both tokenizers, in order."""
        size_a, size_b = found.sizes()
        parts = np.empty(len(found.a) + len(found.b), object)
        place_a = np.arange(len(found.a)) + np.repeat(found.ends_b - size_b, size_a)
        place_b = np.arange(len(found.b)) + np.repeat(found.ends_a, size_b)
        parts[place_a], parts[place_b] = self.names[","][found.a], self.names[","][found.b]
        last_a, last_b = found.ends_a - 1, found.ends_b - 1
        parts[place_a[last_a]], parts[place_b[last_b]] = self.names["|"][found.a[last_a]], self.names[";"][found.b[last_b]]
        ends = np.append(0, found.ends_a + found.ends_b)[np.searchsorted(found.text, np.arange(texts + 1))]
        return ["".join(parts[start:end])[:-1] for start, end in zip(ends, ends[1:])]


def counted(text: np.ndarray, pair: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up the links of equal pairs of one text; the result is in order of text and pair."""
    order = np.lexsort((pair, text))
    text, pair = text[order], pair[order]
    new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(pair) != 0))[:len(pair)])
    return text[new], pair[new], np.add.reduceat(links[order], new) if len(new) else links


def linked_ids(found: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct linked id pairs, as ``(text, a << 32 | b, links)`` by text."""
    size_a, size_b = found.sizes()
    partners = np.repeat(size_b, size_a)  # of every token a
    first_b, text = np.repeat(found.ends_b - size_b, size_a), np.repeat(found.text, size_a)
    before = np.append(0, np.cumsum(partners))
    slices, start = [(np.zeros(0, np.int64),) * 3], 0
    while start < len(found.a):
        end = max(start + 1, int(np.searchsorted(before, before[start] + LINKS, side="right")) - 1)
        token = np.repeat(np.arange(start, end), partners[start:end])
        other = first_b[token] + np.arange(len(token)) - (before[token] - before[start])
        pair = found.a[token] << 32 | found.b[other]
        slices.append(counted(text[token], pair, np.ones(len(pair), np.int64)))
        start = end
    return counted(*map(np.concatenate, zip(*slices)))


def in_portions(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Start and end of successive runs of texts, each run at most one text beyond :data:`CHARACTERS`."""
    start, held = 0, 0
    for i, text in enumerate(texts, 1):
        held += len(text)
        if held >= CHARACTERS or i == len(texts):
            yield start, i
            start, held = i, 0


_pairs: dict[int, TokenizerPair] = {}


def align_documents(docs: DataFrame, first: str, second: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token groups and linked ids of every whole text.

    ``first`` is the content of a byte-level BPE's ``tokenizers`` file and gets a space
    before the text; ``second`` holds a sentencepiece model, which adds one itself.
    Returns ``(key, n_a, n_b, n_groups, n_links, groups, pairs)``: ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``, and ``pairs`` counts the links of each pair ``a << 32 | b``.
    Null and empty texts, and texts whose tokens don't give their bytes back, have no
    tokens.  Repeated rows stay, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))  # two tokenizer files

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hash(shared.value)
        known = _pairs.get(name) or _pairs.setdefault(name, TokenizerPair(*shared.value))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in in_portions(texts):
                size = end - start
                found, n_a, n_b = known.align(texts[start:end])
                owner, pair, links = linked_ids(found)
                size_a, size_b = found.sizes()
                entries = pa.StructArray.from_arrays([pa.array(pair), pa.array(links, pa.int64())], ["pair", "links"])
                yield pa.RecordBatch.from_pydict({
                    key: batch.column(0).slice(start, size), "n_a": n_a, "n_b": n_b,
                    "n_groups": np.bincount(found.text, minlength=size),
                    "n_links": pa.array(np.bincount(found.text, size_a * size_b, size).astype(np.int64)),
                    "groups": pa.array(known.written(found, size), pa.string()),
                    "pairs": pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(owner, np.arange(size + 1)), pa.int32()), entries)})

    chosen = docs.select(key, text)
    return chosen.mapInArrow(run, f"`{key}` {chosen.schema[key].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                  "n_links long, groups string, pairs array<struct<pair: long, links: long>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, documents, best)``: how many rows hold each linked pair, and whether none of its first id is in more."""
    first = F.shiftright("pair", 32)
    counts = stored(aligned.select(F.explode("pairs.pair").alias("pair")).groupBy("pair")
                    .agg(F.count("*").alias("documents")), "pair-counts")
    most = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))
    return (counts.withColumn("first", first).join(most, "first")
            .select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")))


def scored_links(aligned: DataFrame, row: str) -> DataFrame:
    """``(row, n_best, count_sum)``: how well the corpus supports the links of each row of ``aligned``.

    ``row`` names a column without nulls or repeats.  ``n_best`` counts the links whose
    pair is in as many documents as any pair of its first id, ``count_sum`` adds up the
    document counts of all links.  ``aligned`` should be a stored table.
    """
    # Stored, so that Spark knows its size before it chooses how to join.
    counts = stored(pair_counts(aligned), "best-pairs")
    links = aligned.select(row, F.explode("pairs").alias("at")).select(row, "at.pair", "at.links")
    sums = links.join(counts, "pair").groupBy(row).agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    return aligned.select(row).join(sums, row, "left").na.fill(0, ["n_best", "count_sum"])
