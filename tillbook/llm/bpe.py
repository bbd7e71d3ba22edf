"""BPE encoding and decoding of whole columns with a given tokenizer file.

Works on tokenizer files (``tokenizers`` JSON) whose model is a BPE with an
end-of-word suffix.  No merge can join two neighbouring characters that never
stand together inside a token of the vocabulary, so words are cut there first.
The short fragments are merged on their own, are few and repeat, and their ids
are concatenated.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# Unicode white space; Python's own class also counts the separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0  -     　"
# Entries after which a worker's memory of encoded words starts anew.
MEMORY = 700_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself where it prints, else from U+0100 on."""
    prints = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in prints)
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


class Remembered(dict):
    """Encoded pieces by their text; ``encode`` makes those that are asked for first."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        ids = self[piece] = self.encode(piece)
        return ids


class BpeCodec:
    """Encodes and decodes texts as the tokenizer file describes."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, self.special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.end = model["end_of_word_suffix"]
        kinds = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or not self.end or spec["decoder"] or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("only lower-case BPE tokenizers with an end-of-word suffix are supported")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", SPACE))
        # The same pattern for lower-case ASCII texts, where the letters are known.
        ascii_only = pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9").replace(r"\s", SPACE)
        self.ascii_pieces = re.compile(ascii_only.replace("[[", "[").replace("]]", "]"))
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.letters = byte_letters()
        self.ids = model["vocab"]
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): r for r, m in enumerate(model["merges"])}
        # Neighbours inside any token; the last letter of a word carries the suffix.
        self.joined = {pair for token in self.ids for s in [self.symbols(token)] for pair in zip(s, s[1:])}
        self.known = Remembered(self.encode_piece)

    def symbols(self, token: str) -> list[str]:
        if not token.endswith(self.end) or token == self.end:
            return list(token)
        letters = list(token.removesuffix(self.end))
        return [*letters[:-1], letters[-1] + self.end]

    def merge(self, parts: list[str]) -> list[int]:
        """Apply the lowest-ranked merge to a fragment until none is left."""
        rank_of, none = self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < none:
            i = ranks.index(lowest)
            while True:
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                del ranks[i]
                if i:
                    ranks[i - 1] = rank_of((parts[i - 1], parts[i]), none)
                if i < len(ranks):
                    ranks[i] = rank_of((parts[i], parts[i + 1]), none)
                if len(ranks) < 64:
                    break
                try:  # in a very long fragment, merge all such pairs in one pass
                    i = ranks.index(lowest, i)
                except ValueError:
                    break
        return [self.ids[p] for p in parts]

    def encode_piece(self, piece: str) -> bytes:
        """Cut a piece at its forced boundaries and encode each fragment on its own."""
        letters = list(map(self.letters.__getitem__, piece.encode()))
        letters[-1] += self.end
        ids, start = [], 0
        for i, pair in enumerate(zip(letters, letters[1:]), 1):
            if pair not in self.joined:
                ids += self.merge(letters[start:i])
                start = i
        ids += self.merge(letters[start:])
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_plain(self, text: str) -> bytes:
        """Encode a text without special tokens."""
        if text.isascii():
            pieces = self.ascii_pieces.findall(text.lower())
        else:  # lower case letter by letter: a final sigma is not treated apart
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            pieces = self.pieces.findall(text)
        return b"".join(map(self.known.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not any(special in text for special in self.special):
            return self.encode_plain(text)
        parts, at = [], 0
        for special in self.specials.finditer(text):
            parts += [self.encode_plain(text[at:special.start()]), struct.pack("<I", self.special[special[0]])]
            at = special.end()
        return b"".join([*parts, self.encode_plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The tokens' strings, special ones included, with a space between them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_codecs: dict[str, BpeCodec] = {}


def codec(definition: str) -> BpeCodec:
    """One codec per worker process and tokenizer."""
    name = hashlib.sha256(definition.encode()).hexdigest()
    if name not in _codecs:
        _codecs[name] = BpeCodec(definition)
    return _codecs[name]


def encode_documents(docs: DataFrame, definition: str, decode: bool = False,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids)``: the token ids of every whole text, without added special tokens.

    ``definition`` is the content of the tokenizer file.  ``ids`` holds
    little-endian unsigned 32-bit integers.  With ``decode`` the text that they
    decode to follows as ``decoded``.  Null and empty texts have no tokens;
    special tokens written in a text count as such.  Repeated rows stay, and other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one tokenizer file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                columns = {key: part.column(0), "ids": pa.array(
                    (known.encode(text.as_py() or "") for text in part.column(1)), pa.binary())}
                if decode:
                    columns["decoded"] = pa.array((known.decode(x.as_py()) for x in columns["ids"]), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    chosen = docs.select(key, text)
    kind = chosen.schema[key].dataType.simpleString()
    return chosen.mapInArrow(run, f"`{key}` {kind}, ids binary" + ", decoded string" * decode)


def decode_documents(encoded: DataFrame, definition: str, key: str = "doc_id") -> DataFrame:
    """``(key, decoded)``: the text that the ids of :func:`encode_documents` stand for; null for null."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(shared.value)
        for batch in batches:
            texts = (x.as_py() and known.decode(x.as_py()) for x in batch.column(1))
            made = pa.array(("" if t == b"" else t for t in texts), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), made], names=[key, "decoded"])

    chosen = encoded.select(key, "ids")
    return chosen.mapInArrow(run, f"`{key}` {chosen.schema[key].dataType.simpleString()}, decoded string")


def read_definition(path: str) -> str:
    """Read a tokenizer file on the driver; tasks get its content, not the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()
