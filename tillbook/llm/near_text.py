"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

A document is the set of its word shingles.  Its sketch has a fixed number of
bins: in every round each shingle is hashed into one bin, and the round's lowest
hash fills a bin that is still empty.  After as many rounds as bins, the
remaining rounds place all shingles into one given bin each, so no bin stays
empty and equal bins estimate the sets' similarity closely.  Groups of bins form
bands; documents that share a band are compared on their full sets.

Copies (equal word sequences) are reduced to one representative first.  Bands are
gathered into groups around the documents that meet most others, and every document
is compared with the leader of its groups.  Only documents that do not end up in
their leader's component are compared with the rest of the group, block by block.
So a group of very many near copies mostly needs one comparison per document, and no
link that could join two components is left unchecked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import connected_components
from tillbook.llm.tables import stored

BANDS, ROWS = 24, 4
BINS = BANDS * ROWS
BLOCK = 1 << 14  # shingles on each side of a block comparison
COLUMNS = 1 << 12  # shingles of a block that are compared at a time
MARKS = 1 << 26  # bits that mark the documents whose texts are compared, 8 MB for any number of documents
MARKS_A_ROW = 1 << 15  # what one bitmap of Spark's bitmap functions holds
GOLDEN = 0x9E3779B97F4A7C15  # 2^64 divided by the golden ratio
BASE = 0x100000001B3


def salt(turn: int) -> np.uint64:
    """A different odd-looking 64-bit constant for each turn."""
    return np.uint64(GOLDEN * turn % (1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the text hash's base and of its inverse, grown to the longest text seen."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> None:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            cls.up, cls.down = (np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)]))
                                for b in (BASE, pow(BASE, -1, 1 << 64)))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z counted as lower case, split at ASCII white space."""
    raw = np.frombuffer(text.encode(), np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    start, end = edge[::2], edge[1::2]
    Powers.upto(len(raw) + 1)
    letters = raw.astype(np.uint64) + np.where((raw >= 65) & (raw <= 90), np.uint64(33), np.uint64(1))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(letters * Powers.up[:len(raw)], dtype=np.uint64)])
    return mixed((sums[end] - sums[start]) * Powers.down[start])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingles of ``size`` words; a shorter text is one shingle."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = mixed(total + salt(size)) + words[i:len(words) - size + 1 + i]
    return np.unique(total)


def sketch(items: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The fast similarity sketch of a non-empty set."""
    empty, none = np.ones(bins, bool), np.uint64(2**64 - 1)
    out = np.zeros(bins, np.uint64)
    for turn in range(2 * bins):
        value = mixed(items + salt(turn + 1))
        if turn < bins:
            lowest = np.full(bins, none)
            np.minimum.at(lowest, (value % np.uint64(bins)).astype(np.int64), value)
            filled = empty & (lowest != none)
            out[filled] = lowest[filled]
            empty &= ~filled
        elif empty[turn - bins]:
            out[turn - bins], empty[turn - bins] = value.min(), False
        if not empty.any():
            break
    return out


def sketched(docs: DataFrame, words: int) -> DataFrame:
    """``(doc, a, b, n_shingles, bands)``: a digest of the word sequence, the set's size and its bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            a, b, sizes, bands = [], [], [], []
            for value in batch.column(1):
                hashes = word_hashes(value.as_py() or "")
                places = np.arange(1, len(hashes) + 1, dtype=np.uint64)
                for digest, step in ((a, salt(1)), (b, np.uint64(BASE))):
                    digest.append(mixed(hashes + places * step).sum(dtype=np.uint64).astype(np.int64))
                items = shingles(hashes, words)
                sizes.append(len(items))
                key = band.copy()
                if len(items):
                    for column in sketch(items).reshape(BANDS, ROWS).T:
                        key = mixed(key * salt(1) + column)
                bands.append(key.astype(np.int64) if len(items) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc", "a", "b", "n_shingles", "bands"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc {kind}, a bigint, b bigint, n_shingles bigint, bands array<bigint>")


def similar(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs (a, b)`` whose full sets are at least ``percent`` similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, items = None, None
        for batch in batches:
            keep = []
            for pivot, left, right in zip(batch.column("a"), batch.column("left"), batch.column("right")):
                if pivot.as_py() != last:
                    last, items = pivot.as_py(), shingles(word_hashes(left.as_py()), words)
                other = shingles(word_hashes(right.as_py()), words)
                common = len(np.intersect1d(items, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(items) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select(F.col("doc"), F.coalesce("text", F.lit("")).alias("text"))
    joined = (pairs.join(texts.select(F.col("doc").alias("b"), F.col("text").alias("right")), "b")
              .join(texts.select(F.col("doc").alias("a"), F.col("text").alias("left")), "a"))
    kind = docs.schema["doc"].dataType.simpleString()
    return joined.select("a", "b", "left", "right").mapInArrow(run, f"a {kind}, b {kind}")


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``(doc, text)`` of all documents in ``ids (doc)``, and of a few others.

    Most documents share no band with another, and their texts should not be
    shuffled to find that out.  Every id sets one of :data:`MARKS` bits, and a text is
    taken where it is read if its bit is set.  Others that hit a set bit by chance only
    cost their transport, as the joins that follow are on the ids themselves.
    """
    def placed(rows: DataFrame) -> DataFrame:
        mark = F.pmod(F.xxhash64("doc"), F.lit(MARKS))
        return (rows.withColumn("mark_row", F.floor(mark / MARKS_A_ROW).cast("int"))
                .withColumn("mark", (mark % MARKS_A_ROW).cast("int")))

    marks = placed(ids).groupBy("mark_row").agg(F.bitmap_construct_agg(F.col("mark").cast("long")).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.shiftright("mark", 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = placed(docs.select("doc", "text")).join(F.broadcast(marks), "mark_row")
    return stored(found.where(F.getbit(byte, F.col("mark") % 8) == 1).select("doc", "text"), "compared-texts")


def groups_of(members: DataFrame) -> DataFrame:
    """``(leader, doc, size, lead_size)``: two documents that share a band share a group.

    The leader of a band is its document that meets most others over all bands.
    Near copies of one text mostly share bands with the least edited of them, so
    their bands have one leader and each copy is listed once, not once per band.
    """
    counts = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(counts, "band"), "bands")
    reach = shared.groupBy("doc").agg(F.sum("n").alias("reach"))
    leaders = (shared.join(reach, "doc").groupBy("band")
               .agg(F.max(F.struct("reach", "doc", "size")).alias("top"))
               .select("band", F.col("top.doc").alias("leader"), F.col("top.size").alias("lead_size")))
    return stored(shared.join(leaders, "band").where("doc != leader")
                  .select("leader", "doc", "size", "lead_size").distinct(), "groups")


def block_links(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` (rows) and ``right`` (columns) are at least ``percent`` similar."""
    places = []
    known = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for sets in (left, right):
        items = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.searchsorted(known, items)
        found = at < len(known)
        found[found] = known[at[found]] == items[found]
        places.append((owner[found], at[found]))
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(known), COLUMNS):
        sides = []
        for sets, (owner, at) in zip((left, right), places):
            here = (at >= start) & (at < start + COLUMNS)
            holds = np.zeros((len(sets), min(COLUMNS, len(known) - start)), np.float32)
            holds[owner[here], at[here] - start] = 1
            sides.append(holds)
        common += sides[0] @ sides[1].T
    total = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :]
    return 100 * common.astype(np.int64) >= percent * (total - common.astype(np.int64))


def compared(groups: DataFrame, components: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between documents that are not in their leader's component and all others of the group.

    Both sides are cut into blocks of about :data:`BLOCK` shingles, and a task compares
    one block with one other.  It returns one link per document at most, to the
    lowest document that it reaches there.
    """
    part = components.toDF("doc", "part")
    named = (groups.join(part, "doc", "left").join(part.toDF("leader", "lead_part"), "leader", "left")
             .withColumn("apart", F.coalesce("part", "doc") != F.coalesce("lead_part", "leader")))
    # Stored before the count by leader, which would keep the join from splitting a large group.
    named = stored(named, "named-groups")
    blocks = [F.ceil(F.sum(size) / BLOCK).cast("int").alias(name)
              for size, name in ((F.when(F.col("apart"), F.col("size")), "rows"), (F.col("size"), "columns"))]
    spans = named.groupBy("leader").agg(*blocks, F.count("*").alias("n")).where("rows > 0 and n > 1")
    texts = docs.select("doc", "text")
    open_rows = named.join(spans, "leader").select("leader", "doc", "apart", "rows", "columns").join(texts, "doc")

    def dealt(rows: DataFrame, own: str, other: str, left: bool) -> DataFrame:
        return (rows.withColumn(own[:-1], F.pmod(F.xxhash64("doc"), F.col(own)).cast("int"))
                .withColumn(other[:-1], F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("leader", "row", "column", F.lit(left).alias("left"), "doc", "text"))

    def compare(table: pa.Table) -> pa.Table:
        side = table.column("left").to_numpy()
        ids = table.column("doc").to_numpy()
        sets = [shingles(word_hashes(t.as_py()), words) for t in table.column("text")]
        left, right = np.flatnonzero(side), np.flatnonzero(~side)
        if not len(left) or not len(right):
            return pa.table({"a": ids[:0], "b": ids[:0]})
        close = block_links([sets[i] for i in left], [sets[i] for i in right], percent)
        low = [ids[left], ids[right]]
        top = ids.max()
        while True:  # spread the lowest id over the links
            first = np.minimum(low[0], np.where(close, low[1][None, :], top).min(axis=1))
            second = np.minimum(low[1], np.where(close, first[:, None], top).min(axis=0))
            if (first == low[0]).all() and (second == low[1]).all():
                break
            low = [first, second]
        return pa.table({"a": np.concatenate([ids[left], ids[right]]), "b": np.concatenate(low)})

    kind = docs.schema["doc"].dataType.simpleString()
    both = (dealt(open_rows.where("apart"), "rows", "columns", True)
            .unionByName(dealt(open_rows, "columns", "rows", False)))
    return both.groupBy("leader", "row", "column").applyInArrow(compare, f"a {kind}, b {kind}").where("a != b")


def linked(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Components ``(node, component)`` of all representatives that share a band and are similar."""
    groups = groups_of(members)
    docs = texts_of(docs, groups.select("doc").union(groups.select("leader")))
    # Sets of too different sizes cannot be similar enough.
    near_size = 100 * F.least("size", "lead_size") >= percent * F.greatest("size", "lead_size")
    pairs = groups.where(near_size).select(F.col("leader").alias("a"), F.col("doc").alias("b"))
    components = connected_components(similar(pairs, docs, words, percent))
    more = compared(groups, components, docs, words, percent)
    return connected_components(more.unionByName(components.toDF("a", "b")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` of their union.  ``component_id`` is the smallest key that a
    document reaches over links, and the document with that key is ``kept``.  A
    text with fewer words is one shingle; null texts and texts without words have
    none and link with nothing.  Repeated rows stay and share their component;
    other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    rows = stored(sketched(docs, words), "sketches")
    # One representative, the smallest key, for all copies of a word sequence.
    classes = stored(rows.where("n_shingles > 0").groupBy("a", "b").agg(
        F.min("doc").alias("first"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")), "classes")
    members = classes.select(F.explode("bands").alias("band"), F.col("first").alias("doc"), "size")
    components = linked(members, docs, words, percent)
    named = (classes.select("a", "b", "first").join(components, F.col("first") == F.col("node"), "left")
             .select("a", "b", F.coalesce("component", "first").alias("first")))
    found = rows.select("doc", "a", "b", "n_shingles").join(named, ["a", "b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc"))
    return found.select(F.col("doc").alias(key), "n_shingles", component.alias("component_id"),
                        (F.col("doc") == component).alias("kept"))
