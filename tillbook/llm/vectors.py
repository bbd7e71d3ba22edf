"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits recursively at the median projection on a random direction.  A
vector close to a split goes to both sides, so near neighbours are separated only
if they lie far apart along the direction; several trees make a miss in all of
them negligible.  Vectors are compared exactly within leaves, and a pair that
meets in several leaves counts in the first one only.  Equal vectors enter as one with
their number, so a vector that a third of all rows hold costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import connected_components
from tillbook.llm.tables import stored

SAMPLE_ROWS = 20_000
TREES = 4
# Unit vectors with cosine 0.98 differ by 0.2, so by 0.025 on a random direction of 64 dimensions.
OVERLAP = 0.02
LEAF_ROWS = 256


@dataclass(frozen=True)
class Forest:
    """Directions per tree and level, and the threshold of each inner node in heap order."""

    directions: np.ndarray  # trees x levels x dimensions
    thresholds: np.ndarray  # trees x inner nodes

    def leaves(self, units: np.ndarray) -> list[list[int]]:
        """The numbers of all leaves that each unit vector falls into, over all trees."""
        found: list[list[int]] = [[] for _ in units]
        levels = self.directions.shape[1]
        for tree, limits in enumerate(self.thresholds):
            rows, nodes = np.arange(len(units)), np.zeros(len(units), np.int64)
            for level in range(levels):
                offset = units[rows] @ self.directions[tree, level] - limits[nodes]
                left, right = offset < OVERLAP, offset > -OVERLAP
                rows = np.concatenate([rows[left], rows[right]])
                nodes = np.concatenate([2 * nodes[left] + 1, 2 * nodes[right] + 2])
            for row, leaf in zip(rows.tolist(), (nodes + tree * 2 ** (levels + 1)).tolist()):
                found[row].append(leaf)
        return found


def unit_rows(vectors: list) -> tuple[np.ndarray, np.ndarray]:
    """Double-precision unit vectors, and which of ``vectors`` are usable.

    Null and zero vectors, those with null or non-finite components, and those
    of another length than the first usable one are not.
    """
    arrays = [np.zeros(0) if v is None else np.array(v, float) for v in vectors]
    good = np.array([bool(len(a)) and bool(np.isfinite(a).all()) and bool(a.any()) for a in arrays], bool)
    if not good.any():
        return np.zeros((0, 1)), good
    size = len(arrays[int(np.argmax(good))])
    good &= np.array([len(a) == size for a in arrays])
    matrix = np.stack([a for a, g in zip(arrays, good) if g])
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # keeps very small and large ones exact
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), good


def fit_forest(vectors: DataFrame, column: str, rows: int, seed: int = 0) -> Forest | None:
    """Trees with medians of a hash-chosen sample of at most :data:`SAMPLE_ROWS` vectors."""
    sample = vectors.select(column).orderBy(F.xxhash64(column)).limit(SAMPLE_ROWS).collect()
    units, _ = unit_rows([r[0] for r in sample])
    if not len(units):
        return None
    levels = max(1, int(np.ceil(np.log2(max(2, rows / LEAF_ROWS)))))
    levels = min(levels, max(1, int(np.log2(len(units))) - 3))  # medians of at least 8 vectors
    directions = np.random.default_rng(seed).normal(size=(TREES, levels, units.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    thresholds = np.zeros((TREES, 2**levels - 1))
    for tree in range(TREES):
        nodes = np.zeros(len(units), np.int64)
        for level in range(levels):
            at = units @ directions[tree, level]
            for node in range(2**level - 1, 2 ** (level + 1) - 1):
                inside = at[nodes == node]
                thresholds[tree, node] = np.median(inside) if len(inside) else 0.0
            nodes = 2 * nodes + 1 + (at > thresholds[tree, nodes])
    return Forest(directions, thresholds)


def compare_block(block: pd.DataFrame, leaf: int, crossing: bool, cosine: float) -> pd.DataFrame:
    """Links per vector within one leaf, or between its two blocks if ``crossing``.

    Returns each linked vector's number of links that count here, each with as many as
    the ``copies`` of the other vector, and the smallest id it reaches here.
    """
    block = block.sort_values("id")
    ids = block["id"].to_numpy()
    units, _ = unit_rows(list(block["vector"]))
    close = (units @ units.T >= cosine) & (ids[:, None] != ids[None, :])
    if crossing:
        part = block["part"].to_numpy()
        close &= part[:, None] != part[None, :]
    near = np.flatnonzero(close.any(axis=1))
    if not len(near):
        return pd.DataFrame({"id": [], "links": [], "low": []}).astype("int64")
    close, ids = close[np.ix_(near, near)], ids[near]
    # Pairs that already met in a leaf of a lower number are counted there.
    earlier = [[x for x in leaves if x < leaf] for leaves in block["leaves"].iloc[near]]
    columns = {x: i for i, x in enumerate(sorted({x for leaves in earlier for x in leaves}))}
    member = np.zeros((len(near), len(columns)), np.float32)
    for row, leaves in enumerate(earlier):
        member[row, [columns[x] for x in leaves]] = 1
    links = (close & (member @ member.T == 0)).astype(np.int64) @ block["copies"].to_numpy()[near]
    low = np.arange(len(near))
    while True:  # spread the smallest position over the links
        now = np.minimum(low, np.where(close, low[None, :], len(near)).min(axis=1))
        if (now == low).all():
            break
        low = now
    return pd.DataFrame({"id": ids, "links": links, "low": ids[low]})


def near_vectors(vectors: DataFrame, cosine: float = 0.98, key: str = "vec_id",
                 vector: str = "embedding", label: str = "label") -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors link if their labels are equal and not null and their cosine, in
    double precision, is at least ``cosine``.  ``component_id`` is the smallest
    key reachable over links.  Vectors that are null, zero or not finite link with
    nothing, nor do those of another length than most have (of equally frequent lengths,
    the larger counts).  Repeated rows count once, and vectors of one key do not link with
    each other; other columns are ignored; an empty table gives no rows.
    """
    all_rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    # A zero vector has no direction.
    usable = F.exists("vector", lambda x: x != 0) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    labelled = all_rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
    usual = labelled.groupBy(F.size("vector").alias("entries")).count().orderBy(F.desc("count"), F.desc("entries")).first()
    labelled = labelled.where(F.size("vector") == (usual.entries if usual else 0))
    digest = [F.xxhash64("vector", "label").alias("a"), F.xxhash64(F.lit(1), "vector", "label").alias("b")]
    members = stored(labelled.select("id", *digest).distinct(), "equal-vectors")
    groups = stored(members.groupBy("a", "b").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-groups")
    different = stored(labelled.select("*", *digest).join(groups, ["id", "a", "b"]).dropDuplicates(["id", "a", "b"])
                       .select("id", "vector", "label", "copies"), "different-vectors")
    forest = fit_forest(different, "vector", different.count())
    plain = all_rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                            F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if forest is None:
        return plain
    shared = vectors.sparkSession.sparkContext.broadcast(forest)  # bounded by the sample

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, good = unit_rows(batch.column(1).to_pylist())
            fits = units.shape[1] == shared.value.directions.shape[2]
            leaves = shared.value.leaves(units) if fits else []
            rows = batch.filter(pa.array(good & fits, pa.bool_()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(leaves, pa.list_(pa.int64()))],
                                             names=["id", "vector", "label", "copies", "leaves"])

    kinds = dict(different.dtypes)
    schema = f"id {kinds['id']}, vector {kinds['vector']}, label {kinds['label']}, copies bigint, leaves array<bigint>"
    placed = stored(different.mapInArrow(place, schema), "leaves").withColumn("leaf", F.explode("leaves"))
    # A leaf that is too large is cut into parts, and every pair of parts is compared in a task of its own.
    sizes = placed.groupBy("leaf", "label").agg(F.ceil(F.count("*") / LEAF_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    spread = (placed.join(sizes, ["leaf", "label"]).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("low_part", F.least("part", "other")).withColumn("high_part", F.greatest("part", "other")))

    def compare(group: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return compare_block(block, group[0], group[2] != group[3], cosine)

    found = stored(spread.groupBy("leaf", "label", "low_part", "high_part")
                   .applyInPandas(compare, f"id {kinds['id']}, links bigint, low {kinds['id']}"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    linked = (groups.withColumnRenamed("id", "first").join(counts.withColumnRenamed("id", "first"), "first", "left")
              .join(components.withColumnRenamed("node", "first"), "first", "left")
              .select("a", "b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "first").alias("component")))
    results = members.join(linked, ["a", "b"]).groupBy("id").agg(F.sum("links").alias("links"), F.min("component").alias("component"))
    component = F.coalesce("component", "id")
    return all_rows.select("id").join(results, "id", "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))
