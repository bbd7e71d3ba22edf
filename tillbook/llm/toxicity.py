"""Toxic passages as maximum-scoring segments of token log-odds.

Training counts in how many toxic and how many clean texts each word stem occurs.
Their log-odds ratio, with a Dirichlet prior set by the stem's overall frequency,
is the token's score; all other tokens cost a little.  One linear scan per text
then finds every maximal segment.  Long clean texts have high-scoring segments by
chance, so a segment counts by how far its score exceeds the extreme value to
expect in a clean text of that length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PUNCTUATION = ".,;:!?\"'()|[]{}<>*_-"
STEM_LETTERS = 5
GAP_COST = 0.5
TOKEN = re.compile(r"\S+")
# Evidence is counted in steps of one unit up to this, so its histogram is bounded.
MAX_EVIDENCE = 40


@dataclass(frozen=True)
class ToxicityModel:
    """Stem scores, the clean rate of segments, and the map from evidence to a probability."""

    scores: dict[str, float]
    clean_rate: float = 1e-6
    intercept: float = 0.0
    slope: float = 1.0

    def segments(self, text: str) -> list[tuple[int, int, float]]:
        """Every maximal segment as (first token, last token, score)."""
        known, hits = self.scores, []
        for at, token in enumerate(text.lower().split()):
            stem = token.strip(PUNCTUATION)[:STEM_LETTERS]
            if stem in known:
                hits.append((at, known[stem]))
        return maximal_segments(hits)

    def evidence(self, segments: list[tuple[int, int, float]], n_tokens: int) -> float:
        """Sum of the scores above the extreme value of a clean text of this length."""
        chance = math.log(max(1.0, self.clean_rate * n_tokens))
        return min(sum(max(0.0, score - chance) for *_, score in segments), MAX_EVIDENCE)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-(self.intercept + self.slope * evidence)))


def maximal_segments(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs over ``hits`` (token position, positive score).

    Tokens between hits cost :data:`GAP_COST` each.  A run is maximal if no part
    of it and no longer run scores higher.  Linear in the number of hits: each
    kept run remembers the nearest earlier run with a lower start.
    """
    runs: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, lower run
    total, previous = 0.0, -1
    for at, score in hits:
        total -= GAP_COST * (at - previous - 1)
        first, before, total, previous = at, total, total + score, at
        while True:
            lower = len(runs) - 1
            while lower >= 0 and runs[lower][2] >= before:
                lower = runs[lower][4]
            if lower < 0 or runs[lower][3] >= total:
                break
            first, before = runs[lower][0], runs[lower][2]
            del runs[lower:]
        runs.append((first, at, before, total, lower))
    return [(first, last, after - before) for first, last, before, after, _ in runs]


def integers(**columns: list[int]) -> pa.RecordBatch:
    """A batch of whole-number columns, typed even when it has no rows."""
    return pa.RecordBatch.from_pydict(columns, pa.schema([(name, pa.int64()) for name in columns]))


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[label].update({t.strip(PUNCTUATION)[:STEM_LETTERS] for t in text.lower().split()})
    stems = sorted(counts[0] | counts[1])
    for i in range(0, len(stems), 50_000):
        part = stems[i:i + 50_000]
        counted = integers(toxic=[counts[1][s] for s in part], clean=[counts[0][s] for s in part])
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *counted.columns], names=["stem", "toxic", "clean"])


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", prior: float = 50.0,
                 min_texts: int = 3, min_log_odds: float = 2.0, min_z: float = 3.5) -> ToxicityModel:
    """Train on the rows of ``labelled``, which the caller bounds (see :func:`training_rows`).

    Equal texts with the same label count once, so copies add no evidence.  Rows
    with a null text or label are left out.  Without toxic rows every text gets a
    score below one half.
    """
    rows = (labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
            .where("text is not null and label in (0, 1)").dropDuplicates())
    sizes = dict(rows.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = (rows.mapInArrow(_count_stems, "stem string, toxic bigint, clean bigint")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    share = F.lit(prior) * (F.col("toxic") + F.col("clean")) / max(1, toxic + clean)
    odds = [(F.col(c) + share) / (n + prior - F.col(c) - share + 1) for c, n in (("toxic", toxic), ("clean", clean))]
    log_odds = F.log(odds[0] / odds[1])
    spread = F.sqrt(1 / (F.col("toxic") + share) + 1 / (F.col("clean") + share))
    # Bounded by the words of the training rows.
    found = (counts.where(F.col("toxic") >= min_texts).select("stem", log_odds.alias("score"), spread.alias("spread"))
             .where((F.col("score") >= min_log_odds) & (F.col("score") >= min_z * F.col("spread"))).collect())
    scores = {r["stem"]: r["score"] for r in found if r["stem"]}
    return calibrated(rows, ToxicityModel(scores), toxic, clean)


def calibrated(rows: DataFrame, model: ToxicityModel, toxic: int, clean: int) -> ToxicityModel:
    """Set the clean rate from the clean rows, then fit the probability to a histogram of evidence."""
    def chance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(t.split()), len(model.segments(t)))
                     for t in batch.column(0).to_pylist()]
            yield integers(tokens=[f[0] for f in found], segments=[f[1] for f in found])

    seen = (rows.where("label = 0").mapInArrow(chance, "tokens bigint, segments bigint")
            .agg(F.sum("tokens"), F.sum("segments")).first())
    # Segments of clean text thin out as e^-score from the lowest possible score on.
    least = min(model.scores.values(), default=0.0)
    rate = ((seen[1] or 0) + 0.5) / max(1, seen[0] or 0) * math.exp(least)
    model = ToxicityModel(model.scores, rate)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            steps = [round(model.evidence(model.segments(t), len(t.split()))) for t in texts]
            yield integers(step=steps, label=batch.column(1).to_pylist())

    histogram = rows.mapInArrow(weigh, "step bigint, label bigint").groupBy("step", "label").count().collect()
    x, y, n = (np.array([float(r[i]) for r in histogram]) for i in range(3)) if histogram else [np.zeros(1)] * 3
    a, b = math.log((toxic + 0.5) / (clean + 0.5)) if toxic < clean else 0.0, 0.1
    for _ in range(50):  # Newton steps of a lightly regularised logistic fit
        p = 1 / (1 + np.exp(-(a + b * x)))
        w = n * p * (1 - p)
        slope = np.array([(n * (y - p)).sum() - 0.01 * a, (n * (y - p) * x).sum() - 0.01 * b])
        curve = np.array([[w.sum() + 0.01, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 0.01]])
        step = np.clip(np.linalg.solve(curve, slope), -1, 1)
        a, b = a + step[0], b + step[1]
    return ToxicityModel(model.scores, rate, float(a), float(max(b, 0.0)))


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = 40_000,
                  key: str = "doc_id", label: str = "toxic") -> DataFrame:
    """At most ``max_rows`` labelled documents, the same ones on every run.

    The bound keeps the training set, its vocabulary and the broadcast keys small
    whatever the corpus holds.
    """
    chosen = (labels.where(F.col(label).isNotNull()).select(key, label)
              .orderBy(F.xxhash64(key), key).limit(max_rows))
    return docs.join(F.broadcast(chosen), key)


def score_documents(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score, passages)`` for every whole text.

    ``score`` is the probability that the text is toxic; ``passages`` holds the
    start, end (exclusive) and score of each segment in characters.  Null and
    empty texts have no passages and the lowest score.  Repeated rows stay, and
    other columns are ignored.
    """
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, passages = [], []
            for value in batch.column(1):
                content = value.as_py()
                found = model.segments(content)
                spans = [m.span() for m in TOKEN.finditer(content)] if found else []
                scores.append(model.probability(model.evidence(found, len(spans)) if found else 0.0))
                passages.append([{"start": spans[a][0], "end": spans[b][1], "score": s} for a, b, s in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, pa.list_(passage))],
                names=[key, "score", "passages"])

    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(
        run, f"`{key}` {kind}, score double, passages array<struct<start: bigint, end: bigint, score: double>>")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores at least ``limit``; all columns stay.

    Null and empty texts count as clean unless the model finds most texts toxic.
    """
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = []
            for value in batch.column(at):
                content = value.as_py() or ""
                found = model.segments(content)
                evidence = model.evidence(found, len(content.split())) if found else 0.0
                clean.append(model.probability(evidence) < limit)
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
