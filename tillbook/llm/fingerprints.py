"""Document fingerprints from closed syncmers.

A text is a sequence of tokens: words, long ones cut every eight characters.  Of
its runs of five tokens only those count whose lowest inner pair of tokens stands
at either end.  That choice depends on the run alone, so the same passage gives
the same anchors in any document, whatever surrounds it.  The fingerprint holds
every anchor with its position, so it tells how much two texts share, and where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOKEN = r"[^\x20\x09-\x0D]{1,8}"
ROWS_PER_CELL, MAX_CELLS = 500, 40_000


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it many times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column) -> Column:
    """All closed syncmers of a text in order: ``hash``, and ``at``, the number of the first token from 0.

    Null and empty texts, and those of fewer than five tokens, have one: the hash of
    the whole text at 0.
    """
    body = F.coalesce(text, F.lit(""))
    tokens = F.regexp_extract_all(body, F.lit(TOKEN), F.lit(0))
    pairs = bound(tokens, lambda t: F.transform(t, lambda x, i: F.xxhash64(x, F.get(t, i + 1))))

    def anchors(pair: Column) -> Column:
        def chosen(first: Column, i: Column) -> Column:
            last = F.get(pair, i + 3)
            edge, inner = F.least(first, last), F.least(F.get(pair, i + 1), F.get(pair, i + 2))
            return F.when(edge <= inner, F.struct(
                F.xxhash64(first, F.get(pair, i + 2), last).alias("hash"), i.cast("int").alias("at")))

        # The last pair of the text has no second token, so no run may reach it.
        return F.array_compact(F.transform(F.slice(pair, 1, F.greatest(F.size(pair) - 4, F.lit(0))), chosen))

    whole = F.array(F.struct(F.xxhash64(body).alias("hash"), F.lit(0).alias("at")))
    return bound(bound(pairs, anchors), lambda a: F.when(F.size(a) > 0, a).otherwise(whole))


def as_text(prints: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits per anchor: half its hash, then its position."""
    def digits(anchor: Column) -> Column:
        high = F.shiftleft(F.shiftrightunsigned(anchor["hash"], 32), 32)
        return F.lpad(F.lower(F.hex(high.bitwiseOR(anchor["at"].cast("long")))), 16, "0")

    return F.array_join(F.transform(prints, digits), "")


def likeness(left: Column, right: Column) -> Column:
    """Share of distinct anchors that two texts have in common, 0 to 1."""
    own, other = F.array_distinct(left["hash"]), F.array_distinct(right["hash"])
    return bound(F.size(F.array_intersect(own, other)), lambda both: both / (F.size(own) + F.size(other) - both))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller key; the last row gets the first's.

    Rows move once, to cells of neighbouring keys cut at approximate quantiles.  The
    largest key of each cell also visits the cell above, whose last row it follows.
    """
    count = rows.count()
    cells = min(MAX_CELLS, count // ROWS_PER_CELL + 1)
    shares = F.lit([i / cells for i in range(1, cells)] or [0.5])
    cuts = rows.agg(F.percentile_approx(key, shares, F.lit(max(10_000, 10 * cells)))).first()[0] or []
    cuts = sorted(set(cuts))
    step = int(len(cuts) ** 0.5) + 1
    coarse, fine = F.lit(cuts[::step] or [0]), F.lit(cuts or [0])
    # Two short searches instead of one over all cuts.
    group = F.size(F.filter(coarse, lambda c: c <= F.col(key)))
    inside = F.slice(fine, F.greatest(group - 1, F.lit(0)) * step + 1, step)
    cell = F.greatest(group - 1, F.lit(0)) * step + F.size(F.filter(inside, lambda c: c <= F.col(key)))
    placed = rows.withColumn("_cell", cell)
    over = Window.orderBy("_cell")
    heads = placed.groupBy("_cell").agg(F.max(key).alias("_head"))  # at most MAX_CELLS rows
    lowest = F.min("_cell").over(over.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("_head", F.coalesce(F.lead("_cell").over(over), lowest).alias("_host"))
    visits = placed.join(F.broadcast(heads), F.col(key) == F.col("_head"), "left").withColumn("_visit", F.explode(
        F.when(F.col("_host").isNull(), F.array(F.struct(F.lit(False).alias("guest"), F.col("_cell").alias("cell"))))
        .otherwise(F.array(F.struct(F.lit(False).alias("guest"), F.col("_cell").alias("cell")),
                           F.struct(F.lit(True).alias("guest"), F.col("_host").alias("cell"))))))
    order = Window.partitionBy("_visit.cell").orderBy("_visit.guest", F.desc(key))
    following = visits.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.where(~F.col("_visit.guest")).drop("_cell", "_head", "_host", "_visit")
