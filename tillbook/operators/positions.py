"""Numbering rows 1, 2, 3, ... within groups in a total order, without hot tasks.

``row_number().over(Window.partitionBy(group).orderBy(...))`` sends every row
of a group to one task.  When one budget owns a third of all expenses, that
task sorts a third of the table alone.  Here the caller names a *cell* for each
row, a coarse prefix of the order such as the hour of an entry:

1. Rows are counted per group and cell (combined before the shuffle), and a
   window over those counts says how many rows of the group lie in earlier cells.
2. ``row_number`` runs within each cell, and the two are added.

A hot group is so spread over as many tasks as it has cells, whatever its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows without a time are told apart by blocks of this many ids.
ID_BLOCK = 1 << 16


def time_cell(time: str, *ties: Column, key: str = "id") -> Column:
    """The hour of ``time``; rows without one lie after all others, by ``ties`` and blocks of ids."""
    missing = F.col(time).isNull()
    return F.struct(
        missing.alias("missing"),
        F.coalesce(F.to_date(time), F.lit("1970-01-01").cast("date")).alias("day"),
        F.coalesce(F.hour(time), F.lit(0)).alias("hour"),
        *[F.when(missing, tie).otherwise(F.lit(0)).alias(f"tie{i}") for i, tie in enumerate(ties)],
        F.when(missing, F.floor(F.col(key) / ID_BLOCK)).otherwise(F.lit(0)).alias("block"),
    )


def number_within(
    rows: DataFrame,
    group: str,
    cell: Column,
    order: Sequence[Column],
    descending: bool = False,
    name: str = "position",
    amount: str | None = None,
    total: str = "total",
) -> DataFrame:
    """Add ``name``: 1-based row number within ``group`` following ``order``.

    Rows of a lower ``cell`` (of a higher one if ``descending``) must come first
    in ``order``, which must be total within a group.  ``group`` and ``cell``
    must not be NULL.  With ``amount``, ``total`` is the sum of that column up to
    and including the row; NULL adds nothing.
    """
    rows = rows.withColumn("_cell", cell)
    value = F.coalesce(F.col(amount), F.lit(0)) if amount else F.lit(0)
    cells = rows.groupBy(group, "_cell").agg(F.count("*").alias("_rows"), F.sum(value).alias("_sum"))
    by_cell = F.col("_cell").desc() if descending else F.col("_cell").asc()
    earlier = Window.partitionBy(group).orderBy(by_cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(
        group, "_cell",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
    )
    inside = Window.partitionBy(group, "_cell").orderBy(*order)
    numbered = rows.join(starts, [group, "_cell"]).withColumn(
        name, (F.col("_rows_before") + F.row_number().over(inside)).cast("bigint"))
    if amount:
        so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        numbered = numbered.withColumn(total, F.col("_sum_before") + F.sum(value).over(so_far))
    return numbered.drop("_cell", "_rows_before", "_sum_before")
