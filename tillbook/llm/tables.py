"""Shared table steps: reading, storing a step's rows, ranks and running totals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.session import scratch_folder

# The six ASCII white-space characters; everything else belongs to a word.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with the schema it was written with."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` once below the shared checkpoint folder and read them back.

    Later steps then start from files instead of recomputing the plan, also
    when executors are lost, and every reader sees the same rows.
    """
    path = scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ranked(rows: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Number all rows from 0 in one global order, without a single-task window.

    The rows are range-partitioned and sorted; the generated ids then grow in
    that order, and the only global step sums one row count per partition.
    """
    placed = stored(rows.sort(*order).withColumn("_at", F.monotonically_increasing_id()), "ranked")
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    counts = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    # One row per partition, so the broadcast is bounded by their number.
    return (placed.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_at") % F.lit(1 << 33))
            .drop("_part", "_at", "_start"))


def running_total(rows: DataFrame, groups: list[str], place: str, amount: Column, name: str,
                  ties: list[str]) -> DataFrame:
    """Add the sum of ``amount`` over all earlier rows of a row's group.

    ``place`` is a uniform 64-bit hash that orders the group; ``ties`` settle
    equal places.  Its range is cut into about as many cells as the square root
    of the row count: one window sums within a cell, another over the cells, so
    a group holding a third of all rows is still spread over many tasks.
    ``groups`` must not be null, and ``rows`` should be a stored table, as it is
    read several times.
    """
    cells = math.isqrt(rows.count()) + 1
    share = F.col(place).cast("double") / F.lit(2.0**64) + F.lit(0.5)
    rows = (rows.withColumn("_amount", amount)
            .withColumn("_cell", F.least(F.floor(share * cells), F.lit(cells - 1)).cast("long")))
    keys = [*groups, "_cell"]
    earlier = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys).agg(F.sum("_amount").alias("_sum"))
              .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    inside = (Window.partitionBy(*keys).orderBy(place, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(starts, keys)
            .withColumn(name, F.col("_before") + F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
            .drop("_cell", "_amount", "_before"))
