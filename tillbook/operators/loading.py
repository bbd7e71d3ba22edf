"""Bulk-loading rows into a ledger, parents first, with ids and defaults filled in.

Incoming rows may omit columns that have defaults (filled with
:func:`~tillbook.operators.posts.fill_defaults`, insert time fixed once as
``as_of``) and may omit ``id`` (then numbered above the table's high-water
mark by a per-row rule, no global window).  Rows are appended in ownership
order, users to deposits, and the result can be audited with
:func:`~tillbook.operators.quality.ledger_audit` or cleaned with
:func:`~tillbook.operators.quarantine.ingest`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.posts import fill_defaults
from tillbook.schema import LEDGER_SCHEMAS, LEDGER_TABLES, PARENTS, Ledger
from tillbook.session import scratch_folder
from tillbook.sources.parquet import high_water_mark, write_table


def gapless_ids(rows: DataFrame) -> DataFrame:
    """Add ``new_id``: 1, 2, 3, ... over all rows in ascending order of ``id``.

    The rows are sorted by range and written once; ids generated per partition
    then need one offset per partition, so no task sees the whole table.
    """
    spark = rows.sparkSession
    placed = rows.sort("id").withColumn("_at", F.monotonically_increasing_id())
    placed = spark.read.parquet(write_table(placed, scratch_folder(spark, "new_ids"), "placed"))
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    # One row per partition, which bounds the broadcast.
    new_id = F.col("_start") + F.col("_at") % F.lit(1 << 33) + 1
    return placed.join(F.broadcast(starts), "_part").withColumn("new_id", new_id).drop("_part", "_at", "_start")


def renumber(ledger: Ledger) -> tuple[Ledger, DataFrame]:
    """Give every row of a consistent ledger a new id from 1 and keep children with their parents.

    Returns the renumbered ledger and ``(table, source_id, id, parent_id)`` of
    every row, where ``parent_id`` is new as well (NULL for users).  The same
    tables always get the same ids.
    """
    numbers: dict[str, DataFrame] = {}
    tables, listed = {}, []
    for name in LEDGER_TABLES:  # parents come before children
        rows = gapless_ids(ledger.table(name))
        numbers[name] = rows.select(F.col("id").alias("_old"), F.col("new_id").alias("_new"))
        parent_id = F.lit(None).cast("bigint")
        if name in PARENTS:
            column, parent = PARENTS[name]
            rows = rows.join(numbers[parent].withColumnRenamed("_old", column), column)
            rows, parent_id = rows.withColumn(column, F.col("_new")).drop("_new"), F.col(column)
        listed.append(rows.select(F.lit(name).alias("table"), F.col("id").alias("source_id"),
                                  F.col("new_id").alias("id"), parent_id.alias("parent_id")))
        tables[name] = rows.withColumn("id", F.col("new_id")).select(*LEDGER_SCHEMAS[name].fieldNames())
    return Ledger(**tables), reduce(DataFrame.unionByName, listed)


def load_rows(ledger: Ledger, rows: dict[str, DataFrame], as_of, order_by: str = "seq") -> Ledger:
    """Append ``rows[table]`` to each table, parents first.

    Rows without an ``id`` column must carry ``order_by`` (a unique, positive
    arrival number); their ids are ``high_water + order_by``.  Explicit ids are
    kept as given.
    """
    marks = dict(ledger.high_water)
    tables = {}
    for name in LEDGER_TABLES:
        current = ledger.table(name)
        if name not in rows:
            tables[name] = current
            continue
        given, top = rows[name], high_water_mark(ledger, name)
        if "id" not in given.columns:
            given = given.withColumn("id", F.lit(top) + F.col(order_by))
        incoming = fill_defaults(given, name, as_of)
        marks[name] = max(top, incoming.agg(F.max("id")).first()[0] or 0)
        columns = LEDGER_SCHEMAS[name].fieldNames()
        tables[name] = current.unionByName(incoming.select(*columns))
    return Ledger(**tables, high_water=marks)
