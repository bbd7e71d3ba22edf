"""Loading a ledger snapshot into a clean ledger plus a quarantine.

Rows repeated exactly keep one copy.  A remaining row is quarantined when it
breaks a rule of its own (``required``, ``bounds``), when a unique value of it
is already held by a lower-id row that passes those rules (``unique``: the
first holder keeps the value), or when its parent is missing or itself
quarantined (``reference``, applied from users down the ownership tree).

Quarantined rows are reported as ``(table, id, rule, column)``, one row per
reason.  Each step is a grouped aggregate or a join keyed on ids, so the cost
is a fixed number of shuffles per table whatever the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.quality import (
    _flag_columns,
    bounds_flags,
    required_violations,
    table_counts,
)
from tillbook.schema import LEDGER_TABLES, PARENTS, UNIQUE, Ledger
from tillbook.session import materialize, scratch_folder
from tillbook.sources.parquet import read_table, write_table


@dataclass(frozen=True)
class Ingested:
    clean: Ledger
    quarantine: DataFrame
    counts: DataFrame


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _own_violations(rows: DataFrame, table: str) -> DataFrame:
    """Required and bounds failures, then the lower-id holder rule for unique columns."""
    own = [required_violations(rows, table)]
    flags = bounds_flags(table)
    if flags:
        own.append(_flag_columns(rows, flags, table, "bounds"))
    basic = _union(own)
    passing = rows.join(basic.select("id"), "id", "left_anti")
    for col in UNIQUE[table]:
        first = passing.where(F.col(col).isNotNull()).groupBy(col).agg(F.min("id").alias("_first_id"))
        later = rows.join(first, col, "inner").where(F.col("id") > F.col("_first_id"))
        own.append(
            later.select(
                F.lit(table).alias("table"), F.col("id").cast("bigint").alias("id"),
                F.lit("unique").alias("rule"), F.lit(col).alias("column"),
            )
        )
    return _union(own)


def ingest(ledger: Ledger) -> Ingested:
    """Split a snapshot into kept rows and quarantined reasons, with per-table counts.

    Only the quarantined ids travel down the ownership tree: a child is an
    orphan when its parent id is missing from the parent table or among the
    parent's quarantined ids.  Those reason lists are small, so each is
    written once (checkpointed) and every later step reads it instead of
    repeating the parent's plan.
    """
    spark = ledger.users.sparkSession
    # Repeats are dropped once; all later steps read the written rows.
    folder = scratch_folder(spark, "distinct")
    distinct = {}
    for table in LEDGER_TABLES:
        write_table(ledger.table(table).dropDuplicates(), folder, table)
        distinct[table] = read_table(spark, folder, table)
    reasons: list[DataFrame] = []
    bad_ids: dict[str, DataFrame] = {}
    kept: dict[str, DataFrame] = {}
    for table in LEDGER_TABLES:  # parents come before children
        rows = distinct[table]
        found = [_own_violations(rows, table)]
        if table in PARENTS:
            column, parent = PARENTS[table]
            missing = rows.join(distinct[parent].select(F.col("id").alias(column)), column, "left_anti")
            dropped = rows.join(bad_ids[parent].select(F.col("id").alias(column)), column, "left_semi")
            found.append(
                missing.unionByName(dropped).select(
                    F.lit(table).alias("table"), F.col("id").cast("bigint").alias("id"),
                    F.lit("reference").alias("rule"), F.lit(column).alias("column"),
                )
            )
        table_reasons = materialize(_union(found).distinct())
        reasons.append(table_reasons)
        bad_ids[table] = table_reasons.select("id").distinct()
        kept[table] = rows.join(bad_ids[table], "id", "left_anti")
    quarantine = _union(reasons)
    counts = table_counts(
        spark,
        {
            "rows_read": {t: ledger.table(t) for t in LEDGER_TABLES},
            "distinct_rows": distinct,
            "rows_kept": kept,
        },
    ).select(
        "table",
        "rows_read",
        (F.col("rows_read") - F.col("distinct_rows")).alias("repeats"),
        (F.col("distinct_rows") - F.col("rows_kept")).alias("rows_quarantined"),
        "rows_kept",
    )
    return Ingested(clean=ledger.with_tables(**kept), quarantine=quarantine, counts=counts)
