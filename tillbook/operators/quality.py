"""Integrity rules of the ledger as data-quality checks.

Parquet files enforce no key, uniqueness or reference constraint, so the
schema's rules run here as DataFrame checks that return the offending rows as
``(table, id, rule, column)``:

* ``required``  -- NULL in a NOT NULL column (empty text passes);
* ``unique``    -- a value of a unique column held by rows with different ids,
  or an id on more than one row;
* ``reference`` -- a child row whose direct parent is missing;
* ``bounds``    -- text longer than its ``varchar`` limit after trailing spaces.

Every check is a constant number of shuffles: uniqueness is a grouped count
(partially aggregated, so a value held by a third of the rows costs one row
per task before the shuffle) joined back to the rows, and references are anti
joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import stored_length
from tillbook.schema import LEDGER_TABLES, PARENTS, REQUIRED, TEXT_LIMITS, UNIQUE, Ledger


def _violation(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table"),
        F.col("id").cast("bigint").alias("id"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _flag_columns(df: DataFrame, flags: dict[str, object], table: str, rule: str) -> DataFrame:
    """One pass over a table: explode the names of flagged columns per row."""
    names = F.array(*[F.when(cond, F.lit(col)) for col, cond in flags.items()])
    hit = df.select("id", F.explode(F.array_compact(names)).alias("column"))
    return hit.select(
        F.lit(table).alias("table"), F.col("id").cast("bigint").alias("id"),
        F.lit(rule).alias("rule"), "column",
    )


def required_violations(df: DataFrame, table: str) -> DataFrame:
    flags = {col: F.col(col).isNull() for col in REQUIRED[table]}
    return _flag_columns(df, flags, table, "required")


def check_required(ledger: Ledger) -> DataFrame:
    """NULLs in NOT NULL columns; exact repeats give one row."""
    return _union([required_violations(ledger.table(t), t) for t in LEDGER_TABLES]).distinct()


def unique_violations(df: DataFrame, table: str) -> DataFrame:
    frames = []
    ids = df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    frames.append(_violation(ids, table, "unique", "id"))
    for col in UNIQUE[table]:
        pairs = df.where(F.col(col).isNotNull()).select(col, "id").distinct()
        shared = pairs.groupBy(col).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(col)
        frames.append(_violation(pairs.join(shared, col, "left_semi"), table, "unique", col))
    return _union(frames)


def check_unique(ledger: Ledger) -> DataFrame:
    """Repeated ids and values of unique columns shared by different ids."""
    return _union([unique_violations(ledger.table(t), t) for t in LEDGER_TABLES]).distinct()


def reference_violations(ledger: Ledger, table: str) -> DataFrame:
    column, parent = PARENTS[table]
    keys = ledger.table(parent).select(F.col("id").alias(column))
    orphans = ledger.table(table).join(keys, column, "left_anti")
    return _violation(orphans, table, "reference", column)


def check_references(ledger: Ledger) -> DataFrame:
    """Child rows whose direct parent is missing."""
    return _union([reference_violations(ledger, t) for t in PARENTS]).distinct()


def bounds_flags(table: str) -> dict[str, object]:
    return {col: stored_length(col) > limit for col, limit in TEXT_LIMITS.get(table, {}).items()}


def check_bounds(ledger: Ledger) -> DataFrame:
    """Text over its character limit (money columns are typed and always fit)."""
    frames = [
        _flag_columns(ledger.table(t), bounds_flags(t), t, "bounds") for t in TEXT_LIMITS
    ]
    return _union(frames).distinct()


def ledger_audit(ledger: Ledger) -> DataFrame:
    """Every violation of the four rules in one list, each kept once."""
    return _union(
        [check_required(ledger), check_unique(ledger), check_references(ledger), check_bounds(ledger)]
    ).distinct()


def balance_reconciliation(ledger: Ledger) -> DataFrame:
    """Budgets whose stored balance differs from the sum of their deposits."""
    sums = ledger.deposits.groupBy("budget_id").agg(F.sum("amount").alias("deposit_sum"))
    joined = ledger.budgets.select(F.col("id").alias("budget_id"), "balance").join(sums, "budget_id", "left")
    deposit_sum = F.coalesce(F.col("deposit_sum"), F.lit(0)).cast("decimal(22,2)")
    return joined.select(
        "budget_id",
        "balance",
        deposit_sum.alias("deposit_sum"),
        (F.col("balance") - deposit_sum).cast("decimal(22,2)").alias("difference"),
    ).where(F.col("balance").isNull() | (F.col("balance") != F.col("deposit_sum")))


def users_without_budget(ledger: Ledger) -> DataFrame:
    """Users that no budget points to, as a failed signup leaves them."""
    owners = ledger.budgets.select(F.col("user_id").alias("id"))
    return ledger.users.join(owners, "id", "left_anti").select(
        F.col("id").alias("user_id"), "username", "date_time"
    )


def cascade(ledger: Ledger) -> Ledger:
    """Remove rows whose parent is missing or removed, as cascading deletes would.

    Exact repeats count once.  Users are never removed.  Each table keeps the
    rows whose parent id is among the parent's kept ids (a semi join on ids).
    """
    users = ledger.users.dropDuplicates()
    budgets = ledger.budgets.dropDuplicates().join(
        users.select(F.col("id").alias("user_id")), "user_id", "left_semi"
    )
    categories = ledger.categories.dropDuplicates().join(
        budgets.select(F.col("id").alias("budget_id")), "budget_id", "left_semi"
    )
    expenses = ledger.expenses.dropDuplicates().join(
        categories.select(F.col("id").alias("category_id")), "category_id", "left_semi"
    )
    deposits = ledger.deposits.dropDuplicates().join(
        budgets.select(F.col("id").alias("budget_id")), "budget_id", "left_semi"
    )
    return ledger.with_tables(
        users=users, budgets=budgets, categories=categories, expenses=expenses, deposits=deposits
    )


def table_counts(spark, frames: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """One row per ledger table with a row count per named measure (0 when absent).

    ``frames`` maps a measure name to ``{table: rows}``.  Each count is a
    grouped aggregate keyed on the table name, joined to the fixed list of
    tables, so an empty table still reports zeros.
    """
    result = spark.createDataFrame([(t,) for t in LEDGER_TABLES], "table string")
    for measure, per_table in frames.items():
        tagged = _union([df.select(F.lit(t).alias("table")) for t, df in per_table.items()])
        counts = tagged.groupBy("table").agg(F.count(F.lit(1)).alias(measure))
        result = result.join(counts, "table", "left").withColumn(
            measure, F.coalesce(F.col(measure), F.lit(0)).cast("bigint")
        )
    return result


def cascade_counts(before: Ledger, after: Ledger) -> DataFrame:
    """Per table: distinct rows in, rows kept, rows removed."""
    spark = before.users.sparkSession
    counts = table_counts(
        spark,
        {
            "rows_in": {t: before.table(t).dropDuplicates() for t in LEDGER_TABLES},
            "rows_kept": {t: after.table(t) for t in LEDGER_TABLES},
        },
    )
    return counts.select(
        "table", "rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_removed")
    )
