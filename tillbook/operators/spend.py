"""Spending per category: the aggregate every ledger report starts from.

Expense rows may arrive twice, identical; a repeated row counts once.  The
aggregate is computed before any join (joining first and summing after
would multiply allocations by the number of expenses).  Two steps:

1. ``distinct`` on (category_id, id, amount): hashed on the id as well, so a
   category holding a third of all rows is still spread over every task.
2. ``groupBy(category_id)``: Spark's partial aggregation collapses each task's
   rows to one per category before the shuffle, so the hot category sends one
   row per task, not one per expense.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows repeated exactly count once."""
    return df.dropDuplicates()


def category_spend(expenses: DataFrame) -> DataFrame:
    """``(category_id, n_expenses, spent)`` over distinct expense rows.

    ``n_expenses`` counts rows, NULL amounts included; ``spent`` is the sum of
    amounts, NULL when there is no non-NULL amount.  Categories without
    expenses have no row.
    """
    rows = expenses.select("category_id", "id", "amount").distinct()
    return rows.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n_expenses"),
        F.sum("amount").alias("spent"),
    )


def budget_allocations(categories: DataFrame) -> DataFrame:
    """``(budget_id, allocated, n_categories)``: plain sum of each budget's allocations."""
    return categories.groupBy("budget_id").agg(
        F.sum("amount").alias("allocated"),
        F.count(F.lit(1)).alias("n_categories"),
    )
