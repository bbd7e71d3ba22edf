"""What leaves the live ledger: entries of past years, and the belongings of leaving users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.spend import distinct_rows
from tillbook.schema import MONEY, MONEY_LIMIT, Ledger
from tillbook.sources import high_water_mark

# Per table of entries: the table and column of its parent, and the entry's time.
ENTRIES = {"deposits": ("budgets", "budget_id", "date_time"), "expenses": ("categories", "category_id", "date")}


def old_entries(ledger: Ledger, table: str, before: dt.datetime) -> DataFrame:
    """Distinct dated rows of ``table`` older than ``before`` whose parent exists."""
    parents, parent, time = ENTRIES[table]
    known = ledger.table(parents).select(F.col("id").alias(parent))
    return distinct_rows(ledger.table(table).where(F.col(time) < F.lit(before).cast("timestamp_ntz"))
                         .join(known, parent, "left_semi").select(*ledger.table(table).columns))


def carried_sums(entries: DataFrame, table: str) -> DataFrame:
    """``(table, parent_id, entries_archived, amount)``: what replaces the given entries of each parent.

    A parent whose sum doesn't fit an amount has no row; its entries can't be archived.
    """
    total = F.coalesce(F.sum("amount"), F.lit(0))
    return (entries.groupBy(F.col(ENTRIES[table][1]).alias("parent_id"))
            .agg(F.count("*").alias("entries_archived"), total.alias("amount"))
            .where(F.abs("amount") < MONEY_LIMIT)
            .select(F.lit(table).alias("table"), "parent_id", "entries_archived", F.col("amount").cast(MONEY)))


def carried_entries(ledger: Ledger, sums: DataFrame, table: str, before: dt.datetime) -> DataFrame:
    """One new entry per row of ``sums``, dated ``before``, under an id above all earlier ones."""
    _, parent, time = ENTRIES[table]
    first = sums.agg(F.min("parent_id")).first()[0] or 0
    new_id = F.lit(high_water_mark(ledger, table)) + F.col("parent_id") - F.lit(first) + 1
    return sums.select(new_id.alias("id"), F.col("parent_id").alias(parent), F.lit("").alias("description"), "amount",
                       F.lit(before).cast("timestamp_ntz").alias(time)).select(*ledger.table(table).columns)


def belongings(ledger: Ledger, user_ids: DataFrame) -> DataFrame:
    """Every distinct ledger row that the users in ``user_ids`` (one column) own, themselves included.

    Returns ``(user_id, table, id, parent_id, text, amount, date_time)``, the same columns
    for all five tables; passwords are left out.  Unknown users have no rows.
    """
    asked = user_ids.select(F.col(user_ids.columns[0]).alias("id")).distinct()
    users = ledger.users.join(asked, "id", "left_semi")
    owners = users.select(F.col("id").alias("user_id")).distinct()
    budgets = ledger.budgets.join(owners, "user_id", "left_semi")
    by_budget = budgets.select(F.col("id").alias("budget_id"), "user_id").distinct()
    categories = ledger.categories.join(by_budget, "budget_id")
    by_category = categories.select(F.col("id").alias("category_id"), "user_id").distinct()

    def listed(rows: DataFrame, table: str, owner: str, parent: str | None = None, text: str | None = None,
               amount: str | None = None, time: str | None = None) -> DataFrame:
        def column(name: str | None, kind: str):
            return (F.col(name) if name else F.lit(None)).cast(kind)

        return distinct_rows(rows.select(
            F.col(owner).alias("user_id"), F.lit(table).alias("table"), "id", column(parent, "long").alias("parent_id"),
            column(text, "string").alias("text"), column(amount, MONEY.simpleString()).alias("amount"),
            column(time, "timestamp_ntz").alias("date_time")))

    return (listed(users, "users", "id", text="username", time="date_time")
            .unionByName(listed(budgets, "budgets", "user_id", "user_id", "title", "balance"))
            .unionByName(listed(categories, "categories", "user_id", "budget_id", "name", "amount"))
            .unionByName(listed(ledger.expenses.join(by_category, "category_id"), "expenses", "user_id", "category_id",
                                "description", "amount", "date"))
            .unionByName(listed(ledger.deposits.join(by_budget, "budget_id"), "deposits", "user_id", "budget_id",
                                None, "amount", "date_time")))
