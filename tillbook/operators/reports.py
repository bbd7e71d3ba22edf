"""Ledger reports over every budget at once.

A budget page shows one budget per view; here each report is one
DataFrame over all budgets (or categories), optionally narrowed to some ids.
Reports reproduce the numbers the budget pages show by default, including
its quirks, and take ``corrected=True`` for the fixed value:

* the home-page estimate sums each allocation once *per expense* of its
  category (a join fan-out) instead of once;
* a budget without categories shows no title and zeros in its header;
* an unused category shows NULL spent and NULL remaining;
* spending lists sort on month-first date text, so December comes before
  January of the next year;
* the negative deposit label is misspelled.

Money stays DECIMAL end to end; sums are DECIMAL(22,2), exact to the cent.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import balance_status, date_text, deposit_type, time_text
from tillbook.operators.positions import ID_BLOCK, number_within, time_cell
from tillbook.operators.spend import budget_allocations, category_spend, distinct_rows
from tillbook.schema import MONEY, MONEY_SUM, Ledger

Ids = Iterable[int] | DataFrame | None


def _zero() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def _restrict(df: DataFrame, column: str, ids: Ids) -> DataFrame:
    """Keep rows whose ``column`` is in ``ids`` (a list, or a one-column DataFrame)."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        key = ids.select(F.col(ids.columns[0]).alias(column))
        return df.join(key, column, "left_semi")
    return df.where(F.col(column).isin(list(ids)))


def _scoped(ledger: Ledger, budget_ids: Ids) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Budgets, categories and expenses narrowed to some budgets.

    With a budget filter, expenses are first semi-joined to the chosen
    categories: a filter on the budget does not reach the expense scan through
    the category join on its own.
    """
    budgets = _restrict(ledger.budgets, "id", budget_ids)
    categories = _restrict(ledger.categories, "budget_id", budget_ids)
    expenses = ledger.expenses
    if budget_ids is not None:
        expenses = expenses.join(
            categories.select(F.col("id").alias("category_id")), "category_id", "left_semi"
        )
    return budgets, categories, expenses


def _money_sum(c: Column) -> Column:
    return c.cast(MONEY_SUM)


def category_overview(ledger: Ledger, corrected: bool = False, budget_ids: Ids = None) -> DataFrame:
    """Allocated, spent and remaining per category of every existing budget.

    Default: an unused category has NULL ``total_spent`` and NULL
    ``remaining``.  Corrected: it shows 0.00 spent and its whole allocation.
    """
    budgets, categories, expenses = _scoped(ledger, budget_ids)
    cats = categories.join(budgets.select(F.col("id").alias("budget_id")), "budget_id", "left_semi")
    spend = category_spend(expenses)
    joined = cats.join(spend, cats["id"] == spend["category_id"], "left")
    spent = F.col("spent")
    if corrected:
        spent = F.coalesce(spent, _zero())
    return joined.select(
        "budget_id",
        cats["id"].alias("id"),
        "name",
        F.col("amount").cast(MONEY).alias("total_allocated"),
        _money_sum(spent).alias("total_spent"),
        _money_sum(F.col("amount") - spent).alias("remaining"),
    )


def overspent_categories(ledger: Ledger, budget_ids: Ids = None) -> DataFrame:
    """Categories whose spending exceeds their allocation (remaining below zero)."""
    return category_overview(ledger, budget_ids=budget_ids).where(F.col("remaining") < 0)


def _per_budget_totals(categories: DataFrame, expenses: DataFrame) -> DataFrame:
    """Per budget: fan-out estimate, plain allocation sum, and total spent."""
    spend = category_spend(expenses)
    per_cat = categories.join(spend, categories["id"] == spend["category_id"], "left").select(
        "budget_id",
        "amount",
        F.coalesce(F.col("n_expenses"), F.lit(0)).alias("n"),
        "spent",
    )
    return per_cat.groupBy("budget_id").agg(
        F.sum((F.col("amount") * F.greatest(F.col("n"), F.lit(1))).cast(MONEY_SUM)).alias("fanout"),
        F.sum("amount").alias("allocated"),
        F.sum("spent").alias("spent"),
    )


def budget_overview(ledger: Ledger, corrected: bool = False, budget_ids: Ids = None) -> DataFrame:
    """Title, funds, estimated expenses and total spent per budget.

    Default: only budgets with at least one category, and the estimate counts
    each allocation ``max(n, 1)`` times for a category with ``n`` expenses.
    Corrected: every budget, each allocation counted once.
    """
    budgets, categories, expenses = _scoped(ledger, budget_ids)
    totals = _per_budget_totals(categories, expenses)
    how = "left" if corrected else "inner"
    joined = budgets.join(totals, budgets["id"] == totals["budget_id"], how)
    estimate = F.col("allocated") if corrected else F.col("fanout")
    return joined.select(
        budgets["id"].alias("budget_id"),
        "title",
        F.coalesce(F.col("balance"), F.lit(0).cast(MONEY)).alias("current_funds"),
        _money_sum(F.coalesce(estimate, _zero())).alias("estimated_expenses"),
        _money_sum(F.coalesce(F.col("spent"), _zero())).alias("total_transactions"),
    )


def fanout_overstatement(ledger: Ledger, budget_ids: Ids = None) -> DataFrame:
    """How far the fan-out estimate exceeds the plain allocation sum, per budget."""
    budgets, categories, expenses = _scoped(ledger, budget_ids)
    totals = _per_budget_totals(categories, expenses)
    joined = budgets.select(F.col("id").alias("budget_id")).join(totals, "budget_id", "inner")
    estimated = _money_sum(F.coalesce(F.col("fanout"), _zero()))
    allocated = _money_sum(F.coalesce(F.col("allocated"), _zero()))
    return joined.select(
        "budget_id",
        estimated.alias("estimated_expenses"),
        allocated.alias("allocated"),
        _money_sum(estimated - allocated).alias("overstatement"),
    )


def _with_balances(overview: DataFrame) -> DataFrame:
    funds, est, spent = F.col("current_funds"), F.col("estimated_expenses"), F.col("total_transactions")
    return overview.select(
        "budget_id",
        "title",
        "current_funds",
        "estimated_expenses",
        "total_transactions",
        _money_sum(funds - spent).alias("current_balance"),
        _money_sum(funds - est).alias("budget_balance"),
        balance_status(funds - est).alias("status"),
    )


def budget_balances(ledger: Ledger, corrected: bool = False, budget_ids: Ids = None) -> DataFrame:
    """Every budget's page header: funds, spent, estimate, two balances, status.

    Default: a budget without categories has no overview row, so it shows a
    NULL title and zeros even when it holds funds.  Corrected: its own title
    and balance, with each allocation counted once.
    """
    budgets = _restrict(ledger.budgets, "id", budget_ids).select(F.col("id").alias("budget_id"))
    if corrected:
        overview = budget_overview(ledger, corrected=True, budget_ids=budget_ids)
        return _with_balances(overview)
    overview = budget_overview(ledger, budget_ids=budget_ids)
    header = budgets.join(overview, "budget_id", "left").select(
        "budget_id",
        "title",
        F.coalesce(F.col("current_funds"), F.lit(0).cast(MONEY)).alias("current_funds"),
        F.coalesce(F.col("estimated_expenses"), _zero()).alias("estimated_expenses"),
        F.coalesce(F.col("total_transactions"), _zero()).alias("total_transactions"),
    )
    return _with_balances(header)


def expenses_total(ledger: Ledger, budget_ids: Ids = None) -> DataFrame:
    """Plain sum of each budget's allocations; NULL without categories."""
    budgets, categories, _ = _scoped(ledger, budget_ids)
    alloc = budget_allocations(categories)
    return budgets.select(F.col("id").alias("budget_id")).join(alloc, "budget_id", "left").select(
        "budget_id", _money_sum(F.col("allocated")).alias("expenses_total")
    )


def _numbered_listing(rows: DataFrame, group: str, corrected: bool) -> DataFrame:
    """Number a spending list newest first; undated rows lead it."""
    if corrected:
        order = [F.col("_ts").desc_nulls_first(), F.col("id").desc()]
        return number_within(rows, group, time_cell("_ts"), order, descending=True)
    order = [F.col("date").desc_nulls_first(), F.col("time").desc_nulls_first(), F.col("id").desc()]
    undated = F.col("date").isNull()
    cell = F.struct(
        undated.alias("undated"),
        F.coalesce("date", F.lit("")).alias("date"),
        F.coalesce(F.substring("time", 1, 2), F.lit("")).alias("hour"),
        F.when(undated, F.floor(F.col("id") / ID_BLOCK)).otherwise(F.lit(0)).alias("block"),
    )
    return number_within(rows, group, cell, order, descending=True)


def budget_transactions(ledger: Ledger, corrected: bool = False, budget_ids: Ids = None) -> DataFrame:
    """Every budget's spending list, numbered newest first.

    Default order is on the month-first date text, then time text, then id
    (``12/31/2023`` before ``01/01/2024``); NULL dates come first.  Corrected
    order is on the real timestamp.
    """
    _, categories, expenses = _scoped(ledger, budget_ids)
    cats = categories.select(
        F.col("id").alias("category_id"), "budget_id", F.col("name").alias("category_name")
    )
    rows = distinct_rows(expenses).join(cats, "category_id", "inner").select(
        "budget_id",
        "id",
        "amount",
        "description",
        date_text("date").alias("date"),
        time_text("date").alias("time"),
        "category_name",
        F.col("date").alias("_ts"),
    )
    numbered = _numbered_listing(rows, "budget_id", corrected)
    return numbered.select(
        "budget_id", "id", "position", "amount", "description", "date", "time", "category_name"
    )


def category_transactions(ledger: Ledger, corrected: bool = False, category_ids: Ids = None) -> DataFrame:
    """Each category's own expenses, numbered newest first (see budget_transactions)."""
    categories = _restrict(ledger.categories, "id", category_ids)
    expenses = _restrict(ledger.expenses, "category_id", category_ids)
    rows = distinct_rows(expenses).join(
        categories.select(F.col("id").alias("category_id")), "category_id", "left_semi"
    ).select(
        "id",
        "category_id",
        "description",
        "amount",
        date_text("date").alias("date"),
        time_text("date").alias("time"),
        F.col("date").alias("_ts"),
    )
    numbered = _numbered_listing(rows, "category_id", corrected)
    return numbered.select("id", "category_id", "position", "description", "amount", "date", "time")


def deposit_history(ledger: Ledger, corrected: bool = False, budget_ids: Ids = None) -> DataFrame:
    """Every existing budget's deposits with date and time text and a type label."""
    budgets = _restrict(ledger.budgets, "id", budget_ids)
    deposits = _restrict(ledger.deposits, "budget_id", budget_ids)
    kept = deposits.join(budgets.select(F.col("id").alias("budget_id")), "budget_id", "left_semi")
    return kept.select(
        "budget_id",
        "id",
        "amount",
        deposit_type("amount", corrected).alias("type"),
        date_text("date_time").alias("date"),
        time_text("date_time").alias("time"),
    )


def account_statement(ledger: Ledger, budget_ids: Ids = None) -> DataFrame:
    """Every budget's deposits and expenses in one list, oldest first, with the funds after each.

    Expenses count with the sign reversed.  Entries of the same time list
    deposits first, then follow their ids; entries without a time come last.
    """
    budgets, categories, expenses = _scoped(ledger, budget_ids)
    owners = budgets.select(F.col("id").alias("budget_id"))
    paid_in = ledger.deposits.join(owners, "budget_id", "left_semi").select(
        "budget_id", F.lit("deposit").alias("kind"), "id", "date_time", F.col("amount").alias("change"),
        F.lit(None).cast("string").alias("category_name"), F.lit(None).cast("string").alias("description"))
    owned = categories.join(owners, "budget_id", "left_semi").select(
        F.col("id").alias("category_id"), "budget_id", F.col("name").alias("category_name"))
    paid_out = distinct_rows(expenses).join(owned, "category_id").select(
        "budget_id", F.lit("expense").alias("kind"), "id", F.col("date").alias("date_time"),
        (-F.col("amount")).cast("decimal(12,2)").alias("change"), "category_name", "description")
    cell = time_cell("date_time", (F.col("kind") == "expense").cast("int"))
    order = [F.col("date_time").asc_nulls_last(), F.col("kind").asc(), F.col("id").asc()]
    listed = number_within(paid_in.unionByName(paid_out), "budget_id", cell, order, amount="change", total="funds")
    return listed.select("budget_id", "position", "kind", "id", "date_time", "change", "category_name",
                         "description", _money_sum(F.col("funds")).alias("funds"))


def monthly_budget_report(ledger: Ledger, budget_ids: Ids = None) -> DataFrame:
    """Per budget and month with entries: money in and out, spending against plan, closing funds.

    The plan is the sum of the budget's allocations, the same every month.
    Undated expenses form one further row with a NULL month and no plan, whose
    closing funds cover all entries.
    """
    budgets, categories, expenses = _scoped(ledger, budget_ids)
    owners = budgets.select(F.col("id").alias("budget_id"))
    amount = F.col("amount")

    def month(time: str) -> Column:
        return F.trunc(F.to_date(time), "month").alias("month")

    paid_in = ledger.deposits.select("budget_id", month("date_time"), "amount").groupBy("budget_id", "month").agg(
        F.sum(F.when(amount > 0, amount)).alias("deposited"), F.sum(F.when(amount < 0, amount)).alias("withdrawn"))
    # Summed per category first, so that a hot category sends one row per month and task.
    by_category = (distinct_rows(expenses.select("category_id", "id", "amount", "date"))
                   .groupBy("category_id", month("date")).agg(F.sum("amount").alias("spent")))
    paid_out = by_category.join(
        categories.select(F.col("id").alias("category_id"), "budget_id"), "category_id"
    ).select("budget_id", "month", "spent", F.lit(True).alias("has_expenses"))
    sums = (paid_in.unionByName(paid_out, allowMissingColumns=True).groupBy("budget_id", "month")
            .agg(*[F.coalesce(F.sum(c), _zero()).alias(c) for c in ("deposited", "withdrawn", "spent")],
                 F.max("has_expenses").alias("has_expenses"))
            .join(owners, "budget_id", "left_semi"))
    so_far = (Window.partitionBy("budget_id").orderBy(F.col("month").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    closing = F.sum(F.col("deposited") + F.col("withdrawn") - F.col("spent")).over(so_far)
    rows = sums.withColumn("closing_funds", closing).where("month is not null or has_expenses")
    planned = F.when(F.col("month").isNotNull(), F.coalesce("allocated", _zero()))
    return rows.join(budget_allocations(categories), "budget_id", "left").select(
        "budget_id", "month", *[_money_sum(F.col(c)).alias(c) for c in ("deposited", "withdrawn", "spent")],
        _money_sum(planned).alias("planned"), _money_sum(planned - F.col("spent")).alias("plan_left"),
        _money_sum(F.col("closing_funds")).alias("closing_funds"))


def recurring_expenses(ledger: Ledger, min_months: int = 3) -> DataFrame:
    """Expenses that come back month after month: one row per unbroken run of ``min_months`` or more.

    Expenses of one category with the same description, exactly as stored, belong together.
    Undated expenses and those without a description, or with only spaces, are left out.
    """
    categories = ledger.categories.select(F.col("id").alias("category_id"))
    rows = distinct_rows(ledger.expenses.where("date is not null and trim(description) != ''"))
    # Summed by month first, so a run's window holds one row per month.
    keys = ["category_id", "description"]
    monthly = (rows.groupBy(*keys, F.trunc(F.to_date("date"), "month").alias("month"))
               .agg(F.count("*").alias("entries"), F.sum("amount").alias("spent"))
               .join(categories, "category_id", "left_semi"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("month"))
    runs = monthly.withColumn("run", F.year("month") * 12 + F.month("month") - place).groupBy(*keys, "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("months"),
        F.sum("entries").alias("entries"), F.coalesce(F.sum("spent"), _zero()).alias("total_spent"))
    return runs.where(F.col("months") >= min_months).select(
        *keys, "first_month", "last_month", "months", "entries", _money_sum(F.col("total_spent")).alias("total_spent"))


def deposit_summary(ledger: Ledger, budget_ids: Ids = None) -> DataFrame:
    """Per existing budget: how many deposits and withdrawals it has and their sums.

    Amounts above zero count as deposits, the rest (0.00 included) as
    withdrawals, as the deposit labels split them.  A budget without deposits
    shows zeros; ``net`` is the sum of all its deposit rows.
    """
    budgets = _restrict(ledger.budgets, "id", budget_ids).select(F.col("id").alias("budget_id"))
    deposits = _restrict(ledger.deposits, "budget_id", budget_ids)
    positive = F.col("amount") > 0
    sums = deposits.groupBy("budget_id").agg(
        F.count(F.when(positive, 1)).alias("deposits"),
        F.sum(F.when(positive, F.col("amount"))).alias("deposited"),
        F.count(F.when(~positive | F.col("amount").isNull(), 1)).alias("withdrawals"),
        F.sum(F.when(~positive, F.col("amount"))).alias("withdrawn"),
        F.sum("amount").alias("net"),
    )
    joined = budgets.join(sums, "budget_id", "left")
    return joined.select(
        "budget_id",
        F.coalesce(F.col("deposits"), F.lit(0)).cast("bigint").alias("deposits"),
        _money_sum(F.coalesce(F.col("deposited"), _zero())).alias("deposited"),
        F.coalesce(F.col("withdrawals"), F.lit(0)).cast("bigint").alias("withdrawals"),
        _money_sum(F.coalesce(F.col("withdrawn"), _zero())).alias("withdrawn"),
        _money_sum(F.coalesce(F.col("net"), _zero())).alias("net"),
    )


def category_lookup(categories: DataFrame, category_ids: DataFrame) -> DataFrame:
    """Stored category rows behind a set of ids (one column); unknown ids give no row."""
    wanted = category_ids.select(F.col(category_ids.columns[0]).alias("id")).distinct()
    return categories.join(wanted, "id", "left_semi").select("id", "budget_id", "name", "amount")


def home_page(ledger: Ledger, budget_ids: Ids = None) -> DataFrame:
    """One header row per budget, as the home page shows it, plus its plain estimate."""
    header = budget_balances(ledger, budget_ids=budget_ids)
    total = expenses_total(ledger, budget_ids=budget_ids)
    return header.join(total, "budget_id", "left")
