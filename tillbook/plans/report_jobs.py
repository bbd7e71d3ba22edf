"""Report jobs: read a ledger folder and return one report over every budget.

Each job takes ``(spark, folder)`` where ``folder`` holds the ledger tables as
``<name>.parquet``.  The ``*_SQL`` constants state what each report returns as
plain SQL over the same tables (written independently of the DataFrame
plans, e.g. the estimate as a flat join), so tests can compare the DataFrame plans
with an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import lenient_id
from tillbook.operators import reports
from tillbook.session import scratch_folder
from tillbook.sources import read_ledger, read_requests, table_path, write_table

# Distinct expense rows, used by every statement below.
_EXPENSES = "e AS (SELECT DISTINCT * FROM expenses)"

# Spending per category, summed before anything is joined.
_SPENDING = f"""{_EXPENSES},
spending AS (SELECT category_id, SUM(amount) AS spent, COUNT(*) AS entries FROM e GROUP BY category_id)"""


def _category_sql(spent: str) -> str:
    return f"""
WITH {_SPENDING}
SELECT budget_id, id, name, amount AS total_allocated,
       CAST({spent} AS DECIMAL(22,2)) AS total_spent,
       CAST(amount - {spent} AS DECIMAL(22,2)) AS remaining
FROM categories LEFT JOIN spending ON category_id = id
WHERE budget_id IN (SELECT id FROM budgets)
"""


CATEGORY_OVERVIEW_SQL = _category_sql("spent")

CATEGORY_OVERVIEW_CORRECTED_SQL = _category_sql("COALESCE(spent, 0)")

OVERSPENT_CATEGORIES_SQL = f"""
SELECT * FROM ({CATEGORY_OVERVIEW_SQL}) WHERE remaining < 0
"""

# The inflated estimate counts an allocation once per expense of its category.
BUDGET_OVERVIEW_SQL = f"""
WITH {_SPENDING},
per_budget AS (
  SELECT budget_id, SUM(amount * GREATEST(COALESCE(entries, 1), 1)) AS planned, SUM(spent) AS spent
  FROM categories LEFT JOIN spending ON category_id = id
  GROUP BY budget_id)
SELECT budget_id, title, CAST(COALESCE(balance, 0) AS DECIMAL(12,2)) AS current_funds,
       CAST(COALESCE(planned, 0) AS DECIMAL(22,2)) AS estimated_expenses,
       CAST(COALESCE(spent, 0) AS DECIMAL(22,2)) AS total_transactions
FROM per_budget JOIN budgets ON id = budget_id
"""

BUDGET_OVERVIEW_CORRECTED_SQL = f"""
WITH {_EXPENSES},
alloc AS (SELECT budget_id, SUM(amount) AS s FROM categories GROUP BY budget_id),
spent AS (SELECT c.budget_id, SUM(t.amount) AS s
          FROM e t JOIN categories c ON c.id = t.category_id GROUP BY c.budget_id)
SELECT b.id AS budget_id, b.title,
       CAST(COALESCE(b.balance, 0) AS DECIMAL(12,2)) AS current_funds,
       CAST(COALESCE(alloc.s, 0) AS DECIMAL(22,2)) AS estimated_expenses,
       CAST(COALESCE(spent.s, 0) AS DECIMAL(22,2)) AS total_transactions
FROM budgets b
LEFT JOIN alloc ON alloc.budget_id = b.id
LEFT JOIN spent ON spent.budget_id = b.id
"""


def _balances_sql(overview_sql: str, zero_without_categories: bool) -> str:
    funds = "COALESCE(o.current_funds, 0)" if zero_without_categories else "o.current_funds"
    return f"""
WITH o AS ({overview_sql}),
h AS (
  SELECT b.id AS budget_id, o.title,
         CAST({funds} AS DECIMAL(12,2)) AS current_funds,
         CAST(COALESCE(o.estimated_expenses, 0) AS DECIMAL(22,2)) AS estimated_expenses,
         CAST(COALESCE(o.total_transactions, 0) AS DECIMAL(22,2)) AS total_transactions
  FROM budgets b LEFT JOIN o ON o.budget_id = b.id)
SELECT budget_id, title, current_funds, estimated_expenses, total_transactions,
       CAST(current_funds - total_transactions AS DECIMAL(22,2)) AS current_balance,
       CAST(current_funds - estimated_expenses AS DECIMAL(22,2)) AS budget_balance,
       CASE WHEN current_funds - estimated_expenses > 0 THEN 'surplus'
            WHEN current_funds - estimated_expenses < 0 THEN 'deficit'
            ELSE 'even' END AS status
FROM h
"""


BUDGET_BALANCES_SQL = _balances_sql(BUDGET_OVERVIEW_SQL, True)
BUDGET_BALANCES_CORRECTED_SQL = _balances_sql(BUDGET_OVERVIEW_CORRECTED_SQL, False)

EXPENSES_TOTAL_SQL = """
SELECT b.id AS budget_id, CAST(SUM(c.amount) AS DECIMAL(22,2)) AS expenses_total
FROM budgets b LEFT JOIN categories c ON c.budget_id = b.id
GROUP BY b.id
"""

FANOUT_OVERSTATEMENT_SQL = f"""
WITH o AS ({BUDGET_OVERVIEW_SQL}),
alloc AS (SELECT budget_id, SUM(amount) AS s FROM categories GROUP BY budget_id)
SELECT o.budget_id, o.estimated_expenses,
       CAST(COALESCE(alloc.s, 0) AS DECIMAL(22,2)) AS allocated,
       CAST(o.estimated_expenses - COALESCE(alloc.s, 0) AS DECIMAL(22,2)) AS overstatement
FROM o LEFT JOIN alloc ON alloc.budget_id = o.budget_id
"""

HOME_PAGE_REPORT_SQL = f"""
SELECT h.*, t.expenses_total
FROM ({BUDGET_BALANCES_SQL}) h JOIN ({EXPENSES_TOTAL_SQL}) t ON t.budget_id = h.budget_id
"""


def _listing_sql(partition: str, corrected: bool, budget_columns: bool) -> str:
    order = (
        "t.date DESC NULLS FIRST, t.id DESC"
        if corrected
        else (
            "strftime(t.date, '%m/%d/%Y') DESC NULLS FIRST, "
            "strftime(t.date, '%H:%M:%S') DESC NULLS FIRST, t.id DESC"
        )
    )
    if budget_columns:
        select = (
            f"c.budget_id, t.id, ROW_NUMBER() OVER (PARTITION BY c.budget_id ORDER BY {order}) AS position, "
            "t.amount, t.description, strftime(t.date, '%m/%d/%Y') AS date, "
            "strftime(t.date, '%H:%M:%S') AS time, c.name AS category_name"
        )
    else:
        select = (
            f"t.id, t.category_id, ROW_NUMBER() OVER (PARTITION BY t.category_id ORDER BY {order}) AS position, "
            "t.description, t.amount, strftime(t.date, '%m/%d/%Y') AS date, "
            "strftime(t.date, '%H:%M:%S') AS time"
        )
    return f"WITH {_EXPENSES} SELECT {select} FROM e t JOIN categories c ON c.id = t.category_id"


BUDGET_TRANSACTIONS_SQL = _listing_sql("budget_id", False, True)
BUDGET_TRANSACTIONS_CORRECTED_SQL = _listing_sql("budget_id", True, True)
CATEGORY_TRANSACTIONS_SQL = _listing_sql("category_id", False, False)
CATEGORY_TRANSACTIONS_CORRECTED_SQL = _listing_sql("category_id", True, False)


def _deposits_sql(label: str) -> str:
    return f"""
SELECT d.budget_id, d.id, d.amount,
       CASE WHEN d.amount > 0 THEN 'Deposit' ELSE '{label}' END AS type,
       strftime(d.date_time, '%m/%d/%Y') AS date, strftime(d.date_time, '%H:%M:%S') AS time
FROM deposits d WHERE d.budget_id IN (SELECT id FROM budgets)
"""


DEPOSIT_HISTORY_SQL = _deposits_sql("Withrawl")
DEPOSIT_HISTORY_CORRECTED_SQL = _deposits_sql("Withdrawal")

DEPOSIT_SUMMARY_SQL = """
SELECT b.id AS budget_id,
       COUNT(CASE WHEN d.amount > 0 THEN 1 END) AS deposits,
       CAST(COALESCE(SUM(CASE WHEN d.amount > 0 THEN d.amount END), 0) AS DECIMAL(22,2)) AS deposited,
       COUNT(CASE WHEN d.id IS NOT NULL AND (d.amount IS NULL OR d.amount <= 0) THEN 1 END) AS withdrawals,
       CAST(COALESCE(SUM(CASE WHEN NOT (d.amount > 0) THEN d.amount END), 0) AS DECIMAL(22,2)) AS withdrawn,
       CAST(COALESCE(SUM(d.amount), 0) AS DECIMAL(22,2)) AS net
FROM budgets b LEFT JOIN deposits d ON d.budget_id = b.id
GROUP BY b.id
"""

# Lenient integer reading of typed id text, in DuckDB's dialect.
LENIENT_ID_SQL = (
    "CASE WHEN regexp_extract(COALESCE({x}, ''), '^[ \\t\\n\\x0B\\f\\r]*([+-]?[0-9]+(?:_[0-9]+)*)', 1) = '' THEN 0 "
    "ELSE TRY_CAST(replace(regexp_extract({x}, '^[ \\t\\n\\x0B\\f\\r]*([+-]?[0-9]+(?:_[0-9]+)*)', 1), '_', '') AS BIGINT) END"
)

CATEGORY_LOOKUP_SQL = f"""
WITH p AS (SELECT DISTINCT seq, category_id FROM category_posts WHERE action IN ('edit', 'destroy')),
ids AS (SELECT DISTINCT {LENIENT_ID_SQL.format(x='category_id')} AS id FROM p)
SELECT c.id, c.budget_id, c.name, c.amount FROM categories c WHERE c.id IN (SELECT id FROM ids)
"""


# Deposits and distinct expenses of existing budgets; an expense's change is negative.
_ENTRIES = f"""{_EXPENSES},
entries AS (
  SELECT budget_id, 'deposit' AS kind, id, date_time, amount AS change,
         NULL AS category_name, NULL AS description FROM deposits
  UNION ALL
  SELECT c.budget_id, 'expense', e.id, e.date, -e.amount, c.name, e.description
  FROM e JOIN categories c ON c.id = e.category_id),
owned AS (SELECT * FROM entries WHERE budget_id IN (SELECT id FROM budgets))"""

ACCOUNT_STATEMENT_SQL = f"""
WITH {_ENTRIES}
SELECT budget_id, ROW_NUMBER() OVER up_to AS position, kind, id, date_time,
       CAST(change AS DECIMAL(12,2)) AS change, category_name, description,
       CAST(COALESCE(SUM(change) OVER up_to, 0) AS DECIMAL(22,2)) AS funds
FROM owned
WINDOW up_to AS (PARTITION BY budget_id ORDER BY date_time NULLS LAST, kind, id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MONTHLY_BUDGET_REPORT_SQL = f"""
WITH {_ENTRIES},
months AS (SELECT DISTINCT budget_id, CAST(date_trunc('month', date_time) AS DATE) AS month
           FROM owned WHERE date_time IS NOT NULL OR kind = 'expense'),
plans AS (SELECT budget_id, SUM(amount) AS planned FROM categories GROUP BY budget_id),
sums AS (
  SELECT m.budget_id, m.month,
         COALESCE(SUM(change) FILTER (same AND kind = 'deposit' AND change > 0), 0) AS deposited,
         COALESCE(SUM(change) FILTER (same AND kind = 'deposit' AND change < 0), 0) AS withdrawn,
         COALESCE(-SUM(change) FILTER (same AND kind = 'expense'), 0) AS spent,
         COALESCE(SUM(change), 0) AS closing_funds
  FROM months m JOIN (SELECT *, CAST(date_trunc('month', date_time) AS DATE) AS own FROM owned) o
    ON o.budget_id = m.budget_id AND (m.month IS NULL OR o.own <= m.month),
  LATERAL (SELECT o.own IS NOT DISTINCT FROM m.month AS same)
  GROUP BY m.budget_id, m.month)
SELECT s.budget_id, month, CAST(deposited AS DECIMAL(22,2)) AS deposited,
       CAST(withdrawn AS DECIMAL(22,2)) AS withdrawn, CAST(spent AS DECIMAL(22,2)) AS spent,
       CAST(CASE WHEN month IS NOT NULL THEN COALESCE(planned, 0) END AS DECIMAL(22,2)) AS planned,
       CAST(CASE WHEN month IS NOT NULL THEN COALESCE(planned, 0) - spent END AS DECIMAL(22,2)) AS plan_left,
       CAST(closing_funds AS DECIMAL(22,2)) AS closing_funds
FROM sums s LEFT JOIN plans p ON p.budget_id = s.budget_id
"""


# A month belongs to a run's later part if the month before it is there too.
RECURRING_EXPENSES_SQL = f"""
WITH {_EXPENSES},
monthly AS (
  SELECT category_id, description, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS entries, SUM(amount) AS spent
  FROM e WHERE date IS NOT NULL AND trim(description, ' ') <> '' AND category_id IN (SELECT id FROM categories)
  GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN lag(month) OVER w + INTERVAL 1 MONTH = month THEN 0 ELSE 1 END AS opens
  FROM monthly WINDOW w AS (PARTITION BY category_id, description ORDER BY month)),
runs AS (SELECT *, SUM(opens) OVER (PARTITION BY category_id, description ORDER BY month) AS run FROM marked)
SELECT category_id, description, MIN(month) AS first_month, MAX(month) AS last_month, COUNT(*) AS months,
       CAST(SUM(entries) AS BIGINT) AS entries, CAST(COALESCE(SUM(spent), 0) AS DECIMAL(22,2)) AS total_spent
FROM runs GROUP BY category_id, description, run HAVING COUNT(*) >= 3
"""


def category_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated, spent and left in each category of every budget (NULLs kept)."""
    return reports.category_overview(read_ledger(spark, folder))


def category_overview_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated, spent and left per category; unused categories show 0.00 spent."""
    return reports.category_overview(read_ledger(spark, folder), corrected=True)


def overspent_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories whose spending exceeds their allocation, in every budget."""
    return reports.overspent_categories(read_ledger(spark, folder))


def budget_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per budget with categories: title, funds, fan-out estimate, total spent."""
    return reports.budget_overview(read_ledger(spark, folder))


def budget_overview_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Per budget: title, funds, each allocation counted once, total spent."""
    return reports.budget_overview(read_ledger(spark, folder), corrected=True)


def budget_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Every budget's page header as the budget page shows it."""
    return reports.budget_balances(read_ledger(spark, folder))


def budget_balances_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Every budget's page header with the estimate and missing-title defects fixed."""
    return reports.budget_balances(read_ledger(spark, folder), corrected=True)


def expenses_total(spark: SparkSession, folder: str) -> DataFrame:
    """Plain sum of each budget's allocations."""
    return reports.expenses_total(read_ledger(spark, folder))


def fanout_overstatement(spark: SparkSession, folder: str) -> DataFrame:
    """How far the join-inflated estimate exceeds the plain allocation sum, per budget."""
    return reports.fanout_overstatement(read_ledger(spark, folder))


def budget_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every budget's spending list in the pages' month-first text order."""
    return reports.budget_transactions(read_ledger(spark, folder))


def budget_transactions_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Every budget's spending list, newest first by the real timestamp."""
    return reports.budget_transactions(read_ledger(spark, folder), corrected=True)


def category_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's expenses in the pages' month-first text order."""
    return reports.category_transactions(read_ledger(spark, folder))


def category_transactions_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's expenses, newest first by the real timestamp."""
    return reports.category_transactions(read_ledger(spark, folder), corrected=True)


def deposit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every budget's deposits with the pages' type label."""
    return reports.deposit_history(read_ledger(spark, folder))


def deposit_history_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Every budget's deposits with a correctly spelled withdrawal label."""
    return reports.deposit_history(read_ledger(spark, folder), corrected=True)


def edited_category_ids(posts: DataFrame) -> DataFrame:
    """Category ids named by edit and destroy posts, read leniently (NULL text reads 0)."""
    named = posts.where(F.col("action").isin("edit", "destroy")).dropDuplicates(["seq"])
    return named.select(lenient_id("category_id").alias("id")).where(F.col("id").isNotNull()).distinct()


def deposit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per budget: count and sum of deposits and of withdrawals, and the net."""
    return reports.deposit_summary(read_ledger(spark, folder))


def category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stored category rows behind every category id named in edit or destroy posts."""
    ledger = read_ledger(spark, folder)
    ids = edited_category_ids(read_requests(spark, folder, "category_posts"))
    return reports.category_lookup(ledger.categories, ids)


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Every budget's deposits and expenses, oldest first, with the funds after each."""
    return reports.account_statement(read_ledger(spark, folder))


def monthly_budget_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each budget month by month: money in and out, spending against plan, closing funds."""
    return reports.monthly_budget_report(read_ledger(spark, folder))


def recurring_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Bills and subscriptions: expenses that come back for three or more months in a row."""
    return reports.recurring_expenses(read_ledger(spark, folder))


def home_page_report(spark: SparkSession, folder: str) -> DataFrame:
    """Home page header and plain estimate for every budget; its lists are written beside it."""
    return run_home_page_report(spark, folder, scratch_folder(spark, "home_page"))


def run_home_page_report(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Write the home page header rows and its two lists for every budget."""
    ledger = read_ledger(spark, folder)
    write_table(reports.home_page(ledger), out_folder, "home_page")
    write_table(reports.category_overview(ledger), out_folder, "category_overview")
    write_table(reports.budget_transactions(ledger), out_folder, "budget_transactions")
    return spark.read.parquet(table_path(out_folder, "home_page"))
