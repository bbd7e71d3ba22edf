"""Data-quality jobs over a ledger folder: audits, reconciliation, cleaning.

The ``run_*`` functions are the production form: they write their results
next to the ledger (or to a new ledger folder) and are safe to rerun, since
every output is a pure function of the input written in overwrite mode.  The
plain functions return the same results as DataFrames.  ``*_SQL`` constants
state each result in SQL for comparison in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import quality
from tillbook.operators.loading import renumber
from tillbook.operators.quarantine import ingest
from tillbook.session import scratch_folder
from tillbook.sources import read_ledger, write_ledger, write_table

CHECK_REQUIRED_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'users' AS "table", id, 'required' AS rule, 'username' AS "column" FROM users WHERE username IS NULL
  UNION ALL SELECT 'users', id, 'required', 'password' FROM users WHERE password IS NULL
  UNION ALL SELECT 'budgets', id, 'required', 'user_id' FROM budgets WHERE user_id IS NULL
  UNION ALL SELECT 'budgets', id, 'required', 'title' FROM budgets WHERE title IS NULL
  UNION ALL SELECT 'budgets', id, 'required', 'balance' FROM budgets WHERE balance IS NULL
  UNION ALL SELECT 'categories', id, 'required', 'budget_id' FROM categories WHERE budget_id IS NULL
  UNION ALL SELECT 'categories', id, 'required', 'name' FROM categories WHERE name IS NULL
  UNION ALL SELECT 'categories', id, 'required', 'amount' FROM categories WHERE amount IS NULL
  UNION ALL SELECT 'expenses', id, 'required', 'category_id' FROM expenses WHERE category_id IS NULL
  UNION ALL SELECT 'expenses', id, 'required', 'description' FROM expenses WHERE description IS NULL
  UNION ALL SELECT 'expenses', id, 'required', 'amount' FROM expenses WHERE amount IS NULL
  UNION ALL SELECT 'deposits', id, 'required', 'budget_id' FROM deposits WHERE budget_id IS NULL
  UNION ALL SELECT 'deposits', id, 'required', 'amount' FROM deposits WHERE amount IS NULL
  UNION ALL SELECT 'deposits', id, 'required', 'date_time' FROM deposits WHERE date_time IS NULL
)
"""


def _shared(table: str, column: str) -> str:
    return (
        f"SELECT DISTINCT '{table}', x.id, 'unique', '{column}' FROM {table} x "
        f"WHERE x.{column} IS NOT NULL AND EXISTS "
        f"(SELECT 1 FROM {table} y WHERE y.{column} = x.{column} AND y.id <> x.id)"
    )


def _repeated_ids(table: str) -> str:
    return f"SELECT '{table}', id, 'unique', 'id' FROM {table} GROUP BY id HAVING COUNT(*) > 1"


CHECK_UNIQUE_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'users' AS "table", id, 'unique' AS rule, 'id' AS "column" FROM users GROUP BY id HAVING COUNT(*) > 1
  UNION ALL {_repeated_ids('budgets')}
  UNION ALL {_repeated_ids('categories')}
  UNION ALL {_repeated_ids('expenses')}
  UNION ALL {_repeated_ids('deposits')}
  UNION ALL {_shared('users', 'username')}
  UNION ALL {_shared('users', 'password')}
  UNION ALL {_shared('budgets', 'user_id')}
  UNION ALL {_shared('budgets', 'title')}
  UNION ALL {_shared('categories', 'name')}
)
"""

CHECK_REFERENCES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'budgets' AS "table", id, 'reference' AS rule, 'user_id' AS "column" FROM budgets
    WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM users)
  UNION ALL SELECT 'categories', id, 'reference', 'budget_id' FROM categories
    WHERE budget_id IS NULL OR budget_id NOT IN (SELECT id FROM budgets)
  UNION ALL SELECT 'expenses', id, 'reference', 'category_id' FROM expenses
    WHERE category_id IS NULL OR category_id NOT IN (SELECT id FROM categories)
  UNION ALL SELECT 'deposits', id, 'reference', 'budget_id' FROM deposits
    WHERE budget_id IS NULL OR budget_id NOT IN (SELECT id FROM budgets)
)
"""

CHECK_BOUNDS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'users' AS "table", id, 'bounds' AS rule, 'username' AS "column" FROM users
    WHERE length(rtrim(username, ' ')) > 24
  UNION ALL SELECT 'users', id, 'bounds', 'password' FROM users WHERE length(rtrim(password, ' ')) > 50
)
"""

LEDGER_AUDIT_SQL = f"""
SELECT DISTINCT * FROM (
  {CHECK_REQUIRED_SQL} UNION ALL {CHECK_UNIQUE_SQL} UNION ALL {CHECK_REFERENCES_SQL} UNION ALL {CHECK_BOUNDS_SQL}
)
"""

BALANCE_RECONCILIATION_SQL = """
WITH s AS (SELECT budget_id, SUM(amount) AS s FROM deposits GROUP BY budget_id)
SELECT b.id AS budget_id, b.balance,
       CAST(COALESCE(s.s, 0) AS DECIMAL(22,2)) AS deposit_sum,
       CAST(b.balance - COALESCE(s.s, 0) AS DECIMAL(22,2)) AS difference
FROM budgets b LEFT JOIN s ON s.budget_id = b.id
WHERE b.balance IS NULL OR b.balance <> COALESCE(s.s, 0)
"""

USERS_WITHOUT_BUDGET_SQL = """
SELECT u.id AS user_id, u.username, u.date_time FROM users u
WHERE NOT EXISTS (SELECT 1 FROM budgets b WHERE b.user_id = u.id)
"""

ENFORCE_CASCADES_SQL = """
WITH u AS (SELECT DISTINCT * FROM users),
b AS (SELECT DISTINCT * FROM budgets WHERE user_id IN (SELECT id FROM u)),
c AS (SELECT DISTINCT * FROM categories WHERE budget_id IN (SELECT id FROM b)),
e AS (SELECT DISTINCT * FROM expenses WHERE category_id IN (SELECT id FROM c)),
d AS (SELECT DISTINCT * FROM deposits WHERE budget_id IN (SELECT id FROM b)),
n AS (
  SELECT 'users' AS "table", (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM users)) AS rows_in, (SELECT COUNT(*) FROM u) AS rows_kept
  UNION ALL SELECT 'budgets', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM budgets)), (SELECT COUNT(*) FROM b)
  UNION ALL SELECT 'categories', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories)), (SELECT COUNT(*) FROM c)
  UNION ALL SELECT 'expenses', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM expenses)), (SELECT COUNT(*) FROM e)
  UNION ALL SELECT 'deposits', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM deposits)), (SELECT COUNT(*) FROM d)
)
SELECT "table", rows_in, rows_kept, rows_in - rows_kept AS rows_removed FROM n
"""


def _first_holder(table: str, passing: str, column: str) -> str:
    return (
        f"SELECT x.id FROM {table} x WHERE EXISTS "
        f"(SELECT 1 FROM {passing} y WHERE y.{column} = x.{column} AND y.id < x.id)"
    )


# The rows of each table that pass every rule: uk, bk, ck, ek and dk.
_CLEAN = f"""
u0 AS (SELECT DISTINCT * FROM users),
u_ok AS (SELECT * FROM u0 WHERE username IS NOT NULL AND password IS NOT NULL
         AND length(rtrim(username, ' ')) <= 24 AND length(rtrim(password, ' ')) <= 50),
u_bad AS (SELECT id FROM u0 WHERE id NOT IN (SELECT id FROM u_ok)
          UNION {_first_holder('u0', 'u_ok', 'username')}
          UNION {_first_holder('u0', 'u_ok', 'password')}),
uk AS (SELECT * FROM u0 WHERE id NOT IN (SELECT id FROM u_bad)),
b0 AS (SELECT DISTINCT * FROM budgets),
b_ok AS (SELECT * FROM b0 WHERE user_id IS NOT NULL AND title IS NOT NULL AND balance IS NOT NULL),
b_bad AS (SELECT id FROM b0 WHERE id NOT IN (SELECT id FROM b_ok)
          UNION {_first_holder('b0', 'b_ok', 'user_id')}
          UNION {_first_holder('b0', 'b_ok', 'title')}
          UNION SELECT id FROM b0 WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM uk)),
bk AS (SELECT * FROM b0 WHERE id NOT IN (SELECT id FROM b_bad)),
c0 AS (SELECT DISTINCT * FROM categories),
c_ok AS (SELECT * FROM c0 WHERE budget_id IS NOT NULL AND name IS NOT NULL AND amount IS NOT NULL),
c_bad AS (SELECT id FROM c0 WHERE id NOT IN (SELECT id FROM c_ok)
          UNION {_first_holder('c0', 'c_ok', 'name')}
          UNION SELECT id FROM c0 WHERE budget_id IS NULL OR budget_id NOT IN (SELECT id FROM bk)),
ck AS (SELECT * FROM c0 WHERE id NOT IN (SELECT id FROM c_bad)),
e0 AS (SELECT DISTINCT * FROM expenses),
ek AS (SELECT * FROM e0 WHERE category_id IS NOT NULL AND description IS NOT NULL AND amount IS NOT NULL
       AND category_id IN (SELECT id FROM ck)),
d0 AS (SELECT DISTINCT * FROM deposits),
dk AS (SELECT * FROM d0 WHERE budget_id IS NOT NULL AND amount IS NOT NULL AND date_time IS NOT NULL
       AND budget_id IN (SELECT id FROM bk))"""

INGEST_LEDGER_SQL = f"""
WITH {_CLEAN},
n AS (
  SELECT 'users' AS "table", (SELECT COUNT(*) FROM users) AS r, (SELECT COUNT(*) FROM u0) AS d, (SELECT COUNT(*) FROM uk) AS k
  UNION ALL SELECT 'budgets', (SELECT COUNT(*) FROM budgets), (SELECT COUNT(*) FROM b0), (SELECT COUNT(*) FROM bk)
  UNION ALL SELECT 'categories', (SELECT COUNT(*) FROM categories), (SELECT COUNT(*) FROM c0), (SELECT COUNT(*) FROM ck)
  UNION ALL SELECT 'expenses', (SELECT COUNT(*) FROM expenses), (SELECT COUNT(*) FROM e0), (SELECT COUNT(*) FROM ek)
  UNION ALL SELECT 'deposits', (SELECT COUNT(*) FROM deposits), (SELECT COUNT(*) FROM d0), (SELECT COUNT(*) FROM dk)
)
SELECT "table", r AS rows_read, r - d AS repeats, d - k AS rows_quarantined, k AS rows_kept FROM n
"""

LOAD_LEDGER_SQL = f"""
WITH {_CLEAN},
u AS (SELECT id, ROW_NUMBER() OVER (ORDER BY id) AS n FROM uk),
b AS (SELECT id, user_id, ROW_NUMBER() OVER (ORDER BY id) AS n FROM bk),
c AS (SELECT id, budget_id, ROW_NUMBER() OVER (ORDER BY id) AS n FROM ck),
e AS (SELECT id, category_id, ROW_NUMBER() OVER (ORDER BY id) AS n FROM ek),
d AS (SELECT id, budget_id, ROW_NUMBER() OVER (ORDER BY id) AS n FROM dk)
SELECT 'users' AS "table", id AS source_id, n AS id, NULL::BIGINT AS parent_id FROM u
UNION ALL SELECT 'budgets', b.id, b.n, u.n FROM b JOIN u ON u.id = b.user_id
UNION ALL SELECT 'categories', c.id, c.n, b.n FROM c JOIN b ON b.id = c.budget_id
UNION ALL SELECT 'expenses', e.id, e.n, c.n FROM e JOIN c ON c.id = e.category_id
UNION ALL SELECT 'deposits', d.id, d.n, b.n FROM d JOIN b ON b.id = d.budget_id
"""


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in the ledger's NOT NULL columns."""
    return quality.check_required(read_ledger(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated ids and shared values of unique columns."""
    return quality.check_unique(read_ledger(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows whose direct parent is missing."""
    return quality.check_references(read_ledger(spark, folder))


def check_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Stored text longer than its character limit."""
    return quality.check_bounds(read_ledger(spark, folder))


def ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """All constraint violations of the ledger in one list, written to a new folder."""
    return spark.read.parquet(run_ledger_audit(spark, folder, scratch_folder(spark, "ledger_audit")))


def run_ledger_audit(spark: SparkSession, folder: str, out_folder: str) -> str:
    """Write the violation list as ``violations.parquet`` in ``out_folder``."""
    return write_table(quality.ledger_audit(read_ledger(spark, folder)), out_folder, "violations")


def balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Budgets whose stored balance no longer equals the sum of their deposits."""
    return quality.balance_reconciliation(read_ledger(spark, folder))


def users_without_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Users left without a budget."""
    return quality.users_without_budget(read_ledger(spark, folder))


def enforce_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade orphans away into a new ledger; per table the rows in, kept and removed."""
    return run_enforce_cascades(spark, folder, scratch_folder(spark, "enforce_cascades"))


def run_enforce_cascades(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Write the kept rows of all five tables as a new ledger; return the counts."""
    ledger = read_ledger(spark, folder)
    write_ledger(quality.cascade(ledger), out_folder)
    return quality.cascade_counts(ledger, read_ledger(spark, out_folder))


def ingest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Write a clean ledger and its quarantine; per table the rows read, repeated, quarantined and kept."""
    return run_ingest_ledger(spark, folder, scratch_folder(spark, "ingest_ledger"))


def run_ingest_ledger(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Write the clean ledger and ``quarantine.parquet`` into ``out_folder``.

    A rerun after a stop rewrites the same files, since both outputs depend
    only on the input snapshot.
    """
    result = ingest(read_ledger(spark, folder))
    write_ledger(result.clean, out_folder)
    write_table(result.quarantine, out_folder, "quarantine")
    return result.counts


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Load the rows that pass ingestion into an empty ledger: old id, new id and new parent of each."""
    return run_load_ledger(spark, folder, scratch_folder(spark, "load_ledger"))


def run_load_ledger(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Write the renumbered ledger, its id marks and ``new_ids.parquet`` into ``out_folder``."""
    run_ingest_ledger(spark, folder, f"{out_folder}/clean")
    loaded, new_ids = renumber(read_ledger(spark, f"{out_folder}/clean"))
    write_ledger(loaded, out_folder)
    return spark.read.parquet(write_table(new_ids, out_folder, "new_ids"))
