"""Change jobs: apply one request table to a ledger folder.

Each query function ``name(spark, folder)`` returns the per-post (or per-key)
outcome of applying the folder's request table to the folder's ledger; the
changed ledger lies beside the outcome, in a new folder below the checkpoint root.

:func:`run_change` does the work for folders of your choice.  It reads a ledger folder and a
request folder, skips posts already applied to that ledger (their ``seq`` is
recorded next to the tables), and writes what changes, the rejects
``(seq, table, rule, column)`` and the seqs now applied into a fresh folder, marking it
complete last.  Unchanged tables are referred to, not copied.  A restart after a stop
recomputes the same result into the same folder, and replaying the requests
against the new ledger applies no seq twice.

``*_SQL`` constants state the rules in SQL.  New ids follow the library's
rule ``high_water + (seq - first seq) + 1``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import changes, sequenced
from tillbook.plans.post_jobs import LENIENT_AMOUNT_SQL, STRICT_ID_SQL
from tillbook.plans.report_jobs import LENIENT_ID_SQL
from tillbook.schema import SEQ_SCHEMA, Ledger
from tillbook.session import scratch_folder
from tillbook.sources import Edit, read_ledger, read_requests, table_exists, table_path, write_table, write_version
from tillbook.sources.parquet import table_layers
from tillbook.sources.versions import read_layered

APPLIED_PREFIX = "_applied_"
COMMIT_MARKER = "_COMMITTED"

# Which request table each change reads.
SOURCES: dict[str, str] = {
    "add_users": "signups",
    "add_budgets": "budget_posts",
    "add_categories": "category_posts",
    "edit_categories": "category_posts",
    "add_transactions": "expense_posts",
    "post_deposits": "deposit_posts",
    "clear_deposits": "deposit_posts",
    "delete_categories": "category_posts",
    "delete_budgets": "removals",
    "delete_users": "removals",
    "apply_deposit_posts": "deposit_posts",
    "apply_category_posts": "category_posts",
    "apply_removals": "removals",
}

# Which rows of that table it applies; all of them where nothing is named.
APPLIES: dict[str, str] = {
    "add_categories": "action = 'add'",
    "edit_categories": "action = 'edit'",
    "delete_categories": "action = 'destroy'",
    "post_deposits": "action = 'add'",
    "clear_deposits": "action = 'clear'",
    "delete_budgets": "budget_id is not null",
    "delete_users": "user_id is not null",
}

CHANGES: dict[str, Callable[[Ledger, DataFrame], changes.Change]] = {
    "add_users": changes.add_users,
    "add_budgets": changes.add_budgets,
    "add_categories": changes.add_categories,
    "edit_categories": changes.edit_categories,
    "add_transactions": changes.add_transactions,
    "post_deposits": changes.post_deposits,
    "clear_deposits": changes.clear_deposits,
    "delete_categories": changes.delete_categories,
    "delete_budgets": changes.delete_budgets,
    "delete_users": changes.delete_users,
    "apply_deposit_posts": sequenced.apply_deposit_posts,
    "apply_category_posts": sequenced.apply_category_posts,
    "apply_removals": sequenced.apply_removals,
}


def _apply(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Write the changed ledger to a new scratch folder and return the outcome written there."""
    return run_change(spark, name, folder, folder, scratch_folder(spark, name))


def add_users(spark: SparkSession, folder: str) -> DataFrame:
    """Register each signup as a user with one empty budget, both or neither."""
    return _apply(spark, folder, "add_users")


def add_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Add a zero-balance budget per budget post: one per user, unique titles."""
    return _apply(spark, folder, "add_budgets")


def add_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Add each posted category to the budget it names."""
    return _apply(spark, folder, "add_categories")


def edit_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Apply category edits; the last valid edit of each category wins."""
    return _apply(spark, folder, "edit_categories")


def add_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Record each posted expense against its category."""
    return _apply(spark, folder, "add_transactions")


def post_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Append signed deposits and raise balances; zero refused, overdraft allowed."""
    return _apply(spark, folder, "post_deposits")


def clear_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Wipe the deposit history of each budget asked to clear it."""
    return _apply(spark, folder, "clear_deposits")


def delete_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Delete categories named by destroy posts with all their expenses."""
    return _apply(spark, folder, "delete_categories")


def delete_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Delete budgets with everything they hold, keeping their users."""
    return _apply(spark, folder, "delete_budgets")


def delete_users(spark: SparkSession, folder: str) -> DataFrame:
    """Delete users and everything they own."""
    return _apply(spark, folder, "delete_users")


def _committed(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds a complete result (its marker is written last)."""
    return table_exists(spark, table_path(folder, COMMIT_MARKER))


def _mark_committed(spark: SparkSession, folder: str, job: str) -> None:
    write_table(spark.createDataFrame([(job,)], "job string").coalesce(1), folder, COMMIT_MARKER)


def applied_seqs(spark: SparkSession, ledger_folder: str, source: str) -> DataFrame:
    """Seqs of ``source`` already applied to the ledger in ``ledger_folder``."""
    return read_layered(spark, SEQ_SCHEMA, table_layers(spark, ledger_folder).get(APPLIED_PREFIX + source, []))


def run_change(
    spark: SparkSession, name: str, ledger_folder: str, request_folder: str, out_folder: str
) -> DataFrame:
    """Apply one request table to a ledger and write the result to ``out_folder``.

    The result is a version of the ledger: only rows that change are written, next to
    a list of the files that stay in use.  Only the posts that the change applies are
    recorded as done, so changes that share a request table can follow each other in any
    order.  Returns the outcome read back from ``out_folder``.  If ``out_folder`` is
    already complete, nothing is recomputed.
    """
    source = SOURCES[name]
    outcome_path = table_path(out_folder, f"outcome_{name}")
    if not _committed(spark, out_folder):
        done = applied_seqs(spark, ledger_folder, source)
        requests = read_requests(spark, request_folder, source).join(done, "seq", "left_anti")
        store_change(CHANGES[name](read_ledger(spark, ledger_folder), requests), name, requests, ledger_folder, out_folder)
    return spark.read.parquet(outcome_path)


def store_change(change: changes.Change, name: str, requests: DataFrame, ledger_folder: str, out_folder: str) -> None:
    """Write a change of the ledger in ``ledger_folder`` as a version of it, with its rejects and outcome.

    ``requests`` are the posts behind it; those that ``name`` applies are recorded as done.
    """
    spark = requests.sparkSession
    write_table(change.rejects, out_folder, "rejects")
    write_table(change.outcome, out_folder, f"outcome_{name}")
    applied = Edit(requests.where(APPLIES.get(name, "true")).select("seq").distinct())
    write_version(spark, ledger_folder, out_folder, {**change.edits, APPLIED_PREFIX + SOURCES[name]: applied})
    _mark_committed(spark, out_folder, name)


def _new_id(table: str, posts: str) -> str:
    return f"(SELECT COALESCE(MAX(id), 0) FROM {table}) + seq - (SELECT MIN(seq) FROM {posts}) + 1"


def _earlier(rows: str, ok: str, column: str) -> str:
    return (
        f"EXISTS (SELECT 1 FROM {rows} g WHERE {ok.replace('f.', 'g.')} "
        f"AND g.{column} = f.{column} AND g.seq < f.seq)"
    )


ADD_USERS_SQL = f"""
WITH f0 AS (SELECT DISTINCT * FROM signups),
f1 AS (SELECT *, username IS NOT NULL AND password IS NOT NULL AND budget_title IS NOT NULL
              AND length(rtrim(username, ' ')) <= 24 AND length(rtrim(password, ' ')) <= 50 AS ok
       FROM f0),
j AS (
  SELECT f.seq,
    CASE WHEN f.username IS NULL THEN 'username' WHEN f.password IS NULL THEN 'password'
         WHEN f.budget_title IS NULL THEN 'budget_title' END AS req,
    CASE WHEN length(rtrim(f.username, ' ')) > 24 THEN 'username'
         WHEN length(rtrim(f.password, ' ')) > 50 THEN 'password' END AS bnd,
    CASE WHEN f.username IN (SELECT username FROM users WHERE username IS NOT NULL)
              OR {_earlier('f1', 'f.ok', 'username')} THEN 'username'
         WHEN f.password IN (SELECT password FROM users WHERE password IS NOT NULL)
              OR {_earlier('f1', 'f.ok', 'password')} THEN 'password'
         WHEN f.budget_title IN (SELECT title FROM budgets WHERE title IS NOT NULL)
              OR {_earlier('f1', 'f.ok', 'budget_title')} THEN 'budget_title' END AS uniq
  FROM f1 f
)
SELECT seq, COALESCE(req, bnd, uniq) IS NULL AS accepted,
  CASE WHEN req IS NOT NULL THEN 'required' WHEN bnd IS NOT NULL THEN 'bounds'
       WHEN uniq IS NOT NULL THEN 'unique' END AS rule,
  COALESCE(req, bnd, uniq) AS "column",
  CASE WHEN COALESCE(req, bnd, uniq) IS NULL THEN {_new_id('users', 'signups')} END AS user_id,
  CASE WHEN COALESCE(req, bnd, uniq) IS NULL THEN {_new_id('budgets', 'signups')} END AS budget_id
FROM j
"""

ADD_BUDGETS_SQL = f"""
WITH f0 AS (SELECT DISTINCT * FROM budget_posts),
f1 AS (SELECT *, title IS NOT NULL AND user_id IN (SELECT id FROM users) AS ok FROM f0),
j AS (
  SELECT f.seq,
    CASE WHEN f.title IS NULL THEN 'required'
         WHEN f.user_id IS NULL OR f.user_id NOT IN (SELECT id FROM users) THEN 'reference'
         WHEN f.user_id IN (SELECT user_id FROM budgets WHERE user_id IS NOT NULL)
              OR {_earlier('f1', 'f.ok', 'user_id')}
              OR f.title IN (SELECT title FROM budgets WHERE title IS NOT NULL)
              OR {_earlier('f1', 'f.ok', 'title')} THEN 'unique' END AS rule,
    CASE WHEN f.title IS NULL THEN 'title'
         WHEN f.user_id IS NULL OR f.user_id NOT IN (SELECT id FROM users) THEN 'user_id'
         WHEN f.user_id IN (SELECT user_id FROM budgets WHERE user_id IS NOT NULL)
              OR {_earlier('f1', 'f.ok', 'user_id')} THEN 'user_id'
         WHEN f.title IN (SELECT title FROM budgets WHERE title IS NOT NULL)
              OR {_earlier('f1', 'f.ok', 'title')} THEN 'title' END AS "column"
  FROM f1 f
)
SELECT seq, rule IS NULL AS accepted, rule, "column",
       CASE WHEN rule IS NULL THEN {_new_id('budgets', 'budget_posts')} END AS budget_id
FROM j
"""

ADD_CATEGORIES_SQL = f"""
WITH f0 AS (SELECT DISTINCT *, {LENIENT_AMOUNT_SQL.format(x='category_amount')} AS amount
            FROM category_posts WHERE action = 'add'),
f1 AS (SELECT *, category_name IS NOT NULL AND budget_id IS NOT NULL AND amount IS NOT NULL
                 AND budget_id IN (SELECT id FROM budgets) AS ok FROM f0),
j AS (
  SELECT f.seq, f.amount,
    CASE WHEN f.category_name IS NULL THEN 'required' WHEN f.budget_id IS NULL THEN 'required'
         WHEN f.amount IS NULL THEN 'bounds'
         WHEN f.budget_id NOT IN (SELECT id FROM budgets) THEN 'reference'
         WHEN f.category_name IN (SELECT name FROM categories WHERE name IS NOT NULL)
              OR {_earlier('f1', 'f.ok', 'category_name')} THEN 'unique' END AS rule,
    CASE WHEN f.category_name IS NULL THEN 'category_name' WHEN f.budget_id IS NULL THEN 'budget_id'
         WHEN f.amount IS NULL THEN 'category_amount'
         WHEN f.budget_id NOT IN (SELECT id FROM budgets) THEN 'budget_id'
         WHEN f.category_name IN (SELECT name FROM categories WHERE name IS NOT NULL)
              OR {_earlier('f1', 'f.ok', 'category_name')} THEN 'category_name' END AS "column"
  FROM f1 f
)
SELECT seq, rule IS NULL AS accepted, rule, "column",
  CASE WHEN rule IS NULL THEN (SELECT COALESCE(MAX(id), 0) FROM categories) + seq
       - (SELECT MIN(seq) FROM category_posts WHERE action = 'add') + 1 END AS category_id,
  amount
FROM j
"""

EDIT_CATEGORIES_SQL = f"""
WITH e AS (SELECT DISTINCT seq, category_id AS text, category_name, category_amount,
                  {STRICT_ID_SQL.format(x='category_id')} AS cid,
                  {LENIENT_AMOUNT_SQL.format(x='category_amount')} AS amount
           FROM category_posts WHERE action = 'edit'),
k AS (SELECT e.*, cid IN (SELECT id FROM categories) AS known,
             EXISTS (SELECT 1 FROM categories c WHERE c.name = e.category_name AND c.id <> e.cid) AS held
      FROM e),
t AS (SELECT * FROM k WHERE cid IS NOT NULL AND known AND category_name IS NOT NULL
                       AND amount IS NOT NULL AND NOT held),
taker AS (SELECT category_name, arg_min(cid, seq) AS taker FROM t GROUP BY category_name),
r AS (
  SELECT k.seq, k.cid,
    CASE WHEN k.cid IS NULL THEN 'format'
         WHEN NOT k.known THEN NULL
         WHEN k.category_name IS NULL THEN 'required'
         WHEN k.amount IS NULL THEN 'bounds'
         WHEN k.held OR COALESCE(taker.taker <> k.cid, false) THEN 'unique' END AS rule,
    k.known
  FROM k LEFT JOIN taker ON taker.category_name = k.category_name
),
last AS (SELECT cid, MAX(seq) AS last_seq FROM r WHERE rule IS NULL AND known GROUP BY cid)
SELECT r.seq, r.cid AS category_id,
  CASE WHEN r.rule IS NOT NULL THEN 'rejected' WHEN NOT r.known THEN 'no_match'
       WHEN r.seq = last.last_seq THEN 'applied' ELSE 'superseded' END AS outcome,
  r.rule
FROM r LEFT JOIN last ON last.cid = r.cid
"""

ADD_TRANSACTIONS_SQL = f"""
WITH x AS (SELECT DISTINCT seq, description,
                  {LENIENT_ID_SQL.format(x='category_id')} AS category_id,
                  {LENIENT_AMOUNT_SQL.format(x='amount')} AS amount
           FROM expense_posts),
j AS (
  SELECT x.*,
    CASE WHEN description IS NULL THEN 'required' WHEN category_id IS NULL THEN 'bounds'
         WHEN amount IS NULL THEN 'bounds'
         WHEN category_id NOT IN (SELECT id FROM categories) THEN 'reference' END AS rule,
    CASE WHEN description IS NULL THEN 'description' WHEN category_id IS NULL THEN 'category_id'
         WHEN amount IS NULL THEN 'amount'
         WHEN category_id NOT IN (SELECT id FROM categories) THEN 'category_id' END AS "column"
  FROM x
)
SELECT seq, rule IS NULL AS accepted, rule, "column", category_id, amount,
       CASE WHEN rule IS NULL THEN {_new_id('expenses', 'expense_posts')} END AS expense_id
FROM j
"""

POST_DEPOSITS_SQL = f"""
WITH d AS (SELECT DISTINCT seq, budget_id, {LENIENT_AMOUNT_SQL.format(x='deposit_amount')} AS amount
           FROM deposit_posts WHERE action = 'add'),
j AS (
  SELECT d.*,
    CASE WHEN amount IS NULL THEN 'bounds'
         WHEN budget_id NOT IN (SELECT id FROM budgets) THEN 'reference'
         WHEN amount = 0 THEN 'zero' END AS rule,
    CASE WHEN amount IS NULL THEN 'deposit_amount'
         WHEN budget_id NOT IN (SELECT id FROM budgets) THEN 'budget_id'
         WHEN amount = 0 THEN 'deposit_amount' END AS "column"
  FROM d
),
over AS (
  SELECT j.budget_id FROM j JOIN budgets b ON b.id = j.budget_id WHERE j.rule IS NULL
  GROUP BY j.budget_id, b.balance HAVING abs(COALESCE(b.balance, 0) + SUM(j.amount)) >= 10000000000
)
SELECT seq,
  rule IS NULL AND budget_id NOT IN (SELECT budget_id FROM over) AS accepted,
  CASE WHEN rule IS NULL AND budget_id IN (SELECT budget_id FROM over) THEN 'bounds' ELSE rule END AS rule,
  CASE WHEN rule IS NULL AND budget_id IN (SELECT budget_id FROM over) THEN 'deposit_amount'
       ELSE "column" END AS "column",
  budget_id, amount
FROM j
"""

CLEAR_DEPOSITS_SQL = """
WITH asked AS (SELECT DISTINCT budget_id FROM deposit_posts WHERE action = 'clear')
SELECT b.id AS budget_id,
       (SELECT COUNT(*) FROM deposits d WHERE d.budget_id = b.id) AS deposits_removed,
       b.balance AS old_balance
FROM budgets b WHERE b.id IN (SELECT budget_id FROM asked)
"""

DELETE_CATEGORIES_SQL = f"""
WITH ids AS (SELECT DISTINCT {STRICT_ID_SQL.format(x='category_id')} AS id
             FROM category_posts WHERE action = 'destroy')
SELECT c.id AS category_id,
       (SELECT COUNT(DISTINCT e.id) FROM expenses e WHERE e.category_id = c.id) AS expenses_removed
FROM (SELECT DISTINCT id FROM categories) c WHERE c.id IN (SELECT id FROM ids WHERE id IS NOT NULL)
"""

_BUDGET_COUNTS = """
  (SELECT COUNT(DISTINCT c.id) FROM categories c WHERE c.budget_id = {b}) AS categories_removed,
  (SELECT COUNT(DISTINCT e.id) FROM expenses e JOIN categories c ON c.id = e.category_id
    WHERE c.budget_id = {b}) AS expenses_removed,
  (SELECT COUNT(DISTINCT d.id) FROM deposits d WHERE d.budget_id = {b}) AS deposits_removed
"""

DELETE_BUDGETS_SQL = f"""
SELECT b.id AS budget_id, {_BUDGET_COUNTS.format(b='b.id')}
FROM (SELECT DISTINCT id FROM budgets) b
WHERE b.id IN (SELECT budget_id FROM removals WHERE budget_id IS NOT NULL)
"""

DELETE_USERS_SQL = """
WITH u AS (SELECT DISTINCT id FROM users WHERE id IN (SELECT user_id FROM removals WHERE user_id IS NOT NULL)),
ob AS (SELECT DISTINCT b.id, b.user_id FROM budgets b WHERE b.user_id IN (SELECT id FROM u))
SELECT u.id AS user_id,
  (SELECT COUNT(DISTINCT ob.id) FROM ob WHERE ob.user_id = u.id) AS budgets_removed,
  (SELECT COUNT(DISTINCT c.id) FROM categories c JOIN ob ON ob.id = c.budget_id WHERE ob.user_id = u.id)
    AS categories_removed,
  (SELECT COUNT(DISTINCT e.id) FROM expenses e JOIN categories c ON c.id = e.category_id
     JOIN ob ON ob.id = c.budget_id WHERE ob.user_id = u.id) AS expenses_removed,
  (SELECT COUNT(DISTINCT d.id) FROM deposits d JOIN ob ON ob.id = d.budget_id WHERE ob.user_id = u.id)
    AS deposits_removed
FROM u
"""
