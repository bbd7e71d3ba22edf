"""Name-resolution jobs: sign-in names to budgets, sign-up names to users.

``*_SQL`` constants state each result in plain SQL with a naive pattern join,
for comparison in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import lookups, reports
from tillbook.plans.report_jobs import BUDGET_BALANCES_SQL
from tillbook.sources import read_ledger, read_requests

# A pattern ending in a lone backslash matches nothing; it is replaced by
# NULL before LIKE so the SQL engine never sees it.
_SAFE_PATTERN = (
    "CASE WHEN regexp_matches({p}, '(^|[^\\\\])(\\\\\\\\)*\\\\$') THEN NULL ELSE {p} END"
)

BUDGET_FOR_USER_SQL = f"""
WITH p AS (SELECT DISTINCT username AS pattern FROM sign_ins),
owners AS (SELECT id, username FROM users WHERE id IN (SELECT user_id FROM budgets)),
m AS (SELECT p.pattern, MIN(o.id) AS user_id
      FROM p JOIN owners o ON o.username LIKE {_SAFE_PATTERN.format(p='p.pattern')} ESCAPE '\\'
      GROUP BY p.pattern)
SELECT m.pattern, m.user_id, (SELECT MIN(b.id) FROM budgets b WHERE b.user_id = m.user_id) AS budget_id
FROM m
"""

USER_LOOKUP_SQL = f"""
WITH p AS (SELECT DISTINCT username AS pattern FROM signups WHERE username IS NOT NULL)
SELECT p.pattern, MIN(u.id) AS user_id
FROM p JOIN users u ON u.username LIKE {_SAFE_PATTERN.format(p='p.pattern')} ESCAPE '\\'
GROUP BY p.pattern
"""

LIKE_AMBIGUOUS_USERS_SQL = f"""
SELECT a.id AS user_id, a.username, b.id AS matched_user_id, b.username AS matched_username
FROM users a JOIN users b
  ON a.id <> b.id AND b.username LIKE {_SAFE_PATTERN.format(p='a.username')} ESCAPE '\\'
"""


def budget_for_user(spark: SparkSession, folder: str) -> DataFrame:
    """Budget of the lowest-id budget owner whose name matches each typed sign-in name."""
    ledger = read_ledger(spark, folder)
    names = read_requests(spark, folder, "sign_ins").select("username").distinct()
    return lookups.budget_for_user(ledger, names)


def user_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest-id existing user matching each signup name as a pattern."""
    ledger = read_ledger(spark, folder)
    names = read_requests(spark, folder, "signups").select("username").distinct()
    return lookups.user_lookup(ledger.users, names)


def like_ambiguous_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose own name, used as a sign-in pattern, also matches another user."""
    return lookups.like_ambiguous_users(read_ledger(spark, folder).users)


def sign_in_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each resolved sign-in with the page header its session shows."""
    ledger = read_ledger(spark, folder)
    sign_ins = read_requests(spark, folder, "sign_ins").dropDuplicates(["seq"])
    resolved = lookups.budget_for_user(ledger, sign_ins.select("username").distinct())
    header = reports.budget_balances(ledger)
    return (
        sign_ins.select("seq", "username")
        .join(resolved.select(F.col("pattern").alias("username"), "budget_id"), "username", "inner")
        .join(header, "budget_id", "inner")
        .select(
            "seq", "username", "budget_id", "title", "current_funds", "estimated_expenses",
            "total_transactions", "current_balance", "budget_balance", "status",
        )
    )



SIGN_IN_HEADERS_SQL = f"""
WITH s AS (SELECT DISTINCT seq, username FROM sign_ins),
r AS ({BUDGET_FOR_USER_SQL}),
h AS ({BUDGET_BALANCES_SQL})
SELECT s.seq, s.username, r.budget_id, h.title, h.current_funds, h.estimated_expenses,
       h.total_transactions, h.current_balance, h.budget_balance, h.status
FROM s JOIN r ON r.pattern = s.username JOIN h ON h.budget_id = r.budget_id
"""
