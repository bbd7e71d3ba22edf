"""Jobs over the request tables alone: reading typed text and validating posts.

``*_SQL`` constants state each result in SQL for comparison in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import posts
from tillbook.plans.report_jobs import LENIENT_ID_SQL
from tillbook.session import scratch_folder
from tillbook.sources import high_water_mark, read_ledger, read_requests, write_table

# Lenient amount reading of typed text, in DuckDB's dialect.
_AMOUNT_PREFIX = (
    "regexp_extract(COALESCE({x}, ''), '^[ \\t\\n\\x0B\\f\\r]*([+-]?(?:[0-9]+(?:_[0-9]+)*"
    "(?:\\.[0-9]+(?:_[0-9]+)*)?|\\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+)?)', 1)"
)
LENIENT_AMOUNT_SQL = (
    f"CASE WHEN {_AMOUNT_PREFIX} = '' THEN CAST(0 AS DECIMAL(12,2)) "
    f"ELSE TRY_CAST(replace({_AMOUNT_PREFIX}, '_', '') AS DECIMAL(12,2)) END"
)
# A whole integer id after trimming white space.
STRICT_ID_SQL = (
    "TRY_CAST(regexp_extract({x}, '^[ \\t\\n\\x0B\\f\\r]*([+-]?[0-9]+)[ \\t\\n\\x0B\\f\\r]*$', 1) AS BIGINT)"
)

PARSE_POST_AMOUNTS_SQL = f"""
SELECT DISTINCT 'category_posts' AS source, seq, category_amount AS text,
       {LENIENT_AMOUNT_SQL.format(x='category_amount')} AS amount FROM category_posts
UNION ALL
SELECT DISTINCT 'expense_posts', seq, amount, {LENIENT_AMOUNT_SQL.format(x='amount')} FROM expense_posts
UNION ALL
SELECT DISTINCT 'deposit_posts', seq, deposit_amount, {LENIENT_AMOUNT_SQL.format(x='deposit_amount')} FROM deposit_posts
"""

PARSE_POST_IDS_SQL = f"""
SELECT DISTINCT 'expense_posts' AS source, seq, category_id AS text,
       {LENIENT_ID_SQL.format(x='category_id')} AS id FROM expense_posts
UNION ALL
SELECT DISTINCT 'category_posts', seq, category_id, {LENIENT_ID_SQL.format(x='category_id')} FROM category_posts
"""

CHECK_POSTS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'signups' AS "table", seq, 'required' AS rule, 'username' AS "column" FROM signups WHERE username IS NULL
  UNION ALL SELECT 'signups', seq, 'required', 'password' FROM signups WHERE password IS NULL
  UNION ALL SELECT 'signups', seq, 'required', 'budget_title' FROM signups WHERE budget_title IS NULL
  UNION ALL SELECT 'signups', seq, 'bounds', 'username' FROM signups WHERE length(rtrim(username, ' ')) > 24
  UNION ALL SELECT 'signups', seq, 'bounds', 'password' FROM signups WHERE length(rtrim(password, ' ')) > 50
  UNION ALL SELECT 'budget_posts', seq, 'required', 'title' FROM budget_posts WHERE title IS NULL
  UNION ALL SELECT 'category_posts', seq, 'required', 'category_name' FROM category_posts
    WHERE action IN ('add', 'edit') AND category_name IS NULL
  UNION ALL SELECT 'category_posts', seq, 'required', 'budget_id' FROM category_posts
    WHERE action = 'add' AND budget_id IS NULL
  UNION ALL SELECT 'category_posts', seq, 'bounds', 'category_amount' FROM category_posts
    WHERE action IN ('add', 'edit') AND ({LENIENT_AMOUNT_SQL.format(x='category_amount')}) IS NULL
  UNION ALL SELECT 'category_posts', seq, 'format', 'category_id' FROM category_posts
    WHERE action IN ('edit', 'destroy') AND ({STRICT_ID_SQL.format(x='category_id')}) IS NULL
  UNION ALL SELECT 'expense_posts', seq, 'required', 'description' FROM expense_posts WHERE description IS NULL
  UNION ALL SELECT 'expense_posts', seq, 'bounds', 'amount' FROM expense_posts
    WHERE ({LENIENT_AMOUNT_SQL.format(x='amount')}) IS NULL
  UNION ALL SELECT 'expense_posts', seq, 'bounds', 'category_id' FROM expense_posts
    WHERE ({LENIENT_ID_SQL.format(x='category_id')}) IS NULL
  UNION ALL SELECT 'deposit_posts', seq, 'bounds', 'deposit_amount' FROM deposit_posts
    WHERE action = 'add' AND ({LENIENT_AMOUNT_SQL.format(x='deposit_amount')}) IS NULL
)
"""

APPLY_DEFAULTS_SQL = f"""
SELECT DISTINCT seq, {LENIENT_ID_SQL.format(x='category_id')} AS category_id, description,
       {LENIENT_AMOUNT_SQL.format(x='amount')} AS amount, posted_at AS date
FROM expense_posts
"""


def parse_post_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed amount in the request tables, read as the form reads it."""
    return posts.post_amounts(
        read_requests(spark, folder, "category_posts"),
        read_requests(spark, folder, "expense_posts"),
        read_requests(spark, folder, "deposit_posts"),
    )


def parse_post_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed category id in the request tables, read as the form reads it."""
    return posts.post_ids(
        read_requests(spark, folder, "category_posts"), read_requests(spark, folder, "expense_posts")
    )


def check_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing, oversized or unreadable field of the request rows, written to a new folder."""
    return spark.read.parquet(run_check_posts(spark, folder, scratch_folder(spark, "check_posts")))


def run_check_posts(spark: SparkSession, folder: str, out_folder: str) -> str:
    """Write failing fields as ``post_quarantine.parquet`` in ``out_folder``."""
    failing = posts.check_posts(
        *[read_requests(spark, folder, name) for name in
          ("signups", "budget_posts", "category_posts", "expense_posts", "deposit_posts")]
    )
    return write_table(failing, out_folder, "post_quarantine")


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """The stored form of each expense post before validation."""
    return posts.expense_rows(read_requests(spark, folder, "expense_posts"))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A new expense id for every expense post, above every existing id."""
    expense_posts = read_requests(spark, folder, "expense_posts")
    first_seq = expense_posts.agg(F.min("seq")).first()[0] or 0
    high_water = high_water_mark(read_ledger(spark, folder), "expenses")
    return posts.new_ids(expense_posts, high_water, int(first_seq))
