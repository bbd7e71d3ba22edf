"""Jobs for data that leaves the live ledger: the yearly archive and copies for leaving users.

Each query function ``name(spark, folder)`` works on the ledger in ``folder`` and writes
to a new folder below the checkpoint root; the ``run_*`` functions write where you say.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import retention
from tillbook.plans.change_jobs import _committed, _mark_committed
from tillbook.session import scratch_folder
from tillbook.sources import Edit, read_ledger, read_requests, table_path, write_table, write_version

LIVE_SINCE = dt.datetime(2025, 1, 1)


def archive_old_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Move deposits and expenses of the years before 2025 to an archive; one entry per parent carries their sum."""
    return run_archive(spark, folder, scratch_folder(spark, "archive"), LIVE_SINCE)


def run_archive(spark: SparkSession, ledger_folder: str, out_folder: str, before: dt.datetime) -> DataFrame:
    """Archive the entries older than ``before`` and write the ledger that remains, both to ``out_folder``.

    ``archived_deposits`` and ``archived_expenses`` hold the old entries as they were.  Both tables
    of the remaining ledger are written whole, so that reading it no longer touches old
    entries.  The folder is marked complete last: a restart after a stop starts over from the
    unchanged ledger, and a complete folder is only read.  Returns the sums carried forward.
    """
    if not _committed(spark, out_folder):
        ledger, edits = read_ledger(spark, ledger_folder), {}
        for table, (_, parent, _) in retention.ENTRIES.items():
            old = retention.old_entries(ledger, table, before)
            write_table(retention.carried_sums(old, table), out_folder, f"carried_{table}")
            sums = spark.read.parquet(table_path(out_folder, f"carried_{table}"))
            moved = old.join(sums.select(F.col("parent_id").alias(parent)), parent, "left_semi").select(*old.columns)
            write_table(moved, out_folder, f"archived_{table}")
            gone = spark.read.parquet(table_path(out_folder, f"archived_{table}")).select("id")
            edits[table] = Edit(retention.carried_entries(ledger, sums, table, before), gone, whole=True)
        write_version(spark, ledger_folder, out_folder, edits)
        _mark_committed(spark, out_folder, "archive_old_entries")
    return reduce(DataFrame.unionByName, [spark.read.parquet(table_path(out_folder, f"carried_{t}")) for t in retention.ENTRIES])


def export_leaving_users(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of everything that each user named in a removal post owns."""
    return run_export(spark, folder, folder, scratch_folder(spark, "leaving-users"))


def run_export(spark: SparkSession, ledger_folder: str, request_folder: str, out_folder: str) -> DataFrame:
    """Write the rows of every leaving user to a folder of their own, ``belongings.parquet/user_id=<id>``."""
    asked = read_requests(spark, request_folder, "removals").where("user_id is not null").select("user_id")
    rows = retention.belongings(read_ledger(spark, ledger_folder), asked)
    path = table_path(out_folder, "belongings")
    # Rebalancing keeps a user's rows together but splits those of a very large one.
    rows.hint("rebalance", "user_id").write.mode("overwrite").partitionBy("user_id").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _carried_sql(table: str, parents: str, parent: str, time: str) -> str:
    return f"""
SELECT '{table}' AS "table", {parent} AS parent_id, COUNT(*) AS entries_archived,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(12,2)) AS amount
FROM (SELECT DISTINCT * FROM {table})
WHERE {time} < TIMESTAMP '{LIVE_SINCE}' AND {parent} IN (SELECT id FROM {parents})
GROUP BY {parent} HAVING ABS(COALESCE(SUM(amount), 0)) < 10000000000
"""


ARCHIVE_OLD_ENTRIES_SQL = "SELECT * FROM (" + ") UNION ALL SELECT * FROM (".join(
    _carried_sql(table, *names) for table, names in retention.ENTRIES.items()) + ")"

EXPORT_LEAVING_USERS_SQL = """
WITH u AS (SELECT * FROM users WHERE id IN (SELECT user_id FROM removals)),
b AS (SELECT * FROM budgets WHERE user_id IN (SELECT id FROM u)),
c AS (SELECT b.user_id, c.* FROM categories c JOIN b ON b.id = c.budget_id)
SELECT DISTINCT id AS user_id, 'users' AS "table", id, CAST(NULL AS BIGINT) AS parent_id, username AS text,
       CAST(NULL AS DECIMAL(12,2)) AS amount, date_time FROM u
UNION SELECT user_id, 'budgets', id, user_id, title, balance, NULL FROM b
UNION SELECT user_id, 'categories', id, budget_id, name, amount, NULL FROM c
UNION SELECT c.user_id, 'expenses', e.id, category_id, description, e.amount, date FROM expenses e JOIN c ON c.id = category_id
UNION SELECT b.user_id, 'deposits', d.id, budget_id, NULL, amount, date_time FROM deposits d JOIN b ON b.id = budget_id
"""
