"""Writers: each job's written output equals its in-memory result, and reruns are idempotent."""

import os
import tempfile

from support import rows_of
from tillbook.operators import quality, reports
from tillbook.operators.quarantine import ingest
from tillbook.plans import post_jobs, quality_jobs, report_jobs
from tillbook.sources import high_water_mark, read_ledger


def fresh():
    return os.path.join(tempfile.mkdtemp(prefix="tillbook-out-"), "out")


def test_ingest_writes_clean_ledger_and_quarantine(spark, odd):
    out = fresh()
    counts = quality_jobs.run_ingest_ledger(spark, odd, out)
    expected = ingest(read_ledger(spark, odd))
    clean = read_ledger(spark, out)
    for name in ("users", "budgets", "categories", "expenses", "deposits"):
        assert rows_of(clean.table(name)) == rows_of(expected.clean.table(name)), name
    assert rows_of(spark.read.parquet(f"{out}/quarantine.parquet")) == rows_of(expected.quarantine)
    assert quality.ledger_audit(clean).count() == 0
    again = quality_jobs.run_ingest_ledger(spark, odd, out)
    assert rows_of(again) == rows_of(counts)


def test_cascade_audit_and_post_quarantine_writers(spark, odd):
    out = fresh()
    counts = quality_jobs.run_enforce_cascades(spark, odd, out)
    assert rows_of(counts) == rows_of(quality_jobs.enforce_cascades(spark, odd))
    assert quality.check_references(read_ledger(spark, out)).count() == 0
    audit_path = quality_jobs.run_ledger_audit(spark, odd, fresh())
    assert rows_of(spark.read.parquet(audit_path)) == rows_of(quality.ledger_audit(read_ledger(spark, odd)))
    posts_path = post_jobs.run_check_posts(spark, odd, fresh())
    assert rows_of(spark.read.parquet(posts_path)) == rows_of(post_jobs.check_posts(spark, odd))


def test_loaded_ledger_numbers_its_rows_and_keeps_their_parents(spark, odd):
    out = fresh()
    new_ids = quality_jobs.run_load_ledger(spark, odd, out)
    loaded, clean = read_ledger(spark, out), read_ledger(spark, f"{out}/clean")
    assert quality.ledger_audit(loaded).count() == 0
    for name in ("users", "budgets", "categories", "expenses", "deposits"):
        rows = loaded.table(name).count()
        assert rows == clean.table(name).count() == high_water_mark(loaded, name)
    # Every expense keeps its text, and its category keeps its name.
    def spending(ledger):
        named = ledger.categories.selectExpr("id as category_id", "name")
        return rows_of(ledger.expenses.join(named, "category_id").select("name", "description", "amount", "date"))
    assert spending(loaded) == spending(clean)
    assert rows_of(new_ids) == rows_of(quality_jobs.run_load_ledger(spark, odd, fresh()))


def test_home_page_writer_writes_its_lists(spark, sf0001):
    out = fresh()
    header = report_jobs.run_home_page_report(spark, sf0001, out)
    ledger = read_ledger(spark, sf0001)
    assert rows_of(header) == rows_of(reports.home_page(ledger))
    assert rows_of(spark.read.parquet(f"{out}/category_overview.parquet")) == rows_of(reports.category_overview(ledger))
    assert rows_of(spark.read.parquet(f"{out}/budget_transactions.parquet")) == rows_of(reports.budget_transactions(ledger))
