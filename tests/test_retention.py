"""Archiving past years keeps every total, and can stop and start; runs of months are stated row by row."""

import datetime as dt
from decimal import Decimal as D

from ledgers import edge_ledger
from support import rows_of
from tillbook.operators import reports
from tillbook.plans import quality_jobs, report_jobs
from tillbook.plans.retention_jobs import run_archive
from tillbook.sources import ledger_from_rows, read_ledger, write_ledger

BEFORE = dt.datetime(2024, 3, 1)


def test_archive_keeps_totals_and_ids_and_moves_nothing_twice(spark, tmp_path):
    old = write_ledger(edge_ledger(spark), str(tmp_path / "old"))
    carried = run_archive(spark, old, str(tmp_path / "new"), BEFORE)
    assert {(r.table, r.parent_id, r.entries_archived, r.amount) for r in carried.collect()} == {
        ("deposits", 1, 2, D("500.00")), ("deposits", 2, 2, D("100.00")), ("deposits", 3, 1, D("75.00")),
        ("deposits", 4, 1, D("40.00")), ("expenses", 1, 2, D("120.00"))}
    before, after = read_ledger(spark, old), read_ledger(spark, str(tmp_path / "new"))
    assert sorted((r.id, r.amount) for r in after.expenses.collect()) == [
        (3, D("-10.00")), (4, D("20.00")), (5, D("20.00")), (6, D("120.00"))]
    assert min(r.id for r in after.deposits.collect()) > 6
    for report in (report_jobs.category_overview_corrected, quality_jobs.balance_reconciliation):
        assert rows_of(report(spark, old)) == rows_of(report(spark, str(tmp_path / "new")))
    kept = spark.read.parquet(str(tmp_path / "new" / "archived_expenses.parquet"))
    assert rows_of(kept) == rows_of(before.expenses.where("id in (1, 2)"))
    # A second call only reads, and archiving the result finds nothing old.
    assert rows_of(run_archive(spark, old, str(tmp_path / "new"), BEFORE)) == rows_of(carried)
    assert run_archive(spark, str(tmp_path / "new"), str(tmp_path / "again"), BEFORE).count() == 0


def test_a_sum_too_large_for_an_amount_stays(spark, tmp_path):
    most, day = D("9999999999.99"), dt.datetime(2024, 1, 1)
    ledger = ledger_from_rows(spark, budgets=[(1, 1, "Rich", None)],
                              deposits=[(1, 1, most, day), (2, 1, most, day), (3, 9, most, day)])
    run_archive(spark, write_ledger(ledger, str(tmp_path / "old")), str(tmp_path / "new"), BEFORE)
    assert rows_of(read_ledger(spark, str(tmp_path / "new")).deposits) == rows_of(ledger.deposits)


def test_a_missed_month_ends_a_run(spark):
    days = [(2023, 11, 30), (2023, 12, 1), (2024, 1, 31), (2024, 1, 1), (2024, 3, 1), (2024, 4, 1)]
    rows = [(i, 1, "rent", D("5.00") if i else None, dt.datetime(*day)) for i, day in enumerate(days)]
    rows += [(10 + i, 1, "  ", D("1.00"), dt.datetime(2024, i, 1)) for i in range(1, 6)]
    ledger = ledger_from_rows(spark, categories=[(1, 1, "Home", None)], expenses=rows + rows[:1])
    row, = reports.recurring_expenses(ledger).collect()
    assert tuple(row) == (1, "rent", dt.date(2023, 11, 1), dt.date(2024, 1, 1), 3, 4, D("15.00"))
