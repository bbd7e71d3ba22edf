"""JDBC round trip, typed reads, and the shape of the physical plans."""

import os
import tempfile

from pyspark.sql import functions as F
from support import rows_of
from tillbook.operators import reports
from tillbook.sources import read_ledger, write_ledger


def test_parquet_round_trip_keeps_values(spark, sf0001):
    ledger = read_ledger(spark, sf0001)
    out = os.path.join(tempfile.mkdtemp(prefix="tillbook-ledger-"), "copy")
    write_ledger(ledger, out)
    copy = read_ledger(spark, out)
    for name in ("users", "budgets", "categories", "expenses", "deposits"):
        assert rows_of(copy.table(name)) == rows_of(ledger.table(name)), name


def test_report_plans_stay_in_the_jvm_and_prune_columns(spark, sf0001):
    ledger = read_ledger(spark, sf0001)
    plan = reports.category_overview(ledger)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    narrowed = reports.category_overview(ledger, budget_ids=[1, 2])
    text = narrowed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(budget_id), In(budget_id" in text or "In(budget_id" in text
    scan = ledger.expenses.select("category_id", "amount")._jdf.queryExecution().executedPlan().toString()
    assert "description" not in scan


def test_plan_shapes_stay_lean(spark, sf0001):
    """Guard against plan regressions: bounded shuffles, no single-partition stages."""
    ledger = read_ledger(spark, sf0001)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Spend is aggregated twice (dedupe, then per category) before one join
        # to categories; categories meet budgets in a semi join.
        overview = reports.category_overview(ledger)._jdf.queryExecution().executedPlan().toString()
        assert overview.count("Exchange") <= 5
        for df in (reports.budget_transactions(ledger), reports.category_transactions(ledger, corrected=True)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "SinglePartition" not in plan
            assert "BatchEvalPython" not in plan
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
