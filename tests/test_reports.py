"""Report values on the seed and edge ledgers (default and corrected)."""

from decimal import Decimal as D

from ledgers import edge_ledger, seed_ledger
from tillbook.operators import lookups, reports


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_seed_overview_fanout_and_plain_estimate(spark):
    ledger = seed_ledger(spark)
    default = by(reports.budget_overview(ledger), "budget_id")[1]
    corrected = by(reports.budget_overview(ledger, corrected=True), "budget_id")[1]
    assert default["estimated_expenses"] == D("2575.00")
    assert corrected["estimated_expenses"] == D("1315.00")
    assert default["total_transactions"] == corrected["total_transactions"] == D("1187.21")
    header = by(reports.budget_balances(ledger), "budget_id")[1]
    assert (header["current_balance"], header["budget_balance"], header["status"]) == (
        D("-1187.21"), D("-2575.00"), "deficit")
    fixed = by(reports.budget_balances(ledger, corrected=True), "budget_id")[1]
    assert (fixed["budget_balance"], fixed["status"]) == (D("-1315.00"), "deficit")
    assert by(reports.expenses_total(ledger), "budget_id")[1]["expenses_total"] == D("1315.00")
    cats = by(reports.category_overview(ledger), "id")
    assert (cats[1]["total_spent"], cats[1]["remaining"]) == (D("109.65"), D("90.35"))
    assert (cats[2]["total_spent"], cats[2]["remaining"]) == (D("850.00"), D("0.00"))
    assert (cats[3]["total_spent"], cats[3]["remaining"]) == (D("227.56"), D("37.44"))


def test_edge_headers(spark):
    ledger = edge_ledger(spark)
    default = by(reports.budget_balances(ledger), "budget_id")
    fixed = by(reports.budget_balances(ledger, corrected=True), "budget_id")
    total = by(reports.expenses_total(ledger), "budget_id")
    expect = {
        1: (D("350.00"), D("110.00"), D("390.00"), D("150.00"), "surplus", D("350.00"), "surplus", D("150.00")),
        2: (D("160.00"), D("40.00"), D("60.00"), D("-60.00"), "deficit", D("20.00"), "surplus", D("80.00")),
        3: (D("0.00"), D("0.00"), D("0.00"), D("0.00"), "even", D("75.00"), "surplus", None),
        4: (D("40.00"), D("0.00"), D("40.00"), D("0.00"), "even", D("0.00"), "even", D("40.00")),
    }
    for b, (est, spent, cur, bal, status, fbal, fstatus, plain) in expect.items():
        row = default[b]
        assert (row["estimated_expenses"], row["total_transactions"], row["current_balance"],
                row["budget_balance"], row["status"]) == (est, spent, cur, bal, status), b
        assert (fixed[b]["budget_balance"], fixed[b]["status"]) == (fbal, fstatus), b
        assert total[b]["expenses_total"] == plain, b
    assert default[3]["title"] is None and fixed[3]["title"] == "Empty"
    assert 3 not in by(reports.budget_overview(ledger), "budget_id")


def test_edge_category_overview_keeps_nulls(spark):
    ledger = edge_ledger(spark)
    cats = by(reports.category_overview(ledger), "id")
    assert (cats[1]["total_spent"], cats[1]["remaining"]) == (D("110.00"), D("-10.00"))
    assert (cats[3]["total_spent"], cats[3]["remaining"]) == (D("40.00"), D("40.00"))
    assert cats[2]["total_spent"] is None and cats[2]["remaining"] is None
    fixed = by(reports.category_overview(ledger, corrected=True), "id")
    assert (fixed[2]["total_spent"], fixed[2]["remaining"]) == (D("0.00"), D("50.00"))
    assert [r.id for r in reports.overspent_categories(ledger).collect()] == [1]


def test_edge_listing_orders(spark):
    ledger = edge_ledger(spark)

    def order(df, key):
        rows = sorted(df.where(f"budget_id = {key}").collect(), key=lambda r: r.position)
        return [r.id for r in rows]

    assert order(reports.budget_transactions(ledger), 1) == [3, 1, 2]
    assert order(reports.budget_transactions(ledger, corrected=True), 1) == [3, 2, 1]
    assert order(reports.budget_transactions(ledger), 2) == [5, 4]
    row = {r.id: r for r in reports.budget_transactions(ledger).collect()}[1]
    assert (row.date, row.time) == ("12/31/2023", "23:59:59")
    assert {r.id: r.type for r in reports.deposit_history(ledger).collect()} == {
        1: "Deposit", 2: "Withrawl", 3: "Deposit", 4: "Withrawl", 5: "Deposit", 6: "Deposit"}


def test_edge_sign_in_patterns(spark):
    ledger = edge_ledger(spark)
    names = spark.createDataFrame([("a_b",), ("a\\_b",), ("AXB",), ("a\\",)], "username string")
    got = {r.pattern: r.budget_id for r in lookups.budget_for_user(ledger, names).collect()}
    assert got == {"a_b": 1, "a\\_b": 2}


def test_edge_deposit_summary(spark):
    ledger = edge_ledger(spark)
    got = {r.budget_id: tuple(r)[1:] for r in reports.deposit_summary(ledger).collect()}
    assert got == {
        1: (1, D("600.00"), 1, D("-100.00"), D("500.00")),
        2: (1, D("100.00"), 1, D("0.00"), D("100.00")),
        3: (1, D("75.00"), 0, D("0.00"), D("75.00")),
        4: (1, D("40.00"), 0, D("0.00"), D("40.00")),
    }
