"""Batch changes on the edge ledger, invariants, and restart safety of the runner."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgers import edge_ledger
from tillbook.operators import changes, quality, reports, sequenced
from tillbook.plans.change_jobs import run_change
from tillbook.schema import REQUEST_SCHEMAS
from tillbook.sources import read_ledger, write_ledger

P = dt.datetime(2026, 1, 5, 9, 0)


def posts(spark, table, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMAS[table])


def outcome(change, key="seq"):
    return {r[key]: r.asDict() for r in change.outcome.collect()}


def test_signup_rules(spark):
    ledger = edge_ledger(spark)
    # Made-up signups: a taken title, an over-long name, and a clean one.
    rows = [(1, P, "newbie", "pw-a", "Home"), (2, P, "x" * 25, "pw-b", "Fresh"), (3, P, "fine", "pw-c", "Fine")]
    result = changes.add_users(ledger, posts(spark, "signups", rows))
    got = outcome(result)
    assert (got[1]["rule"], got[1]["column"]) == ("unique", "budget_title")
    assert (got[2]["rule"], got[2]["column"]) == ("bounds", "username")
    assert got[3]["accepted"] and got[3]["user_id"] > 4 and got[3]["budget_id"] > 4
    assert result.ledger.users.count() == 5 and result.ledger.budgets.count() == 5


def test_budget_and_category_rules(spark):
    ledger = edge_ledger(spark)
    b = outcome(changes.add_budgets(ledger, posts(spark, "budget_posts", [(1, P, 1, "Another")])))
    assert (b[1]["rule"], b[1]["column"]) == ("unique", "user_id")
    c = changes.add_categories(ledger, posts(spark, "category_posts", [
        (1, P, "add", None, 2, "Food", "5"), (2, P, "add", None, 2, "food", "5"), (3, P, "add", None, 2, "food", "6")]))
    got = outcome(c)
    assert got[1]["rule"] == "unique" and got[2]["accepted"] and got[3]["rule"] == "unique"
    e = outcome(changes.edit_categories(ledger, posts(spark, "category_posts", [
        (1, P, "edit", "99", None, "X", "1"), (2, P, "edit", " 1 ", None, "Food", "7"),
        (3, P, "edit", "1", None, "Meals", "8"), (4, P, "edit", "3", None, "Meals", "9"),
        (5, P, "edit", "1x", None, "Y", "1")])))
    assert e[1]["outcome"] == "no_match"
    assert (e[2]["outcome"], e[3]["outcome"]) == ("superseded", "applied")
    assert (e[4]["outcome"], e[4]["rule"]) == ("rejected", "unique")
    assert (e[5]["outcome"], e[5]["rule"]) == ("rejected", "format")


def test_transactions_and_deposits(spark):
    ledger = edge_ledger(spark)
    t = outcome(changes.add_transactions(ledger, posts(spark, "expense_posts", [(1, P, "99", "x", "5")])))
    assert (t[1]["rule"], t[1]["column"]) == ("reference", "category_id")
    d = changes.post_deposits(ledger, posts(spark, "deposit_posts", [
        (1, P, "add", 1, "25"), (2, P, "add", 1, "-5"), (3, P, "add", 1, "0"), (4, P, "add", 1, "abc")]))
    got = outcome(d)
    assert [got[s]["accepted"] for s in (1, 2, 3, 4)] == [True, True, False, False]
    assert got[3]["rule"] == got[4]["rule"] == "zero"
    balances = {r.id: r.balance for r in d.ledger.budgets.collect()}
    assert balances[1] == D("520.00")
    assert quality.balance_reconciliation(d.ledger).where("budget_id = 1").count() == 0


def test_clear_and_cascading_deletes(spark):
    ledger = edge_ledger(spark)
    cleared = changes.clear_deposits(ledger, posts(spark, "deposit_posts", [(1, P, "clear", 1, None)]))
    assert {r.budget_id: r.deposits_removed for r in cleared.outcome.collect()} == {1: 2}
    header = {r.budget_id: r for r in reports.budget_balances(cleared.ledger).collect()}
    assert header[1].current_funds == D("0.00") and header[1].current_balance == D("-110.00")
    gone = changes.delete_categories(ledger, posts(spark, "category_posts", [(1, P, "destroy", "1", None, None, None)]))
    assert sorted(r.id for r in gone.ledger.expenses.collect()) == [4, 5]
    removal = [(1, P, 2, None)]
    b = changes.delete_budgets(ledger, posts(spark, "removals", removal))
    assert [tuple(r) for r in b.outcome.collect()] == [(2, 1, 2, 2)]
    assert b.ledger.users.count() == 4
    u = changes.delete_users(ledger, posts(spark, "removals", [(1, P, None, 2), (2, P, None, 2)]))
    assert [tuple(r) for r in u.outcome.collect()] == [(2, 1, 1, 2, 2)]
    assert u.ledger.users.count() == 3
    assert quality.check_references(u.ledger).count() == 0
    again = changes.delete_users(u.ledger, posts(spark, "removals", [(1, P, None, 2)]))
    assert again.outcome.count() == 0 and again.ledger.expenses.count() == u.ledger.expenses.count()


def test_interleaved_deposits_follow_seq_order(spark):
    ledger = edge_ledger(spark)
    # Late row: seq 1 arrives last but is applied first and wiped by the clear at seq 2.
    rows = [(3, P, "add", 1, "10"), (2, P, "clear", 1, None), (1, P, "add", 1, "99"), (4, P, "add", 2, "1")]
    result = sequenced.apply_deposit_posts(ledger, posts(spark, "deposit_posts", rows))
    got = {r.budget_id: (r.balance, r.deposit_count) for r in result.outcome.collect()}
    assert got == {1: (D("10.00"), 1), 2: (D("101.00"), 3)}
    assert quality.balance_reconciliation(result.ledger).count() == 0


def test_runner_restart_applies_no_seq_twice(spark):
    base = tempfile.mkdtemp(prefix="tillbook-test-")
    ledger_dir, req_dir = os.path.join(base, "ledger"), os.path.join(base, "requests")
    write_ledger(edge_ledger(spark), ledger_dir)
    posts(spark, "deposit_posts", [(1, P, "add", 1, "25"), (2, P, "add", 1, "5")]).write.parquet(
        os.path.join(req_dir, "deposit_posts.parquet"))
    out1 = os.path.join(base, "out1")
    first = run_change(spark, "post_deposits", ledger_dir, req_dir, out1)
    assert first.where("accepted").count() == 2
    rerun = run_change(spark, "post_deposits", ledger_dir, req_dir, out1)
    assert rerun.count() == 2
    replay = run_change(spark, "post_deposits", out1, req_dir, os.path.join(base, "out2"))
    assert replay.count() == 0
    final = read_ledger(spark, os.path.join(base, "out2"))
    assert {r.id: r.balance for r in final.budgets.collect()}[1] == D("530.00")
    assert final.deposits.where(F.col("budget_id") == 1).count() == 4


def test_fill_defaults_only_fills_omitted_columns(spark):
    from tillbook.operators.posts import fill_defaults

    rows = spark.createDataFrame([(1, 3, None), (2, 3, "lunch")], "seq bigint, category_id bigint, description string")
    out = fill_defaults(rows, "expenses", P)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, 3, None, D("0.00"), P), (2, 3, "lunch", D("0.00"), P)]
    assert out.columns == ["seq", "category_id", "description", "amount", "date"]


def test_bulk_load_fills_ids_and_defaults_parents_first(spark):
    from tillbook.operators.loading import load_rows
    from tillbook.sources import empty_ledger

    # Made-up seed rows for the test.
    users = spark.createDataFrame([(1, "maple_finch", "pw-1")], "seq bigint, username string, password string")
    budgets = spark.createDataFrame([(1, 1, "Lakeside fund")], "id bigint, user_id bigint, title string")
    categories = spark.createDataFrame([(1, 1, "Rent", D("850"))], "id bigint, budget_id bigint, name string, amount decimal(12,2)")
    expenses = spark.createDataFrame([(1, 1, D("850"))], "seq bigint, category_id bigint, amount decimal(12,2)")
    ledger = load_rows(empty_ledger(spark), {"users": users, "budgets": budgets, "categories": categories,
                                             "expenses": expenses}, P)
    assert [tuple(r) for r in ledger.users.collect()] == [(1, "maple_finch", "pw-1", P)]
    assert [tuple(r) for r in ledger.budgets.collect()] == [(1, 1, "Lakeside fund", D("0.00"))]
    assert [tuple(r) for r in ledger.expenses.collect()] == [(1, 1, "", D("850.00"), P)]
    assert quality.ledger_audit(ledger).count() == 0


def test_interleaved_category_posts_follow_seq_order(spark):
    ledger = edge_ledger(spark)
    rows = [
        (1, P, "add", None, 2, "Snacks", "12"),        # new category 5 (ids continue above 4)
        (2, P, "edit", "5", None, "Treats", "15"),      # edits the category added at seq 1
        (3, P, "destroy", "1", None, None, None),       # Food goes, with expenses 1-3
        (4, P, "edit", "1", None, "Groceries", "9"),    # Food is gone by now
        (5, P, "destroy", "1", None, None, None),       # already gone
        (6, P, "add", None, 1, "Food", "5"),            # the name is free since seq 3
        (7, P, "edit", "3", None, "Treats", "1"),       # taken by the edit at seq 2
        (8, P, "edit", "x3", None, "Inn", "1"),         # not an id
    ]
    result = sequenced.apply_category_posts(ledger, posts(spark, "category_posts", rows))
    got = {r.seq: (r.action, r.outcome, r.rule, r.category_id) for r in result.outcome.collect()}
    assert got == {
        1: ("add", "added", None, 5),
        2: ("edit", "applied", None, 5),
        3: ("destroy", "deleted", None, 1),
        4: ("edit", "no_match", None, 1),
        5: ("destroy", "no_match", None, 1),
        6: ("add", "added", None, 10),
        7: ("edit", "rejected", "unique", 3),
        8: ("edit", "rejected", "format", None),
    }
    categories = {r.id: (r.budget_id, r.name, r.amount) for r in result.ledger.categories.collect()}
    assert categories == {2: (1, "Unused", D("50.00")), 3: (2, "Hotel", D("80.00")),
                          4: (4, "Fuel", D("40.00")), 5: (2, "Treats", D("15.00")), 10: (1, "Food", D("5.00"))}
    assert sorted(r.id for r in result.ledger.expenses.collect()) == [4, 5]
    assert {r.seq for r in result.rejects.collect()} == {7, 8}


def test_changes_that_share_a_request_table_each_apply_their_own_posts(spark):
    base = tempfile.mkdtemp(prefix="tillbook-test-")
    ledger_dir, req_dir = os.path.join(base, "ledger"), os.path.join(base, "requests")
    write_ledger(edge_ledger(spark), ledger_dir)
    posted = {
        "category_posts": [(1, P, "add", None, 1, "Books", "5"), (2, P, "edit", "2", None, "Spare", "7"),
                           (3, P, "destroy", "3", None, None, None)],
        "deposit_posts": [(4, P, "add", 3, "25"), (5, P, "clear", 4, None)],
        "removals": [(6, P, 2, None), (7, P, None, 4)],
    }
    for name, rows in posted.items():
        posts(spark, name, rows).write.parquet(os.path.join(req_dir, f"{name}.parquet"))
    folder = ledger_dir
    for step in ("delete_categories", "add_categories", "edit_categories", "clear_deposits", "post_deposits",
                 "delete_users", "delete_budgets"):
        out = os.path.join(base, step)
        run_change(spark, step, folder, req_dir, out)
        folder = out
    final = read_ledger(spark, folder)
    assert sorted(r.name for r in final.categories.collect()) == ["Books", "Food", "Spare"]
    assert {r.id: r.balance for r in final.budgets.collect()} == {1: D("500.00"), 3: D("100.00")}
    assert sorted(r.id for r in final.users.collect()) == [1, 2, 3]


def test_ids_are_never_handed_out_twice(spark):
    from tillbook.operators.loading import load_rows
    from tillbook.sources import empty_ledger

    base = tempfile.mkdtemp(prefix="tillbook-test-")
    ledger_dir, req_dir = os.path.join(base, "ledger"), os.path.join(base, "requests")
    write_ledger(edge_ledger(spark), ledger_dir)
    rows = [(1, P, "destroy", "4", None, None, None), (2, P, "add", None, 1, "Books", "5")]
    posts(spark, "category_posts", rows).write.parquet(os.path.join(req_dir, "category_posts.parquet"))
    gone, added = os.path.join(base, "gone"), os.path.join(base, "added")
    run_change(spark, "delete_categories", ledger_dir, req_dir, gone)
    run_change(spark, "add_categories", gone, req_dir, added)
    ids = {r.name: r.id for r in read_ledger(spark, added).categories.collect()}
    assert ids["Books"] > 4
    people = [spark.createDataFrame([(1, name, name)], "seq bigint, username string, password string")
              for name in ("first", "second")]  # made-up users
    ledger = load_rows(load_rows(empty_ledger(spark), {"users": people[0]}, P), {"users": people[1]}, P)
    assert sorted(r.id for r in ledger.users.collect()) == [1, 2]


def test_a_final_newline_counts_in_lengths_and_patterns(spark):
    from tillbook.functions.formatting import stored_length
    from tillbook.functions.patterns import ends_in_lone_escape

    row = spark.createDataFrame([("ab  \n", "ab\\\n", "ab  ")], "a string, b string, c string").select(
        stored_length("a"), ends_in_lone_escape("b"), stored_length("c")).first()
    assert tuple(row) == (5, False, 2)


def test_change_jobs_write_the_changed_ledger(spark):
    from tillbook.plans import change_jobs

    folder = tempfile.mkdtemp(prefix="tillbook-test-")
    write_ledger(edge_ledger(spark), folder)
    rows = [(1, P, "add", None, 1, "Books", "5"), (2, P, "add", None, 99, "Nowhere", "5")]  # made-up posts
    posts(spark, "category_posts", rows).write.parquet(os.path.join(folder, "category_posts.parquet"))
    result = change_jobs.add_categories(spark, folder)
    assert {r.seq: r.accepted for r in result.collect()} == {1: True, 2: False}
    written = os.path.dirname(os.path.dirname(result.inputFiles()[0].removeprefix("file://")))
    assert "Books" in {r.name for r in read_ledger(spark, written).categories.collect()}
    assert [r.seq for r in spark.read.parquet(os.path.join(written, "rejects.parquet")).collect()] == [2]
    assert "Books" not in {r.name for r in read_ledger(spark, folder).categories.collect()}


def test_new_expense_ids_are_distinct_above_old_ones_and_in_seq_order(spark, odd):
    from tillbook.plans.post_jobs import assign_ids

    rows = sorted((r.seq, r.id) for r in assign_ids(spark, odd).collect())
    seqs = {r.seq for r in spark.read.parquet(os.path.join(odd, "expense_posts.parquet")).select("seq").collect()}
    highest = spark.read.parquet(os.path.join(odd, "expenses.parquet")).agg(F.max("id")).first()[0]
    ids = [new for _, new in rows]
    assert [seq for seq, _ in rows] == sorted(s for s in seqs if s is not None)
    assert min(ids) > highest
    assert all(a < b for a, b in zip(ids, ids[1:]))
