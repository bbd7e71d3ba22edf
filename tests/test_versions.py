"""Ledger versions: changes write only what they touch, and every version stays readable."""

import os
import tempfile
from pathlib import Path

import pytest
from ledgers import edge_ledger
from support import rows_of
from tillbook.plans import change_jobs
from tillbook.schema import LEDGER_TABLES, REQUEST_SCHEMAS
from tillbook.sources import Edit, high_water_mark, read_ledger, versions, write_ledger, write_version


@pytest.fixture
def base(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="tillbook-versions-"), "v0")
    return write_ledger(edge_ledger(spark), folder)


def tables(ledger):
    return {name: rows_of(ledger.table(name)) for name in LEDGER_TABLES}


def requests(spark, folder, **rows):
    for name, schema in REQUEST_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_clearing_deposits_writes_no_other_tables(spark, base):
    before = tables(read_ledger(spark, base))
    posts = requests(spark, base + "-posts", deposit_posts=[(1, None, "clear", 1, None), (2, None, "clear", 77, None)])
    change_jobs.run_change(spark, "clear_deposits", base, posts, base + "-v1")
    written = {p.name for p in Path(base + "-v1").iterdir()}
    assert not {n for n in written if n.startswith(("users", "categories", "expenses"))}
    after = read_ledger(spark, base + "-v1")
    assert {r.id: float(r.balance) for r in after.budgets.collect()} == {1: 0.0, 2: 100.0, 3: 75.0, 4: 40.0}
    assert {r.budget_id for r in after.deposits.collect()} == {2, 3, 4}
    now = tables(after)
    assert all(now[name] == before[name] for name in ("users", "categories", "expenses"))
    assert tables(read_ledger(spark, base)) == before


def test_changes_build_on_each_other_and_apply_no_seq_twice(spark, base):
    posts = requests(spark, base + "-posts", removals=[(9, None, 2, None)], deposit_posts=[
        (1, None, "clear", 1, None), (3, None, "add", 1, "25"), (4, None, "add", 4, "-5")])
    last = base
    for i, name in enumerate(["clear_deposits", "post_deposits", "delete_budgets", "post_deposits"]):
        change_jobs.run_change(spark, name, last, posts, f"{base}-v{i}")
        last = f"{base}-v{i}"
    ledger = read_ledger(spark, last)
    assert {r.id: float(r.balance) for r in ledger.budgets.collect()} == {1: 25.0, 3: 75.0, 4: 35.0}
    assert spark.read.parquet(f"{last}/outcome_post_deposits.parquet").count() == 0
    # A copy that stands alone has the same rows and marks.
    copy = read_ledger(spark, write_ledger(ledger, base + "-copy"))
    assert tables(copy) == tables(ledger)
    assert high_water_mark(ledger, "deposits") >= 8 and high_water_mark(ledger, "categories") == 4


def test_ids_of_removed_rows_are_not_handed_out_again(spark, base):
    gone = Edit(removed=spark.createDataFrame([(4,), (3,)], "id long"))
    write_version(spark, base, base + "-v1", {"categories": gone})
    ledger = read_ledger(spark, base + "-v1")
    assert rows_of(ledger.categories.select("id")) == rows_of(spark.range(1, 3)) and high_water_mark(ledger, "categories") == 4


def test_many_layers_become_one_table(spark, base, monkeypatch):
    monkeypatch.setattr(versions, "MOST_LAYERS", 2)
    last = base
    for i in range(4):
        change = changes_title(spark, read_ledger(spark, last), i)
        last = write_version(spark, last, f"{base}-v{i}", {"budgets": change})
        assert {r.title for r in read_ledger(spark, last).budgets.where("id = 1").collect()} == {f"title {i}"}
        assert len(versions_of(spark, last)["budgets"]) <= 2


def changes_title(spark, ledger, i):
    row = ledger.budgets.where("id = 1").selectExpr("id", "user_id", f"'title {i}' as title", "balance")
    return Edit(row, row.select("id"))


def versions_of(spark, folder):
    return versions.list_layers(map(tuple, spark.read.parquet(versions.layers_path(folder)).collect()))
