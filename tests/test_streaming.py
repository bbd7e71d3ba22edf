"""Streams split into many micro-batches, with late and repeated rows, end as the batch jobs do."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from support import rows_of
from tillbook.operators import changes, sequenced
from tillbook.sources import read_ledger, read_requests
from tillbook.streaming import jobs


def split_table(spark, folder, name, parts=4):
    """Copy a request table into ``parts`` files in an order that makes rows late and repeated."""
    out = tempfile.mkdtemp(prefix="tillbook-stream-")
    rows = read_requests(spark, folder, name)
    # Reverse-ish arrival: the highest seqs come first, and one slice is delivered twice.
    bucket = (F.abs(F.hash("seq")) % parts).alias("_bucket")
    tagged = rows.select("*", bucket)
    for i in range(parts):
        part = tagged.where(F.col("_bucket") == (parts - 1 - i)).drop("_bucket")
        if i == parts - 1:
            part = part.unionByName(tagged.where(F.col("_bucket") == 0).drop("_bucket"))
        part.coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet", f"part-{i:03d}"))
    return out


def stream(spark, folder, name):
    return spark.readStream.schema(read_requests(spark, folder, name).schema).option(
        "maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(
        os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def base(odd):
    return odd


def test_deposit_balances_stream_equals_batch(spark, base):
    ledger = read_ledger(spark, base)
    src = split_table(spark, base, "deposit_posts")
    work = tempfile.mkdtemp(prefix="tillbook-work-")
    for q in jobs.start_deposit_balances(spark, ledger, stream(spark, src, "deposit_posts"), work):
        jobs._finish(q)
    got = jobs.deposit_balances_result(spark, ledger, work)
    expected = sequenced.apply_deposit_posts(ledger, read_requests(spark, base, "deposit_posts")).outcome
    assert rows_of(got) == rows_of(expected)


def test_expense_streams_equal_batch(spark, base):
    ledger = read_ledger(spark, base)
    src = split_table(spark, base, "expense_posts")
    work = tempfile.mkdtemp(prefix="tillbook-work-")
    jobs._finish(jobs.start_expense_posts(spark, ledger, stream(spark, src, "expense_posts"), work))
    for q in jobs.start_category_spend(spark, ledger, stream(spark, src, "expense_posts"), work + "/spend"):
        jobs._finish(q)
    batch = changes.add_transactions(ledger, read_requests(spark, base, "expense_posts")).outcome.where("accepted")
    got = jobs.expense_posts_result(spark, work).select("seq", "category_id", "amount")
    assert rows_of(got) == rows_of(batch.select("seq", "category_id", "amount"))
    spend = batch.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("posted_count"), F.sum("amount").cast("decimal(22,2)").alias("posted_spent"))
    assert rows_of(jobs.category_spend_result(spark, work + "/spend")) == rows_of(spend)


def test_signup_stream_equals_batch(spark, base):
    ledger = read_ledger(spark, base)
    src = split_table(spark, base, "signups", parts=3)
    work = tempfile.mkdtemp(prefix="tillbook-work-")
    for q in jobs.start_signups(spark, ledger, stream(spark, src, "signups"), work):
        jobs._finish(q)
    streamed = jobs.signups_result(spark, ledger, work)
    batch = changes.add_users(ledger, read_requests(spark, base, "signups"))
    columns = ["seq", "accepted", "rule", "column", "user_id", "budget_id"]
    assert rows_of(streamed.outcome.select(*columns)) == rows_of(batch.outcome.select(*columns))
    assert rows_of(streamed.ledger.users) == rows_of(batch.ledger.users)


def test_restart_does_not_reapply(spark, base):
    ledger = read_ledger(spark, base)
    src = split_table(spark, base, "expense_posts")
    work = tempfile.mkdtemp(prefix="tillbook-work-")
    jobs._finish(jobs.start_expense_posts(spark, ledger, stream(spark, src, "expense_posts"), work))
    first = jobs.expense_posts_result(spark, work).count()
    jobs._finish(jobs.start_expense_posts(spark, ledger, stream(spark, src, "expense_posts"), work))
    assert jobs.expense_posts_result(spark, work).count() == first


def test_hot_budget_with_late_clear_streams_like_batch(spark, base):
    import datetime as dt

    from tillbook.schema import REQUEST_SCHEMAS

    ledger = read_ledger(spark, base)
    budget = ledger.budgets.agg(F.min("id")).first()[0]
    when = dt.datetime(2026, 1, 6, 12, 0)
    # Made-up posts for the test: one budget receives most adds, and its
    # clear (seq 150) arrives in the last file, after adds on both sides of it.
    adds = [(s, when, "add", budget if s % 4 else budget + 1, f"{s % 17}.25") for s in range(1, 301) if s != 150]
    clear = [(150, when, "clear", budget, None)]
    out = tempfile.mkdtemp(prefix="tillbook-stream-")
    frame = spark.createDataFrame(adds, REQUEST_SCHEMAS["deposit_posts"])
    for i, lo in enumerate(range(300, 0, -100)):
        frame.where((F.col("seq") <= lo) & (F.col("seq") > lo - 100)).coalesce(1).write.parquet(
            os.path.join(out, "deposit_posts.parquet", f"part-{i:03d}"))
    spark.createDataFrame(clear, REQUEST_SCHEMAS["deposit_posts"]).coalesce(1).write.parquet(
        os.path.join(out, "deposit_posts.parquet", "part-009"))
    work = tempfile.mkdtemp(prefix="tillbook-work-")
    for q in jobs.start_deposit_balances(spark, ledger, stream(spark, out, "deposit_posts"), work):
        jobs._finish(q)
    got = jobs.deposit_balances_result(spark, ledger, work)
    all_posts = spark.createDataFrame(adds + clear, REQUEST_SCHEMAS["deposit_posts"])
    expected = sequenced.apply_deposit_posts(ledger, all_posts).outcome
    assert rows_of(got) == rows_of(expected)


def test_category_post_stream_equals_batch(spark, base):
    ledger = read_ledger(spark, base)
    src = split_table(spark, base, "category_posts", parts=3)
    work = tempfile.mkdtemp(prefix="tillbook-work-")
    jobs._finish(jobs.start_category_posts(spark, ledger, stream(spark, src, "category_posts"), work))
    got = jobs.category_posts_result(spark, ledger, work)
    batch = sequenced.apply_category_posts(ledger, read_requests(spark, base, "category_posts"))
    assert rows_of(got.outcome) == rows_of(batch.outcome)
    assert rows_of(got.ledger.categories) == rows_of(batch.ledger.categories)


def test_sign_ins_are_tagged_as_they_arrive(spark, base):
    ledger = read_ledger(spark, base)
    src, work = split_table(spark, base, "sign_ins"), tempfile.mkdtemp(prefix="tillbook-work-")
    jobs._finish(jobs.start_sign_in_budgets(spark, ledger, stream(spark, src, "sign_ins"), work))
    jobs._finish(jobs.start_sign_in_budgets(spark, ledger, stream(spark, src, "sign_ins"), work))
    names = {r.id: r.username for r in ledger.users.collect()}
    budgets = {r.user_id: r.id for r in ledger.budgets.orderBy(F.desc("id")).collect()}
    exact = {name: user for user, name in sorted(names.items(), reverse=True) if user in budgets}
    posts = {r.seq: r.username for r in read_requests(spark, base, "sign_ins").collect()}
    found = {r.seq: r.budget_id for r in jobs.sign_in_budgets_result(spark, work).collect()}
    plain = {seq for seq, typed in posts.items() if not set(typed) & set("%_\\")}
    assert len(plain) > 10 and set(found) <= set(posts)
    assert all(found.get(seq) == budgets.get(exact.get(posts[seq])) for seq in plain)
