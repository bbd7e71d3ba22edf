"""Property checks: lenient readers against a Python reading, invariants after changes."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillbook.functions import lenient_amount, lenient_id, strict_id
from tillbook.operators import changes, quality, reports, sequenced
from tillbook.sources import read_ledger, read_requests

WS = "[ \t\n\x0b\f\r]"
AMOUNT = re.compile(
    rf"^{WS}*([+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.[0-9]+(?:_[0-9]+)*)?|\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+)?)"
)
INTEGER = re.compile(rf"^{WS}*([+-]?[0-9]+(?:_[0-9]+)*)")
WHOLE = re.compile(rf"^{WS}*([+-]?[0-9]+){WS}*$")


def read_amount(text):
    m = AMOUNT.match(text or "")
    if not m:
        return Decimal("0.00")
    try:
        value = Decimal(m.group(1).replace("_", "")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return None if abs(value) >= Decimal(10) ** 10 else value


def read_id(text):
    m = INTEGER.match(text or "")
    if not m:
        return 0
    value = int(m.group(1).replace("_", ""))
    return value if -(2**63) <= value < 2**63 else None


def read_whole(text):
    m = WHOLE.match(text) if text is not None else None
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


# Typed form text: digits, signs, points, exponents, separators, junk and
# non-ASCII digits, mixed at random.
typed = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789+-._eE ,$\tab") + ["١", "٢"]), max_size=14),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(typed, min_size=1, max_size=40))
def test_readers_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", lenient_amount("t").alias("a"), lenient_id("t").alias("n"),
                     strict_id("t").alias("w")).collect()
    for r in rows:
        text = texts[r.i]
        assert r.a == read_amount(text), text
        assert r.n == read_id(text), text
        assert r.w == read_whole(text), text


def test_invariants_after_a_week_of_changes(spark, sf0001):
    ledger = read_ledger(spark, sf0001)
    deposit_posts = read_requests(spark, sf0001, "deposit_posts")
    applied = sequenced.apply_deposit_posts(ledger, deposit_posts)
    posted = deposit_posts.dropDuplicates(["seq"])
    n_adds = posted.where(F.col("action") == "add").count()
    # Every add is accepted or rejected exactly once, and accepted adds are appended.
    added = changes.post_deposits(ledger, deposit_posts)
    n_accepted = added.outcome.where("accepted").count()
    assert added.outcome.count() == n_adds
    assert added.rejects.count() == n_adds - n_accepted
    assert added.ledger.deposits.count() == ledger.deposits.count() + n_accepted
    # Budgets that agreed with their deposits before still agree afterwards.
    before_ok = ledger.budgets.join(
        quality.balance_reconciliation(ledger).select(F.col("budget_id").alias("id")), "id", "left_anti"
    ).select("id")
    for result in (added, applied):
        after_bad = quality.balance_reconciliation(result.ledger).select(F.col("budget_id").alias("id"))
        assert before_ok.join(after_bad, "id", "inner").count() == 0

    removals = read_requests(spark, sf0001, "removals")
    once = changes.delete_users(ledger, removals)
    twice = changes.delete_users(once.ledger, removals)
    assert twice.outcome.count() == 0
    assert twice.ledger.expenses.count() == once.ledger.expenses.count()
    cleaned = quality.cascade(ledger)
    assert quality.check_references(cleaned).count() == 0

    fixed = reports.budget_overview(ledger, corrected=True).select("budget_id", "estimated_expenses")
    plain = reports.expenses_total(ledger)
    joined = fixed.join(plain, "budget_id")
    assert joined.where(
        F.coalesce(F.col("expenses_total"), F.lit(0)) != F.col("estimated_expenses")
    ).count() == 0
