"""Random weeks of category posts against a replay of one post after the other."""

import random
from decimal import Decimal

import pytest
from tillbook.operators import sequenced
from tillbook.schema import REQUEST_SCHEMAS
from tillbook.sources import ledger_from_rows

NAMES = ["Food", "Rent", "Fuel", "Fun", "Gifts"]


def one_by_one(stored, posts):
    """The categories after ``posts`` and each post's outcome, as a database would have it."""
    rows, outcomes = {i: [b, n, a] for i, b, n, a in stored}, {}
    first = min((p[0] for p in posts if p[2] == "add" and p[4] in (1, 2) and p[5]), default=0)
    for seq, _, action, target, budget, name, amount in posts:
        key = max(i for i, *_ in stored) + seq - first + 1 if action == "add" else int(target)
        taken = any(n == name and i != key for i, (_, n, _) in rows.items())
        if action != "add" and key not in rows:
            outcomes[seq] = "no_match"
        elif action == "destroy":
            del rows[key]
            outcomes[seq] = "deleted"
        elif not name or taken or (action == "add" and budget not in (1, 2)):
            outcomes[seq] = "rejected"
        else:
            rows[key] = [budget if action == "add" else rows[key][0], name, Decimal(amount)]
            outcomes[seq] = "added" if action == "add" else "edited"
    return {(i, *row) for i, row in rows.items()}, outcomes


@pytest.mark.parametrize("seed", range(4))
def test_random_category_posts_match_a_replay(spark, seed):
    rng = random.Random(seed)
    stored = [(i + 1, 1 + i % 2, NAMES[i], Decimal("10.00")) for i in range(3)]
    ledger = ledger_from_rows(spark, users=[(1, "a", "p", None), (2, "b", "q", None)],
                              budgets=[(1, 1, "A", Decimal(0)), (2, 2, "B", Decimal(0))], categories=stored)
    posts = []
    for seq in range(1, 41):
        action = rng.choice(["add", "edit", "edit", "destroy"])
        name = None if action == "destroy" or rng.random() < 0.05 else rng.choice(NAMES)
        target = None if action == "add" else str(rng.randint(1, 3 + seq))
        posts.append((seq, None, action, target, rng.choice([1, 2, 9]) if action == "add" else None, name, f"{seq}.00"))
    expected, outcomes = one_by_one(stored, posts)
    late_first = posts[::-1] + posts[:3]  # neither the rows' order nor copies matter
    result = sequenced.apply_category_posts(ledger, spark.createDataFrame(late_first, REQUEST_SCHEMAS["category_posts"]))
    found = {r.seq: "edited" if r.outcome in {"applied", "superseded"} else r.outcome for r in result.outcome.collect()}
    assert found == outcomes
    assert {tuple(r) for r in result.ledger.categories.collect()} == expected
