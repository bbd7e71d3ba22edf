"""Batch changes: a week of form posts applied to whole ledger tables at once.

Form posts arrive one at a time and each used to become an INSERT, UPDATE or
DELETE.  Here a batch of posts is a DataFrame, and a change returns a new
:class:`~tillbook.schema.Ledger` plus, per post, whether it was accepted and
which rule rejected it.  Nothing is updated in place; a change names the rows it adds
and the keys whose rows go, and the caller writes just those to a fresh folder.

Rules inside one batch (the database saw one row at a time, so these are
explicit):

* rows sharing ``seq`` are copies and count once;
* checks run in a fixed order and the first failing rule is reported;
* a unique value loses if the table already holds it, or if a lower-seq post
  that passed the earlier rules carries it;
* new ids are ``high_water + (seq - first_seq) + 1``: increasing with seq,
  never reused, computed per row without a global window;
* a post is accepted for all its tables or for none.

Every rule is a join or a grouped aggregate keyed on the checked value, so a
batch costs a fixed number of shuffles however large the tables are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import lenient_amount, lenient_id, stored_length, strict_id
from tillbook.operators.posts import distinct_posts
from tillbook.schema import MONEY, MONEY_LIMIT, REJECT_SCHEMA, TEXT_LIMITS, Ledger
from tillbook.session import materialize
from tillbook.sources.parquet import high_water_mark
from tillbook.sources.versions import Edit


@dataclass(frozen=True)
class Change:
    """Result of one batch: what it does to each table, the rejects, and one outcome row per post."""

    before: Ledger
    edits: dict[str, Edit]
    rejects: DataFrame
    outcome: DataFrame

    @property
    def ledger(self) -> Ledger:
        """The ledger after the change."""
        return self.before.with_tables(**{name: edit.apply(self.before.table(name)) for name, edit in self.edits.items()})


def replaced(rows: DataFrame, key: str = "id") -> Edit:
    """Put ``rows`` in the place of those that share their ``key``."""
    return Edit(added=rows, removed=rows.select(key))


def _first_failure(checks: list[tuple[str, str, Column]]) -> tuple[Column, Column]:
    """``(rule, column)`` of the first failing check, NULL when all pass."""
    rule = None
    column = None
    for name, col, cond in checks:
        rule = F.when(cond, F.lit(name)) if rule is None else rule.when(cond, F.lit(name))
        column = F.when(cond, F.lit(col)) if column is None else column.when(cond, F.lit(col))
    return rule, column


def _flag_in(df: DataFrame, key: Column, values: DataFrame, value_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: is ``key`` among ``values[value_col]``?

    The table is semi-joined with the posts' keys, which adaptive execution
    broadcasts if they turn out small, and only the hits (at most one per key) are
    joined back.  A streaming input joins the table's distinct values instead;
    those are written once when the stream is set up (the ledger snapshot does
    not change under the stream), not recomputed in every micro-batch.
    """
    k = f"_{flag}_key"
    probe = values.select(F.col(value_col).alias(k)).where(F.col(k).isNotNull())
    if df.isStreaming:
        present = materialize(probe.distinct())
    else:
        wanted = df.select(key.alias(k)).where(F.col(k).isNotNull()).distinct()
        present = probe.join(wanted, k, "left_semi").distinct()
    joined = df.join(present.withColumn(flag, F.lit(True)), key == F.col(k), "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop(k)


def _flag_earlier(df: DataFrame, keys: dict[str, str], eligible: Column) -> DataFrame:
    """Add, per ``key -> flag``: does a lower-seq eligible row carry the same key?

    Each key's first eligible seq is a grouped minimum (partially aggregated,
    so a value posted by many rows costs one row per task), joined back.  All
    minima are taken from the same input, so the plan grows linearly with the
    number of keys.
    """
    firsts = {
        key: df.where(eligible & F.col(key).isNotNull()).groupBy(key).agg(F.min("seq").alias(f"_{flag}_first"))
        for key, flag in keys.items()
    }
    out = df
    for key, flag in keys.items():
        out = out.join(firsts[key], key, "left").withColumn(
            flag, F.coalesce(F.col(f"_{flag}_first") < F.col("seq"), F.lit(False))
        ).drop(f"_{flag}_first")
    return out


def _rejects(outcome: DataFrame, table: str) -> DataFrame:
    return outcome.where(F.col("rule").isNotNull()).select(
        "seq", F.lit(table).alias("table"), "rule", "column"
    )


def _new_id(high_water: int, first_seq: int) -> Column:
    return F.lit(high_water) + F.col("seq") - F.lit(first_seq) + F.lit(1)


def lowest_seq(posts: DataFrame) -> int:
    """Lowest seq of a batch of posts (0 for an empty batch); new ids count from it."""
    value = posts.agg(F.min("seq")).first()[0]
    return int(value or 0)


SIGNUP_COLUMNS = ("username", "password", "budget_title")


def signup_basic_checks(signups: DataFrame) -> DataFrame:
    """Add ``_basic_ok``: the signup passes the required and bounds rules."""
    limits = TEXT_LIMITS["users"]
    ok = (
        F.col("username").isNotNull() & F.col("password").isNotNull() & F.col("budget_title").isNotNull()
        & (stored_length("username") <= limits["username"])
        & (stored_length("password") <= limits["password"])
    )
    return signups.withColumn("_basic_ok", ok)


def signup_claims(signups: DataFrame) -> DataFrame:
    """``(column, value, seq)`` for each unique value a basic-valid signup claims."""
    claims = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in SIGNUP_COLUMNS
    ]))
    return signup_basic_checks(signups).where("_basic_ok").select("seq", claims.alias("c")).select(
        "c.column", "c.value", "seq"
    )


def first_claims(signups: DataFrame) -> DataFrame:
    """``(column, value, first_seq)``: the lowest seq claiming each value."""
    return signup_claims(signups).groupBy("column", "value").agg(F.min("seq").alias("first_seq"))


def judge_signups(ledger: Ledger, signups: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per signup: ``seq, accepted, rule, column, user_id, budget_id`` plus the row.

    ``firsts`` holds the first claimant of every value (from
    :func:`first_claims` over all signups, or from streaming state).
    """
    limits = TEXT_LIMITS["users"]
    s = signup_basic_checks(distinct_posts(signups))
    s = _flag_in(s, F.col("username"), ledger.users, "username", "_name_taken")
    s = _flag_in(s, F.col("password"), ledger.users, "password", "_password_taken")
    s = _flag_in(s, F.col("budget_title"), ledger.budgets, "title", "_title_taken")
    for col in SIGNUP_COLUMNS:
        first = firsts.where(F.col("column") == col).select(
            F.col("value").alias(col), F.col("first_seq").alias(f"_{col}_first")
        )
        s = s.join(first, col, "left").withColumn(
            f"_{col}_earlier", F.coalesce(F.col(f"_{col}_first") < F.col("seq"), F.lit(False))
        )
    rule, column = _first_failure(
        [("required", c, F.col(c).isNull()) for c in SIGNUP_COLUMNS]
        + [
            ("bounds", "username", stored_length("username") > limits["username"]),
            ("bounds", "password", stored_length("password") > limits["password"]),
            ("unique", "username", F.col("_name_taken") | F.col("_username_earlier")),
            ("unique", "password", F.col("_password_taken") | F.col("_password_earlier")),
            ("unique", "budget_title", F.col("_title_taken") | F.col("_budget_title_earlier")),
        ]
    )
    s = materialize(s.withColumn("rule", rule).withColumn("column", column))
    first_seq = lowest_seq(s)
    users_hw = high_water_mark(ledger, "users")
    budgets_hw = high_water_mark(ledger, "budgets")
    accepted = F.col("rule").isNull()
    return s.select(
        "seq",
        accepted.alias("accepted"),
        "rule",
        "column",
        F.when(accepted, _new_id(users_hw, first_seq)).alias("user_id"),
        F.when(accepted, _new_id(budgets_hw, first_seq)).alias("budget_id"),
        *SIGNUP_COLUMNS,
        "posted_at",
    )


def register_signups(ledger: Ledger, outcome: DataFrame) -> Change:
    """Append the accepted signups of ``outcome`` as users with one empty budget each."""
    ok = outcome.where("accepted")
    users = ok.select(F.col("user_id").alias("id"), "username", "password", F.col("posted_at").alias("date_time"))
    budgets = ok.select(
        F.col("budget_id").alias("id"), "user_id", F.col("budget_title").alias("title"),
        F.lit(0).cast(MONEY).alias("balance"),
    )
    return Change(
        ledger, {"users": Edit(users), "budgets": Edit(budgets)}, _rejects(outcome, "signups"),
        outcome.select("seq", "accepted", "rule", "column", "user_id", "budget_id"),
    )


def add_users(ledger: Ledger, signups: DataFrame) -> Change:
    """Register each signup as a user with one zero-balance budget (both or neither).

    A username, password or budget title is refused when the tables hold it
    or a lower-seq signup passing the required and bounds rules claims it.
    """
    posts = materialize(distinct_posts(signups))
    return register_signups(ledger, judge_signups(ledger, posts, first_claims(posts)))


def add_budgets(ledger: Ledger, budget_posts: DataFrame) -> Change:
    """Add a zero-balance budget per post: one budget per user, unique titles."""
    b = distinct_posts(budget_posts)
    b = _flag_in(b, F.col("user_id"), ledger.users, "id", "_user_known")
    b = _flag_in(b, F.col("user_id"), ledger.budgets, "user_id", "_user_has_budget")
    b = _flag_in(b, F.col("title"), ledger.budgets, "title", "_title_taken")
    basic_ok = F.col("title").isNotNull() & F.col("_user_known")
    b = _flag_earlier(materialize(b), {"user_id": "_user_earlier", "title": "_title_earlier"}, basic_ok)
    rule, column = _first_failure([
        ("required", "title", F.col("title").isNull()),
        ("reference", "user_id", ~F.col("_user_known")),
        ("unique", "user_id", F.col("_user_has_budget") | F.col("_user_earlier")),
        ("unique", "title", F.col("_title_taken") | F.col("_title_earlier")),
    ])
    first_seq = lowest_seq(b)
    hw = high_water_mark(ledger, "budgets")
    judged = b.withColumn("rule", rule).withColumn("column", column)
    accepted = F.col("rule").isNull()
    outcome = judged.select(
        "seq", accepted.alias("accepted"), "rule", "column",
        F.when(accepted, _new_id(hw, first_seq)).alias("budget_id"), "user_id", "title",
    )
    budgets = outcome.where("accepted").select(
        F.col("budget_id").alias("id"), "user_id", "title", F.lit(0).cast(MONEY).alias("balance")
    )
    return Change(
        ledger, {"budgets": Edit(budgets)}, _rejects(outcome, "budget_posts"),
        outcome.select("seq", "accepted", "rule", "column", "budget_id"),
    )


def judge_category_adds(ledger: Ledger, adds: DataFrame, first_seq: int | None = None) -> DataFrame:
    """Outcome of category adds: ``seq, accepted, rule, column, category_id, amount`` plus the row."""
    a = distinct_posts(adds).withColumn("amount", lenient_amount("category_amount"))
    a = _flag_in(a, F.col("budget_id"), ledger.budgets, "id", "_budget_known")
    a = _flag_in(a, F.col("category_name"), ledger.categories, "name", "_name_taken")
    basic_ok = (
        F.col("category_name").isNotNull() & F.col("budget_id").isNotNull()
        & F.col("amount").isNotNull() & F.col("_budget_known")
    )
    a = _flag_earlier(materialize(a), {"category_name": "_name_earlier"}, basic_ok)
    rule, column = _first_failure([
        ("required", "category_name", F.col("category_name").isNull()),
        ("required", "budget_id", F.col("budget_id").isNull()),
        ("bounds", "category_amount", F.col("amount").isNull()),
        ("reference", "budget_id", ~F.col("_budget_known")),
        ("unique", "category_name", F.col("_name_taken") | F.col("_name_earlier")),
    ])
    if first_seq is None:
        first_seq = lowest_seq(a)
    hw = high_water_mark(ledger, "categories")
    judged = a.withColumn("rule", rule).withColumn("column", column)
    accepted = F.col("rule").isNull()
    return judged.select(
        "seq", accepted.alias("accepted"), "rule", "column",
        F.when(accepted, _new_id(hw, first_seq)).alias("category_id"), "amount",
        "budget_id", "category_name",
    )


def add_categories(ledger: Ledger, category_posts: DataFrame) -> Change:
    """Add each posted category to the budget it names; names unique across budgets."""
    outcome = judge_category_adds(ledger, category_posts.where(F.col("action") == "add"))
    categories = outcome.where("accepted").select(
        F.col("category_id").alias("id"), "budget_id", F.col("category_name").alias("name"), "amount"
    )
    return Change(
        ledger, {"categories": Edit(categories)}, _rejects(outcome, "category_posts"),
        outcome.select("seq", "accepted", "rule", "column", "category_id", "amount"),
    )


def judge_category_edits(categories: DataFrame, edits: DataFrame) -> DataFrame:
    """Outcome per edit post: ``applied``, ``superseded``, ``no_match`` or ``rejected``.

    A name held by a different category before the batch is refused, and so
    is a name first set in the batch by a valid edit of another category: per
    name, the lowest-seq edit that passes the table check decides which
    category may take it.
    """
    e = distinct_posts(edits).withColumn("_cid", strict_id("category_id")).withColumn(
        "amount", lenient_amount("category_amount")
    )
    e = _flag_in(e, F.col("_cid"), categories, "id", "_known")
    if "_alive" in e.columns:
        # The caller knows which targets exist at each post's seq.
        e = e.withColumn("_known", F.col("_known") & F.col("_alive"))
    holders = categories.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.min("id").alias("_holder_min"), F.max("id").alias("_holder_max")
    )
    e = e.join(holders, e["category_name"] == holders["name"], "left").drop("name")
    held_by_other = F.coalesce(
        (F.col("_holder_min") != F.col("_cid")) | (F.col("_holder_max") != F.col("_cid")), F.lit(False)
    )
    passes_fields = (
        F.col("_cid").isNotNull() & F.col("_known")
        & F.col("category_name").isNotNull() & F.col("amount").isNotNull()
    )
    table_ok = passes_fields & ~held_by_other
    first_taker = (
        e.where(table_ok)
        .groupBy("category_name")
        .agg(F.min_by("_cid", F.col("seq")).alias("_taker"))
    )
    e = e.join(first_taker, "category_name", "left")
    batch_clash = F.coalesce(F.col("_taker") != F.col("_cid"), F.lit(False))
    rule, _ = _first_failure([
        ("format", "category_id", F.col("_cid").isNull()),
        ("required", "category_name", F.col("_known") & F.col("category_name").isNull()),
        ("bounds", "category_amount", F.col("_known") & F.col("amount").isNull()),
        ("unique", "category_name", F.col("_known") & (held_by_other | batch_clash)),
    ])
    e = e.withColumn("rule", rule)
    valid = F.col("rule").isNull() & F.col("_known")
    last = e.where(valid).groupBy("_cid").agg(F.max("seq").alias("_last_seq"))
    e = e.join(last, "_cid", "left")
    outcome = (
        F.when(F.col("rule").isNotNull(), F.lit("rejected"))
        .when(~F.col("_known"), F.lit("no_match"))
        .when(F.col("seq") == F.col("_last_seq"), F.lit("applied"))
        .otherwise(F.lit("superseded"))
    )
    column = (
        F.when(F.col("rule") == "format", F.lit("category_id"))
        .when(F.col("rule") == "required", F.lit("category_name"))
        .when(F.col("rule") == "bounds", F.lit("category_amount"))
        .when(F.col("rule") == "unique", F.lit("category_name"))
    )
    return e.select(
        "seq", F.col("_cid").alias("category_id"), outcome.alias("outcome"), "rule",
        column.alias("column"), "category_name", "amount",
    )


def edited_categories(categories: DataFrame, outcome: DataFrame) -> DataFrame:
    """The categories that applied edits change, with their new names and amounts."""
    applied = outcome.where(F.col("outcome") == "applied").select(
        F.col("category_id").alias("id"), F.col("category_name").alias("name"), "amount")
    return categories.select("id", "budget_id").join(applied, "id").select("id", "budget_id", "name", "amount")


def edit_categories(ledger: Ledger, category_posts: DataFrame) -> Change:
    """Replace name and allocation of existing categories; the last valid edit wins."""
    outcome = materialize(judge_category_edits(ledger.categories, category_posts.where(F.col("action") == "edit")))
    rejects = outcome.where(F.col("outcome") == "rejected").select(
        "seq", F.lit("category_posts").alias("table"), "rule", "column"
    )
    return Change(
        ledger, {"categories": replaced(edited_categories(ledger.categories, outcome))}, rejects,
        outcome.select("seq", "category_id", "outcome", "rule"),
    )


def judge_expense_posts(categories: DataFrame, expense_posts: DataFrame) -> DataFrame:
    """Read and check expense posts: ``seq, accepted, rule, column, category_id, amount`` plus the row."""
    x = distinct_posts(expense_posts).select(
        "seq", "posted_at", "description",
        lenient_id("category_id").alias("category_id"), lenient_amount("amount").alias("amount"),
    )
    x = _flag_in(x, F.col("category_id"), categories, "id", "_category_known")
    rule, column = _first_failure([
        ("required", "description", F.col("description").isNull()),
        ("bounds", "category_id", F.col("category_id").isNull()),
        ("bounds", "amount", F.col("amount").isNull()),
        ("reference", "category_id", ~F.col("_category_known")),
    ])
    judged = x.withColumn("rule", rule).withColumn("column", column)
    return judged.select(
        "seq", F.col("rule").isNull().alias("accepted"), "rule", "column", "category_id", "amount",
        "description", "posted_at",
    )


def add_transactions(ledger: Ledger, expense_posts: DataFrame) -> Change:
    """Record each posted expense with the post time; balances are untouched."""
    judged = materialize(judge_expense_posts(ledger.categories, expense_posts))
    first_seq = lowest_seq(judged)
    hw = high_water_mark(ledger, "expenses")
    outcome = judged.withColumn("expense_id", F.when(F.col("accepted"), _new_id(hw, first_seq)))
    expenses = outcome.where("accepted").select(
        F.col("expense_id").alias("id"), "category_id", "description", "amount", F.col("posted_at").alias("date"),
    )
    return Change(
        ledger, {"expenses": Edit(expenses)}, _rejects(outcome, "expense_posts"),
        outcome.select("seq", "accepted", "rule", "column", "category_id", "amount", "expense_id"),
    )


def judge_deposit_adds(budgets: DataFrame, adds: DataFrame) -> DataFrame:
    """Per-post checks of deposit adds before the balance limit: bounds, reference, zero."""
    d = distinct_posts(adds).withColumn("amount", lenient_amount("deposit_amount"))
    d = _flag_in(d, F.col("budget_id"), budgets, "id", "_budget_known")
    rule, column = _first_failure([
        ("bounds", "deposit_amount", F.col("amount").isNull()),
        ("reference", "budget_id", ~F.col("_budget_known")),
        ("zero", "deposit_amount", F.col("amount") == 0),
    ])
    return d.withColumn("rule", rule).withColumn("column", column)


def limit_balances(judged: DataFrame, base: DataFrame) -> DataFrame:
    """Reject all of a budget's adds when its final balance would not fit.

    ``base`` has ``(budget_id, _base)``: the balance the accepted adds are
    added to.  Adds are summed per budget (partially aggregated, so a budget
    receiving a third of the posts costs one row per task).
    """
    sums = judged.where(F.col("rule").isNull()).groupBy("budget_id").agg(F.sum("amount").alias("_added"))
    limits = sums.join(base, "budget_id", "left").select(
        "budget_id",
        (F.abs(F.coalesce(F.col("_base"), F.lit(0)) + F.col("_added")) >= MONEY_LIMIT).alias("_overflow"),
    )
    j = judged.join(limits, "budget_id", "left")
    over = F.col("rule").isNull() & F.coalesce(F.col("_overflow"), F.lit(False))
    return j.withColumn("column", F.when(over, F.lit("deposit_amount")).otherwise(F.col("column"))).withColumn(
        "rule", F.when(over, F.lit("bounds")).otherwise(F.col("rule"))
    ).drop("_overflow")


def post_deposits(ledger: Ledger, deposit_posts: DataFrame) -> Change:
    """Append signed deposits and add them to balances; zero is refused, overdraft allowed."""
    judged = judge_deposit_adds(ledger.budgets, deposit_posts.where(F.col("action") == "add"))
    base = ledger.budgets.select(F.col("id").alias("budget_id"), F.col("balance").alias("_base"))
    judged = materialize(limit_balances(judged, base))
    first_seq = lowest_seq(judged)
    hw = high_water_mark(ledger, "deposits")
    outcome = judged.select(
        "seq", F.col("rule").isNull().alias("accepted"), "rule", "column", "budget_id", "amount",
        "posted_at",
    ).withColumn("deposit_id", F.when(F.col("accepted"), _new_id(hw, first_seq)))
    ok = outcome.where("accepted")
    deposits = ok.select(F.col("deposit_id").alias("id"), "budget_id", "amount", F.col("posted_at").alias("date_time"))
    added = ok.groupBy(F.col("budget_id").alias("id")).agg(F.sum("amount").alias("_added"))
    budgets = ledger.budgets.join(added, "id").withColumn(
        "balance", (F.coalesce(F.col("balance"), F.lit(0)) + F.col("_added")).cast(MONEY)).drop("_added")
    return Change(
        ledger, {"deposits": Edit(deposits), "budgets": replaced(budgets)}, _rejects(outcome, "deposit_posts"),
        outcome.select("seq", "accepted", "rule", "column", "budget_id", "amount"),
    )


def clear_deposits(ledger: Ledger, deposit_posts: DataFrame) -> Change:
    """Delete the deposit history of each cleared budget and zero its balance."""
    asked = distinct_posts(deposit_posts.where(F.col("action") == "clear")).select("budget_id").distinct()
    hit = materialize(ledger.budgets.join(asked.withColumnRenamed("budget_id", "id"), "id", "left_semi"))
    named = hit.select(F.col("id").alias("budget_id"), F.col("balance").alias("old_balance"))
    counts = ledger.deposits.join(named, "budget_id", "left_semi").groupBy("budget_id").agg(
        F.count(F.lit(1)).alias("deposits_removed")
    )
    outcome = named.join(counts, "budget_id", "left").select(
        "budget_id", F.coalesce(F.col("deposits_removed"), F.lit(0)).alias("deposits_removed"), "old_balance"
    )
    edits = {"deposits": Edit(removed=named.select("budget_id")),
             "budgets": replaced(hit.withColumn("balance", F.lit(0).cast(MONEY)))}
    return Change(ledger, edits, no_rejects(ledger), outcome)


def no_rejects(ledger: Ledger) -> DataFrame:
    return ledger.users.sparkSession.createDataFrame([], REJECT_SCHEMA)


def _count_distinct_ids(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct ids per key: (key, id) is deduplicated first, so a hot key is spread out."""
    return rows.select(key, "id").distinct().groupBy(key).agg(F.count(F.lit(1)).alias(name))


def remove_budgets(ledger: Ledger, budget_ids: DataFrame) -> tuple[dict[str, Edit], DataFrame]:
    """Delete budgets (a ``budget_id`` column) with their deposits, categories and expenses.

    Returns what this does to each table and ``(budget_id, categories_removed,
    expenses_removed, deposits_removed)`` for the budgets that existed.
    """
    hit = materialize(ledger.budgets.select(F.col("id").alias("budget_id")).join(
        budget_ids.select("budget_id").distinct(), "budget_id", "left_semi"
    ).distinct())
    cats = ledger.categories.join(hit, "budget_id", "left_semi")
    cat_keys = materialize(cats.select(F.col("id").alias("category_id"), "budget_id").distinct())
    exps = ledger.expenses.join(cat_keys, "category_id", "inner")
    deps = ledger.deposits.join(hit, "budget_id", "left_semi")
    counts = (
        hit.join(_count_distinct_ids(cats, "budget_id", "categories_removed"), "budget_id", "left")
        .join(_count_distinct_ids(exps, "budget_id", "expenses_removed"), "budget_id", "left")
        .join(_count_distinct_ids(deps, "budget_id", "deposits_removed"), "budget_id", "left")
        .fillna(0, ["categories_removed", "expenses_removed", "deposits_removed"])
    )
    edits = {
        "budgets": Edit(removed=hit.select(F.col("budget_id").alias("id"))),
        "categories": Edit(removed=hit),
        "expenses": Edit(removed=cat_keys.select("category_id")),
        "deposits": Edit(removed=hit),
    }
    return edits, counts


def delete_categories(ledger: Ledger, category_posts: DataFrame) -> Change:
    """Delete the categories named by destroy posts together with their expenses."""
    named = distinct_posts(category_posts.where(F.col("action") == "destroy")).select(
        strict_id("category_id").alias("category_id")
    ).where(F.col("category_id").isNotNull()).distinct()
    hit = materialize(
        ledger.categories.select(F.col("id").alias("category_id")).join(named, "category_id", "left_semi").distinct())
    exps = ledger.expenses.join(hit, "category_id", "left_semi")
    outcome = hit.join(_count_distinct_ids(exps, "category_id", "expenses_removed"), "category_id", "left").fillna(
        0, ["expenses_removed"]
    )
    edits = {"categories": Edit(removed=hit.select(F.col("category_id").alias("id"))), "expenses": Edit(removed=hit)}
    return Change(ledger, edits, no_rejects(ledger), outcome)


def delete_budgets(ledger: Ledger, removals: DataFrame) -> Change:
    """Delete budgets named by removal posts with everything they hold; users stay."""
    asked = distinct_posts(removals).where(F.col("budget_id").isNotNull()).select("budget_id")
    edits, counts = remove_budgets(ledger, asked)
    return Change(ledger, edits, no_rejects(ledger), counts)


def delete_users(ledger: Ledger, removals: DataFrame) -> Change:
    """Delete users named by removal posts and everything they own."""
    asked = distinct_posts(removals).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    hit = materialize(ledger.users.select(F.col("id").alias("user_id")).join(asked, "user_id", "left_semi").distinct())
    owned = ledger.budgets.join(hit, "user_id", "left_semi").select(F.col("id").alias("budget_id"), "user_id")
    edits, per_budget = remove_budgets(ledger, owned.select("budget_id"))
    per_user = owned.join(per_budget, "budget_id", "inner").groupBy("user_id").agg(
        F.countDistinct("budget_id").alias("budgets_removed"),
        F.sum("categories_removed").alias("categories_removed"),
        F.sum("expenses_removed").alias("expenses_removed"),
        F.sum("deposits_removed").alias("deposits_removed"),
    )
    outcome = hit.join(per_user, "user_id", "left").fillna(
        0, ["budgets_removed", "categories_removed", "expenses_removed", "deposits_removed"]
    ).select(
        "user_id",
        *[F.col(c).cast("bigint").alias(c) for c in
          ("budgets_removed", "categories_removed", "expenses_removed", "deposits_removed")],
    )
    edits["users"] = Edit(removed=hit.select(F.col("user_id").alias("id")))
    return Change(ledger, edits, no_rejects(ledger), outcome)
