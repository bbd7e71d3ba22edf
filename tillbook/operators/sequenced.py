"""Posts of different kinds interleaved in arrival order, applied as one batch.

A week of deposit posts mixes adds and history clears; a week of category
posts mixes adds, edits and destroys.  Their order matters (a clear wipes the
adds before it, not those after), yet none of it needs a row-by-row loop: per
budget, the last clear's ``seq`` splits the adds, and category posts are decided all at
once until no decision changes (:mod:`tillbook.operators.timeline`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import lenient_amount, stored_length, strict_id
from tillbook.operators import changes, timeline
from tillbook.operators.posts import distinct_posts
from tillbook.operators.quality import table_counts
from tillbook.schema import MONEY, MONEY_LIMIT, TEXT_LIMITS, Ledger
from tillbook.session import materialize
from tillbook.sources.parquet import high_water_mark
from tillbook.sources.versions import Edit


def apply_deposit_posts(ledger: Ledger, deposit_posts: DataFrame) -> changes.Change:
    """Adds and clears in seq order; outcome ``(budget_id, balance, deposit_count)``.

    A clear of an existing budget deletes every deposit it has at that point
    (stored or added earlier in the batch) and zeroes its balance.  If a
    budget's final balance would reach 10^10 in magnitude, all its adds are
    rejected as ``bounds`` and count nowhere.
    """
    posts = materialize(distinct_posts(deposit_posts))
    judged = materialize(changes.judge_deposit_adds(ledger.budgets, posts.where(F.col("action") == "add")))
    known = ledger.budgets.select(F.col("id").alias("budget_id"))
    last_clear = (
        posts.where(F.col("action") == "clear")
        .join(known, "budget_id", "left_semi")
        .groupBy("budget_id")
        .agg(F.max("seq").alias("_last_clear"))
    )
    adds = judged.join(last_clear, "budget_id", "left")
    survives = F.col("_last_clear").isNull() | (F.col("seq") > F.col("_last_clear"))
    ok = adds.where(F.col("rule").isNull())
    sums = ok.where(survives).groupBy("budget_id").agg(
        F.sum("amount").alias("_added"), F.count(F.lit(1)).alias("_n_added")
    )
    any_ok = ok.select("budget_id").distinct().withColumn("_had_add", F.lit(True))
    stored_counts = ledger.deposits.groupBy("budget_id").agg(F.count(F.lit(1)).alias("_stored_n"))
    state = (
        ledger.budgets.select(F.col("id").alias("budget_id"), F.col("balance").alias("_stored"))
        .join(last_clear, "budget_id", "left")
        .join(sums, "budget_id", "left")
        .join(any_ok, "budget_id", "left")
        .join(stored_counts, "budget_id", "left")
    )
    cleared = F.col("_last_clear").isNotNull()
    start = F.when(cleared, F.lit(0)).otherwise(F.coalesce(F.col("_stored"), F.lit(0)))
    start_n = F.when(cleared, F.lit(0)).otherwise(F.coalesce(F.col("_stored_n"), F.lit(0)))
    final = start + F.coalesce(F.col("_added"), F.lit(0))
    overflow = F.coalesce(F.col("_had_add"), F.lit(False)) & (F.abs(final) >= MONEY_LIMIT)
    state = state.withColumn("_overflow", overflow)
    outcome = state.where(cleared | (F.col("_had_add") & ~F.col("_overflow"))).select(
        "budget_id",
        F.when(F.col("_overflow"), start).otherwise(final).cast(MONEY).alias("balance"),
        F.when(F.col("_overflow"), start_n)
        .otherwise(start_n + F.coalesce(F.col("_n_added"), F.lit(0)))
        .cast("bigint")
        .alias("deposit_count"),
    )

    over = state.where("_overflow").select("budget_id", F.lit(True).alias("_over"))
    judged = judged.join(over, "budget_id", "left")
    is_over = F.col("rule").isNull() & F.coalesce(F.col("_over"), F.lit(False))
    judged = judged.withColumn("column", F.when(is_over, F.lit("deposit_amount")).otherwise(F.col("column")))
    judged = judged.withColumn("rule", F.when(is_over, F.lit("bounds")).otherwise(F.col("rule")))
    rejects = judged.where(F.col("rule").isNotNull()).select(
        "seq", F.lit("deposit_posts").alias("table"), "rule", "column"
    )

    first_seq = changes.lowest_seq(posts)
    hw = high_water_mark(ledger, "deposits")
    appended = (
        judged.where(F.col("rule").isNull())
        .join(last_clear, "budget_id", "left")
        .where(survives)
        .select(
            (F.lit(hw) + F.col("seq") - F.lit(first_seq) + F.lit(1)).alias("id"),
            "budget_id", "amount", F.col("posted_at").alias("date_time"),
        )
    )
    new_balance = outcome.select(F.col("budget_id").alias("id"), F.col("balance"))
    budgets = ledger.budgets.drop("balance").join(new_balance, "id")
    edits = {"deposits": Edit(appended, last_clear.select("budget_id")), "budgets": changes.replaced(budgets)}
    return changes.Change(ledger, edits, rejects, outcome)


def settle_owners(ledger: Ledger, signups: DataFrame, budget_posts: DataFrame,
                  removals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide signups, new budgets and removals one after the other.

    A removal frees the names, passwords and titles of what it deletes.  Returns per
    signup and budget post ``(seq, table, accepted, rule, column, user_id, budget_id,
    username, password, title, posted_at)``, and the lifetimes of the users and budgets
    that came or went.
    """
    blank = F.lit(None).cast("string")
    new = distinct_posts(signups).select(
        "seq", "posted_at", F.lit("signups").alias("table"), F.lit(None).cast("long").alias("owner"),
        "username", "password", F.col("budget_title").alias("title"))
    new = new.unionByName(distinct_posts(budget_posts).select(
        "seq", "posted_at", F.lit("budget_posts").alias("table"), F.col("user_id").alias("owner"),
        blank.alias("username"), blank.alias("password"), "title"))
    signup = F.col("table") == "signups"
    limits = TEXT_LIMITS["users"]
    rule, column = changes._first_failure([
        ("required", "username", signup & F.col("username").isNull()),
        ("required", "password", signup & F.col("password").isNull()),
        ("required", "title", F.col("title").isNull()),
        ("bounds", "username", stored_length("username") > limits["username"]),
        ("bounds", "password", stored_length("password") > limits["password"]),
        ("reference", "user_id", ~signup & F.col("owner").isNull()),
    ])
    new = materialize(changes._flag_in(new, F.col("owner"), ledger.users, "id", "stored")
                      .withColumn("rule", rule).withColumn("column", column))
    fine = F.col("rule").isNull()

    def new_id(table: str, posts: DataFrame) -> Column:
        return changes._new_id(high_water_mark(ledger, table), changes.lowest_seq(posts.where(fine)))

    new = materialize(new.withColumn("user_id", F.when(signup, new_id("users", new.where(signup))).otherwise(F.col("owner")))
                      .withColumn("budget_id", new_id("budgets", new)))
    user, budget = timeline.thing("user", F.col("user_id")), timeline.thing("budget", F.col("budget_id"))

    def claim(holder: Column, name: str, value: Column) -> Column:
        return F.struct(holder.alias("holder"), F.lit(name).alias("column"), value.alias("value"))

    of_budget = [claim(budget, "user_id", F.col("user_id").cast("string")), claim(budget, "title", F.col("title"))]
    of_user = [claim(user, c, F.col(c)) for c in ("username", "password")]
    held = [ledger.users.join(new.select(c), c, "left_semi").select(claim(timeline.thing("user", F.col("id")), c, F.col(c)).alias("c"))
            for c in ("username", "password")]
    held += [ledger.budgets.join(new.select(c), c, "left_semi")
             .select(claim(timeline.thing("budget", F.col("id")), c, F.col(c).cast("string")).alias("c")) for c in ("user_id", "title")]

    asked = distinct_posts(removals)
    owned = ledger.budgets.select("user_id", F.col("id").alias("budget_id")).unionByName(new.select("user_id", "budget_id"))
    users_gone = asked.where(F.col("user_id").isNotNull()).select("user_id", "seq")
    ends = materialize(
        users_gone.select(user.alias("thing"), "seq")
        .unionByName(asked.where(F.col("budget_id").isNotNull()).select(budget.alias("thing"), "seq"))
        .unionByName(owned.join(users_gone, "user_id").select(budget.alias("thing"), "seq")))
    makes = F.when(signup, F.array(user, budget)).otherwise(F.array(budget))
    decided = timeline.settle(
        new.select("seq", fine.alias("ok"), F.when(~signup, user).alias("needs"), "stored", makes.alias("makes"),
                   F.when(signup, F.array(*of_user, *of_budget)).otherwise(F.array(*of_budget)).alias("sets")),
        reduce(DataFrame.unionByName, held).select("c.*"), ends)
    new = materialize(new.drop("stored").join(decided, "seq"))
    reason = F.when(fine & ~F.col("exists"), "reference").when(fine & F.col("clash").isNotNull(), "unique").otherwise(F.col("rule"))
    failed = F.when(fine & ~F.col("exists"), "user_id").otherwise(F.coalesce("column", "clash"))
    failed = F.when(signup & (failed == "title"), "budget_title").otherwise(failed)
    lives = timeline.lifetimes(new.where("accepted").select("seq", makes.alias("makes")), ends)
    return new.select("seq", "table", "accepted", reason.alias("rule"), failed.alias("column"), "user_id", "budget_id",
                      "username", "password", "title", "posted_at"), lives


def posts_in_time(posts: DataFrame, kind: str, key: Column, lives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``posts`` into those whose ``key`` didn't exist elsewhen, and those too early or too late for it."""
    life = lives.select(F.col("thing").alias("_thing"), "began", "ended")
    posts = posts.withColumn("_thing", timeline.thing(kind, key)).join(life, "_thing", "left")
    missed = F.coalesce(F.col("began") > F.col("seq"), F.lit(False)) | F.coalesce(F.col("ended") < F.col("seq"), F.lit(False))
    posts = materialize(posts.withColumn("_missed", missed).drop("_thing", "began", "ended"))
    return posts.where("not _missed").drop("_missed"), posts.where("_missed").drop("_missed")


def settle_category_posts(ledger: Ledger, category_posts: DataFrame, budgets: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide category posts one after the other, as the ledger changes under them.

    ``budgets (thing, began, ended)`` tells which budgets came or went meanwhile, see
    :func:`timeline.lifetimes`; a budget that goes takes its categories with it.  Returns
    per post ``(seq, action, outcome, rule, column, category_id, budget_id, name, amount)``;
    the outcomes are ``added``, ``applied`` and ``superseded`` (the last edit of a category
    counts), ``deleted``, ``no_match`` (no such category at that time) and ``rejected``.
    The second table holds the lifetimes of the categories that came or went.
    """
    spark = ledger.users.sparkSession
    budgets = spark.createDataFrame([], "thing string, began long, ended long") if budgets is None else budgets
    posts = distinct_posts(category_posts)
    posts = changes._flag_in(posts, F.col("budget_id"), ledger.budgets, "id", "_budget_stored")
    posts = posts.withColumn("thing", timeline.thing("budget", F.col("budget_id"))).join(budgets, "thing", "left")
    budget_exists = ((F.col("_budget_stored") | F.col("began").isNotNull()) & F.coalesce(F.col("began") < F.col("seq"), F.lit(True))
                     & F.coalesce(F.col("seq") < F.col("ended"), F.lit(True)))
    add, edit = F.col("action") == "add", F.col("action") == "edit"
    target = F.when(~add, strict_id("category_id"))
    rule, column = changes._first_failure([
        ("format", "category_id", ~add & target.isNull()),
        ("required", "category_name", (add | edit) & F.col("category_name").isNull()),
        ("required", "budget_id", add & F.col("budget_id").isNull()),
        ("bounds", "category_amount", (add | edit) & F.col("amount").isNull()),
        ("reference", "budget_id", add & ~budget_exists),
    ])
    posts = posts.withColumn("amount", lenient_amount("category_amount")).select(
        "seq", "action", target.alias("target"), F.when(add, F.col("budget_id")).alias("budget_id"),
        F.col("category_name").alias("name"), "amount", rule.alias("rule"), column.alias("column"))
    posts = materialize(changes._flag_in(posts, F.col("target"), ledger.categories, "id", "stored"))
    first = changes.lowest_seq(posts.where(add & F.col("rule").isNull()))
    new_id = changes._new_id(high_water_mark(ledger, "categories"), first)
    posts = posts.withColumn("id", F.when(add, F.when(F.col("rule").isNull(), new_id)).otherwise(F.col("target")))

    name_set = F.struct(timeline.thing("category", F.col("id")).alias("holder"), F.lit("category_name").alias("column"),
                        F.col("name").alias("value"))
    nothing = F.array().cast("array<string>")
    makes = F.when(add & F.col("id").isNotNull(), F.array(timeline.thing("category", F.col("id")))).otherwise(nothing)
    ends = materialize(
        posts.where((F.col("action") == "destroy") & F.col("target").isNotNull())
        .select(timeline.thing("category", F.col("target")).alias("thing"), "seq")
        .unionByName(_ends_with_budgets(ledger.categories.select("id", "budget_id"), budgets))
        .unionByName(_ends_with_budgets(posts.where(add & F.col("id").isNotNull()).select("id", "budget_id"), budgets)))
    decided = timeline.settle(
        posts.select("seq", F.col("rule").isNull().alias("ok"), timeline.thing("category", F.col("target")).alias("needs"), "stored",
                     makes.alias("makes"),
                     F.when(F.col("action") != "destroy", F.array(name_set))
                     .otherwise(F.array().cast("array<struct<holder:string,column:string,value:string>>")).alias("sets")),
        ledger.categories.join(posts.where(add | edit).select("name").distinct(), "name", "left_semi").select(
            timeline.thing("category", F.col("id")).alias("holder"), F.lit("category_name").alias("column"), F.col("name").alias("value")),
        ends)
    posts = materialize(posts.join(decided, "seq"))
    last = posts.where(edit & F.col("accepted")).groupBy("id").agg(F.max("seq").alias("last"))
    # A post with an unreadable field fails by that only if its category exists.
    misses = (F.col("target").isNotNull()) & ~F.col("exists")
    failed = ~misses & (F.col("rule").isNotNull() | F.col("clash").isNotNull())
    outcome = (F.when(misses, "no_match").when(failed, "rejected").when(add, "added").when(~edit, "deleted")
               .when(F.col("seq") == F.col("last"), "applied").otherwise("superseded"))
    lives = timeline.lifetimes(posts.where(F.col("accepted")).select("seq", makes.alias("makes")), ends)
    return posts.join(last, "id", "left").select(
        "seq", "action", outcome.alias("outcome"),
        F.when(failed, F.coalesce("rule", F.lit("unique"))).alias("rule"),
        F.when(failed, F.coalesce("column", "clash")).alias("column"),
        F.when(~add | ~failed, F.col("id")).alias("category_id"), "budget_id", "name", "amount"), lives


def _ends_with_budgets(categories: DataFrame, budgets: DataFrame) -> DataFrame:
    """When ``categories (id, budget_id)`` end because their budget does."""
    return categories.withColumn("thing", timeline.thing("budget", F.col("budget_id"))).join(
        budgets.where("ended is not null"), "thing").select(
        timeline.thing("category", F.col("id")).alias("thing"), F.col("ended").alias("seq"))


def category_edits(ledger: Ledger, decided: DataFrame) -> dict[str, Edit]:
    """What the accepted posts of :func:`settle_category_posts` do to categories and expenses."""
    added = decided.where("outcome = 'added'").select(F.col("category_id").alias("id"), "budget_id", "name", "amount")
    latest = decided.where("outcome = 'applied'").select(
        F.col("category_id").alias("id"), F.col("name").alias("_name"), F.col("amount").alias("_amount"))
    gone = decided.where("outcome = 'deleted'").select(F.col("category_id").alias("id"))
    named = latest.select("id").unionByName(gone).distinct()
    edited = ledger.categories.join(latest.select("id"), "id", "left_semi").unionByName(added).join(latest, "id", "left").select(
        "id", "budget_id", F.coalesce("_name", "name").alias("name"),
        F.when(F.col("_name").isNotNull(), F.col("_amount")).otherwise(F.col("amount")).alias("amount"))
    return {"categories": Edit(edited.join(gone, "id", "left_anti"), named),
            "expenses": Edit(removed=gone.select(F.col("id").alias("category_id")))}


def apply_category_posts(ledger: Ledger, category_posts: DataFrame) -> changes.Change:
    """Adds, edits and destroys in arrival order; outcome ``(seq, action, outcome, rule, category_id)`` per post.

    A name that an earlier post gave up is free again, see :func:`settle_category_posts`.
    Destroyed categories leave with all their expenses.
    """
    decided = materialize(settle_category_posts(ledger, category_posts)[0])
    rejects = decided.where("outcome = 'rejected'").select("seq", F.lit("category_posts").alias("table"), "rule", "column")
    return changes.Change(ledger, category_edits(ledger, decided), rejects,
                          decided.select("seq", "action", "outcome", "rule", "category_id"))


def apply_removals(ledger: Ledger, removals: DataFrame) -> changes.Change:
    """Budget and user removals against the stored ledger; the outcome counts the rows removed per table.

    A row deleted by several requests counts once, and the result does not
    depend on seq order.
    """
    posts = distinct_posts(removals)
    # Each hit set holds ids only and is as large as what gets removed; it is
    # written once so the next table's plan does not repeat its parent's.
    users_hit = materialize(ledger.users.select("id").join(
        posts.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")), "id", "left_semi"
    ).distinct())
    named = posts.where(F.col("budget_id").isNotNull()).select(F.col("budget_id").alias("id"))
    budgets_hit = materialize(ledger.budgets.join(named, "id", "left_semi").unionByName(
        ledger.budgets.join(users_hit.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    ).select("id").distinct())
    cats_hit = materialize(ledger.categories.join(
        budgets_hit.select(F.col("id").alias("budget_id")), "budget_id", "left_semi"
    ).select("id").distinct())
    exps_hit = materialize(ledger.expenses.join(
        cats_hit.select(F.col("id").alias("category_id")), "category_id", "left_semi"
    ).select("id").distinct())
    deps_hit = materialize(ledger.deposits.join(
        budgets_hit.select(F.col("id").alias("budget_id")), "budget_id", "left_semi"
    ).select("id").distinct())
    hits = {"users": users_hit, "budgets": budgets_hit, "categories": cats_hit,
            "expenses": exps_hit, "deposits": deps_hit}
    counts = table_counts(ledger.users.sparkSession, {"rows_removed": hits})
    budget_keys = budgets_hit.select(F.col("id").alias("budget_id"))
    edits = {
        "users": Edit(removed=users_hit), "budgets": Edit(removed=budgets_hit), "categories": Edit(removed=budget_keys),
        "expenses": Edit(removed=cats_hit.select(F.col("id").alias("category_id"))), "deposits": Edit(removed=budget_keys),
    }
    return changes.Change(ledger, edits, changes.no_rejects(ledger), counts)
