"""Decides posts that depend on each other in the order they arrived.

Whether a post is accepted can depend on every earlier one: a name is free again once
its category was renamed or destroyed, but only if that post was accepted itself.
Instead of going through the posts one by one, all of them are decided at once, again and
again, until no decision changes.  A decision depends on earlier posts only, so the
first ones are right after one pass, those that depend on them after the next, and the
result is that of the posts one by one.  The number of passes is the longest chain of
posts that depend on each other; each pass is a few joins over the posts alone.

Things (users, budgets, categories) are named by text such as ``budget 7``.  A thing
holds the unique values that accepted posts set, each from that post until the thing's
next value of the same column, or until it ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import materialize


def thing(kind: str, key: Column) -> Column:
    return F.concat(F.lit(f"{kind} "), key.cast("string"))


def _clashes(claims: DataFrame, held: DataFrame) -> DataFrame:
    """``(seq, clash)``: the first column in which a post claims a value that another thing holds.

    ``claims (seq, holder, column, place, value, ends, accepted)`` are the posts' values, ``held
    (holder, column, value, ends)`` those from before.  Accepted claims of one value never
    overlap, so only the last one before a post can stand in its way.
    """
    later = Window.partitionBy("holder", "column").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    before = Window.partitionBy("column", "value").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    accepted_seq = F.when(F.col("accepted"), F.col("seq"))
    claims = claims.withColumn("until", F.least("ends", F.first(accepted_seq, ignorenulls=True).over(later)))
    last = F.last(F.when(F.col("accepted"), F.struct("holder", "until")), ignorenulls=True).over(before)
    claims = claims.withColumn("last", last)
    in_batch = (F.col("last.holder") != F.col("holder")) & (F.col("last.until").isNull() | (F.col("last.until") > F.col("seq")))

    moved = claims.where("accepted").groupBy("holder", "column").agg(F.min("seq").alias("moved"))
    others = held.join(moved, ["holder", "column"], "left").select(
        F.col("holder").alias("_holder"), F.col("column").alias("_column"), F.col("value").alias("_value"),
        F.least("ends", "moved").alias("_until"))
    from_before = claims.join(others, (F.col("column") == F.col("_column")) & (F.col("value") == F.col("_value"))
                              & (F.col("holder") != F.col("_holder"))
                              & (F.col("_until").isNull() | (F.col("_until") > F.col("seq"))), "left_semi")
    found = claims.where(in_batch).select("seq", "place", "column").unionByName(from_before.select("seq", "place", "column"))
    return found.groupBy("seq").agg(F.min(F.struct("place", "column")).getField("column").alias("clash"))


def settle(posts: DataFrame, held: DataFrame, ends: DataFrame) -> DataFrame:
    """Decide all posts; return ``(seq, exists, clash, accepted)`` for each.

    * ``posts (seq, ok, needs, stored, makes, sets)``: ``ok`` says whether the post passes
      the checks that depend on no other post.  ``needs`` names the thing that must exist
      (null: none) and ``stored`` says whether it did before the posts.  ``makes`` lists the
      things that begin with the post, ``sets`` the values it claims, as
      ``(holder, column, value)`` in the order in which they are checked.
    * ``held (holder, column, value)``: values held before the posts.
    * ``ends (thing, seq)``: when things end, if they exist by then.
    """
    posts = materialize(posts)
    begun = posts.select(F.col("seq").alias("began"), F.explode("makes").alias("thing"))
    # A thing begins with one post at most, so its end is known whether or not that post is accepted.
    last = (ends.join(begun, "thing", "left").where(F.col("began").isNull() | (F.col("began") < F.col("seq")))
            .groupBy("thing").agg(F.min("seq").alias("ends")))
    last = materialize(last)
    claims = (posts.where("ok").select("seq", F.posexplode("sets").alias("place", "at")).select("seq", "place", "at.*")
              .where(F.col("value").isNotNull()).join(last.withColumnRenamed("thing", "holder"), "holder", "left"))
    claims = materialize(claims)
    held = materialize(held.join(last.withColumnRenamed("thing", "holder"), "holder", "left"))
    needed = last.select(F.col("thing").alias("needs"), F.col("ends").alias("gone"))
    now = materialize(posts.drop("sets").join(needed, "needs", "left").withColumn("accepted", F.col("ok")))
    while True:
        made = now.where("accepted").select(F.col("seq").alias("began"), F.explode("makes").alias("needs"))
        clash = _clashes(claims.join(now.select("seq", "accepted"), "seq"), held)
        present = F.col("needs").isNull() | ((F.col("stored") | F.coalesce(F.col("began") < F.col("seq"), F.lit(False)))
                                             & (F.col("gone").isNull() | (F.col("seq") <= F.col("gone"))))
        decided = (now.withColumnRenamed("accepted", "was").drop("exists", "clash")
                   .join(made, "needs", "left").join(clash, "seq", "left")
                   .withColumn("exists", present).drop("began")
                   .withColumn("accepted", F.col("ok") & F.col("exists") & F.col("clash").isNull()))
        decided = materialize(decided)
        if decided.where("accepted != was").isEmpty():
            return decided.select("seq", "exists", "clash", "accepted")
        now = decided.drop("was")


def lifetimes(posts: DataFrame, ends: DataFrame) -> DataFrame:
    """``(thing, began, ended)`` of things that begin with ``posts (seq, makes)`` or end by ``ends (thing, seq)``.

    ``began`` is null for things from before, ``ended`` for those that stay.
    """
    begun = posts.select(F.col("seq").alias("began"), F.explode("makes").alias("thing"))
    return (ends.join(begun, "thing", "full").where(F.col("began").isNull() | F.col("seq").isNull() | (F.col("began") < F.col("seq")))
            .groupBy("thing").agg(F.max("began").alias("began"), F.min("seq").alias("ended")))
