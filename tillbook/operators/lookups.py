"""Resolving typed names to users and budgets the way sign-in and sign-up do.

Names are matched as SQL ``LIKE`` patterns, case-sensitively and by code
point, with no trimming or normalisation.  When several users match, the
lowest id wins (a bare LIKE lookup would take whichever row comes first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.like_join import NameIndex, first_match, like_matches
from tillbook.schema import Ledger


def user_lookup(users: DataFrame, names: DataFrame, name_col: str = "username") -> DataFrame:
    """``(pattern, user_id)``: lowest-id user whose username matches each distinct name."""
    patterns = names.select(F.col(name_col).alias("pattern"))
    found = first_match(
        patterns, "pattern", users.select(F.col("id").alias("user_id"), "username"), "username", "user_id"
    )
    return found.select("pattern", "user_id")


def budget_owners(ledger: Ledger) -> tuple[DataFrame, DataFrame]:
    """``(owned, owners)``: lowest budget per user, and the users owning a budget."""
    owned = ledger.budgets.groupBy(F.col("user_id")).agg(F.min("id").alias("budget_id"))
    owners = ledger.users.select(F.col("id").alias("user_id"), "username").join(
        owned.select("user_id"), "user_id", "left_semi"
    )
    return owned, owners


def budget_for_user(ledger: Ledger, names: DataFrame, name_col: str = "username",
                    owned: DataFrame | None = None, index: NameIndex | None = None) -> DataFrame:
    """``(pattern, user_id, budget_id)`` for each typed name that resolves to a budget.

    Only users owning a budget are candidates; the budget is the lowest id the
    chosen user owns.  ``owned`` and ``index`` (from :func:`budget_owners` and
    :func:`~tillbook.operators.like_join.build_name_index` over the owners)
    can be prepared once when many batches of names are resolved.
    """
    default_owned, owners = budget_owners(ledger)
    owned = default_owned if owned is None else owned
    patterns = names.select(F.col(name_col).alias("pattern"))
    found = first_match(patterns, "pattern", owners, "username", "user_id", index)
    return found.join(owned, "user_id", "inner").select("pattern", "user_id", "budget_id")


def like_ambiguous_users(users: DataFrame) -> DataFrame:
    """Ordered pairs of different users where b's name matches a's name as a pattern."""
    a = users.select(F.col("id").alias("user_id"), F.col("username"))
    b = users.select(F.col("id").alias("matched_user_id"), F.col("username").alias("matched_username"))
    pairs = like_matches(a, "username", b, "matched_username")
    return pairs.where(F.col("user_id") != F.col("matched_user_id")).select(
        "user_id", "username", "matched_user_id", "matched_username"
    )
