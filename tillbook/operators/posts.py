"""Request rows on their own: reading typed text, validating fields, filling defaults.

Requests are raw form posts.  Rows sharing ``seq`` are copies of one post
delivered twice and count once (``dropDuplicates(["seq"])``, a shuffle on the
sequence number, which no single value dominates).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import lenient_amount, lenient_id, stored_length, strict_id
from tillbook.schema import DEFAULTS, LEDGER_SCHEMAS, TEXT_LIMITS


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per ``seq``: rows sharing a sequence number are identical copies."""
    return posts.dropDuplicates(["seq"])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def post_amounts(category_posts: DataFrame, expense_posts: DataFrame, deposit_posts: DataFrame) -> DataFrame:
    """``(source, seq, text, amount)`` for every typed amount, read leniently."""
    sources = [
        ("category_posts", category_posts, "category_amount"),
        ("expense_posts", expense_posts, "amount"),
        ("deposit_posts", deposit_posts, "deposit_amount"),
    ]
    return _union([
        distinct_posts(df).select(
            F.lit(name).alias("source"), "seq", F.col(col).alias("text"), lenient_amount(col).alias("amount")
        )
        for name, df, col in sources
    ])


def post_ids(category_posts: DataFrame, expense_posts: DataFrame) -> DataFrame:
    """``(source, seq, text, id)`` for every typed category id, read leniently."""
    sources = [("expense_posts", expense_posts), ("category_posts", category_posts)]
    return _union([
        distinct_posts(df).select(
            F.lit(name).alias("source"), "seq", F.col("category_id").alias("text"),
            lenient_id("category_id").alias("id"),
        )
        for name, df in sources
    ])


def _failures(df: DataFrame, table: str, checks: list[tuple[str, str, object]]) -> DataFrame:
    """Explode ``(rule, column)`` for every failing check of each row, in one pass."""
    hits = F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column")))
        for rule, col, cond in checks
    ])
    exploded = df.select("seq", F.explode(F.array_compact(hits)).alias("f"))
    return exploded.select(F.lit(table).alias("table"), "seq", "f.rule", "f.column")


def check_posts(
    signups: DataFrame,
    budget_posts: DataFrame,
    category_posts: DataFrame,
    expense_posts: DataFrame,
    deposit_posts: DataFrame,
) -> DataFrame:
    """Every missing, oversized or unreadable field of the request rows.

    NULL amount texts read 0.00 and are not failures here; empty text is not
    NULL.  No ledger table is consulted.
    """
    limits = TEXT_LIMITS["users"]
    cat = distinct_posts(category_posts)
    is_add = F.col("action") == "add"
    is_edit = F.col("action") == "edit"
    is_add_or_edit = is_add | is_edit
    is_edit_or_destroy = is_edit | (F.col("action") == "destroy")
    frames = [
        _failures(distinct_posts(signups), "signups", [
            ("required", "username", F.col("username").isNull()),
            ("required", "password", F.col("password").isNull()),
            ("required", "budget_title", F.col("budget_title").isNull()),
            ("bounds", "username", stored_length("username") > limits["username"]),
            ("bounds", "password", stored_length("password") > limits["password"]),
        ]),
        _failures(distinct_posts(budget_posts), "budget_posts", [
            ("required", "title", F.col("title").isNull()),
        ]),
        _failures(cat, "category_posts", [
            ("required", "category_name", is_add_or_edit & F.col("category_name").isNull()),
            ("required", "budget_id", is_add & F.col("budget_id").isNull()),
            ("bounds", "category_amount", is_add_or_edit & lenient_amount("category_amount").isNull()),
            ("format", "category_id", is_edit_or_destroy & strict_id("category_id").isNull()),
        ]),
        _failures(distinct_posts(expense_posts), "expense_posts", [
            ("required", "description", F.col("description").isNull()),
            ("bounds", "amount", lenient_amount("amount").isNull()),
            ("bounds", "category_id", lenient_id("category_id").isNull()),
        ]),
        _failures(distinct_posts(deposit_posts), "deposit_posts", [
            ("bounds", "deposit_amount", (F.col("action") == "add") & lenient_amount("deposit_amount").isNull()),
        ]),
    ]
    return _union(frames)


def expense_rows(expense_posts: DataFrame) -> DataFrame:
    """The stored form of each expense post before validation.

    Ids and amounts are read leniently (NULL text reads 0 and 0.00); an
    explicit NULL description stays NULL; ``date`` is the post time, standing
    for the insert's ``now()``.
    """
    return distinct_posts(expense_posts).select(
        "seq",
        lenient_id("category_id").alias("category_id"),
        "description",
        lenient_amount("amount").alias("amount"),
        F.col("posted_at").alias("date"),
    )


def new_ids(posts: DataFrame, high_water: int, first_seq: int) -> DataFrame:
    """``(seq, id)``: a fresh id per post, above ``high_water`` and increasing with seq.

    The id is ``high_water + (seq - first_seq) + 1``: a pure function of the
    row, so no global window or single task is needed, and a rerun hands out
    the same ids.  Gaps are allowed, as with a database sequence.
    """
    return distinct_posts(posts).select(
        "seq", (F.lit(high_water) + F.col("seq") - F.lit(first_seq) + F.lit(1)).alias("id")
    )


def fill_defaults(rows: DataFrame, table: str, as_of) -> DataFrame:
    """Complete incoming rows of a ledger table with the schema's defaults.

    Columns missing from ``rows`` take their default (zero, empty text, or
    ``as_of`` for insert times, fixed once so every action of a lazy plan sees
    the same time); columns present keep their values, NULL included.  The
    result has the table's columns, types and order (``id`` only when given;
    otherwise it is left to :func:`new_ids`).
    """
    out = rows
    for field in LEDGER_SCHEMAS[table].fields:
        if field.name in rows.columns or field.name == "id":
            continue
        default = DEFAULTS[table].get(field.name, "missing")
        if default == "missing":
            raise ValueError(f"{table}.{field.name} has no default and must be given")
        value = F.lit(as_of) if default is None else F.lit(default)
        out = out.withColumn(field.name, value.cast(field.dataType))
    extra = [c for c in rows.columns if c not in LEDGER_SCHEMAS[table].fieldNames()]
    kept = [f for f in LEDGER_SCHEMAS[table].fields if f.name != "id" or "id" in rows.columns]
    return out.select(*extra, *[F.col(f.name).cast(f.dataType) for f in kept])
