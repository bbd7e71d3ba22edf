"""Streaming jobs: keeping ledger results current while form posts stream in.

Every job reads a request table as a stream (in arrival order, possibly late
and possibly delivered twice) and must end with the same result as the batch
job over the whole table, however the rows were split into micro-batches.
Each keeps its progress in a checkpoint under ``work``, so a restart after a
stop applies each ``seq`` exactly once:

* duplicates are removed by Spark's stateful ``dropDuplicates("seq")``, whose
  state is checkpointed (no watermark: late rows must still be applied);
* order-independent results (spend per category, appended expenses, resolved
  sign-ins) are native streaming aggregations or stateless maps;
* deposit and category posts depend on order (a clear wipes earlier adds, a rename frees
  a name), so they are appended exactly-once and applied by the batch operators when
  results are read; each micro-batch costs only its own rows;
* signups keep the first claimant of every username, password and title as
  keyed streaming state (``min(seq)`` per value); decisions join the appended
  signups with that state, so a late lower seq overturns later claims.

:func:`store_streamed` writes the ledger that results from signups, deposit posts or
category posts so far.

Side outputs (rejects, appended rows) are written per micro-batch under a
``batch_id=<n>`` folder in overwrite mode: a replayed micro-batch rewrites the
same files instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators import changes, lookups, reports, sequenced
from tillbook.operators.posts import distinct_posts
from tillbook.plans import change_jobs
from tillbook.schema import MONEY_SUM, REQUEST_SCHEMAS, Ledger
from tillbook.operators.like_join import build_name_index
from tillbook.session import materialize, scratch_folder
from tillbook.sources import high_water_mark, read_ledger, table_exists, table_path
from tillbook.streaming.sources import read_post_stream


def _finish(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, work: str, name: str, handler=None, mode: str = "append",
           once: bool = True, sink_path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", f"{work}/checkpoints/{name}")
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_path(work: str, table: str, batch_id: int) -> str:
    return f"{work}/{table}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, work: str, table: str, schema: str) -> DataFrame:
    """All micro-batch outputs of ``table`` with their ``batch_id`` (empty before the first)."""
    path = f"{work}/{table}"
    if table_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema + ", batch_id int")


# -- expense posts ---------------------------------------------------------

def start_expense_posts(spark: SparkSession, ledger: Ledger, posts: DataFrame, work: str,
                        once: bool = True) -> StreamingQuery:
    """Append accepted expense posts to ``appended``; rejects go to ``rejects``.

    New ids are ``high_water + seq``: a pure function of the post, so the id
    does not depend on which micro-batch a post arrives in.
    """
    hw = high_water_mark(ledger, "expenses")
    judged = changes.judge_expense_posts(ledger.categories, posts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where("accepted").select(
            "seq", (F.lit(hw) + F.col("seq")).alias("id"), "category_id", "description", "amount",
            F.col("posted_at").alias("date"),
        )
        ok.write.mode("overwrite").parquet(_batch_path(work, "appended", batch_id))
        bad = batch.where(~F.col("accepted")).select(
            "seq", F.lit("expense_posts").alias("table"), "rule", "column"
        )
        bad.write.mode("overwrite").parquet(_batch_path(work, "rejects", batch_id))

    return _start(judged, work, "expense_posts", handle, once=once)


def expense_posts_result(spark: SparkSession, work: str) -> DataFrame:
    appended = _read_batches(
        spark, work, "appended",
        "seq bigint, id bigint, category_id bigint, description string, amount decimal(12,2), date timestamp_ntz",
    )
    return appended.select("seq", "category_id", "description", "amount", "date")


def stream_expense_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Expenses appended from a stream of expense posts, bad posts quarantined."""
    work = scratch_folder(spark, "stream-expense-posts")
    _finish(start_expense_posts(spark, read_ledger(spark, folder), read_post_stream(spark, folder, "expense_posts"), work))
    return expense_posts_result(spark, work)


# -- spending per category ---------------------------------------------------

def start_category_spend(spark: SparkSession, ledger: Ledger, posts: DataFrame, work: str,
                         once: bool = True) -> list[StreamingQuery]:
    """Running count and sum of accepted posts per category, plus a reject stream."""
    judged = changes.judge_expense_posts(ledger.categories, posts)
    totals = judged.where("accepted").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("posted_count"), F.sum("amount").cast(MONEY_SUM).alias("posted_spent")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/category_spend")

    rejects = judged.where(~F.col("accepted")).select(
        "seq", F.lit("expense_posts").alias("table"), "rule", "column"
    )
    return [
        _start(totals, work, "category_spend", publish, mode="complete", once=once),
        _start(rejects, work, "category_spend_rejects", sink_path=f"{work}/rejects", once=once),
    ]


def category_spend_result(spark: SparkSession, work: str) -> DataFrame:
    """Posted count and spend per category as of the last completed micro-batch."""
    if table_exists(spark, f"{work}/category_spend"):
        return spark.read.parquet(f"{work}/category_spend")
    return spark.createDataFrame([], "category_id bigint, posted_count bigint, posted_spent decimal(22,2)")


def stream_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spending newly posted per category, kept current as expense posts stream in."""
    work = scratch_folder(spark, "stream-category-spend")
    for q in start_category_spend(spark, read_ledger(spark, folder), read_post_stream(spark, folder, "expense_posts"), work):
        _finish(q)
    return category_spend_result(spark, work)


# -- sign-ins ------------------------------------------------------------------

def start_sign_in_budgets(spark: SparkSession, ledger: Ledger, sign_ins: DataFrame, work: str,
                          once: bool = True) -> StreamingQuery:
    """Tag each sign-in with the budget its typed name resolves to.

    The budget owners' names are indexed once when the stream starts; each
    micro-batch only describes its own typed names and probes that index.
    """
    owned, owners = lookups.budget_owners(ledger)
    owned = materialize(owned)
    index = build_name_index(owners, "username", "user_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        resolved = lookups.budget_for_user(ledger, batch.select("username").distinct(), owned=owned, index=index)
        tagged = batch.join(
            resolved.select(F.col("pattern").alias("username"), "budget_id"), "username", "inner"
        ).select("seq", "posted_at", "username", "budget_id")
        tagged.write.mode("overwrite").parquet(_batch_path(work, "tagged", batch_id))

    return _start(distinct_posts(sign_ins), work, "sign_ins", handle, once=once)


def stream_sign_in_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ins tagged with the budget their typed names resolve to."""
    work = scratch_folder(spark, "stream-sign-ins")
    _finish(start_sign_in_budgets(spark, read_ledger(spark, folder), read_post_stream(spark, folder, "sign_ins"), work))
    return sign_in_budgets_result(spark, work)


def sign_in_budgets_result(spark: SparkSession, work: str) -> DataFrame:
    """The sign-ins tagged so far."""
    return _read_batches(
        spark, work, "tagged", "seq bigint, posted_at timestamp_ntz, username string, budget_id bigint"
    ).select("seq", "posted_at", "username", "budget_id")


# -- deposit balances ----------------------------------------------------------

def start_deposit_balances(spark: SparkSession, ledger: Ledger, posts: DataFrame, work: str,
                           once: bool = True) -> list[StreamingQuery]:
    """Append deduplicated deposit posts to ``deposit_posts`` (exactly-once file sink).

    A late clear wipes adds that came before it, and a late add may fall to an earlier
    clear, so balances are summed from the appended posts when they are read.  A busy
    budget is then a partially aggregated sum, not a growing state.
    """
    return [_start(distinct_posts(posts), work, "deposit_posts", sink_path=f"{work}/deposit_posts", once=once)]


def deposit_posts_result(spark: SparkSession, ledger: Ledger, work: str) -> changes.Change:
    """What the deposit posts streamed so far do to the ledger, with every reject."""
    return sequenced.apply_deposit_posts(ledger, posts_so_far(spark, work, "deposit_posts"))


def deposit_balances_result(spark: SparkSession, ledger: Ledger, work: str) -> DataFrame:
    """``(budget_id, balance, deposit_count)`` of each budget that the posts so far touched."""
    return deposit_posts_result(spark, ledger, work).outcome


def stream_deposit_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Budget balances and deposit counts kept current as deposit posts stream in."""
    work = scratch_folder(spark, "stream-deposits")
    ledger = read_ledger(spark, folder)
    for q in start_deposit_balances(spark, ledger, read_post_stream(spark, folder, "deposit_posts"), work):
        _finish(q)
    return store_streamed(spark, "apply_deposit_posts", folder, work, f"{work}/ledger")


# -- budget balances from both streams ----------------------------------------

def stream_budget_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Funds, spending and current balance per budget touched by deposit or expense posts."""
    work = scratch_folder(spark, "stream-budget-balances")
    ledger = read_ledger(spark, folder)
    queries = start_deposit_balances(spark, ledger, read_post_stream(spark, folder, "deposit_posts"), f"{work}/d")
    queries += start_category_spend(spark, ledger, read_post_stream(spark, folder, "expense_posts"), f"{work}/e")
    for q in queries:
        _finish(q)
    return budget_balances_result(spark, ledger, work)


def budget_balances_result(spark: SparkSession, ledger: Ledger, work: str) -> DataFrame:
    funds = deposit_balances_result(spark, ledger, f"{work}/d").select(
        "budget_id", F.col("balance").alias("_funds")
    )
    spend = category_spend_result(spark, f"{work}/e").join(
        ledger.categories.select(F.col("id").alias("category_id"), "budget_id"), "category_id", "inner"
    ).groupBy("budget_id").agg(F.sum("posted_spent").alias("_posted"))
    touched = funds.select("budget_id").unionByName(spend.select("budget_id")).distinct()
    overview = reports.budget_overview(ledger, corrected=True)
    j = (
        touched.join(overview, "budget_id", "inner")
        .join(funds, "budget_id", "left")
        .join(spend, "budget_id", "left")
    )
    current = F.coalesce(F.col("_funds"), F.col("current_funds")).cast(MONEY_SUM)
    total = (F.col("total_transactions") + F.coalesce(F.col("_posted"), F.lit(0))).cast(MONEY_SUM)
    return j.select(
        "budget_id", current.alias("current_funds"), total.alias("total_transactions"),
        (current - total).cast(MONEY_SUM).alias("current_balance"),
    )


# -- signups and category posts: decisions recomputed from the log -------------

def start_signups(spark: SparkSession, ledger: Ledger, signups: DataFrame, work: str,
                  once: bool = True) -> list[StreamingQuery]:
    """Keep the first claimant of every username, password and title as streaming state.

    Two queries share the deduplicated stream: one appends the signups
    (exactly-once file sink), the other keeps ``min(seq)`` per claimed value
    in Spark's keyed state and publishes the values that changed in each
    micro-batch.  A late signup with a lower seq lowers the first claimant of
    its values, which overturns later claims exactly as seq order would.
    """
    posts = distinct_posts(signups)
    firsts = changes.first_claims(posts)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(work, "first_claims", batch_id))

    return [
        _start(posts, work, "signup_rows", sink_path=f"{work}/signup_rows", once=once),
        _start(firsts, work, "signup_claims", publish, mode="update", once=once),
    ]


def signups_result(spark: SparkSession, ledger: Ledger, work: str) -> changes.Change:
    """Decisions for every signup streamed so far, with the users and budgets they add."""
    claims = _read_batches(spark, work, "first_claims", "column string, value string, first_seq bigint")
    firsts = claims.groupBy("column", "value").agg(F.min("first_seq").alias("first_seq"))
    return changes.register_signups(ledger, changes.judge_signups(ledger, posts_so_far(spark, work, "signup_rows"), firsts))


def stream_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each signup of a stream, as registering them in seq order would."""
    work = scratch_folder(spark, "stream-signups")
    ledger = read_ledger(spark, folder)
    for q in start_signups(spark, ledger, read_post_stream(spark, folder, "signups"), work):
        _finish(q)
    return store_streamed(spark, "add_users", folder, work, f"{work}/ledger").select("seq", "accepted", "rule", "column")


def start_category_posts(spark: SparkSession, ledger: Ledger, posts: DataFrame, work: str,
                         once: bool = True) -> StreamingQuery:
    """Append deduplicated category posts to ``category_posts`` (exactly-once file sink).

    A late post can change the outcome of posts with higher seqs (a name
    claimed earlier, a category destroyed earlier), so outcomes are computed
    from the appended posts when they are read: each micro-batch costs only
    its own rows.
    """
    return _start(distinct_posts(posts), work, "category_posts",
                  sink_path=f"{work}/category_posts", once=once)


def category_posts_result(spark: SparkSession, ledger: Ledger, work: str) -> changes.Change:
    """Outcome of every category post streamed so far, applied in seq order."""
    return sequenced.apply_category_posts(ledger, posts_so_far(spark, work, "category_posts"))


def stream_category_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every category post of a stream, applied in seq order."""
    work = scratch_folder(spark, "stream-category-posts")
    ledger = read_ledger(spark, folder)
    _finish(start_category_posts(spark, ledger, read_post_stream(spark, folder, "category_posts"), work))
    return store_streamed(spark, "apply_category_posts", folder, work, f"{work}/ledger")


# -- ledgers that hold what was streamed ------------------------------------------

# Per change: the folder of the appended posts, and what they do to the ledger.
STREAMED = {
    "add_users": ("signup_rows", signups_result),
    "apply_deposit_posts": ("deposit_posts", deposit_posts_result),
    "apply_category_posts": ("category_posts", category_posts_result),
}


def posts_so_far(spark: SparkSession, work: str, name: str) -> DataFrame:
    """The posts that a stream appended below ``work``; none before its first micro-batch."""
    schema = REQUEST_SCHEMAS[{"signup_rows": "signups"}.get(name, name)]
    if table_exists(spark, f"{work}/{name}"):
        return spark.read.schema(schema).parquet(f"{work}/{name}")
    return spark.createDataFrame([], schema)


def store_streamed(spark: SparkSession, name: str, ledger_folder: str, work: str, out_folder: str) -> DataFrame:
    """Store the ledger with everything that was streamed so far; return the outcome written there.

    Writes a version of the ledger in ``ledger_folder`` to the new ``out_folder``, with the
    rejects, as the batch job over the same posts would.  Each call starts from the same
    ledger, so a late post also corrects what an earlier version had accepted: a signup
    that loses its name to one with a lower ``seq`` is gone from the next version.
    """
    appended, result = STREAMED[name]
    change_jobs.store_change(result(spark, read_ledger(spark, ledger_folder), work), name,
                             posts_so_far(spark, work, appended), ledger_folder, out_folder)
    return spark.read.parquet(table_path(out_folder, f"outcome_{name}"))
