"""Streaming reply ledger: each requester of a flagged issue is answered at
most once per issue, over all batches, runs and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.operators import replies
from deskline.plans.reply import fill_replies, stored_template
from deskline.plans.state import OUTPUTS, fresh_store
from deskline.settings import DEFAULT, Settings
from deskline.sources.store import Store
from deskline.sources.tables import Tables, stream_table
from deskline.streaming.runner import run_available


def notify_batch(store: Store, targets: DataFrame, notified: DataFrame, texts: DataFrame, comments: DataFrame,
                 batch_id: int, settings: Settings = DEFAULT) -> None:
    """Ledger and outbox rows for requesters found in one micro-batch of
    comments, minus every address already answered on the issue (in stored
    ledger lines or in earlier batches); written and committed together."""
    asked = replies.issue_requestors(comments.join(targets.select("issue_key"), "issue_key", "left_semi"), settings)
    earlier = store.read("ledger", OUTPUTS["ledger"]).where(F.col("batch_id") < batch_id).select("issue_key",
                                                                                              "address")
    due = (asked.join(notified, ["issue_key", "address"], "left_anti")
           .join(earlier, ["issue_key", "address"], "left_anti")
           .join(targets.select("issue_key", F.col("origin_ticket_id").alias("ticket_id")), "issue_key"))
    due = due.checkpoint(eager=True)
    outbox = (due.groupBy("issue_key", "ticket_id").agg(F.array_join(F.array_sort(F.collect_set("address")), ", ")
                                                           .alias("cc"))
              .join(texts, "issue_key", "left")
              .select("issue_key", "ticket_id", F.lit("comment").alias("action"), "cc", F.lit("").alias("bcc"), "text"))
    store.write("ledger", batch_id, due.select("issue_key", "address", "ticket_id"))
    store.write("outbox", batch_id, outbox)
    store.commit(batch_id, "notify_once_stream")


def notify_once_into(spark: SparkSession, tables_dir: str, store: Store, settings: Settings = DEFAULT) -> None:
    t = Tables(spark, tables_dir)
    targets = replies.flagged_with_origin(t.issues, settings).checkpoint(eager=True)
    notified = replies.issue_notified(t.issue_comments, settings).checkpoint(eager=True)
    texts = fill_replies(targets, t.issues, replies.comment_tokens(t.issue_comments),
                         stored_template(t.template_issues, settings), settings).checkpoint(eager=True)
    run_available(stream_table(spark, tables_dir, "issue_comments"), store, "notify",
                  lambda df, b: notify_batch(store, targets, notified, texts, df, b, settings))


def notify_once_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream comments into the reply ledger; the final ledger."""
    store = fresh_store(spark, "notify")
    notify_once_into(spark, tables_dir, store)
    return store.read("ledger", OUTPUTS["ledger"]).drop("batch_id")
