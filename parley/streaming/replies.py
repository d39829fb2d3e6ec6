"""Streams over landed replies: error rows, and the chat and message tables.

Every landed reply acts like a load of its (app, day): a successful reply
makes that app-day's stored chats equal its typed, enriched chats dated that
day (the rest go to rejects), and a failed reply only adds an error row.

Replies may land in any order and a micro-batch may hold several replies for
one app-day. The stream's state store holds the newest successful reply of each
app-day, so a micro-batch looks up only the app-days it holds replies for,
however long the stream has run. Only replies newer than that go on, and their
bodies are read again from the files they landed in. The state is versioned with
the checkpoint: a replayed micro-batch finds the same replies and repeats the same
replacement. The newest successful reply therefore always wins, exactly once,
across stops and restarts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.runclock import as_utc
from parley.operators.messages import normalize_messages
from parley.plans.scratch import new_scratch_path, remove_own_path
from parley.plans.summary import refresh_summary
from parley.plans.table import ChatTable
from parley.schemas import MESSAGE_ROW, REPLIES
from parley.sources import replies as rp
from parley.streaming.common import run_available


def read_reply_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REPLIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_errors(reply_stream: DataFrame, output: str, checkpoint: str) -> None:
    """Append one error row per failed reply to ``output`` as replies land."""
    errors = rp.fetch_errors(rp.parse_replies(reply_stream))
    run_available(errors.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)


_OUTCOME = (
    "response_id long, app_id string, date_from date, fetched_at timestamp, successful boolean, "
    "error_kind string, error_message string, file string"
)


def _failed_or_newest(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """An app-day's failed replies, and its newest successful one if none before was newer."""
    newest, row = state.getOption, None
    for batch in batches:
        failed = batch[~batch["successful"]]
        if len(failed):
            yield failed
        for i, reply in enumerate(zip(batch["landed_micros"], batch["response_id"], batch["successful"], strict=True)):
            if reply[2] and (newest is None or reply[:2] > tuple(newest)):
                newest, row = tuple(map(int, reply[:2])), batch.iloc[i : i + 1]
    if row is not None:
        state.update(newest)
        yield row


def new_outcomes(reply_stream: DataFrame) -> DataFrame:
    """What became of each reply, without those that a newer successful reply for the app-day outdates."""
    parsed = rp.parse_replies(reply_stream.withColumn("file", F.col("_metadata.file_path")))
    micros = F.unix_micros("fetched_at").alias("landed_micros")
    narrow = rp.outcomes(parsed, "file").select("*", micros).drop("fetched_at")
    schema = _OUTCOME.replace("fetched_at timestamp", "landed_micros long")
    found = narrow.groupBy("app_id", "date_from").applyInPandasWithState(_failed_or_newest, schema, "landed_micros long, response_id long", "update", "NoTimeout")
    return found.withColumn("fetched_at", F.timestamp_micros("landed_micros")).drop("landed_micros")


class ReplyIngest:
    """``foreachBatch`` handler that applies the replies of :func:`new_outcomes` to the chat table.

    ``state_dir`` holds error rows, rejected records and stray chats (``rejects``), one
    folder per micro-batch. A ``message_table`` partitioned by ``chat_date`` is rebuilt
    for every touched day from the chat table, so it always equals the flattened chat
    table. With ``summary``, so is the daily summary.
    """

    def __init__(self, table: ChatTable, state_dir: str, message_table: ChatTable | None = None, clock=None, summary: bool = False):
        self.table = table
        self.state_dir = state_dir.rstrip("/")
        self.message_table = message_table
        self.clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
        self.summary = summary

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        as_of = as_utc(self.clock())  # read once per micro-batch
        batch.write.mode("overwrite").parquet(f"{self.state_dir}/outcomes/batch_id={batch_id}")
        outcomes = spark.read.schema(batch.schema).parquet(f"{self.state_dir}/outcomes/batch_id={batch_id}")
        rp.fetch_errors(outcomes).write.mode("overwrite").parquet(f"{self.state_dir}/errors/batch_id={batch_id}")
        todo = outcomes.where("successful").withColumnRenamed("date_from", "request_day")
        files = [unquote(r[0]) for r in todo.select("file").distinct().collect()]
        days = sorted(r[0] for r in todo.select("request_day").distinct().collect())
        if days:
            parsed = rp.parse_replies(spark.read.schema(REPLIES).parquet(*files))
            # Type and enrich the chosen chats once; the rejects and the table
            # both read this staged copy, which goes once the table holds it.
            enriched = rp.enriched_records(parsed, todo, as_of).hint("rebalance", "request_day")
            staged_path = new_scratch_path(spark, "stream-batch")
            enriched.write.partitionBy("request_day").parquet(staged_path)
            try:
                records = spark.read.schema(enriched.schema).parquet(staged_path)
                misfits = records.where(F.col("reason").isNotNull()).select(
                    "response_id", "app_id", "request_day", "chat_index", F.col("misfit_id").alias("chat_id"), "field", "reason"
                )
                misfits.write.mode("overwrite").parquet(f"{self.state_dir}/rejected/batch_id={batch_id}")
                staged = records.where(F.col("reason").isNull())
                rejects = f"{self.state_dir}/rejects/batch_id={batch_id}"
                rp.stray_chats(staged).write.mode("overwrite").parquet(rejects)
                fitting = rp.table_rows(staged.where(F.col("chat_date") == F.col("request_day")))
                self.table.replace_app_days(fitting, todo.select("app_id", "request_day"), days)
            finally:
                remove_own_path(spark, staged_path)
            if self.message_table is not None:
                messages = normalize_messages(self.table.read(), as_of).select(*MESSAGE_ROW.names)
                self.message_table.rebuild_days_from(messages, days)
            if self.summary:
                touched = todo.groupBy(F.col("request_day").alias("chat_date")).agg(F.max("fetched_at").alias("refreshed_at"))
                refresh_summary(self.table, touched)


def ingest_replies(
    reply_stream: DataFrame,
    table: ChatTable,
    state_dir: str,
    checkpoint: str,
    message_table: ChatTable | None = None,
    summary: bool = False,
) -> ReplyIngest:
    """Apply every reply landed so far to ``table``; rerun to resume after a stop."""
    table.create()
    table.add_provenance()
    if message_table is not None:
        message_table.create()
    handler = ReplyIngest(table, state_dir, message_table, summary=summary)
    run_available(new_outcomes(reply_stream).writeStream.outputMode("update").foreachBatch(handler), checkpoint)
    return handler


def read_errors(spark: SparkSession, state_dir: str) -> DataFrame:
    """Error rows of every applied micro-batch."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/errors").drop("batch_id")
