"""Streams over chat rows: staffed-hours labels and running daily counts.

Both read a folder of chat files as a file stream. Labels depend only on their
own message, so they go to an append-only Parquet sink whose commit log makes
each micro-batch land exactly once. Daily counts keep state in the checkpoint:
the per-day chat and message totals, plus the (day, visitor) pairs already
seen, so a visitor who returns on the same day in a later micro-batch counts
once. The per-day result is small (one row per day) and is rewritten whole
after each micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators.enrich import enrich_chats
from parley.operators.messages import message_availability
from parley.schemas import RAW_CHAT
from parley.streaming.common import run_available


def read_chat_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_CHAT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def label_messages(chat_stream: DataFrame, output: str, checkpoint: str) -> None:
    """Append each timed message's local time and availability to ``output``."""
    labels = message_availability(chat_stream)
    run_available(labels.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)


def running_daily_counts(chat_stream: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Streaming per-day chats, messages and exact distinct visitors (complete mode)."""
    enriched = enrich_chats(chat_stream, as_of).where(F.col("chat_date").isNotNull())
    rows = enriched.select(
        "chat_date",
        F.lit(1).alias("chat"),
        F.col("message_count").cast("bigint").alias("messages"),
        F.lit(0).alias("new_visitor"),
    )
    first_visits = (
        enriched.where(F.col("visitorId").isNotNull())
        .dropDuplicates(["chat_date", "visitorId"])
        .select(
            "chat_date",
            F.lit(0).alias("chat"),
            F.lit(None).cast("bigint").alias("messages"),
            F.lit(1).alias("new_visitor"),
        )
    )
    return (
        rows.unionByName(first_visits)
        .groupBy("chat_date")
        .agg(
            F.sum("chat").cast("bigint").alias("chat_count"),
            F.sum("messages").cast("bigint").alias("total_messages"),
            F.sum("new_visitor").cast("bigint").alias("unique_visitors"),
        )
    )


def count_daily(chat_stream: DataFrame, as_of: dt.datetime | str, output: str, checkpoint: str) -> None:
    """Keep ``output`` equal to the daily report over everything streamed so far."""

    def publish(result: DataFrame, _batch_id: int) -> None:
        result.write.mode("overwrite").parquet(output)

    counts = running_daily_counts(chat_stream, as_of)
    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
