"""Aggregate reports over enriched chats.

All measures are built-in aggregates, so Spark combines them map-side before
any shuffle: a day's partial count and sum leave each task as one row, and the
exact distinct-visitor count first collapses (day, visitor) pairs locally. A
visitor who owns a large share of all chats (a lobby kiosk, say) therefore
costs one row per day and task, not one row per chat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import clock
from parley.operators.filters import filter_recent_days


def chat_count() -> Column:
    return F.count(F.lit(1)).alias("chat_count")


def total_messages() -> Column:
    """Sum of message counts ignoring NULLs; NULL when every count is NULL."""
    return F.sum("message_count").cast("bigint").alias("total_messages")


def unique_visitors() -> Column:
    """Exact number of distinct non-NULL visitor ids, compared byte for byte."""
    return F.count_distinct("visitorId").alias("unique_visitors")


def daily_activity(chats: DataFrame, *keys: str) -> DataFrame:
    """Chats, messages and unique visitors per dated day (and any extra keys)."""
    dated = chats.where(F.col("chat_date").isNotNull())
    return dated.groupBy(*keys, "chat_date").agg(chat_count(), total_messages(), unique_visitors())


def report_newest_first(chats: DataFrame) -> DataFrame:
    """Daily activity over every dated day, newest day first."""
    return daily_activity(chats).orderBy(F.col("chat_date").desc())


def daily_activity_report(chats: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """Daily activity from ``days`` before the run date onward, newest day first."""
    return report_newest_first(filter_recent_days(chats, as_of, days))


def daily_chat_count(chats: DataFrame) -> DataFrame:
    """Chats per day; undated chats form one row with a NULL date."""
    return chats.groupBy("chat_date").agg(chat_count())


def daily_message_total(chats: DataFrame) -> DataFrame:
    """Messages per day, skipping chats whose count is unknown."""
    return chats.groupBy("chat_date").agg(total_messages())


def daily_unique_visitors(chats: DataFrame) -> DataFrame:
    """Exact distinct visitors per day; undated chats form one row."""
    return chats.groupBy("chat_date").agg(unique_visitors())


def approx_daily_unique_visitors(chats: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per dated day.

    The sketch has a fixed size per day, so the cost does not grow with the
    number of visitors; the default error target keeps estimates within a few
    percent, and small counts are nearly exact.
    """
    dated = chats.where(F.col("chat_date").isNotNull())
    return dated.groupBy("chat_date").agg(
        F.approx_count_distinct("visitorId", relative_error).alias("approx_unique_visitors")
    )


def daily_report_by_app(chats: DataFrame) -> DataFrame:
    """Daily activity per app; a NULL app is its own group."""
    return daily_activity(chats, "appId").select(
        "appId", "chat_date", "chat_count", "total_messages", "unique_visitors"
    )


def agent_daily_activity(chats: DataFrame) -> DataFrame:
    """Chats, messages and agent-sent messages per agent and day; NULL agent = unanswered."""
    # Only the type field is read, so the scan skips message bodies.
    agent_sent = F.coalesce(
        F.array_size(F.filter(F.col("messages")["type"], lambda t: t == F.lit("agent"))), F.lit(0)
    )
    dated = chats.where(F.col("chat_date").isNotNull())
    return dated.groupBy("agentId", "chat_date").agg(
        chat_count(),
        total_messages(),
        F.sum(agent_sent).cast("bigint").alias("agent_messages"),
    )


def chats_by_availability(chats: DataFrame) -> DataFrame:
    """Daily chats and messages split by the staffed-hours class of their start."""
    dated = chats.where(F.col("chat_date").isNotNull())
    labelled = dated.withColumn("availability", clock.availability(F.col("chat_start_timestamp")))
    return labelled.groupBy("chat_date", "availability").agg(
        chat_count(),
        total_messages(),
        F.count_if(F.col("agentId").isNull()).alias("unanswered"),
    )


def top_visitors(chats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` visitors with the most chats, ties by visitor id, with first and last day."""
    per_visitor = (
        chats.where(F.col("visitorId").isNotNull())
        .groupBy("visitorId")
        .agg(
            F.count(F.lit(1)).alias("chats"),
            F.min("chat_date").alias("first_day"),
            F.max("chat_date").alias("last_day"),
        )
    )
    order = [F.col("chats").desc(), F.col("visitorId").asc()]
    top = per_visitor.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "visitorId", "chats", "first_day", "last_day")


def duplicate_chat_ids(chats: DataFrame) -> DataFrame:
    """Chat ids found in two or more rows, with copies and distinct versions.

    Only ids are shuffled to find repeats; whole rows move only for the few
    repeated ids, which then count their distinct versions.
    """
    from parley.schemas import RAW_COLUMNS

    ids = chats.where(F.col("id").isNotNull())
    repeated = ids.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    candidates = ids.select(*RAW_COLUMNS).join(repeated.select("id"), "id", "left_semi")
    versions = candidates.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return repeated.join(versions, "id").select("id", "copies", "versions")


def row_counts(chats: DataFrame) -> DataFrame:
    """Chat rows, message rows, and dated and undated rows in one row."""
    return chats.agg(
        F.count(F.lit(1)).alias("chat_rows"),
        F.sum("message_count").cast("bigint").alias("message_rows"),
        F.count("chat_date").alias("dated_rows"),
        F.count_if(F.col("chat_date").isNull()).alias("undated_rows"),
    )


def chat_batch_summary(chats: DataFrame) -> DataFrame:
    """Date, visitor, agent, duration and message count of every chat."""
    return chats.select("chat_date", "visitorName", "agentName", "duration", "message_count")


def availability_class(chats: DataFrame) -> DataFrame:
    """Staffed-hours class of each chat's local start time."""
    return chats.select(
        "id",
        "chat_start_timestamp",
        clock.availability(F.col("chat_start_timestamp")).alias("availability"),
    )


def contact_route(chats: DataFrame) -> DataFrame:
    """Contact route the site offers for each chat's availability."""
    labelled = availability_class(chats)
    route = clock.contact_route(F.col("availability"))
    return labelled.select("id", "availability", *[c.alias(n) for n, c in route.items()])
