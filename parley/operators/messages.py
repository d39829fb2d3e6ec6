"""Per-message views of chats.

Messages stay nested in their chat in storage (one array per chat), so these
operators flatten on demand with ``explode``/``posexplode``: a generator that
streams inside the scan's task and never shuffles. Positions are 1-based.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import clock
from parley.functions.runclock import instant_literal
from parley.schemas import DEFAULT_ZONE, MESSAGE_ROW


def explode_messages(chats: DataFrame) -> DataFrame:
    """One row per message element with its chat's ids, date and start time.

    Chats whose array is NULL or empty give no rows, so the row count equals
    the sum of ``message_count``.
    """
    return chats.select(
        F.col("id").alias("chat_id"),
        F.col("visitorId").alias("visitor_id"),
        F.col("agentId").alias("agent_id"),
        "chat_date",
        "chat_start_timestamp",
        F.explode("messages").alias("message"),
    )


def normalize_messages(chats: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The 11-column message table: renamed fields, second-level time text and a run stamp."""
    flat = explode_messages(chats)
    ms = F.col("message.timestamp")
    out = flat.select(
        "chat_id",
        "visitor_id",
        "agent_id",
        "chat_date",
        "chat_start_timestamp",
        F.col("message.type").alias("message_type"),
        F.col("message.nickname").alias("sender_nickname"),
        ms.alias("message_timestamp_ms"),
        F.col("message.body").alias("message_body"),
        clock.second_text(ms).alias("message_timestamp"),
        instant_literal(as_of).alias("ingestion_timestamp"),
    )
    return out.select(*[f.name for f in MESSAGE_ROW.fields])


def _positioned(chats: DataFrame) -> DataFrame:
    return chats.select(
        F.col("id").alias("chat_id"),
        F.posexplode("messages").alias("pos0", "message"),
    ).select(
        "chat_id",
        (F.col("pos0") + 1).cast("int").alias("position"),
        F.col("message.timestamp").alias("message_timestamp_ms"),
    )


def message_time(chats: DataFrame) -> DataFrame:
    """Each message's epoch milliseconds as UTC second text and as an instant."""
    ms = F.col("message_timestamp_ms")
    return _positioned(chats).select(
        "chat_id",
        "position",
        "message_timestamp_ms",
        clock.second_text(ms).alias("message_timestamp"),
        clock.instant_from_millis(ms).alias("message_ts"),
    )


def local_clock_parts(chats: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Weekday (0 = Sunday), hour, minute and wall-clock time of each timed message."""
    timed = _positioned(chats).where(F.col("message_timestamp_ms").isNotNull())
    local = timed.withColumn("local_time", clock.local_wall_clock(F.col("message_timestamp_ms"), zone))
    return local.select(
        "chat_id",
        "position",
        "message_timestamp_ms",
        "local_time",
        clock.weekday_from_sunday(F.col("local_time")).alias("day"),
        F.hour("local_time").alias("hour"),
        F.minute("local_time").alias("minute"),
    )


def message_availability(chats: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Staffed-hours class of the moment each timed message was sent."""
    parts = local_clock_parts(chats, zone)
    return parts.select(
        "chat_id",
        "position",
        "local_time",
        clock.availability(F.col("local_time")).alias("availability"),
    )
