"""Schemas of the chat data, declared once.

* ``RAW_CHAT``: one chat as the vendor sends it (17 fields).
* ``STORED_CHAT``: the raw chat plus five derived columns; the chat table is
  partitioned by its last column, ``chat_date``.
* ``MESSAGE_ROW``: one flattened message (11 columns).
"""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

# The vendor's chat fields in their documented order; strings unless noted.
RAW_FIELD_TYPES: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("appId", T.StringType()),
    ("accountId", T.StringType()),
    ("referrer", T.StringType()),
    ("startDate", T.StringType()),
    ("userAgent", T.StringType()),
    ("ip", T.StringType()),
    ("page", T.StringType()),
    ("visitorId", T.StringType()),
    ("visitorName", T.StringType()),
    ("visitorPhone", T.StringType()),
    ("visitorEmail", T.StringType()),
    ("agentName", T.StringType()),
    ("agentId", T.StringType()),
    ("duration", T.IntegerType()),
    ("visits", T.IntegerType()),
    ("messages", T.ArrayType(MESSAGE)),
]

RAW_CHAT = T.StructType([T.StructField(n, t) for n, t in RAW_FIELD_TYPES])
RAW_COLUMNS = [n for n, _ in RAW_FIELD_TYPES]

DERIVED = T.StructType(
    [
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("processing_date", T.DateType()),
        T.StructField("message_count", T.IntegerType()),
        T.StructField("chat_start_timestamp", T.TimestampNTZType()),
        T.StructField("chat_date", T.DateType()),
    ]
)

STORED_CHAT = T.StructType(list(RAW_CHAT.fields) + list(DERIVED.fields))
STORED_COLUMNS = [f.name for f in STORED_CHAT.fields]
PARTITION_COLUMN = "chat_date"

# Which request stored a chat: the app it asked for (NULL: every app), the account
# whose credentials it used, and the landed reply. The chat table keeps these next to
# the chat, whose own appId and accountId stay as sent, and its readers don't see them.
PROVENANCE = T.StructType(
    [
        T.StructField("request_app_id", T.StringType()),
        T.StructField("request_account_id", T.StringType()),
        T.StructField("request_response_id", T.LongType()),
    ]
)

MESSAGE_ROW = T.StructType(
    [
        T.StructField("chat_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("agent_id", T.StringType()),
        T.StructField("chat_date", T.DateType()),
        T.StructField("chat_start_timestamp", T.TimestampNTZType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("sender_nickname", T.StringType()),
        T.StructField("message_timestamp_ms", T.LongType()),
        T.StructField("message_body", T.StringType()),
        T.StructField("message_timestamp", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)

# One landed reply of the chats endpoint.
REPLIES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("transport_error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# One requested load.
LOAD_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("mode", T.StringType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("time_zone", T.StringType()),
    ]
)

DEFAULT_ZONE = "America/New_York"

# Replies to requests for every app of an account and a range of days.
ACCOUNT_REPLIES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("transport_error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

ERASURE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)
