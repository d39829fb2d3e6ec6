"""Transcripts that are safe to review or to share: what identifies people is masked or removed."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 13 or more digits with at most one space or hyphen between neighbours.
LONG_NUMBER = "[0-9](?:[ -]?[0-9]){12,}+"
#: A digit with four or more digits behind it in the same number.
_NOT_LAST_FOUR = "[0-9](?=(?:[ -]?[0-9]){4})"


def mask_long_numbers(text: Column) -> tuple[Column, Column]:
    """``text`` with all but the last four digits of each long number starred, and how many there are."""
    numbers = F.regexp_extract_all(text, F.lit(LONG_NUMBER), F.lit(0))
    masked = F.transform(numbers, lambda number: F.regexp_replace(number, _NOT_LAST_FOUR, "*"))
    between = F.split(text, LONG_NUMBER, -1)
    parts = F.zip_with(between, masked, lambda gap, number: F.concat(gap, F.coalesce(number, F.lit(""))))
    return F.array_join(parts, ""), F.array_size(numbers)


def redact_transcripts(chats: DataFrame) -> DataFrame:
    """One row per message of typed chats (with ``response_id`` and ``chat_index``), long numbers masked.

    A NULL message keeps its place with NULL type and body.
    """
    said = chats.select("response_id", "chat_index", F.col("id").alias("chat_id"), F.posexplode("messages").alias("pos0", "message"))
    body, count = mask_long_numbers(F.col("message.body"))
    return said.select(
        "response_id",
        "chat_index",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "chat_id",
        F.col("message.type").alias("message_type"),
        body.alias("message_body"),
        count.alias("masked_numbers"),
    )


REMOVED = "[removed]"
#: A run of characters without white space that holds an at-sign, looked for from its start only.
_ADDRESS = r"(?U)(?<!\S)[^\s@]*+@\S*+"


def _without(text: Column, value: Column) -> Column:
    """``text`` without ``value`` in any letter case, unless it is part of a longer word or number."""
    plain = F.regexp_replace(value, r"(?U)^\s+|\s+$", "")
    quoted = F.concat(F.lit(r"\Q"), F.replace(plain, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])"))
    return F.when(F.coalesce(plain, F.lit("")) == "", text).otherwise(F.regexp_replace(text, alone, F.lit(REMOVED)))


def keyed(secret: bytes):
    """A column function from ids to keys (HMAC-SHA-256) that only holders of ``secret`` can compute.

    The secret travels with the code to the executors, so that no query plan or log shows it.
    """

    def keys(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else hmac.new(secret, v.encode(), hashlib.sha256).hexdigest() for v in values.to_pylist()], pa.string())

    keys.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return F.arrow_udf(keys, "string")


def shareable_chats(chats: DataFrame, secret: bytes) -> DataFrame:
    """The chats without personal data, for readers outside the company; one row per row.

    Visitors have keys in place of ids: chats of one visitor can still be linked, from run
    to run under one ``secret``. Messages lose nicknames, addresses, the visitor's own phone
    and name, and all but the last four digits of long numbers; NULL messages stay.
    """

    def clean(message: Column) -> Column:
        body = F.regexp_replace(message["body"], _ADDRESS, F.lit(REMOVED))
        body = _without(_without(body, F.col("visitorPhone")), F.col("visitorName"))
        parts = {"type": message["type"], "nickname": F.lit(None).cast("string"), "timestamp": message["timestamp"], "body": mask_long_numbers(body)[0]}
        return F.when(message.isNotNull(), F.struct(*[value.alias(name) for name, value in parts.items()]))

    return chats.select(
        "id", "appId", "startDate", keyed(secret)("visitorId").alias("visitor_key"), "agentId", "duration", "visits",
        F.transform("messages", clean).alias("messages"),
    )
