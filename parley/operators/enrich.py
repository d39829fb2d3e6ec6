"""Enrichment: the five derived columns every stored chat carries.

``enrich_chats`` keeps every input row (repeats and bad values included) and
appends, in order:

* ``ingestion_timestamp``: the run instant ``as_of``;
* ``processing_date``: the UTC date of ``as_of``;
* ``message_count``: elements in ``messages`` (NULL for a NULL array);
* ``chat_start_timestamp``: ``startDate`` read as local wall-clock time;
* ``chat_date``: the calendar date of the start, the table's partition key.

All five are built-in expressions, so enrichment is one projection that
Catalyst fuses with the scan and whatever follows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.runclock import date_literal, instant_literal, utc_date
from parley.functions.starttime import start_timestamp
from parley.schemas import RAW_COLUMNS, STORED_COLUMNS


def message_count(messages: Column) -> Column:
    """Number of messages; NULL for a NULL array, 0 for an empty one.

    Counted over the ``type`` field alone: the array of types has one entry per
    message (NULL ones included), and referring to one small field lets the
    Parquet scan read that leaf instead of every message body.
    """
    return F.array_size(messages["type"]).cast("int")


def ingestion_stamps(df: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Stamp every row with the run instant and its UTC date."""
    return df.withColumns(
        {
            "ingestion_timestamp": instant_literal(as_of),
            "processing_date": date_literal(utc_date(as_of)),
        }
    )


def derive_chat_date(start: Column) -> Column:
    """Partition date of a wall-clock start time, with no zone conversion."""
    return F.to_date(start)


def enrich_chats(
    raw: DataFrame,
    as_of: dt.datetime | str,
    strict: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Add the five derived columns to raw chats, keeping every row.

    ``keep`` names extra input columns (such as request keys) carried in front
    of the 22 stored columns.
    """
    start = start_timestamp(F.col("startDate"), strict=strict)
    out = ingestion_stamps(raw.select(*keep, *RAW_COLUMNS), as_of)
    out = out.withColumns(
        {
            "message_count": message_count(F.col("messages")),
            "chat_start_timestamp": start,
        }
    )
    out = out.withColumn("chat_date", derive_chat_date(F.col("chat_start_timestamp")))
    return out.select(*keep, *STORED_COLUMNS)
