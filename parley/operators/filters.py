"""Row filters on chats: date range, app, visitor and recent days.

Each filter compares a stored column directly, so on the partitioned chat
table a date filter becomes a partition filter and the others are pushed to
the Parquet scan. An empty or NULL parameter means no filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.runclock import date_literal, utc_date


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def filter_date_range(
    df: DataFrame, date_from: dt.date | str | None, date_to: dt.date | str | None
) -> DataFrame:
    """Keep chats with ``date_from <= chat_date <= date_to``; a NULL bound is open."""
    low, high = _as_date(date_from), _as_date(date_to)
    if low is not None:
        df = df.where(F.col("chat_date") >= date_literal(low))
    if high is not None:
        df = df.where(F.col("chat_date") <= date_literal(high))
    return df


def filter_app(df: DataFrame, app_id: str | None) -> DataFrame:
    """Keep one app's chats, compared exactly."""
    if not app_id:
        return df
    return df.where(F.col("appId") == F.lit(app_id))


def filter_visitor(df: DataFrame, visitor_id: str | None) -> DataFrame:
    """Keep one visitor's chats, compared exactly."""
    if not visitor_id:
        return df
    return df.where(F.col("visitorId") == F.lit(visitor_id))


def filter_recent_days(df: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """Keep chats dated from ``days`` before the UTC date of ``as_of`` onward."""
    cutoff = utc_date(as_of) - dt.timedelta(days=days)
    return df.where(F.col("chat_date") >= date_literal(cutoff))
