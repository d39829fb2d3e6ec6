"""Forecast each app's chats per day from its recent level and the rhythm of the week.

An app's level is its mean number of chats per day over the last eight weeks. Single
apps have few chats a day, so how weekdays differ is learnt from all of them together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.runclock import date_literal

#: Days that the level and the weekdays are learnt from: whole weeks.
HISTORY_DAYS = 56


def forecast_daily_chats(chats: DataFrame, last: dt.date, days: int = 28) -> DataFrame:
    """``appId``, ``chat_date`` and ``expected_chats`` for the ``days`` after ``last``.

    Only chats dated up to ``last`` count. Every app with such a chat has a row for each
    day; one without recent chats is expected to have none. An app that is newer than
    eight weeks is judged by the days since its first chat.
    """
    end = date_literal(last)
    recent = F.col("chat_date") > F.date_sub(end, HISTORY_DAYS)
    per_day = chats.where(F.col("appId").isNotNull() & (F.col("chat_date") <= end)).groupBy("appId", "chat_date").agg(F.count(F.lit(1)).alias("n"))
    seen = F.least(F.lit(HISTORY_DAYS), F.date_diff(end, F.min("chat_date")) + 1)
    levels = per_day.groupBy("appId").agg((F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)) / seen).alias("level"))
    # Seven rows at most.
    of_weekday = per_day.where(recent).groupBy(F.weekday("chat_date").alias("weekday")).agg(F.sum("n").alias("n")).collect()
    total = sum(r.n for r in of_weekday)
    shares = {r.weekday: 7 * r.n / total for r in of_weekday}
    share = F.lit(0.0)
    for weekday, value in shares.items():
        share = F.when(F.weekday("chat_date") == weekday, F.lit(value)).otherwise(share)
    ahead = levels.select("appId", "level", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, days))).alias("chat_date"))
    return ahead.select("appId", "chat_date", (F.col("level") * share).alias("expected_chats"))
