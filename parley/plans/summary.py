"""The daily activity report as a stored table that loads keep up to date.

One small row per day, so reading the report never scans the chats. A load recomputes
only the days it touched. Each row also holds a sketch of the day's visitors. Sketches
of several days merge without counting a returning visitor twice, so the visitors of any
period are estimated from as many small rows as it has days.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.functions.runclock import on_days
from parley.operators.reports import chat_count, total_messages, unique_visitors
from parley.plans.table import ChatTable

#: Sketches have up to 2**14 registers of a byte: a standard error of 0.8%.
SKETCH_SIZE = 14

SUMMARY = (
    T.StructType()
    .add("chat_count", "long")
    .add("total_messages", "long")
    .add("unique_visitors", "long")
    .add("visitors", "binary")
    .add("refreshed_at", "timestamp")
    .add("chat_date", "date")
)


def summary_table(chats: ChatTable) -> ChatTable:
    """The summary table that belongs to a chat table."""
    location = f"{chats.location.rstrip('/')}_daily" if chats.location else None
    return ChatTable(chats.spark, f"{chats.name}_daily", location, SUMMARY)


def summarise(chats: DataFrame) -> DataFrame:
    """Counts and visitor sketch of each dated day."""
    dated = chats.where(F.col("chat_date").isNotNull())
    counts = dated.groupBy("chat_date").agg(chat_count(), total_messages(), unique_visitors())
    sketches = dated.groupBy("chat_date").agg(F.hll_sketch_agg("visitorId", SKETCH_SIZE).alias("visitors"))
    return counts.join(sketches, "chat_date")


def refresh_summary(chats: ChatTable, touched: DataFrame) -> ChatTable:
    """Recompute the days that ``touched`` lists; the summary table.

    ``touched`` has ``chat_date`` and ``refreshed_at``, the time of the newest data for
    that day. A day without chats loses its row. Running it again changes nothing.
    """
    summary = summary_table(chats)
    summary.create()
    days = [r[0] for r in touched.where("chat_date is not null").select("chat_date").distinct().collect()]
    if days:
        of_days = on_days(F.col("chat_date"), days)
        times = summary.read().where(of_days).select("chat_date", "refreshed_at").unionByName(touched.select("chat_date", "refreshed_at"))
        newest = times.groupBy("chat_date").agg(F.max("refreshed_at").alias("refreshed_at"))
        content = summarise(chats.read().where(of_days)).join(newest, "chat_date")
        summary.replace_days(content.select(*summary.columns()), days)
    return summary


def trailing_visitors(summary: DataFrame, periods: Iterable[int] = (7, 30, 90)) -> DataFrame:
    """For each summarised day, about how many visitors came in the ``periods`` of days that end with it."""
    periods = list(periods)
    days = summary.select("chat_date", "visitors", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("later"))
    reached = days.select(F.date_add("chat_date", F.col("later")).alias("chat_date"), "later", "visitors")
    merged = [F.hll_union_agg(F.when(F.col("later") < n, F.col("visitors"))) for n in periods]
    visitors = [F.coalesce(F.hll_sketch_estimate(m), F.lit(0)).alias(f"visitors_{n}d") for m, n in zip(merged, periods, strict=True)]
    own_day = F.max(F.col("later") == 0).alias("own_day")
    return reached.groupBy("chat_date").agg(own_day, *visitors).where("own_day").drop("own_day")
