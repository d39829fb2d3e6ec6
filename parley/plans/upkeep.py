"""Rewrites of the chat table that pick single chats: repeated ids and erasure requests.

Both first find the days that hold affected chats, from a few narrow columns, and
rewrite only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.runclock import on_days
from parley.operators.messages import normalize_messages
from parley.plans.scratch import new_scratch_path, remove_own_path
from parley.plans.table import ChatTable
from parley.schemas import MESSAGE_ROW


#: Lists of up to so many rows go whole to every executor, which spares the chats a shuffle.
SENT_ROWS = 5_000_000


def _sent_whole(listed: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(listed) if rows <= SENT_ROWS else listed


def deduplicate(table: ChatTable) -> int:
    """Keep the longest version of each chat id, over all days; the number of rows removed.

    Chats without an id all stay. Of versions with equal duration any one stays.
    Only ids, durations and the places of rows in their files are shuffled; the chats
    that stay are written by the tasks that read them.
    """
    table.finish_replacement()
    day = F.col(table.partition_column)
    rows = table.read(provenance=True).select("*", F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    narrow = rows.where(F.col("id").isNotNull()).select("id", day, "_file", "_row", "duration")
    # A struct around the duration orders NULL below every number.
    longest = F.max_by(F.struct("_file", "_row"), F.struct("duration")).alias("longest")
    repeated = narrow.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), longest).where("copies > 1")
    listed = new_scratch_path(table.spark, "repeats")
    shorter = narrow.join(repeated, "id").where(F.struct("_file", "_row") != F.col("longest"))
    shorter.select("id", day, "_file", "_row").write.parquet(listed)
    shorter = table.spark.read.parquet(listed)
    per_day = shorter.groupBy(day).count().collect()
    removed, days = sum(r["count"] for r in per_day), [r[0] for r in per_day]
    if days:
        gone = _sent_whole(shorter.drop(table.partition_column), removed)
        kept = rows.where(on_days(day, days)).join(gone, ["id", "_file", "_row"], "left_anti")
        table.replace_days(kept.select(*table.columns()), days, by_day=True)
    remove_own_path(table.spark, listed)
    return removed


def _plain_email(email: Column) -> Column:
    """The address as compared: lower case, no white space around it; NULL when nothing is left."""
    return F.nullif(F.btrim(F.lower(email), F.lit(" \t\r\n")), F.lit(""))


def erase_visitors(table: ChatTable, requests: DataFrame, message_table: ChatTable | None = None, as_of=None) -> DataFrame:
    """Erase every chat whose visitor id or email a request names; chats matched per request.

    ``requests`` has ``request_id``, ``visitor_id`` and ``email``. The days of a
    ``message_table`` that held erased chats are rebuilt from what is left, stamped
    ``as_of``. Erasing again with the same requests changes nothing.
    """
    table.finish_replacement()
    spark, day = table.spark, F.col(table.partition_column)
    asked = requests.select("request_id", "visitor_id", _plain_email(F.col("email")).alias("email")).distinct()
    rows = table.read(provenance=True).withColumn("_email", _plain_email(F.col("visitorEmail")))
    visitors = rows.groupBy("visitorId", "_email", day).agg(F.count(F.lit(1)).alias("chats"))
    by_id = visitors.join(asked, F.col("visitorId") == F.col("visitor_id"))
    by_email = visitors.join(asked, F.col("_email") == F.col("email"))
    matched = by_id.unionAll(by_email).select("request_id", "visitorId", "_email", day, "chats").distinct()
    found = new_scratch_path(spark, "erasure")  # counts only; the report reads it
    matched.groupBy("request_id", day).agg(F.sum("chats").alias("chats")).write.parquet(found)
    per_day = spark.read.parquet(found)
    days = [r[0] for r in per_day.select(day).distinct().collect()]
    report = asked.select("request_id").distinct().join(per_day.groupBy("request_id").agg(F.sum("chats").alias("chats")), "request_id", "left")
    counts = report.select("request_id", F.coalesce("chats", F.lit(0)).alias("matched_chats"))
    if days:
        requested = asked.count()
        ids, emails = (
            _sent_whole(asked.select(F.col(c).alias(name)).dropna().distinct(), requested)
            for c, name in (("visitor_id", "visitorId"), ("email", "_email"))
        )
        kept = rows.where(on_days(day, days)).join(ids, "visitorId", "left_anti").join(emails, "_email", "left_anti")
        table.replace_days(kept.select(*table.columns()), days, by_day=True)
        if message_table is not None:
            left = table.read().where(on_days(day, days))
            message_table.replace_days(normalize_messages(left, as_of).select(*MESSAGE_ROW.names), days, by_day=True)
    return counts
