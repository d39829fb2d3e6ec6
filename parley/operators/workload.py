"""How many chats each agent has open at once, and for how long, per day.

Chats become events: one opens, one closes. Running sums over an agent's events of one
day give the number of open chats between any two of them. Events are added up per
second first, so a second with many events costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _merged(spans: DataFrame) -> DataFrame:
    """One chat's overlapping rows as one stretch; rows without an id are chats of their own."""
    chat = Window.partitionBy("agentId", "id").orderBy("opened", "closed")
    reached = F.max("closed").over(chat.rowsBetween(Window.unboundedPreceding, -1))
    named = spans.where("id is not null").distinct().withColumn("starts", F.coalesce(F.col("opened") > reached, F.lit(True)).cast("int"))
    named = named.withColumn("stretch", F.sum("starts").over(chat.rowsBetween(Window.unboundedPreceding, 0)))
    whole = named.groupBy("agentId", "id", "stretch").agg(F.min("opened").alias("opened"), F.max("closed").alias("closed")).drop("stretch")
    return whole.unionByName(spans.where("id is null"))


def agent_occupancy(chats: DataFrame) -> DataFrame:
    """Per agent and day: chats, seconds with any chat open, open seconds of all chats, most chats at once.

    ``chats`` are enriched. A chat is open from its start for ``duration`` seconds of wall
    clock; what lies past midnight counts on the next day. Rows with one id are one chat.
    A chat that ends as another starts doesn't overlap it.
    """
    opened = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("chat_start_timestamp"))
    answered = chats.where("agentId is not null and chat_start_timestamp is not null and duration > 0")
    spans = answered.select("agentId", "id", opened.alias("opened"), (opened + F.col("duration")).alias("closed"))
    length = F.lit(86_400)
    first, last = F.floor(F.col("opened") / length), F.floor((F.col("closed") - 1) / length)
    daily = _merged(spans).select("agentId", "id", "opened", "closed", F.explode(F.sequence(first, last)).alias("day_number"))
    daily = daily.select(
        "agentId", "day_number", "id",
        F.greatest("opened", F.col("day_number") * length).alias("opened"), F.least("closed", (F.col("day_number") + 1) * length).alias("closed"),
    )
    counts = daily.groupBy("agentId", "day_number").agg(
        (F.count_distinct("id") + F.count_if(F.col("id").isNull())).alias("chats"), F.sum(F.col("closed") - F.col("opened")).alias("chat_seconds")
    )
    events = daily.select("agentId", "day_number", F.explode(F.array(
        F.struct(F.col("opened").alias("second"), F.lit(1).alias("change")), F.struct(F.col("closed").alias("second"), F.lit(-1).alias("change"))
    )).alias("e")).groupBy("agentId", "day_number", "e.second").agg(F.sum("e.change").alias("change"))
    of_day = Window.partitionBy("agentId", "day_number").orderBy("second")
    levels = events.select(
        "agentId", "day_number", F.sum("change").over(of_day).alias("open"), (F.lead("second").over(of_day) - F.col("second")).alias("seconds")
    )
    busy = levels.groupBy("agentId", "day_number").agg(
        F.sum(F.when(F.col("open") > 0, F.col("seconds")).otherwise(0)).alias("busy_seconds"), F.max("open").alias("peak_chats")
    )
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_number").cast("int")).alias("day")
    return counts.join(busy, ["agentId", "day_number"]).select("agentId", day, "chats", "busy_seconds", "chat_seconds", "peak_chats")
