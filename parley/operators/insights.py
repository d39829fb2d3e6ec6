"""Support-desk insights beyond the daily report.

* ``first_reply_seconds``: how long visitors wait for the first agent message,
  per agent and day, as approximate quantiles (a fixed-size sketch per group,
  so one very busy agent never gathers all their chats in one task).
* ``hourly_demand``: chats and messages per New York weekday and hour, with
  the staffed-hours class of each slot, to size staffing against demand.
* ``returning_visitors``: visitors who came back on two or more days of a
  month.

All are built-in expressions over the nested messages (higher-order array
functions, no explode), so they stay inside code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import clock
from parley.schemas import DEFAULT_ZONE

# Message timestamps before this are taken to be seconds sent by mistake and
# are left out of waiting times (1973-03-03 in milliseconds).
_PLAUSIBLE_MS = 100_000_000_000


def _first_ms(kinds_and_stamps, kind: str, after=None):
    """Earliest plausible timestamp of messages of ``kind`` (optionally not before ``after``)."""

    def keep(m):
        ok = (m["type"] == F.lit(kind)) & (m["timestamp"] >= F.lit(_PLAUSIBLE_MS))
        return ok if after is None else ok & (m["timestamp"] >= after)

    stamps = F.transform(F.filter(kinds_and_stamps, keep), lambda m: m["timestamp"])
    return F.array_min(stamps)


def with_first_reply(chats: DataFrame) -> DataFrame:
    """Add ``first_reply_seconds``: first agent message after the first visitor message, in seconds."""
    # Pair up only the two fields needed, so the scan skips message bodies.
    pairs = F.arrays_zip(
        F.col("messages")["type"].alias("type"), F.col("messages")["timestamp"].alias("timestamp")
    )
    first_visitor = _first_ms(pairs, "visitor")
    first_agent = _first_ms(pairs, "agent", after=first_visitor)
    waited = (first_agent - first_visitor) / F.lit(1000.0)
    return chats.withColumn("first_reply_seconds", F.when(first_visitor.isNotNull(), waited))


def first_reply_seconds(chats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per agent and day: chats, chats with a timed reply, and reply-time quantiles."""
    timed = with_first_reply(chats.where(F.col("chat_date").isNotNull()))
    wait = F.col("first_reply_seconds")
    return timed.groupBy("agentId", "chat_date").agg(
        F.count(F.lit(1)).alias("chats"),
        F.count(wait).alias("replied_chats"),
        F.avg(wait).alias("mean_seconds"),
        F.percentile_approx(wait, 0.5, accuracy).alias("median_seconds"),
        F.percentile_approx(wait, 0.9, accuracy).alias("p90_seconds"),
    )


def hourly_demand(chats: DataFrame) -> DataFrame:
    """Chats, messages and unanswered chats per local weekday (0 = Sunday) and hour."""
    start = F.col("chat_start_timestamp")
    dated = chats.where(start.isNotNull())
    slots = dated.withColumns(
        {
            "weekday": clock.weekday_from_sunday(start),
            "hour": F.hour(start),
            "availability": clock.availability(start),
        }
    )
    return slots.groupBy("weekday", "hour", "availability").agg(
        F.count(F.lit(1)).alias("chats"),
        F.sum("message_count").cast("bigint").alias("messages"),
        F.count_if(F.col("agentId").isNull()).alias("unanswered"),
    )


def returning_visitors(chats: DataFrame, min_days: int = 2) -> DataFrame:
    """Visitors with chats on at least ``min_days`` distinct days of a month."""
    dated = chats.where(F.col("chat_date").isNotNull() & F.col("visitorId").isNotNull())
    monthly = dated.withColumn("month", F.trunc(F.col("chat_date"), "month"))
    per_visitor = monthly.groupBy("month", "visitorId").agg(
        F.count_distinct("chat_date").alias("active_days"),
        F.count(F.lit(1)).alias("chats"),
    )
    return per_visitor.where(F.col("active_days") >= min_days)


def availability_timeline(chats: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per local minute of every day with chats: staffed-hours status and chats started.

    The minutes of each day are generated inside the tasks as UTC instants, so a
    day on which clocks change has 1,380 or 1,500 of them; ``utc_minute`` tells
    the repeated ones apart. Chats are counted per start minute before the two
    meet in an equi-join. A start in the repeated hour counts as the first one.
    """
    start = F.col("chat_start_timestamp")
    dated = chats.where(start.isNotNull())
    # Truncate within TIMESTAMP_NTZ (date_trunc would pass through the session zone).
    minute_of_start = F.timestamp_add("SECOND", -F.second(start), start)
    started = dated.groupBy(F.convert_timezone(F.lit(zone), F.lit("UTC"), minute_of_start).alias("utc_minute")).agg(
        F.count(F.lit(1)).alias("chats_started")
    )
    days = dated.select(F.col("chat_date").alias("day")).distinct()
    first, following = (
        F.convert_timezone(F.lit(zone), F.lit("UTC"), day.cast("timestamp_ntz"))
        for day in (F.col("day"), F.date_add("day", 1))
    )
    last = F.timestamp_add("MINUTE", F.lit(-1), following)
    minutes = days.select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MINUTE"))).alias("utc_minute"))
    timeline = minutes.join(started, "utc_minute", "left").withColumn(
        "minute", F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("utc_minute"))
    )
    return timeline.select(
        "minute",
        "utc_minute",
        clock.availability(F.col("minute")).alias("availability"),
        F.coalesce(F.col("chats_started"), F.lit(0)).cast("bigint").alias("chats_started"),
    )


def unanswered_rate(chats: DataFrame) -> DataFrame:
    """Chats and visitors that no agent answered, per day and staffed-hours class.

    Chats are first summed per visitor, so one very busy visitor costs a row per
    task. A visitor is unanswered if all their chats of that day and class are.
    """
    slot = clock.availability(F.col("chat_start_timestamp")).alias("availability")
    dated = chats.where(F.col("chat_date").isNotNull())
    per_visitor = dated.groupBy("chat_date", slot, "visitorId").agg(
        F.count(F.lit(1)).alias("chats"), F.count_if(F.col("agentId").isNull()).alias("unanswered")
    )
    known = F.col("visitorId").isNotNull()
    out = per_visitor.groupBy("chat_date", "availability").agg(
        F.sum("chats").alias("chats"),
        F.sum("unanswered").alias("unanswered"),
        F.count_if(known).alias("visitors"),
        F.count_if(known & (F.col("unanswered") == F.col("chats"))).alias("unanswered_visitors"),
    )
    share = (F.col("unanswered") / F.col("chats")).alias("unanswered_share")
    return out.select("chat_date", "availability", "chats", "unanswered", share, "visitors", "unanswered_visitors")


#: Timestamps below this are seconds sent by mistake.
_LEAST_MILLIS = 100_000_000_000
_DAY_MILLIS = 24 * 60 * 60 * 1000


def offline_reply_promise(chats: DataFrame) -> DataFrame:
    """Whether what visitors ask outside staffed hours is answered within 24 hours, per day and class.

    An answer may come in the same chat or in any chat of the same visitor. The 24
    hours after a question end on the next UTC day, so the last agent message of its
    day and the first of the next one decide; no question meets every message.
    """

    def sent_by(who: str):
        said = F.filter("messages", lambda m: (m["type"] == who) & (m["timestamp"] >= _LEAST_MILLIS))
        return F.transform(said, lambda m: m["timestamp"])

    asked = chats.select("visitorId", F.array_min(sent_by("visitor")).alias("asked"), sent_by("agent").alias("replies"))
    local = clock.local_wall_clock(F.col("asked"))
    questions = asked.where(F.col("asked").isNotNull()).select(
        "visitorId", "asked", "replies", (F.col("asked") - F.pmod("asked", F.lit(_DAY_MILLIS))).alias("day"),
        F.to_date(local).alias("question_date"), clock.availability(local).alias("availability"),
    ).where(F.col("availability").isin(clock.AFTER_HOURS, clock.WEEKEND))

    sent = asked.where(F.col("visitorId").isNotNull()).select("visitorId", F.explode("replies").alias("at"))
    day = F.col("at") - F.pmod("at", F.lit(_DAY_MILLIS))
    nothing = F.lit(None).cast("bigint")
    roles = F.array(
        F.struct(day.alias("day"), F.col("at").alias("same_day"), nothing.alias("next_day")),
        F.struct((day - _DAY_MILLIS).alias("day"), nothing.alias("same_day"), F.col("at").alias("next_day")),
    )
    replies = sent.select("visitorId", F.explode(roles).alias("r")).groupBy("visitorId", F.col("r.day").alias("day")).agg(
        F.max("r.same_day").alias("last_that_day"), F.min("r.next_day").alias("first_next_day")
    )
    in_chat = F.exists("replies", lambda at: (at > F.col("asked")) & (at <= F.col("asked") + _DAY_MILLIS))
    elsewhere = (F.col("last_that_day") > F.col("asked")) | (F.col("first_next_day") <= F.col("asked") + _DAY_MILLIS)
    answered = F.coalesce(in_chat, F.lit(False)) | F.coalesce(elsewhere, F.lit(False))
    checked = questions.join(replies, ["visitorId", "day"], "left").withColumn("answered", answered)
    return checked.groupBy("question_date", "availability").agg(
        F.count(F.lit(1)).alias("questions"), F.count_if("answered").alias("answered"), F.count_if(~F.col("answered")).alias("overdue")
    )
