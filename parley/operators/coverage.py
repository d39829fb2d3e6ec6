"""Days that no pull has covered yet, as ranges to request again.

A successful reply covers its app's days even if it holds no chats; a later failure
doesn't uncover them. Covered days are merged into stretches first, so the work grows
with the replies and not with the days of the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.runclock import date_literal


def missing_ranges(outcomes: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per app, the unbroken ranges of days from ``first`` to ``last`` without a successful reply.

    ``outcomes`` has ``app_id``, ``date_from``, ``date_to``, ``fetched_at`` and
    ``successful``. Every app with a reply, failed or not, is looked at.
    ``failed_requests`` counts the failed replies that asked for any day of the range.
    """
    low, high = date_literal(first), date_literal(last)
    asked = outcomes.where("date_from <= date_to").select(
        "app_id", "successful", "fetched_at", F.greatest("date_from", low).alias("date_from"), F.least("date_to", high).alias("date_to")
    ).where("date_from <= date_to")
    covered = asked.where("successful").select("app_id", "date_from", "date_to").distinct()
    # A day before the window and one after it stand for its ends.
    ends = F.explode(F.array(F.date_sub(low, 1), F.date_add(high, 1))).alias("date_from")
    marks = outcomes.select("app_id").distinct().select("app_id", ends).withColumn("date_to", F.col("date_from"))
    in_order = Window.partitionBy("app_id").orderBy("date_from", "date_to")
    reached = F.max("date_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gaps = covered.unionByName(marks).withColumn("reached", reached).where(F.col("date_from") > F.date_add("reached", 1))
    gaps = gaps.select("app_id", F.date_add("reached", 1).alias("gap_from"), F.date_sub("date_from", 1).alias("gap_to"))
    failed = asked.where("not successful").groupBy("app_id", "date_from", "date_to").agg(
        F.count(F.lit(1)).alias("requests"), F.max("fetched_at").alias("failed_at")
    )
    touches = gaps["app_id"].eqNullSafe(failed["app_id"]) & (failed["date_from"] <= gaps["gap_to"]) & (failed["date_to"] >= gaps["gap_from"])
    per_gap = gaps.join(failed, touches, "left").groupBy(gaps["app_id"], "gap_from", "gap_to")
    found = per_gap.agg(F.coalesce(F.sum("requests"), F.lit(0)).alias("failed_requests"), F.max("failed_at").alias("last_failed_at"))
    days = F.date_diff("gap_to", "gap_from").cast("long") + 1
    return found.select(
        "app_id", F.col("gap_from").alias("date_from"), F.col("gap_to").alias("date_to"), days.alias("days"), "failed_requests", "last_failed_at"
    )
