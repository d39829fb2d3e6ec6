"""Pull every app of an account for a range of days: fetch, land and load in one call.

A full or incremental reply replaces what earlier replies of its account stored on the
days of its range; a manual one only adds. Which rows outlive all later replies follows
from the newest replacing reply of each account and day, so any number of replies is
applied in one pass, whatever order they are read in. Stored rows tell which reply they
came from, and a small table lists the replies applied so far. So new replies change
only the days they touch, rows of other accounts stay, and applying the same replies
again, say after a stop, gives the same table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.functions.clock import utc_clock
from parley.functions.runclock import on_days
from parley.plans import issues
from parley.plans.loads import load_window
from parley.plans.scratch import new_scratch_path, remove_own_path
from parley.plans.table import ChatTable
from parley.schemas import ACCOUNT_REPLIES
from parley.sources import replies as rp
from parley.sources.chat_api import fetch_account_ranges

APPLIED_REPLY = (
    T.StructType()
    .add("response_id", "long")
    .add("account_id", "string")
    .add("replaces", "boolean")
    .add("date_from", "date")
    .add("date_to", "date")
    .add("fetched_at", "timestamp")
)


def applied_replies(chats: ChatTable) -> ChatTable:
    """The table of account replies that a chat table already holds: one small row per reply."""
    location = f"{chats.location.rstrip('/')}_replies" if chats.location else None
    return ChatTable(chats.spark, f"{chats.name}_replies", location, APPLIED_REPLY, partition_column=None)


def _newest_replacing(replies: DataFrame) -> DataFrame:
    """Per account and day, when the newest reply that replaces that day landed."""
    applied = F.struct("fetched_at", "response_id").alias("applied")
    days = F.explode(F.sequence("date_from", "date_to")).alias("chat_date")
    covered = replies.where("replaces and date_from <= date_to").select("account_id", applied, days)
    return covered.groupBy("account_id", "chat_date").agg(F.max("applied").alias("replaced"))


def load_account_ranges(table: ChatTable, replies: DataFrame) -> ChatTable:
    """Apply ``replies`` to ``table`` as if each had been loaded when it landed; the issues table.

    Failed replies and those without an accepted chat change nothing. Chats that a
    replacing reply holds outside its range, or undated, are strays; manual replies
    store theirs. Rows are stamped with their reply's ``fetched_at``.
    """
    spark = replies.sparkSession
    table.create()
    table.add_provenance()
    ledger, kept = applied_replies(table), issues.issues_table(table)
    ledger.create()
    kept.create()
    stage = new_scratch_path(spark, "account-ranges")
    # The request names no app.
    parsed = rp.parse_replies(replies.withColumn("app_id", F.lit(None).cast("string")))
    about = parsed.select(
        "response_id", "app_id", "date_from", "date_to", "fetched_at", "successful", "error_kind", "error_message",
        "account_id", (F.col("mode") != "manual").alias("replaces"),
    )
    try:
        about.write.parquet(f"{stage}/replies")
        about = spark.read.parquet(f"{stage}/replies")
        records = rp.enriched_records(parsed, about.where("successful"), "1970-01-01")
        records.write.parquet(f"{stage}/records")
        records = spark.read.schema(records.schema).parquet(f"{stage}/records")

        accepted = records.where(F.col("reason").isNull())
        effective = about.join(accepted.select("response_id").distinct(), "response_id", "left_semi").select(*APPLIED_REPLY.names)
        effective.write.parquet(f"{stage}/effective")
        effective = spark.read.parquet(f"{stage}/effective")
        newest = _newest_replacing(ledger.read().unionByName(effective))
        of_reply = effective.withColumn("applied", F.struct("fetched_at", "response_id"))
        chats = accepted.join(of_reply, "response_id")
        in_range = F.coalesce(F.col("chat_date").between(F.col("date_from"), F.col("date_to")), F.lit(False))
        last = chats.where(~F.col("replaces") | in_range).join(newest, ["account_id", "chat_date"], "left")
        stamps = {"ingestion_timestamp": F.col("fetched_at"), "processing_date": F.to_date(utc_clock(F.col("fetched_at")))}
        fresh = rp.table_rows(last.where(F.col("replaced").isNull() | (F.col("applied") >= F.col("replaced"))).withColumns(stamps))
        _replace_stale(table, fresh, newest, effective)

        misfits = records.where(F.col("reason").isNotNull()).withColumn("chat_id", F.col("misfit_id")).drop("chat_date")
        strays = rp.stray_chats(chats.where(F.col("replaces") & ~in_range))
        found = issues.collect_issues(rp.fetch_errors(about), misfits, strays)
        days = [r[0] for r in about.select("date_from").distinct().collect()]
        earlier = kept.read().where(on_days(F.col("request_day"), days)).join(about.select("response_id"), "response_id", "left_anti")
        kept.replace_days(earlier.unionByName(found).select(*kept.columns()), days)
        # Last, so that a load that stopped before is done again.
        ledger.append(effective.join(ledger.read().select("response_id"), "response_id", "left_anti"))
        return kept
    finally:
        remove_own_path(spark, stage)


def _replace_stale(table: ChatTable, fresh: DataFrame, newest: DataFrame, effective: DataFrame) -> None:
    """Store ``fresh`` rows; stored ones go where a newer reply replaced them or is applied again."""
    applied = F.struct(F.col("ingestion_timestamp").alias("fetched_at"), F.col("request_response_id").alias("response_id"))
    rows = table.read(provenance=True)
    of_accounts = rows.where(F.col("request_account_id").isNotNull())
    held = of_accounts.groupBy("request_account_id", "chat_date", "request_response_id", "ingestion_timestamp").agg(F.count(F.lit(1)).alias("chats"))
    ends = held.join(newest.withColumnRenamed("account_id", "request_account_id"), ["request_account_id", "chat_date"], "left")
    again = effective.select(F.col("response_id").alias("request_response_id"), F.lit(True).alias("again"))
    stale = ends.join(again, "request_response_id", "left").where(F.col("again") | (applied < F.col("replaced")))
    # One row per reply and day that goes: what each day loses, and the days to rebuild.
    found = new_scratch_path(table.spark, "stale-replies")
    stale.select("chat_date", "request_response_id").write.parquet(found)
    try:
        stale = table.spark.read.parquet(found)
        days = [r[0] for r in stale.select("chat_date").distinct().collect()]
        if not days:
            table.append(fresh)
            return
        day = F.col("chat_date")
        gone = (rows["request_response_id"] == stale["request_response_id"]) & rows["chat_date"].eqNullSafe(stale["chat_date"])
        kept = rows.where(on_days(day, days)).join(stale, gone, "left_anti")
        fresh_days = [r[0] for r in fresh.select("chat_date").distinct().collect()]
        others = [d for d in fresh_days if d not in set(days)]
        kept = kept.unionByName(rows.where(on_days(day, others))) if others else kept
        columns = table.columns()
        table.replace_days(kept.select(*columns).unionByName(fresh.select(*columns)), days + others)
    finally:
        remove_own_path(table.spark, found)


def land_and_load(table: ChatTable, replies: DataFrame, landing_path: str) -> DataFrame:
    """Write ``replies`` below ``landing_path``, then load what landed; the landed replies.

    Reading a reply from the endpoint happens once, when it lands. If the load stops,
    :func:`load_account_ranges` over the landing folder completes it.
    """
    landed = f"{landing_path.rstrip('/')}/pull={uuid.uuid4().hex}"
    replies.select(*ACCOUNT_REPLIES.names).write.parquet(landed)
    landed_replies = replies.sparkSession.read.schema(ACCOUNT_REPLIES).parquet(landed)
    load_account_ranges(table, landed_replies)
    return landed_replies


def pull_accounts(
    table: ChatTable,
    landing_path: str,
    account_ids: list[str],
    mode: str,
    as_of: dt.datetime | str,
    *,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    zone: str | None = None,
    **options,
) -> DataFrame | None:
    """Fetch a load's days for whole accounts, land the replies and load them, in one call.

    ``options`` go to :func:`parley.sources.chat_api.fetch_account_ranges`, such as
    ``simultaneous_requests`` and ``days_per_request``. None when the load has no days.
    """
    window = load_window(mode, as_of, zone, date_from, date_to)
    if window is None:
        return None
    fetched = fetch_account_ranges(table.spark, account_ids, *window, mode=mode, time_zone=zone, **options)
    return land_and_load(table, fetched, landing_path)
