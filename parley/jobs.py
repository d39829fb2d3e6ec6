"""Runnable jobs: each takes a session and the folder holding the landed tables.

A job reads the tables it needs, runs the library's operators and returns a
DataFrame; nothing is collected. Jobs over the chat export use the run instant
``EXPORT_AS_OF`` unless told otherwise.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.runclock import instant_literal
from parley.functions.starttime import start_timestamp
from parley.operators import coverage, enrich, forecast, insights, messages, people, privacy, reports, search, workload
from parley.operators import filters as flt
from parley.plans import accounts, loads, summary, upkeep
from parley.plans.scratch import new_scratch_path
from parley.plans.table import ChatTable, read_location
from parley.schemas import MESSAGE_ROW, PARTITION_COLUMN, RAW_COLUMNS, STORED_CHAT, STORED_COLUMNS
from parley.sources import replies as rp
from parley.sources.files import (
    CHAT_EXPORT,
    REPLY_LOG,
    read_account_replies,
    read_chat_export,
    read_erasure_requests,
    read_load_runs,
    read_replies,
    table_glob,
)
from parley.streaming import chats as sc
from parley.streaming import replies as sr

#: What supervisors look for most.
SEARCHES = ["refund damaged box", "password reset login", "gift card missing", "weekend appointment", "jalapeño"]
EXPORT_AS_OF = "2024-12-01T12:00:00+00:00"


def enriched_export(spark: SparkSession, data_dir: str, as_of=EXPORT_AS_OF) -> DataFrame:
    """Every exported chat with the five derived columns."""
    return enrich.enrich_chats(read_chat_export(spark, data_dir), as_of)


# ---- enrichment and its parts -------------------------------------------------

def enrich_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported chat with run stamps, message count, parsed start and partition date."""
    return enriched_export(spark, data_dir)


def ingestion_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stamps for a run whose clock reads just before midnight."""
    as_of = "2024-12-01T23:59:59.999999+00:00"
    stamped = enrich.ingestion_stamps(read_chat_export(spark, data_dir).select("id"), as_of)
    return stamped.select("id", "ingestion_timestamp", "processing_date")


def message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of messages of every exported chat (NULL array gives NULL)."""
    raw = read_chat_export(spark, data_dir)
    return raw.select("id", enrich.message_count(F.col("messages")).alias("message_count"))


def parse_start_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:


    """Start text of every exported chat read by the strict and the tolerant rule."""
    raw = read_chat_export(spark, data_dir)
    return raw.select(
        "id",
        "startDate",
        start_timestamp(F.col("startDate"), strict=True).alias("strict_start"),
        start_timestamp(F.col("startDate")).alias("start"),
    )


def derive_chat_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed start and partition date of every exported chat."""
    return enriched_export(spark, data_dir).select("id", "chat_start_timestamp", "chat_date")


# ---- filters ---------------------------------------------------------------------

def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats dated from 2024-03-01 to 2024-05-31 inclusive."""
    return flt.filter_date_range(enriched_export(spark, data_dir), "2024-03-01", "2024-05-31")


def busiest_app(chats: DataFrame) -> DataFrame:
    """One-row frame holding the app with the most chats (ties: smallest id)."""
    counts = chats.where(F.col("appId").isNotNull()).groupBy("appId").count()
    return counts.orderBy(F.col("count").desc(), F.col("appId").asc()).limit(1).select("appId")


def filter_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats of the busiest app; the app is found by Spark and joined, not collected."""
    chats = enriched_export(spark, data_dir)
    return chats.join(busiest_app(chats), "appId", "left_semi").select(*chats.columns)


def filter_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats of one visitor id (a lobby kiosk), compared exactly."""
    return flt.filter_visitor(enriched_export(spark, data_dir), "v_7c1e0a9d52b34f68e1a0c3d2")


def filter_recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats from seven days before the run date onward."""
    return flt.filter_recent_days(enriched_export(spark, data_dir), EXPORT_AS_OF)


# ---- messages --------------------------------------------------------------------

def explode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message with its chat's ids, date and start."""
    return messages.explode_messages(enriched_export(spark, data_dir))


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11-column flattened message table of the export."""
    return messages.normalize_messages(enriched_export(spark, data_dir), EXPORT_AS_OF)


def message_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's epoch milliseconds as UTC second text and as an instant."""
    return messages.message_time(read_chat_export(spark, data_dir))


def local_clock_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New York weekday, hour, minute and wall-clock time of each timed message."""
    return messages.local_clock_parts(read_chat_export(spark, data_dir))


def message_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staffed-hours class of the moment each timed message was sent."""
    return messages.message_availability(read_chat_export(spark, data_dir))


# ---- availability ----------------------------------------------------------------

def availability_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staffed-hours class of each chat's local start."""
    return reports.availability_class(enriched_export(spark, data_dir))


def contact_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact route the site offers for each chat's availability."""
    return reports.contact_route(enriched_export(spark, data_dir))


def chats_by_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily chats, messages and unanswered chats per staffed-hours class."""
    return reports.chats_by_availability(enriched_export(spark, data_dir))


# ---- reports ---------------------------------------------------------------------

def daily_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily chats, messages and unique visitors of the last seven days, newest first."""
    return reports.daily_activity_report(enriched_export(spark, data_dir), EXPORT_AS_OF)


def report_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily chats, messages and unique visitors over every dated day, newest first."""
    return reports.report_newest_first(enriched_export(spark, data_dir))


def daily_chat_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats per day; undated chats form one row."""
    return reports.daily_chat_count(enriched_export(spark, data_dir))


def daily_message_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per day, skipping unknown counts."""
    return reports.daily_message_total(enriched_export(spark, data_dir))


def daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors per day."""
    return reports.daily_unique_visitors(enriched_export(spark, data_dir))


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per day from a fixed-size sketch."""
    return reports.approx_daily_unique_visitors(enriched_export(spark, data_dir))


def daily_report_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily chats, messages and unique visitors per app."""
    return reports.daily_report_by_app(enriched_export(spark, data_dir))


def agent_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats, messages and agent-sent messages per agent and day."""
    return reports.agent_daily_activity(enriched_export(spark, data_dir))


def top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten visitors with the most chats, with first and last day."""
    return reports.top_visitors(enriched_export(spark, data_dir))


def duplicate_chat_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat ids exported more than once, with copies and distinct versions."""
    return reports.duplicate_chat_ids(read_chat_export(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat rows, message rows, dated and undated rows of the enriched export."""
    return reports.row_counts(enriched_export(spark, data_dir))


def chat_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, visitor, agent, duration and message count of every chat."""
    return reports.chat_batch_summary(enriched_export(spark, data_dir))


# ---- landed replies ----------------------------------------------------------------

SCAN_FROM = dt.date(2024, 12, 1)
SCAN_TO = dt.date(2025, 1, 31)


def _parsed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed replies with their envelope fields, success flag and failure kind."""
    return rp.parse_replies(read_replies(spark, data_dir))


def envelope_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat elements of every successful reply as JSON text, with their position."""
    return rp.envelope_unwrap(_parsed_replies(spark, data_dir))


def fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One error row per failed landed reply."""
    return rp.fetch_errors(_parsed_replies(spark, data_dir))


def typed_chat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat records of successful replies that fit the 17-field schema, typed."""
    checked = rp.check_records(rp.records(_parsed_replies(spark, data_dir)))
    return rp.typed_records(checked, "response_id", "chat_index")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat records that do not fit the schema, with the first bad field."""
    checked = rp.check_records(rp.records(_parsed_replies(spark, data_dir)))
    return rp.rejected_records(checked).drop("reason")


def unknown_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys outside the 17 chat fields, with how many records hold each."""
    return rp.unknown_record_keys(rp.records(_parsed_replies(spark, data_dir)))


def newest_successful_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest successful reply per app and requested day, with attempts and chat count."""
    return rp.newest_successful_reply(_parsed_replies(spark, data_dir))


def chat_api_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed chats of each request's newest successful reply for December 2024 and January 2025."""
    batch = rp.scan_chats(read_replies(spark, data_dir), SCAN_FROM, SCAN_TO)
    return batch.chats.select(*RAW_COLUMNS)


def quarantine_stray_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats of chosen replies that are undated or dated outside the requested day."""
    batch = rp.scan_chats(read_replies(spark, data_dir), SCAN_FROM, SCAN_TO)
    return rp.stray_chats(rp.enrich_batch(batch.chats, EXPORT_AS_OF))


def empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats of successful replies with no chats, plus failed replies: always empty."""


    parsed = _parsed_replies(spark, data_dir)
    hollow = parsed.where(~F.col("successful") | (rp.chat_array_size(parsed) == 0))
    checked = rp.check_records(rp.records(hollow))
    chats = rp.typed_records(checked)
    return enrich.enrich_chats(chats, EXPORT_AS_OF).select(*STORED_COLUMNS)


# ---- the chat table ---------------------------------------------------------------

TABLE_DATABASE = "parley"
LOAD_AS_OF = "2025-02-01T12:00:00+00:00"
MANUAL_AS_OF = "2025-03-01T12:00:00+00:00"


def new_table(spark: SparkSession, purpose: str, schema=None, partitioned: bool = True, located: bool = True):
    """A fresh chat table, unique to this run: in the scratch space, or in the SQL warehouse unless ``located``."""
    name = f"{TABLE_DATABASE}.{purpose}_{uuid.uuid4().hex[:12]}"
    return ChatTable(
        spark,
        name,
        location=new_scratch_path(spark, f"table-{purpose}") if located else None,
        schema=schema or STORED_CHAT,
        partition_column=PARTITION_COLUMN if partitioned else None,
    )


def _stored(df: DataFrame) -> DataFrame:
    """The 22 stored columns in table order."""
    return df.select(*STORED_COLUMNS)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched chats to a new partitioned table and read them back by location only."""
    table = new_table(spark, "scan")
    table.create()
    table.append(enriched_export(spark, data_dir))
    return read_location(spark.newSession(), table.location)


def create_chat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, append, create again (a no-op), read back."""
    table = new_table(spark, "create")
    table.create()
    table.append(enriched_export(spark, data_dir))
    table.create()
    return _stored(table.read())


def save_create_or_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the first half-year (creating the table), append the rest, then overwrite with the first half."""
    chats = enriched_export(spark, data_dir)
    in_first_half = F.col("chat_date").between(F.lit("2024-01-01").cast("date"), F.lit("2024-06-30").cast("date"))
    first_half = chats.where(in_first_half)
    rest = chats.where(~in_first_half | F.col("chat_date").isNull())
    table = new_table(spark, "save")
    table.save(first_half, "append")
    table.save(rest, "append")
    table.save(first_half, "overwrite")
    return _stored(table.read())


def append_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the same enriched batch twice; repeats stay."""
    table = new_table(spark, "append")
    table.create()
    batch = enriched_export(spark, data_dir)
    table.append(batch)
    table.append(batch)
    return _stored(table.read())


def overwrite_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """A message table overwritten, schema included, by the batch summary."""
    chats = enriched_export(spark, data_dir)
    table = new_table(spark, "overwrite", partitioned=False)
    table.overwrite_with_schema(messages.normalize_messages(chats, EXPORT_AS_OF))
    table.overwrite_with_schema(reports.chat_batch_summary(chats))
    return table.read()


def delete_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 2024-06-14 and read what is left from the table's folder."""
    table = new_table(spark, "delete_day")
    table.create()
    table.append(enriched_export(spark, data_dir))
    table.delete_day(dt.date(2024, 6, 14))
    return read_location(spark.newSession(), table.location)


def delete_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove March 2024 and read what is left from the table's folder."""
    table = new_table(spark, "delete_range")
    table.create()
    table.append(enriched_export(spark, data_dir))
    table.delete_range(dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    return read_location(spark.newSession(), table.location)


def backfill_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated export chats stored in a new table; undated ones kept apart."""
    table = new_table(spark, "backfill")
    stored, _rejects = loads.backfill_export(table, read_chat_export(spark, data_dir), EXPORT_AS_OF)
    return _stored(stored)


# ---- loads from landed replies ----------------------------------------------------------

def _load(spark: SparkSession, data_dir: str, mode: str, as_of: str, table=None, **kw):
    """Run one load of ``mode`` into ``table`` (a new one when omitted)."""
    table = table or new_table(spark, f"load_{mode}")
    result = loads.load_replies(table, read_replies(spark, data_dir), mode, as_of, **kw)
    return table, result


def load_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full load into an empty table, as of 2025-02-01 12:00 UTC."""
    table, _ = _load(spark, data_dir, "full", LOAD_AS_OF)
    return _stored(table.read())


def load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incremental runs at noon UTC from 2024-12-02 to 2025-02-01, the last one twice."""
    table = new_table(spark, "load_incremental")
    replies = rp.stored_by_day(read_replies(spark, data_dir), new_scratch_path(spark, "replies"))
    day = dt.date(2024, 12, 2)
    runs = []
    while day <= dt.date(2025, 2, 1):
        runs.append(day)
        day += dt.timedelta(days=1)
    runs.append(runs[-1])
    for run_day in runs:
        as_of = dt.datetime(run_day.year, run_day.month, run_day.day, 12, tzinfo=dt.timezone.utc)
        loads.load_replies(table, replies, "incremental", as_of)
    return _stored(table.read())


def load_manual_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same manual pull run twice: chats appended twice, message table holding one batch."""
    messages_table = new_table(spark, "manual_messages", partitioned=False)
    table = new_table(spark, "load_manual")
    kw = dict(date_from=SCAN_FROM, date_to=SCAN_TO, message_table=messages_table)
    _load(spark, data_dir, "manual", MANUAL_AS_OF, table=table, **kw)
    _load(spark, data_dir, "manual", MANUAL_AS_OF, table=table, **kw)
    return _stored(table.read())


def replay_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged load applied in start order to one table."""
    table = new_table(spark, "replay")
    table.create()
    loads.replay_runs(table, read_load_runs(spark, data_dir), read_replies(spark, data_dir))
    return _stored(table.read())


def missing_load_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of a full load's window that still have to be pulled, per app and range."""
    replies = read_replies(spark, data_dir).where(F.col("fetched_at") <= instant_literal(LOAD_AS_OF))
    outcomes = rp.outcomes(rp.parse_replies(replies), "date_to")
    return coverage.missing_ranges(outcomes, *loads.load_window("full", LOAD_AS_OF))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent daily activity next to the row count of a fully loaded table."""
    table, _ = _load(spark, data_dir, "full", LOAD_AS_OF)
    return loads.quality_summary(table, LOAD_AS_OF)


def load_window_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days each logged load fetches."""
    return loads.window_days(read_load_runs(spark, data_dir))


# ---- streams ------------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Fresh output and checkpoint folders for one stream."""
    base = new_scratch_path(spark, f"stream-{purpose}")
    return f"{base}/output", f"{base}/checkpoint"


def stream_availability_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message labels over the export read as a stream; run twice to show the restart."""
    output, checkpoint = _stream_paths(spark, "labels")
    for _ in range(2):
        sc.label_messages(sc.read_chat_stream(spark, table_glob(data_dir, CHAT_EXPORT)), output, checkpoint)
    return spark.read.parquet(output)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily counts over the export read as a stream; run twice to show the restart."""
    output, checkpoint = _stream_paths(spark, "daily-counts")
    for _ in range(2):
        sc.count_daily(sc.read_chat_stream(spark, table_glob(data_dir, CHAT_EXPORT)), EXPORT_AS_OF, output, checkpoint)
    return spark.read.parquet(output)


def stream_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rows of failed replies read as a stream; run twice to show the restart."""
    output, checkpoint = _stream_paths(spark, "fetch-errors")
    for _ in range(2):
        sr.stream_errors(sr.read_reply_stream(spark, table_glob(data_dir, REPLY_LOG)), output, checkpoint)
    return spark.read.parquet(output)


def _ingest_stream(spark: SparkSession, data_dir: str, with_messages: bool):
    """Stream every landed reply into a new chat table (and message table), twice."""
    table = new_table(spark, "stream_ingest")
    messages = new_table(spark, "stream_messages", schema=MESSAGE_ROW) if with_messages else None
    base = new_scratch_path(spark, "stream-ingest")
    for _ in range(2):
        stream = sr.read_reply_stream(spark, table_glob(data_dir, REPLY_LOG))
        sr.ingest_replies(stream, table, f"{base}/state", f"{base}/checkpoint", messages)
    return table, messages


def stream_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat table kept by the reply stream."""
    table, _ = _ingest_stream(spark, data_dir, with_messages=False)
    return _stored(table.read())


def stream_message_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table kept by the reply stream."""
    _, messages = _ingest_stream(spark, data_dir, with_messages=True)
    return messages.read().select(*MESSAGE_ROW.names)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily activity report as the reply stream keeps it, without reading the chats."""
    table = new_table(spark, "stream_summary")
    base = new_scratch_path(spark, "stream-summary")
    for _ in range(2):
        stream = sr.read_reply_stream(spark, table_glob(data_dir, REPLY_LOG))
        sr.ingest_replies(stream, table, f"{base}/state", f"{base}/checkpoint", summary=True)
    return summary.summary_table(table).read().select("chat_date", "chat_count", "total_messages", "unique_visitors", "refreshed_at")


def trailing_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors of the last 7, 30 and 90 days for every day, from one stored sketch per day."""
    stored = new_scratch_path(spark, "daily-visitors")
    summary.summarise(enriched_export(spark, data_dir)).write.parquet(stored)
    return summary.trailing_visitors(spark.read.parquet(stored))


# ---- insights ---------------------------------------------------------------------------

def first_reply_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waiting time to the first agent message per agent and day."""
    return insights.first_reply_seconds(enriched_export(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chats, messages and unanswered chats per local weekday and hour."""
    return insights.hourly_demand(enriched_export(spark, data_dir))


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors with chats on two or more days of a month."""
    return insights.returning_visitors(enriched_export(spark, data_dir))


def reply_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after each requested day its first successful reply landed."""
    return rp.landing_lag(_parsed_replies(spark, data_dir))


def agent_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many chats each agent handles at once and how long they are busy, per day."""
    return workload.agent_occupancy(enriched_export(spark, data_dir))


def availability_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every local minute of each day with chats, its status and chats started in it."""
    return insights.availability_timeline(enriched_export(spark, data_dir))


def unanswered_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of chats and number of visitors that no agent answered, per day and staffed-hours class."""
    return insights.unanswered_rate(enriched_export(spark, data_dir))


def drop_legacy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the old message table next to the chat table, twice; the chats stay as they are."""
    chats = enriched_export(spark, data_dir)
    table, legacy = new_table(spark, "chats"), new_table(spark, "old_messages", partitioned=False, located=False)
    table.create()
    table.append(chats)
    legacy.overwrite_with_schema(messages.normalize_messages(chats, EXPORT_AS_OF).select(*MESSAGE_ROW.names))
    legacy.drop()
    legacy.drop()
    return table.read().agg(F.count(F.lit(1)).alias("chat_rows")).select(F.lit(legacy.exists()).alias("message_table_exists"), "chat_rows")


def offline_reply_promise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions asked outside staffed hours, and how many were answered within a day."""
    return insights.offline_reply_promise(read_chat_export(spark, data_dir))


# ---- single chats and whole accounts -------------------------------------------------------

def deduplicate_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored export with each chat once, in its longest version."""
    table = new_table(spark, "deduplicate")
    table.create()
    table.append(enriched_export(spark, data_dir))
    upkeep.deduplicate(table)
    return _stored(table.read())


def erase_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored export without the chats of visitors who asked for deletion."""
    table, said = new_table(spark, "erase"), new_table(spark, "erase_messages", schema=MESSAGE_ROW)
    table.create()
    table.append(enriched_export(spark, data_dir))
    said.create()
    said.append(messages.normalize_messages(table.read(), EXPORT_AS_OF), by_day=True)
    upkeep.erase_visitors(table, read_erasure_requests(spark, data_dir), said, EXPORT_AS_OF)
    return _stored(table.read())


def pull_account_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat table after all replies to account-wide requests have landed and been loaded."""
    table = new_table(spark, "accounts")
    accounts.land_and_load(table, read_account_replies(spark, data_dir), new_scratch_path(spark, "landing"))
    return _stored(table.read())


def forecast_daily_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's expected chats per day for the four weeks up to the end of November 2024."""
    return forecast.forecast_daily_chats(enriched_export(spark, data_dir), dt.date(2024, 11, 2))


def unify_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people behind the export's visitor ids, emails and phones, with their chats."""
    return people.unify_visitors(enriched_export(spark, data_dir))[0]


def shareable_chats(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """The exported chats without personal data; keys of this run alone unless given a ``secret``."""
    return privacy.shareable_chats(read_chat_export(spark, data_dir), secret or secrets.token_bytes(32))


def search_transcripts(spark: SparkSession, data_dir: str, queries: list[str] = SEARCHES) -> DataFrame:
    """The ten exported chats that best match each query."""
    return search.search_transcripts(read_chat_export(spark, data_dir), queries)


def redact_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the account-wide replies with card and account numbers masked."""
    replies = read_account_replies(spark, data_dir).withColumn("app_id", F.lit(None).cast("string"))
    checked = rp.check_records(rp.records(rp.parse_replies(replies)))
    return privacy.redact_transcripts(rp.typed_records(checked, "response_id", "chat_index"))
