"""The stored daily summary equals the report after every load; visitor sketches against exact counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parley import jobs
from parley.operators.reports import report_newest_first
from parley.plans.summary import summary_table
from tests import reply_model as model
from tests.test_tables import  at, start

COUNTS = ["chat_date", "chat_count", "total_messages", "unique_visitors"]


def assert_up_to_date(table):
    report = report_newest_first(table.read())
    kept = summary_table(table).read().orderBy(F.desc("chat_date")).select(*COUNTS)
    assert [tuple(r) for r in kept.collect()] == [tuple(r) for r in report.select(*COUNTS).collect()]


def test_streamed_summary_equals_the_model(spark, odd_dir):
    replies = model.load_replies(odd_dir)
    newest: dict = {}
    for r in replies:
        if r["date_from"] == r["date_to"] and model.successful(r):
            newest[r["date_from"]] = max(newest.get(r["date_from"], r["fetched_at"]), r["fetched_at"])
    days: dict = {}
    for (_, day), chats in model.full_load(replies, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)).items():
        days.setdefault(day, []).extend(chats)
    sizes = lambda chats: [len(c["messages"]) for c in chats if c["messages"] is not None]
    want = {
        day: (len(chats), sum(sizes(chats)) if sizes(chats) else None, len({c["visitorId"] for c in chats} - {None}), newest[day].timestamp())
        for day, chats in days.items() if chats
    }
    got = {r.chat_date: (r.chat_count, r.total_messages, r.unique_visitors, r.refreshed_at.timestamp()) for r in jobs.refresh_daily_summary(spark, odd_dir).collect()}
    assert got == want


def test_trailing_visitors_are_close(spark, mid_dir):
    seen: dict = {}
    for r in jobs.enriched_export(spark, mid_dir).select("chat_date", "visitorId").where("chat_date is not null").collect():
        seen.setdefault(r.chat_date, set()).add(r.visitorId)
    rows = jobs.trailing_unique_visitors(spark, mid_dir).collect()
    assert {r.chat_date for r in rows} == set(seen)
    for r in rows:
        for n in (7, 30, 90):
            exact = len(set().union(*(seen.get(r.chat_date - dt.timedelta(days=i), set()) for i in range(n))) - {None})
            assert abs(r[f"visitors_{n}d"] - exact) <= (2 if exact < 40 else 0.05 * exact)
