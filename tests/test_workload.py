"""Agent workload and missing days against plain loops over seconds and days."""

from __future__ import annotations

import collections
import datetime as dt

from parley import jobs
from parley.operators.coverage import missing_ranges
from parley.operators.workload import agent_occupancy
from tests import reply_model as model

DAY = dt.timedelta(days=1)


def second_by_second(rows) -> dict:
    chats = collections.defaultdict(lambda: collections.defaultdict(set))
    for i, r in enumerate(rows):
        if r.agentId is None or r.chat_start_timestamp is None or (r.duration or 0) <= 0:
            continue
        for s in range(r.duration):
            at = r.chat_start_timestamp + dt.timedelta(seconds=s)
            chats[r.agentId, at.date()][at].add(r.id if r.id is not None else i)
    return {
        key: (len(set().union(*seconds.values())), len(seconds), sum(map(len, seconds.values())), max(map(len, seconds.values())))
        for key, seconds in chats.items()
    }


def test_occupancy_second_by_second(spark, odd_dir):
    rows = jobs.enriched_export(spark, odd_dir).select("id", "agentId", "chat_start_timestamp", "duration").where("duration < 20000").collect()
    start = dt.datetime(2024, 1, 1, 23, 59)
    made = [("a", "A", start, 120), ("a", "A", start + dt.timedelta(seconds=60), 90), (None, "A", start, 60), (None, "A", start, 60),
            ("b", "A", start + dt.timedelta(seconds=60), 1), ("c", "A", start, -5), ("a", "A", start + dt.timedelta(hours=3), 5), ("d", None, start, 5)]
    frame = spark.createDataFrame([*map(tuple, rows), *made], "id string, agentId string, chat_start_timestamp timestamp_ntz, duration int")
    got = {(r.agentId, r.day): tuple(r)[2:] for r in agent_occupancy(frame).collect()}
    assert got == second_by_second(frame.collect())


def test_missing_days_one_by_one(spark, odd_dir):
    as_of, first = dt.datetime(2025, 2, 1, 12, tzinfo=dt.timezone.utc), dt.date(2023, 1, 1)
    replies = [r for r in model.load_replies(odd_dir) if r["fetched_at"] <= as_of]
    want = {}
    for app in {r["app_id"] for r in replies}:
        own = [r for r in replies if r["app_id"] == app]
        asked = lambda r: {r["date_from"] + DAY * i for i in range((r["date_to"] - r["date_from"]).days + 1)}
        covered = set().union(*(asked(r) for r in own if model.successful(r)))
        days, begin = [first + DAY * i for i in range(762)], None
        for day in [*days, None]:
            if day is not None and day not in covered:
                begin = begin or day
            elif begin:
                last = (day or days[-1] + DAY) - DAY
                failed = [r["fetched_at"] for r in own if not model.successful(r) and any(begin <= d <= last for d in asked(r))]
                want[app, begin] = (last, (last - begin).days + 1, len(failed), max(failed).timestamp() if failed else None)
                begin = None
    rows = jobs.missing_load_ranges(spark, odd_dir).collect()
    assert {(r.app_id, r.date_from): (r.date_to, r.days, r.failed_requests, r.last_failed_at and r.last_failed_at.timestamp()) for r in rows} == want


def test_ranges_of_several_days(spark):
    d = lambda day: dt.date(2024, 1, day)
    at = dt.datetime(2024, 2, 1)
    rows = [("a", d(3), d(5), at, True), ("a", d(4), d(4), at, True), ("a", d(6), d(6), at, True), ("a", d(8), d(12), at, False), ("b", d(1), d(31), at, True)]
    outcomes = spark.createDataFrame(rows, "app_id string, date_from date, date_to date, fetched_at timestamp, successful boolean")
    got = sorted(tuple(r)[:5] for r in missing_ranges(outcomes, d(1), d(10)).collect())
    assert got == [("a", d(1), d(2), 2, 0), ("a", d(7), d(10), 4, 1)]
