"""Insight queries against plain-Python statements of the same rules."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq

from parley import jobs
from parley.operators import insights
from tests.test_starttime import brute_force


def _export(data_dir):
    rows = pq.read_table(f"{data_dir}/chat_records.parquet").to_pylist()
    for r in rows:
        start = brute_force(r["startDate"], strict=False)
        r["start"], r["day"] = start, (start.date() if start else None)
    return rows


def _first_reply(messages):
    if not messages:
        return None
    plausible = [m for m in messages if m["timestamp"] is not None and m["timestamp"] >= 100_000_000_000]
    visitor = [m["timestamp"] for m in plausible if m["type"] == "visitor"]
    if not visitor:
        return None
    first = min(visitor)
    agent = [m["timestamp"] for m in plausible if m["type"] == "agent" and m["timestamp"] >= first]
    return (min(agent) - first) / 1000.0 if agent else None


def test_first_reply_counts_and_means(spark, odd_dir):
    groups = collections.defaultdict(list)
    for r in _export(odd_dir):
        if r["day"] is not None:
            groups[(r["agentId"], r["day"])].append(_first_reply(r["messages"]))
    got = {(r["agentId"], r["chat_date"]): r for r in jobs.first_reply_seconds(spark, odd_dir).collect()}
    assert got.keys() == groups.keys()
    for key, waits in groups.items():
        timed = [w for w in waits if w is not None]
        row = got[key]
        assert row["chats"] == len(waits) and row["replied_chats"] == len(timed)
        if timed:
            assert abs(row["mean_seconds"] - sum(timed) / len(timed)) < 1e-6
            assert min(timed) <= row["median_seconds"] <= max(timed)
        else:
            assert row["mean_seconds"] is None


def test_hourly_demand(spark, odd_dir):
    want = collections.Counter()
    for r in _export(odd_dir):
        if r["start"] is not None:
            want[((r["start"].isoweekday() % 7), r["start"].hour)] += 1
    got = collections.Counter()
    for r in jobs.hourly_demand(spark, odd_dir).collect():
        got[(r["weekday"], r["hour"])] += r["chats"]
        assert r["availability"] in ("online", "after_hours", "weekend")
    assert got == want


def test_returning_visitors(spark, odd_dir):
    days = collections.defaultdict(set)
    for r in _export(odd_dir):
        if r["day"] is not None and r["visitorId"] is not None:
            days[(r["day"].replace(day=1), r["visitorId"])].add(r["day"])
    want = {k: len(v) for k, v in days.items() if len(v) >= 2}
    got = {(r["month"], r["visitorId"]): r["active_days"] for r in jobs.returning_visitors(spark, odd_dir).collect()}
    assert got == want


def test_seconds_valued_stamps_are_left_out(spark):
    # Made-up chats: only message types and timestamps matter here.
    rows = [("c1", [("visitor", 1_700_000_000_000), ("agent", 1_700_000_030_000)]),
            ("c2", [("visitor", 1_700_000_000), ("agent", 1_700_000_030)]),
            ("c3", [("agent", 1_700_000_000_000), ("visitor", 1_700_000_005_000)])]
    df = spark.createDataFrame(
        [(cid, [{"type": t, "nickname": None, "timestamp": ts, "body": None} for t, ts in msgs]) for cid, msgs in rows],
        "id string, messages array<struct<type:string,nickname:string,timestamp:bigint,body:string>>",
    )
    got = {r["id"]: r["first_reply_seconds"] for r in insights.with_first_reply(df).collect()}
    assert got == {"c1": 30.0, "c2": None, "c3": None}


def test_availability_timeline(spark, odd_dir):
    rows = _export(odd_dir)
    started = collections.Counter(r["start"].replace(second=0) for r in rows if r["start"] is not None)
    found = jobs.availability_timeline(spark, odd_dir).collect()
    assert len({r["utc_minute"] for r in found}) == len(found)
    assert sum(r["chats_started"] for r in found) == sum(started.values())
    for r in found[:5000]:
        minute = r["minute"]
        staffed = "online" if 9 <= minute.hour < 17 else "after_hours"
        assert r["availability"] == ("weekend" if minute.isoweekday() in (6, 7) else staffed)


def test_timeline_of_days_on_which_clocks_change(spark):
    starts = ["2024-03-10 03:30:10", "2024-11-03 01:30:00", "2024-11-04 12:00:00"]
    chats = spark.createDataFrame([(s,) for s in starts], "s string").selectExpr(
        "cast(s as timestamp_ntz) as chat_start_timestamp", "to_date(s) as chat_date"
    )
    found = insights.availability_timeline(chats).collect()
    assert collections.Counter(str(r["minute"].date()) for r in found) == {"2024-03-10": 1380, "2024-11-03": 1500, "2024-11-04": 1440}
    assert sorted(str(r["minute"])[:16] for r in found if r["chats_started"]) == [s[:16] for s in starts]


def test_unanswered_rate(spark):
    rows = [("v1", None), ("v1", "a"), ("v2", None), ("v2", None), (None, None)]
    chats = spark.createDataFrame(rows, "visitorId string, agentId string").selectExpr(
        "*", "timestamp_ntz'2024-01-02 10:00:00' as chat_start_timestamp", "date'2024-01-02' as chat_date"
    )
    (row,) = insights.unanswered_rate(chats).collect()
    assert tuple(row)[1:] == ("online", 5, 4, 0.8, 2, 1)
