"""Chat-export queries compared with independent DuckDB statements.

Run on the mid-size tables and on the odd copy (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import pytest

from parley import jobs
from parley.operators import reports_sql as sql
from tests.conftest import duck, sorted_rows, spark_rows

CASES = [
    ("parse_start_timestamp", jobs.parse_start_timestamp, sql.PARSE_START_TIMESTAMP),
    ("derive_chat_date", jobs.derive_chat_date, sql.DERIVE_CHAT_DATE),
    ("message_count", jobs.message_count, sql.MESSAGE_COUNT),
    ("daily_activity_report", jobs.daily_activity_report, sql.DAILY_ACTIVITY_REPORT),
    ("report_newest_first", jobs.report_newest_first, sql.REPORT_NEWEST_FIRST),
    ("daily_chat_count", jobs.daily_chat_count, sql.DAILY_CHAT_COUNT),
    ("daily_message_total", jobs.daily_message_total, sql.DAILY_MESSAGE_TOTAL),
    ("daily_unique_visitors", jobs.daily_unique_visitors, sql.DAILY_UNIQUE_VISITORS),
    ("daily_report_by_app", jobs.daily_report_by_app, sql.DAILY_REPORT_BY_APP),
    ("agent_daily_activity", jobs.agent_daily_activity, sql.AGENT_DAILY_ACTIVITY),
    ("availability_class", jobs.availability_class, sql.AVAILABILITY_CLASS),
    ("contact_route", jobs.contact_route, sql.CONTACT_ROUTE),
    ("chats_by_availability", jobs.chats_by_availability, sql.CHATS_BY_AVAILABILITY),
    ("top_visitors", jobs.top_visitors, sql.TOP_VISITORS),
    ("row_counts", jobs.row_counts, sql.ROW_COUNTS),
    ("chat_batch_summary", jobs.chat_batch_summary, sql.CHAT_BATCH_SUMMARY),
]

ORDERED = {"daily_activity_report", "report_newest_first", "top_visitors"}


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, which, name, job, statement):
    data_dir = request.getfixturevalue(which)
    got = spark_rows(job(spark, data_dir))
    want = [tuple(r) for r in duck(data_dir, "chat_records").execute(statement).fetchall()]
    if name in ORDERED:
        assert got == want
    else:
        assert sorted_rows(got) == sorted_rows(want)


def test_report_is_newest_first_and_bounded(spark, mid_dir):
    rows = jobs.daily_activity_report(spark, mid_dir).collect()
    days = [r["chat_date"] for r in rows]
    assert days == sorted(days, reverse=True)
    assert all(str(d) >= "2024-11-24" for d in days)


def test_approx_visitors_within_bounds(spark, mid_dir):
    approx = {r[0]: r[1] for r in jobs.approx_daily_unique_visitors(spark, mid_dir).collect()}
    exact = {r[0]: r[1] for r in jobs.daily_unique_visitors(spark, mid_dir).collect() if r[0] is not None}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(2 if n < 40 else 0, 0.05 * n), day
    again = {r[0]: r[1] for r in jobs.approx_daily_unique_visitors(spark, mid_dir).collect()}
    assert again == approx


def test_duplicate_ids_against_python(spark, odd_dir):
    import collections
    import json

    import pyarrow.parquet as pq

    rows = pq.read_table(f"{odd_dir}/chat_records.parquet").to_pylist()
    copies = collections.Counter(r["id"] for r in rows if r["id"] is not None)
    versions = collections.defaultdict(set)
    for r in rows:
        if r["id"] is not None:
            versions[r["id"]].add(json.dumps(r, sort_keys=True, default=str))
    want = {(i, n, len(versions[i])) for i, n in copies.items() if n >= 2}
    got = {tuple(r) for r in jobs.duplicate_chat_ids(spark, odd_dir).collect()}
    assert got == want


def test_message_views_count_every_element(spark, odd_dir):
    counts = jobs.row_counts(spark, odd_dir).collect()[0]
    assert jobs.explode_messages(spark, odd_dir).count() == counts["message_rows"]
    assert jobs.normalize_messages(spark, odd_dir).count() == counts["message_rows"]
    assert jobs.message_time(spark, odd_dir).count() == counts["message_rows"]
    timed = jobs.message_time(spark, odd_dir).where("message_timestamp_ms IS NOT NULL").count()
    assert jobs.local_clock_parts(spark, odd_dir).count() == timed
    assert jobs.message_availability(spark, odd_dir).count() == timed


def test_filters(spark, odd_dir):
    chats = jobs.enriched_export(spark, odd_dir)
    total = chats.count()
    by_range = jobs.filter_date_range(spark, odd_dir).collect()
    assert all("2024-03-01" <= str(r["chat_date"]) <= "2024-05-31" for r in by_range)
    assert len(by_range) == chats.where("chat_date BETWEEN '2024-03-01' AND '2024-05-31'").count()
    kiosk = jobs.filter_visitor(spark, odd_dir).count()
    assert kiosk == chats.where("visitorId = 'v_7c1e0a9d52b34f68e1a0c3d2'").count()
    assert 0 < kiosk < total
    busiest = jobs.filter_app(spark, odd_dir)
    apps = {r["appId"] for r in busiest.select("appId").distinct().collect()}
    assert len(apps) == 1
    top = chats.groupBy("appId").count().orderBy("count", ascending=False).first()
    assert busiest.count() == top["count"]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize(
    "name,job,statement,table",
    [
        ("local_clock_parts", jobs.local_clock_parts, sql.LOCAL_CLOCK_PARTS, "chat_records"),
        ("message_availability", jobs.message_availability, sql.MESSAGE_AVAILABILITY, "chat_records"),
        ("load_window_days", jobs.load_window_days, None, "load_runs"),
        ("unknown_record_keys", jobs.unknown_record_keys, None, "chat_responses"),
    ],
    ids=["local_clock_parts", "message_availability", "load_window_days", "unknown_record_keys"],
)
def test_more_queries_match_duckdb(spark, request, which, name, job, statement, table):
    from parley.plans import loads_sql
    from parley.sources import replies_sql

    statement = statement or {"load_window_days": loads_sql.LOAD_WINDOW_DAYS,
                              "unknown_record_keys": replies_sql.UNKNOWN_RECORD_KEYS}[name]
    data_dir = request.getfixturevalue(which)
    got = spark_rows(job(spark, data_dir))
    want = [tuple(r) for r in duck(data_dir, table).execute(statement).fetchall()]
    assert sorted_rows(got) == sorted_rows(want)
