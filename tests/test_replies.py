"""Landed replies: envelope unwrapping, typing, errors and reply choice."""

from __future__ import annotations

import collections
import json

import pytest

from parley import jobs
from parley.sources import replies_sql as sql
from tests import reply_model as model
from tests.conftest import duck, sorted_rows, spark_rows


@pytest.fixture(scope="module", params=["mid_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_envelope_unwrap_keeps_every_element(spark, data_dir):
    replies = model.load_replies(data_dir)
    want = {}
    for r in replies:
        if model.successful(r):
            for i, element in enumerate(model.chat_elements(r), start=1):
                want[(r["response_id"], i)] = element
    got = {(r[0], r[1]): json.loads(r[2]) for r in jobs.envelope_unwrap(spark, data_dir).collect()}
    assert got == want


def test_typing_accepts_and_rejects_like_json(spark, data_dir):
    replies = model.load_replies(data_dir)
    accepted, rejected = {}, {}
    for r in replies:
        if model.successful(r):
            for i, element in enumerate(model.chat_elements(r), start=1):
                fits, field = model.misfit(element)
                if fits:
                    accepted[(r["response_id"], i)] = model.typed(element)
                else:
                    chat_id = element.get("id") if isinstance(element, dict) else None
                    rejected[(r["response_id"], i)] = (chat_id if isinstance(chat_id, str) else None, field)
    typed = jobs.typed_chat_records(spark, data_dir).collect()
    got = {(r["response_id"], r["chat_index"]): {k: v for k, v in r.asDict(recursive=True).items()
                                                 if k not in ("response_id", "chat_index")} for r in typed}
    assert got == accepted
    got_rejected = {(r[0], r[1]): (r[2], r[3]) for r in jobs.rejected_records(spark, data_dir).collect()}
    assert got_rejected == rejected
    assert len(rejected) > 0


def test_unknown_keys(spark, data_dir):
    replies = model.load_replies(data_dir)
    known = {n for n, _ in model.RAW_FIELD_TYPES}
    want = collections.Counter()
    for r in replies:
        if model.successful(r):
            for element in model.chat_elements(r):
                if isinstance(element, dict):
                    want.update(k for k in element if k not in known)
    got = {r[0]: r[1] for r in jobs.unknown_record_keys(spark, data_dir).collect()}
    assert got == dict(want)


@pytest.mark.parametrize(
    "job,statement",
    [(jobs.fetch_errors, sql.FETCH_ERRORS), (jobs.newest_successful_reply, sql.NEWEST_SUCCESSFUL_REPLY)],
    ids=["fetch_errors", "newest_successful_reply"],
)
def test_matches_duckdb(spark, data_dir, job, statement):
    got = spark_rows(job(spark, data_dir))
    want = [tuple(r) for r in duck(data_dir, "chat_responses").execute(statement).fetchall()]
    strip = lambda rows: [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r)
                          for r in rows]
    assert sorted_rows(strip(got)) == sorted_rows(strip(want))


def test_scan_is_the_union_of_daily_scans(spark, data_dir):
    import datetime as dt

    from parley.sources import replies as rp
    from parley.sources.files import read_replies

    replies = read_replies(spark, data_dir)
    whole = rp.scan_chats(replies, dt.date(2024, 12, 1), dt.date(2025, 1, 31)).chats
    days = sorted({r["date_from"] for r in model.load_replies(data_dir)})
    parts = None
    for day in days:
        part = rp.scan_chats(replies, day, day).chats
        parts = part if parts is None else parts.unionByName(part)
    assert sorted_rows(spark_rows(whole)) == sorted_rows(spark_rows(parts))

    chosen = model.newest_per_request(model.load_replies(data_dir), dt.date(2024, 12, 1), dt.date(2025, 1, 31))
    expected = sum(1 for r in chosen.values() for e in model.chat_elements(r) if model.misfit(e)[0])
    assert whole.count() == expected


def test_scan_filters_push_to_the_parquet_scan(spark, mid_dir):
    import datetime as dt

    from parley.sources import replies as rp
    from parley.sources.files import read_replies

    app = model.load_replies(mid_dir)[0]["app_id"]
    batch = rp.scan_chats(read_replies(spark, mid_dir), dt.date(2024, 12, 1), dt.date(2024, 12, 31), app_id=app)
    plan = batch.chats._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "app_id" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert all(r["appId"] == app for r in batch.chats.collect())


def test_landing_lag(spark, data_dir):
    import datetime as dt
    from zoneinfo import ZoneInfo

    replies = model.load_replies(data_dir)
    groups = collections.defaultdict(list)
    for r in replies:
        groups[(r["app_id"], r["date_from"])].append(r)
    got = {(r["app_id"], r["request_day"]): r for r in jobs.reply_landing_lag(spark, data_dir).collect()}
    assert got.keys() == groups.keys()
    for (app, day), rows in groups.items():
        zone = ZoneInfo(rows[0]["time_zone"] or "America/New_York")
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), zone)
        ok = [r["fetched_at"] for r in rows if model.successful(r)]
        first = min(ok) if ok else None
        row = got[(app, day)]
        if first is None:
            assert row["lag_hours"] is None
        else:
            assert abs(row["lag_hours"] - (first - end).total_seconds() // 1 / 3600) < 1e-6
        early = [r for r in rows if not model.successful(r) and (first is None or r["fetched_at"] < first)]
        assert row["failed_before"] == len(early)
