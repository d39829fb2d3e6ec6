"""Loads from landed replies, checked against the plain-Python reply model."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from parley import jobs
from parley.schemas import RAW_COLUMNS
from parley.sources.files import read_load_runs
from tests import reply_model as model
from tests.builders import chat, reply

UTC = dt.timezone.utc
LOAD_AS_OF = dt.datetime(2025, 2, 1, 12, tzinfo=UTC)


def _key(row: dict) -> tuple:
    return tuple(repr(row[c]) for c in RAW_COLUMNS)


def stored_multiset(table) -> collections.Counter:
    rows = table.read().select(*RAW_COLUMNS).collect()
    return collections.Counter(_key(r.asDict(recursive=True)) for r in rows)


def model_multiset(state: dict) -> collections.Counter:
    return collections.Counter(_key(chat) for rows in state.values() for chat in rows)


@pytest.fixture(scope="module", params=["mid_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quality_summary_reads_only(spark, mid_dir):
    out = jobs.quality_summary(spark, mid_dir).collect()
    days = [r["chat_date"] for r in out]
    assert days == sorted(days, reverse=True)
    assert len({r["table_rows"] for r in out}) == 1


def test_window_days(spark, mid_dir):
    runs = {r["run_id"]: r for r in read_load_runs(spark, mid_dir).collect()}
    got = collections.defaultdict(list)
    for r in jobs.load_window_days(spark, mid_dir).collect():
        got[r["run_id"]].append(r["day"])
    for run_id, run in runs.items():
        started = run["started_at"].astimezone(UTC) if run["started_at"].tzinfo else run["started_at"].replace(tzinfo=UTC)
        y = model.yesterday(started, run["time_zone"] or "America/New_York")
        if run["mode"] == "incremental":
            want = [y]
        elif run["mode"] == "full":
            want = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range((y - dt.date(2023, 1, 1)).days + 1)]
        elif run["date_from"] and run["date_to"] and run["date_from"] <= run["date_to"]:
            n = (run["date_to"] - run["date_from"]).days + 1
            want = [run["date_from"] + dt.timedelta(days=i) for i in range(n)]
        else:
            want = []
        assert sorted(got.get(run_id, [])) == want, run_id
