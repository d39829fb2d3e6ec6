"""The forecast beats repeating the numbers of four weeks before, and never looks ahead."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from parley import jobs
from parley.operators.forecast import forecast_daily_chats

LAST = dt.date(2024, 11, 2)


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir"])
def test_forecast_beats_the_simple_guess(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    chats = jobs.enriched_export(spark, data_dir)
    counts = collections.Counter((r.appId, r.chat_date) for r in chats.select("appId", "chat_date").dropna().collect())
    rows = jobs.forecast_daily_chats(spark, data_dir).collect()
    apps = {app for app, day in counts if day <= LAST}
    assert len(rows) == 28 * len(apps) and {r.appId for r in rows} == apps
    actual = lambda r, back=0: counts[r.appId, r.chat_date - dt.timedelta(days=back)]
    error = sum((r.expected_chats - actual(r)) ** 2 for r in rows)
    assert error <= 0.75 * sum((actual(r, 28) - actual(r)) ** 2 for r in rows)
    seen = forecast_daily_chats(chats.where("chat_date <= '2024-11-02'"), LAST)
    assert sorted(map(tuple, seen.collect())) == sorted(map(tuple, rows))
