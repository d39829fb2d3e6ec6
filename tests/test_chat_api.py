"""The parallel endpoint source, driven by a fake transport."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parley.plans.scratch import new_scratch_path
from parley.sources import replies as rp
from parley.sources.chat_api import fetch_replies, land_replies

OPTIONS = dict(app_ids="app-a,app-b,app-down", transport="tests.fake_transport:serve")


def test_row_filters_decide_which_requests_are_sent(spark):
    days = F.col("date_from").between("2024-01-02", "2024-01-03")
    for keep, sent in ((days, 6), (days & (F.col("app_id") == "app-a"), 2), (F.col("app_id").isin("app-a", "app-b") & (F.col("date_to") > "2024-01-03"), 2), (F.col("http_status") == 503, 12)):
        found = []
        for pushdown in ("true", "false"):
            spark.conf.set("spark.sql.python.filterPushdown.enabled", pushdown)
            rows = fetch_replies(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 4), **OPTIONS).where(keep).drop("response_id", "fetched_at")
            requests = rows.rdd.getNumPartitions()
            found.append(sorted(map(str, rows.collect())))
            assert requests == (sent if pushdown == "true" else 12)
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")
        assert found[0] == found[1] != []


def test_one_partition_per_app_day_and_typed_downstream(spark):
    planned = fetch_replies(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 4), **OPTIONS)
    assert planned.rdd.getNumPartitions() == 12
    landing = new_scratch_path(spark, "landing")
    replies = land_replies(spark, landing, dt.date(2024, 1, 1), dt.date(2024, 1, 4), **OPTIONS)
    rows = replies.collect()
    assert len(rows) == 12
    parsed = rp.parse_replies(replies)
    kinds = sorted((r["app_id"], r["request_day"].day, r["error_kind"]) for r in rp.fetch_errors(parsed).collect())
    assert [k for k in kinds if k[0] == "app-down"] == [("app-down", d, "transport") for d in (1, 2, 3, 4)]
    assert ("app-a", 3, "http") in kinds
    batch = rp.chosen_replies(replies)
    chats = batch.chats.collect()
    assert len(chats) == 2 * 2 * 3  # two apps, three good days, two chats each
    assert {c["appId"] for c in chats} == {"app-a", "app-b"}
