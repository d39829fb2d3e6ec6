"""Clocks and staffed hours: daylight saving, boundaries and message time text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parley.functions import clock

UTC = dt.timezone.utc


def _ms(*args) -> int:
    return int(dt.datetime(*args, tzinfo=UTC).timestamp() * 1000)


AVAILABILITY = [
    ((2024, 1, 15, 13, 59, 59), "after_hours"),
    ((2024, 1, 15, 14, 0, 0), "online"),
    ((2024, 1, 15, 21, 59, 59), "online"),
    ((2024, 1, 15, 22, 0, 0), "after_hours"),
    ((2024, 1, 20, 2, 0, 0), "after_hours"),
    ((2024, 1, 20, 15, 0, 0), "weekend"),
    ((2024, 1, 22, 3, 0, 0), "weekend"),
    ((2024, 1, 1, 15, 0, 0), "online"),
    ((2024, 3, 8, 13, 0, 0), "after_hours"),
    ((2024, 3, 11, 13, 0, 0), "online"),
]


def test_availability_of_message_instants(spark):
    df = spark.createDataFrame([(_ms(*t),) for t, _ in AVAILABILITY] + [(None,)], "ms bigint")
    local = clock.local_wall_clock(F.col("ms"))
    got = df.select("ms", clock.availability(local).alias("a")).collect()
    expected = {_ms(*t): cls for t, cls in AVAILABILITY}
    expected[None] = None
    assert {r["ms"]: r["a"] for r in got} == expected


def test_local_clock_follows_daylight_saving(spark):
    df = spark.createDataFrame([(_ms(2024, 3, 8, 13, 0, 0),), (_ms(2024, 3, 11, 13, 0, 0),)], "ms bigint")
    local = clock.local_wall_clock(F.col("ms"))
    got = df.select(
        local.alias("t"), clock.weekday_from_sunday(local).alias("day"), F.hour(local).alias("h")
    ).orderBy("t").collect()
    assert [(r["t"], r["day"], r["h"]) for r in got] == [
        (dt.datetime(2024, 3, 8, 8, 0), 5, 8),
        (dt.datetime(2024, 3, 11, 9, 0), 1, 9),
    ]


def test_message_time_text_cuts_to_the_second(spark):
    df = spark.createDataFrame([(1705329000999,), (None,), (-1,), (10**18,)], "ms bigint")
    got = df.select("ms", clock.second_text(F.col("ms")).alias("text")).collect()
    texts = {r["ms"]: r["text"] for r in got}
    assert texts[1705329000999] == "2024-01-15 14:30:00"
    assert texts[None] is None
    assert texts[-1] == "1969-12-31 23:59:59"
    assert texts[10**18] is None


def test_contact_route(spark):
    df = spark.createDataFrame([("online",), ("after_hours",), ("weekend",), (None,)], "a string")
    route = clock.contact_route(F.col("a"))
    got = {r["a"]: tuple(r)[1:] for r in df.select("a", *[c.alias(n) for n, c in route.items()]).collect()}
    assert got["online"] == ("live_chat", "chat_request", "connecting", None)
    assert got["after_hours"] == ("leave_message", "offline_message", "offline_weekday", 24)
    assert got["weekend"] == ("leave_message", "offline_message", "offline_weekend", 24)
    assert got[None] == (None, None, None, None)
