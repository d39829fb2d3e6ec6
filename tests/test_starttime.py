"""Start-text parsing: hand-picked cases and a property test against plain Python."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parley.functions.starttime import start_timestamp

CASES = [
    ("2024-01-15 09:30:00 AM", dt.datetime(2024, 1, 15, 9, 30), dt.datetime(2024, 1, 15, 9, 30)),
    ("2024-01-15 14:30:00 PM", dt.datetime(2024, 1, 15, 14, 30), dt.datetime(2024, 1, 15, 14, 30)),
    ("2024-01-15 12:30:00 PM", dt.datetime(2024, 1, 15, 12, 30), dt.datetime(2024, 1, 15, 12, 30)),
    ("2024-01-15 00:30:00 AM", dt.datetime(2024, 1, 15, 0, 30), dt.datetime(2024, 1, 15, 0, 30)),
    ("2024-01-15 02:30:00 PM", None, dt.datetime(2024, 1, 15, 14, 30)),
    ("2024-01-15 12:30:00 AM", None, dt.datetime(2024, 1, 15, 0, 30)),
    ("2024-01-15 9:30:00 AM", None, dt.datetime(2024, 1, 15, 9, 30)),
    ("2024-01-15 14:30:00 AM", None, None),
    ("2024-01-15 14:30:00", None, None),
    ("2024-01-15 02:30:00 pm", None, dt.datetime(2024, 1, 15, 14, 30)),
    ("2024-01-15T14:30:00", None, None),
    (" 2024-01-15 09:30:00 AM", None, None),
    ("2024-01-15 09:30:00 AM\n", None, None),
    ("2024-02-30 09:30:00 AM", None, None),
    ("2024-02-29 11:59:59 PM", None, dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2024-13-45 10:00:00 AM", None, None),
    ("0000-00-00 00:00:00 AM", None, None),
    ("2024-01-15 09:60:00 AM", None, None),
    ("2024-01-15 0:30:00 AM", None, None),
    ("", None, None),
    ("unknown", None, None),
    (None, None, None),
]


def test_hand_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
    got = df.select(
        "s",
        start_timestamp(F.col("s"), strict=True).alias("strict"),
        start_timestamp(F.col("s")).alias("default"),
    ).collect()
    by_text = {(r["s"]): (r["strict"], r["default"]) for r in got}
    for text, strict, default in CASES:
        assert by_text[text] == (strict, default), text


_SHAPE = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])$", re.ASCII)


def brute_force(text, strict):
    """Plain-Python statement of the parsing rule."""
    if text is None:
        return None
    m = _SHAPE.match(text)
    if not m:
        return None
    y, mo, d, h_text, mi, s, marker = m.groups()
    h = int(h_text)
    pm = marker.upper() == "PM"
    hour = None
    if len(h_text) == 2 and ((not pm and h <= 11) or (pm and 12 <= h <= 23)):
        hour = h
    elif not strict and 1 <= h <= 12:
        hour = (h % 12) + (12 if pm else 0)
    if hour is None or int(mi) > 59 or int(s) > 59:
        return None
    try:
        return dt.datetime(int(y), int(mo), int(d), hour, int(mi), int(s))
    except ValueError:
        return None


texts = st.builds(
    lambda y, mo, d, h, mi, s, marker, pad: f"{y:04d}-{mo:02d}-{d:02d} {h:0{pad}d}:{mi:02d}:{s:02d} {marker}",
    st.integers(1990, 2030),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 25),
    st.integers(0, 61),
    st.integers(0, 61),
    st.sampled_from(["AM", "PM", "am", "pm", "Am", "XM"]),
    st.sampled_from([1, 2]),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(texts, min_size=300, max_size=300))
def test_matches_brute_force(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "s string")
    got = df.select(
        "s", start_timestamp(F.col("s"), strict=True).alias("a"), start_timestamp(F.col("s")).alias("b")
    ).collect()
    for row in got:
        assert row["a"] == brute_force(row["s"], True), row["s"]
        assert row["b"] == brute_force(row["s"], False), row["s"]
