"""Record typing on hand-written records (all made up for the test)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from parley.sources import replies as rp

GOOD_MESSAGE = {"type": "visitor", "nickname": "V", "timestamp": 1705329000999, "body": "hi"}

CASES = [
    ({"id": "a", "duration": 7, "visits": 1}, True, None),
    ({"id": "b", "duration": "7"}, False, "duration"),
    ({"id": "c", "duration": 1.5}, False, "duration"),
    ({"id": "d", "duration": 2147483648}, False, "duration"),
    ({"id": "e", "duration": -2147483648, "visits": 2147483647}, True, None),
    ({"id": "f", "visits": 7.0}, False, "visits"),
    ({"id": "g", "duration": None, "messages": None, "rating": 5, "tags": ["x"]}, True, None),
    ({"id": 12, "appId": 3}, False, "id"),
    ({"id": "h", "appId": 3, "duration": "x"}, False, "appId"),
    ({"id": "i", "messages": [GOOD_MESSAGE, {"type": "agent"}]}, True, None),
    ({"id": "j", "messages": [GOOD_MESSAGE, None]}, True, None),
    ({"id": "k", "messages": {"type": "agent"}}, False, "messages"),
    ({"id": "l", "messages": [{"timestamp": 1e3}]}, False, "messages"),
    ({"id": "m", "messages": [{"body": 5}]}, False, "messages"),
    ({"id": "n", "messages": [{"timestamp": 2**63}]}, False, "messages"),
    ({"id": "o", "messages": []}, True, None),
    ({"id": "p", "startDate": "2024-01-15 02:30:00 PM", "visitorName": "Zoë 😀"}, True, None),
    ([1, 2], False, None),
    ("just text", False, None),
    (None, False, None),
]


def test_each_record_is_typed_alone(spark):
    body = json.dumps({"apiStatus": "Success", "chats": [c[0] for c in CASES]})
    replies = spark.createDataFrame(
        [(1, "app", None, None, None, None, 200, None, body)],
        "response_id bigint, app_id string, date_from date, date_to date, time_zone string, "
        "fetched_at timestamp, http_status int, transport_error string, body string",
    )
    checked = rp.check_records(rp.records(rp.parse_replies(replies)))
    got = {r["chat_index"]: (r["fits"], r["field"]) for r in checked.select("chat_index", "fits", "field").collect()}
    for i, (_, fits, field) in enumerate(CASES, start=1):
        assert got[i] == (fits, field), CASES[i - 1][0]
    typed = {r["id"]: r for r in rp.typed_records(checked).collect()}
    assert typed["p"]["visitorName"] == "Zoë 😀" and typed["p"]["startDate"] == "2024-01-15 02:30:00 PM"
    assert typed["i"]["messages"][1].asDict() == {"type": "agent", "nickname": None, "timestamp": None, "body": None}
    assert typed["j"]["messages"][1] is None and len(typed["j"]["messages"]) == 2
    assert typed["o"]["messages"] == [] and typed["g"]["messages"] is None
    rejected = {r["chat_index"]: r["chat_id"] for r in rp.rejected_records(checked).collect()}
    assert rejected[2] == "b" and rejected[8] is None and rejected[18] is None


def test_envelope_outcomes(spark):
    rows = [
        (1, 200, None, '{"apiStatus": "Success", "chats": []}'),
        (2, 200, None, '{"apiStatus": "Success"}'),
        (3, 200, None, '{"apiStatus": "success", "chats": [{"id": "x"}]}'),
        (4, 200, None, '{"apiStatus": "Error"}'),
        (5, 200, None, '{"apiStatus": "Error", "apiStatusMessage": "Rate limit"}'),
        (6, 200, None, '{"apiStatus": "Success", "chats": [{"id": "x"}'),
        (7, 503, None, "<html>busy</html>"),
        (8, None, "connection reset", None),
        (9, 200, None, None),
        (10, 200, None, '{"apiStatus": "Success", "chats": {"id": "x"}}'),
    ]
    replies = spark.createDataFrame(
        [(rid, "app", None, None, None, None, status, err, body) for rid, status, err, body in rows],
        "response_id bigint, app_id string, date_from date, date_to date, time_zone string, "
        "fetched_at timestamp, http_status int, transport_error string, body string",
    )
    parsed = rp.parse_replies(replies)
    errors = {r["response_id"]: (r["error_kind"], r["message"]) for r in rp.fetch_errors(parsed).collect()}
    assert errors[3] == ("api", "Unknown error")
    assert errors[4] == ("api", "Unknown error")
    assert errors[5] == ("api", "Rate limit")
    assert errors[6][0] == "json" and errors[9][0] == "json"
    assert errors[7][0] == "http" and errors[8] == ("transport", "connection reset")
    assert set(errors) == {3, 4, 5, 6, 7, 8, 9}
    assert rp.records(parsed).count() == 0
    ok = {r["response_id"]: r["n"] for r in parsed.select("response_id", rp.chat_array_size(parsed).alias("n"))
          .where(F.col("successful")).collect()}
    assert ok == {1: 0, 2: 0, 10: 0}
