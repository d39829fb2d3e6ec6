"""Small reply and chat rows built by the tests.

All values here are made up for the tests: ids, apps, visitors and message
text are invented and carry no real data.
"""

from __future__ import annotations

import datetime as dt
import json

from parley.schemas import REPLIES

UTC = dt.timezone.utc


def chat(chat_id: str, app: str, start: str | None, visitor: str = "v-1", messages: int = 2) -> dict:
    return {
        "id": chat_id,
        "appId": app,
        "accountId": "acct-test",
        "startDate": start,
        "visitorId": visitor,
        "visitorName": "Test Visitor",
        "agentName": "Agent A",
        "agentId": "agent-a",
        "duration": 60,
        "visits": 1,
        "messages": [
            {"type": "visitor", "nickname": "Test Visitor", "timestamp": 1704103200000 + i, "body": f"hello {i}"}
            for i in range(messages)
        ],
    }


def reply(response_id: int, app: str, day: dt.date, fetched_at: dt.datetime, chats=None, status=200,
          api_status="Success", transport_error=None) -> tuple:
    body = None
    if status is not None:
        body = json.dumps({"apiStatus": api_status, "apiStatusMessage": None, "chats": chats or []})
    return (response_id, app, day, day, None, fetched_at, status, transport_error, body)


def replies_frame(spark, rows):
    return spark.createDataFrame(rows, REPLIES)
