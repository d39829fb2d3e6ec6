"""A stand-in for the chats endpoint, used by the data-source tests.

Every chat it returns is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json


def serve(url, params, headers, timeout):
    day = params["date_from"]
    app = params.get("app_id", "app-all")
    if app == "app-down":
        raise TimeoutError("read timed out")
    if day.endswith("-03"):
        return 503, "<html>unavailable</html>"
    chats = [
        {"id": f"{app}-{day}-{i}", "appId": app, "startDate": f"{day} 0{i + 1}:15:00 PM", "visitorId": f"v-{i}",
         "duration": 30 * (i + 1), "visits": 1, "messages": [{"type": "visitor", "timestamp": 1, "body": "hi"}]}
        for i in range(2)
    ]
    return 200, json.dumps({"apiStatus": "Success", "apiStatusMessage": "OK", "chats": chats})


def key_of(account: str) -> str:
    """A made-up credential."""
    return f"key of {account}"


def serve_account(url, params, headers, timeout):
    """One chat a day for every account but one, whose key isn't accepted."""
    account = headers["Authorization"].removeprefix("key of ")
    if account == "acc-down":
        return 401, "no such key"
    first, last = (dt.date.fromisoformat(params[k]) for k in ("date_from", "date_to"))
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    chats = [{"id": f"{account}-{day}", "appId": "app-1", "startDate": f"{day} 01:15:00 PM", "messages": [None]} for day in days]
    return 200, json.dumps({"apiStatus": "Success", "chats": chats})
