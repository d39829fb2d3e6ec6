"""A plain-Python statement of how landed replies become chats, for the tests.

It reads the reply table with pyarrow and the JSON module, one row at a time,
and is written separately from the Spark plans it checks.
"""

from __future__ import annotations

import datetime as dt
import json
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from parley.schemas import RAW_FIELD_TYPES
from tests.test_starttime import brute_force

INT_FIELDS = {"duration", "visits"}


def load_replies(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/chat_responses.parquet").to_pylist()


def envelope(reply: dict):
    if reply["body"] is None:
        return None
    try:
        value = json.loads(reply["body"])
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def successful(reply: dict) -> bool:
    env = envelope(reply)
    return reply["http_status"] == 200 and env is not None and env.get("apiStatus") == "Success"


def chat_elements(reply: dict) -> list:
    chats = envelope(reply).get("chats")
    return chats if isinstance(chats, list) else []


def _is_int(v, bits):
    return type(v) is int and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)


def misfit(record):
    """(fits, first bad field) for one chat element."""
    if not isinstance(record, dict):
        return False, None
    for name, _ in RAW_FIELD_TYPES:
        v = record.get(name)
        if v is None:
            continue
        if name in INT_FIELDS:
            ok = _is_int(v, 32)
        elif name == "messages":
            ok = isinstance(v, list) and all(
                m is None
                or isinstance(m, dict)
                and all(m.get(f) is None or isinstance(m.get(f), str) for f in ("type", "nickname", "body"))
                and (m.get("timestamp") is None or _is_int(m.get("timestamp"), 64))
                for m in v
            )
        else:
            ok = isinstance(v, str)
        if not ok:
            return False, name
    return True, None


def typed(record: dict) -> dict:
    out = {name: record.get(name) for name, _ in RAW_FIELD_TYPES}
    if out["messages"] is not None:
        out["messages"] = [
            m and {k: m.get(k) for k in ("type", "nickname", "timestamp", "body")} for m in out["messages"]
        ]
    return out


def newest_per_request(replies, date_from=None, date_to=None, app_id=None, fetched_by=None):
    best = {}
    for r in replies:
        if r["date_from"] != r["date_to"] or not successful(r):
            continue
        if date_from and r["date_from"] < date_from or date_to and r["date_from"] > date_to:
            continue
        if app_id and r["app_id"] != app_id:
            continue
        if fetched_by is not None and r["fetched_at"] > fetched_by:
            continue
        key = (r["app_id"], r["date_from"])
        rank = (r["fetched_at"], r["response_id"])
        if key not in best or rank > (best[key]["fetched_at"], best[key]["response_id"]):
            best[key] = r
    return best


def chat_date(chat: dict):
    start = brute_force(chat["startDate"], strict=False)
    return start.date() if start else None


def yesterday(as_of: dt.datetime, zone: str = "America/New_York") -> dt.date:
    return as_of.astimezone(ZoneInfo(zone)).date() - dt.timedelta(days=1)


def full_load(replies, as_of: dt.datetime, table: dict | None = None, app_id=None, first=None, last=None):
    """Apply one full (or, with first = last, incremental) load to ``table``.

    ``table`` maps (app_id, day) to the list of stored chats.
    """
    table = {} if table is None else table
    last = last or yesterday(as_of)
    first = first or dt.date(2023, 1, 1)
    for (app, day), reply in newest_per_request(replies, first, last, app_id, as_of).items():
        rows = []
        for rec in chat_elements(reply):
            fits, _ = misfit(rec)
            if fits and chat_date(rec) == day:
                rows.append(typed(rec))
        table[(app, day)] = rows
    return table
