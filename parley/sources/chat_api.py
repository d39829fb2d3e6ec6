"""A Spark data source that fetches the vendor's chats endpoint in parallel.

``spark.read.format("chat_api")`` plans one input partition per requested
(app, day), so executors fetch days side by side instead of one request for a
whole range on the Spark driver. Each partition yields one row shaped like a
landed reply (``REPLIES``): status, transport error and raw body. Parsing,
typing and reply choice then run as DataFrame plans (see ``replies``), the
same as for replies landed earlier, so fetching and loading stay separate and
a load can always be rerun from what was landed.

Options: ``date_from`` and ``date_to`` (``yyyy-MM-dd``, inclusive, required),
``app_ids`` (comma-separated; empty means one request for every app),
``visitor_id``, ``time_zone`` (New York by default), ``base_url``,
``timeout_seconds`` (60) and ``transport``, a ``module:function`` path to a
callable ``(url, params, headers, timeout) -> (status, body)``; the default
uses the standard library's HTTP client. Credentials arrive in the
``authorization`` option from the caller and are never stored.

With ``spark.sql.python.filterPushdown.enabled``, ordinary row filters on ``date_from``,
``date_to`` and ``app_id`` decide which of these requests are sent at all.

``chat_api_accounts`` asks for every app of an account and a range of days instead
(see :func:`fetch_account_ranges`).

Executors must be able to import this package (ship it with ``--py-files``
or install it on the cluster).
"""

from __future__ import annotations

import datetime as dt
import importlib
import operator
import uuid
from collections.abc import Iterator

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from parley.schemas import ACCOUNT_REPLIES, DEFAULT_ZONE, REPLIES


def http_transport(url: str, params: dict, headers: dict, timeout: float) -> tuple[int, str]:
    """One GET with the standard library; HTTP errors come back as (status, body)."""
    import urllib.error
    import urllib.parse
    import urllib.request

    request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}", headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _request(opts: dict, first: dt.date, last: dt.date, app_id: str | None = None, authorization: str | None = None) -> tuple:
    """Status, transport error and body of one request for the days from ``first`` to ``last``."""
    params = {"date_from": first.isoformat(), "date_to": last.isoformat(), "timezone": opts.get("time_zone") or DEFAULT_ZONE}
    if app_id:
        params["app_id"] = app_id
    if opts.get("visitor_id"):
        params["visitor_id"] = opts["visitor_id"]
    headers = {"Content-Type": "application/json"}
    if authorization:
        headers["Authorization"] = authorization
    transport = _resolve(opts.get("transport", "parley.sources.chat_api:http_transport"))
    try:
        status, body = transport(opts.get("base_url", ""), params, headers, float(opts.get("timeout_seconds", "60")))
        return status, None, body
    except Exception as exc:  # the failure is data: it becomes an error row downstream
        return None, f"{type(exc).__name__}: {exc}", None


#: Row filters that decide which requests are sent.
_TESTS = {
    EqualTo: operator.eq,
    GreaterThan: operator.gt,
    GreaterThanOrEqual: operator.ge,
    LessThan: operator.lt,
    LessThanOrEqual: operator.le,
    In: lambda value, allowed: value in allowed,
}


def _resolve(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


class DayRequest(InputPartition):
    """One request: an app (or every app) for one day."""

    def __init__(self, app_id: str | None, day: dt.date):
        super().__init__((app_id, day.isoformat()))
        self.app_id = app_id
        self.day = day


class ChatApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.first = dt.date.fromisoformat(options["date_from"])
        self.last = dt.date.fromisoformat(options["date_to"])
        apps = [a.strip() for a in options.get("app_ids", "").split(",") if a.strip()]
        self.apps = apps or [None]
        self.wanted: list[tuple] = []

    def partitions(self) -> list[DayRequest]:
        """One request per app and day that no row filter rules out."""
        days = [self.first + dt.timedelta(days=i) for i in range((self.last - self.first).days + 1)]
        requests = [{"app_id": app, "date_from": day, "date_to": day} for day in days for app in self.apps]
        sent = [r for r in requests if all(test(r[column], value) for column, test, value in self.wanted)]
        return [DayRequest(r["app_id"], r["date_from"]) for r in sent]

    def read(self, partition: DayRequest) -> Iterator[tuple]:
        opts = self.options
        status, error, body = _request(opts, partition.day, partition.day, partition.app_id, opts.get("authorization"))
        yield (
            uuid.uuid4().int >> 65,
            partition.app_id,
            partition.day,
            partition.day,
            opts.get("time_zone"),
            dt.datetime.now(dt.timezone.utc),
            status,
            error,
            body,
        )


class FilteringChatApiReader(ChatApiReader):
    """Sends only the requests that the query's row filters leave."""

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over row filters on the requested day, and on the app where apps are listed."""
        known = {"date_from", "date_to"} | ({"app_id"} if self.apps != [None] else set())
        for row_filter in filters:
            test = _TESTS.get(type(row_filter))
            if test and row_filter.attribute[0] in known:
                self.wanted.append((row_filter.attribute[0], test, row_filter.value))
            else:
                yield row_filter


class ChatApiDataSource(DataSource):
    """``chat_api``: one landed-reply row per requested (app, day)."""

    @classmethod
    def name(cls) -> str:
        return "chat_api"

    def schema(self):
        return REPLIES

    def reader(self, schema) -> ChatApiReader:
        # Spark refuses readers that take over filters while the session doesn't allow it.
        return (FilteringChatApiReader if self.options.get("row_filters") == "true" else ChatApiReader)(self.options)


class AccountRequests(InputPartition):
    """Requests that one task sends in turn: (account, first day, last day) each."""

    def __init__(self, requests: list[tuple[str, dt.date, dt.date]]):
        super().__init__(len(requests))
        self.requests = requests


class AccountRangeReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        first, last = (dt.date.fromisoformat(options[k]) for k in ("date_from", "date_to"))
        step = dt.timedelta(days=int(options.get("days_per_request", "31")))
        starts = [first]
        while starts[-1] + step <= last:
            starts.append(starts[-1] + step)
        accounts = [a.strip() for a in options["account_ids"].split(",") if a.strip()]
        ranges = [(start, min(start + step - dt.timedelta(days=1), last)) for start in starts if start <= last]
        self.requests = [(account, *days) for days in ranges for account in accounts]

    def partitions(self) -> list[AccountRequests]:
        """As many tasks as requests may run at once; each sends its share one after another."""
        at_once = int(self.options.get("simultaneous_requests", "8"))
        return [AccountRequests(self.requests[i::at_once]) for i in range(min(at_once, len(self.requests)))]

    def read(self, partition: AccountRequests) -> Iterator[tuple]:
        opts = self.options
        credentials = _resolve(opts["credentials"]) if opts.get("credentials") else lambda account: opts.get("authorization")
        for account, first, last in partition.requests:
            status, error, body = _request(opts, first, last, authorization=credentials(account))
            fetched_at = dt.datetime.now(dt.timezone.utc)
            yield uuid.uuid4().int >> 65, account, opts.get("mode", "manual"), first, last, fetched_at, status, error, body


class AccountRangeDataSource(DataSource):
    """``chat_api_accounts``: one landed-reply row per account and range of days."""

    @classmethod
    def name(cls) -> str:
        return "chat_api_accounts"

    def schema(self):
        return ACCOUNT_REPLIES

    def reader(self, schema) -> AccountRangeReader:
        return AccountRangeReader(self.options)


def fetch_account_ranges(spark, account_ids: list[str], date_from: dt.date, date_to: dt.date, **options):
    """Plan requests for every app of whole accounts; every evaluation calls the endpoint again.

    ``simultaneous_requests`` (8) limits how many run at once, ``days_per_request`` (31)
    how many days each asks for. ``credentials`` is a ``module:function`` path to a
    callable from account id to its ``Authorization`` header; other options are those of
    ``chat_api``.
    """
    spark.dataSource.register(AccountRangeDataSource)
    reader = spark.read.format("chat_api_accounts").option("account_ids", ",".join(account_ids))
    days = {"date_from": date_from.isoformat(), "date_to": date_to.isoformat()}
    for key, value in (options | days).items():
        if value is not None:
            reader = reader.option(key, value)
    return reader.load()


def fetch_replies(spark, date_from: dt.date, date_to: dt.date, **options):
    """Plan a parallel fetch of a day range; every evaluation calls the endpoint again.

    Use :func:`land_replies` to fetch once and keep the replies.
    """
    spark.dataSource.register(ChatApiDataSource)
    reader = spark.read.format("chat_api").option("date_from", date_from.isoformat())
    reader = reader.option("date_to", date_to.isoformat())
    reader = reader.option("row_filters", spark.conf.get("spark.sql.python.filterPushdown.enabled", "false"))
    for key, value in options.items():
        if value is not None:
            reader = reader.option(key, value)
    return reader.load()


def land_replies(spark, landing_path: str, date_from: dt.date, date_to: dt.date, **options):
    """Fetch a day range once, append the replies to ``landing_path`` and read them all back.

    Landing first makes the replies data: loads, reruns and restarts read the
    same rows instead of calling the endpoint again.
    """
    fetch_replies(spark, date_from, date_to, **options).write.mode("append").parquet(landing_path)
    return spark.read.schema(REPLIES).parquet(landing_path)
