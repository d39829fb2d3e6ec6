"""The run clock: one ``as_of`` instant per run, turned into literal columns.

Reading the clock once and passing it around keeps every row of a run on the
same instant and date, even when the run crosses midnight, and makes reruns
reproducible.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def as_utc(as_of: dt.datetime | str) -> dt.datetime:
    """Normalise an instant to an aware UTC datetime.

    Strings are ISO-8601; naive values are taken as UTC.
    """
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=UTC)
    return as_of.astimezone(UTC)


def instant_literal(as_of: dt.datetime | str) -> Column:
    """The instant as a TIMESTAMP literal, independent of the session time zone."""
    moment = as_utc(as_of)
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    micros = (moment - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_literal(day: dt.date) -> Column:
    """A DATE literal built from ISO text, independent of the session time zone."""
    return F.to_date(F.lit(day.isoformat()))


def on_days(day: Column, days: list[dt.date | None]) -> Column:
    """Whether ``day`` is one of ``days``; None stands for undated rows."""
    dated = F.coalesce(day.isin([date_literal(d) for d in days if d is not None]), F.lit(False))
    return dated | day.isNull() if None in days else dated


def utc_date(as_of: dt.datetime | str) -> dt.date:
    """Calendar date of the instant in UTC."""
    return as_utc(as_of).date()


def local_yesterday(as_of: dt.datetime | str, zone: str | None) -> dt.date:
    """The day before the instant's local date in ``zone`` (New York when None)."""
    from parley.schemas import DEFAULT_ZONE

    local = as_utc(as_of).astimezone(ZoneInfo(zone or DEFAULT_ZONE))
    return local.date() - dt.timedelta(days=1)
