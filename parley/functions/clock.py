"""Local clocks and the staffed-hours rule.

Message instants arrive as epoch milliseconds (UTC). The support desk is
staffed Monday to Friday from 09:00 to 17:00 New York time, daylight saving
included; 17:00:00 is already after hours and holidays are ignored. Every
function here is a built-in column expression, so it runs inside whole-stage
code generation on batch and streaming DataFrames alike, and none depends on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parley.schemas import DEFAULT_ZONE

# Epoch milliseconds that TIMESTAMP can hold (years 0001 to 9999).
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999

ONLINE = "online"
AFTER_HOURS = "after_hours"
WEEKEND = "weekend"


def _in_range(ms: Column) -> Column:
    return ms.between(F.lit(_MIN_MS), F.lit(_MAX_MS))


def utc_wall_clock(ms: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock TIMESTAMP_NTZ, keeping milliseconds."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(_in_range(ms), F.timestamp_add("MILLISECOND", ms, epoch))


def utc_clock(instant: Column) -> Column:
    """A TIMESTAMP instant as UTC wall-clock time, whatever the session's time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def instant_from_millis(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP instant."""
    return F.when(_in_range(ms), F.timestamp_millis(ms))


def second_text(ms: Column) -> Column:
    """Epoch milliseconds cut to the whole second, written ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.date_format(utc_wall_clock(ms), "yyyy-MM-dd HH:mm:ss")


def local_wall_clock(ms: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch milliseconds as wall-clock time in ``zone``, daylight saving applied."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ms))


def weekday_from_sunday(local: Column) -> Column:
    """Weekday of a wall-clock time: 0 for Sunday through 6 for Saturday."""
    return F.dayofweek(local) - 1


def availability(
    local: Column,
    open_hour: int = 9,
    close_hour: int = 17,
) -> Column:
    """Staffed-hours class of a local wall-clock time; NULL stays NULL."""
    dow = F.dayofweek(local)
    hour = F.hour(local)
    weekend = dow.isin(1, 7)
    staffed = (hour >= open_hour) & (hour < close_hour)
    return (
        F.when(local.isNull(), F.lit(None).cast("string"))
        .when(weekend, F.lit(WEEKEND))
        .when(staffed, F.lit(ONLINE))
        .otherwise(F.lit(AFTER_HOURS))
    )


# Contact route the site offers for each availability class.
ROUTES = {
    ONLINE: ("live_chat", "chat_request", "connecting", None),
    AFTER_HOURS: ("leave_message", "offline_message", "offline_weekday", 24),
    WEEKEND: ("leave_message", "offline_message", "offline_weekend", 24),
}


def contact_route(availability_col: Column) -> dict[str, Column]:
    """Action, subject, notice and promised reply time for an availability class."""
    names = ["action", "subject_code", "notice_code", "reply_within_hours"]
    out = {}
    for i, name in enumerate(names):
        expr = None
        for cls, route in ROUTES.items():
            value = F.lit(route[i])
            expr = (expr.when if expr is not None else F.when)(availability_col == cls, value)
        out[name] = expr.cast("int") if name == "reply_within_hours" else expr
    return out
