"""Parsing the vendor's chat start text into a wall-clock timestamp.

The vendor writes ``startDate`` as ``yyyy-MM-dd H:mm:ss M`` in the requested
zone's local time, where M is an AM/PM marker. In practice the text mixes a
12-hour clock (``02:30:00 PM``) with a 24-hour clock that still carries a
marker (``14:30:00 PM``). Two readings are offered:

* strict: only a two-digit hour that already agrees with its marker
  (00-11 with AM, 12-23 with PM), kept as is;
* default (tolerant): the strict reading, else an hour 1-12 read on the
  12-hour clock (12 AM is midnight, 1-11 PM add twelve).

Any other shape, including surrounding white space, a missing marker, the ISO
``T`` form or an impossible date, gives NULL. Results are TIMESTAMP_NTZ: the
local wall-clock time, with no zone conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date, one- or two-digit hour, minutes, seconds, AM/PM marker;
# \z anchors at the very end, so a trailing newline does not match.
START_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]\z"


def _hours(parts: Column) -> tuple[Column, Column]:
    hour_text = F.get(parts, 3)
    hour = hour_text.try_cast("int")
    pm = F.upper(F.get(parts, 6)) == F.lit("PM")
    two_digits = F.length(hour_text) == 2
    strict = (
        F.when(two_digits & ~pm & (hour <= 11), hour)
        .when(two_digits & pm & hour.between(12, 23), hour)
    )
    twelve_hour = F.when(
        hour.between(1, 12),
        F.when(pm, (hour % 12) + 12).otherwise(hour % 12),
    )
    return strict, F.coalesce(strict, twelve_hour)


def _assemble(parts: Column, hour: Column) -> Column:
    minute = F.get(parts, 4).try_cast("int")
    second = F.get(parts, 5).try_cast("int")
    stamp = F.try_make_timestamp_ntz(
        F.get(parts, 0).try_cast("int"),
        F.get(parts, 1).try_cast("int"),
        F.get(parts, 2).try_cast("int"),
        hour,
        minute,
        second.cast("decimal(16,6)"),
    )
    return F.when((minute <= 59) & (second <= 59), stamp)


def start_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse start text into TIMESTAMP_NTZ; NULL when it does not fit.

    The text is matched and split once per row: the parts are bound to a
    lambda variable (a one-element ``transform``) that the hour, minute and
    date arithmetic then reads, instead of repeating the regex in every place
    a part is used.
    """
    # Split only text of the accepted shape, so every part below is digits.
    shaped = F.when(text.rlike(START_TEXT_PATTERN), F.split(text, "[- :]"))

    def from_parts(parts: Column) -> Column:
        strict_hour, default_hour = _hours(parts)
        return _assemble(parts, strict_hour if strict else default_hour)

    return F.element_at(F.transform(F.array(shaped), from_parts), 1)
