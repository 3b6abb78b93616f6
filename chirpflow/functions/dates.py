"""Date parsing for the archive, the message wire format and range arguments."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations accepted in archive dates, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Archive dates look like "Tue Apr 07 23:30:00 PDT 2009": weekday, month,
# day, H:M:S, the literal PDT and a year.  Matching ignores case, accepts
# one- or two-digit numbers and does not check the weekday.
ARCHIVE_DATE_PATTERN = (
    r"(?i)^(?:mon|tue|wed|thu|fri|sat|sun) ([a-z]{3}) (\d{1,2}) "
    r"(\d{1,2}):(\d{1,2}):([0-5]?\d) pdt (\d{4})\z"
)

# The wire format of a tweet date: yyyy-MM-ddTHH:mm:ss, no zone.
WIRE_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)\z"
WIRE_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Range arguments: an ISO date, optionally with a time and a zone.
RANGE_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)?(?:Z|[+-]\d{2}:?\d{2})?\z"


def _utc_timestamp(y, mo, d, h, mi, s) -> Column:
    """A UTC timestamp from integer parts; null when the parts are no real time."""
    return F.call_function("try_make_timestamp", y, mo, d, h, mi, s.cast("decimal(16,6)"), F.lit("UTC"))


def collapse_whitespace(raw: Column) -> Column:
    """Each run of whitespace as one space."""
    return F.regexp_replace(raw, r"\s+", " ")


def archive_date_parts(collapsed: Column) -> Column:
    """Weekday, month, day, hour, minute, second, zone and year of a collapsed date string."""
    return F.split(collapsed, "[ :]")


def archive_date_from_parts(ok: Column, parts: Column) -> Column:
    """The UTC timestamp of split date parts, null unless ``ok`` and a real time."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(parts[1]))
    ts = _utc_timestamp(
        parts[7].cast("int"),
        month.cast("int"),
        parts[2].cast("int"),
        parts[3].cast("int"),
        parts[4].cast("int"),
        parts[5].cast("int"),
    )
    return F.when(ok & (month > 0), ts)


def parse_archive_date(raw: Column) -> Column:
    """Archive date string to a UTC wall-clock timestamp, null if it does not parse.

    One pattern check, then a split on spaces and colons into weekday,
    month, day, hour, minute, second, zone and year.  Jobs over many
    records compute the collapsed text and its parts once per row first
    (see ``chirpflow.operators.archive.validate_records``).
    """
    collapsed = collapse_whitespace(raw)
    return archive_date_from_parts(collapsed.rlike(ARCHIVE_DATE_PATTERN), archive_date_parts(collapsed))


def parse_wire_date(raw: Column) -> Column:
    """Wire date string to a UTC timestamp; only the exact ISO form parses."""
    parts = F.split(raw, "[-T:]")
    ts = _utc_timestamp(*[parts[i].cast("int") for i in range(6)])
    return F.when(raw.rlike(WIRE_DATE_PATTERN), ts)


def format_wire_date(ts: Column) -> Column:
    """Timestamp to the wire format, in UTC."""
    return F.date_format(ts, WIRE_DATE_FORMAT)


def parse_range_bound(raw: Column) -> Column:
    """A range end given as an ISO date or date-time string; a bare date is midnight UTC."""
    return F.when(raw.rlike(RANGE_PATTERN), F.call_function("try_to_timestamp", raw))


def event_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.to_date(ts)


_BOUND = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:?\d{2})?$")


def to_instant(value) -> _dt.datetime | None:
    """Normalise a range argument to a naive UTC datetime.

    Accepts a ``date``, a ``datetime`` (an aware one is converted to UTC) or
    an ISO string; a bare date means its first instant.
    """
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        dt = value
    elif isinstance(value, _dt.date):
        dt = _dt.datetime(value.year, value.month, value.day)
    elif isinstance(value, str):
        text = value.strip()
        if not _BOUND.match(text):
            raise ValueError(f"not an ISO date or date-time: {value!r}")
        dt = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    else:
        raise ValueError(f"not a date or date-time: {value!r}")
    if dt.tzinfo is not None:
        dt = dt.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return dt


def instant_literal(value) -> Column:
    """A timestamp literal for a range argument, independent of the session zone."""
    dt = to_instant(value)
    seconds = dt.second + dt.microsecond / 1_000_000
    return F.make_timestamp(
        F.lit(dt.year),
        F.lit(dt.month),
        F.lit(dt.day),
        F.lit(dt.hour),
        F.lit(dt.minute),
        F.lit(seconds).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
