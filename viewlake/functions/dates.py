"""Day and capture-time parsing, all zone-free.

Days are taken as written: the date an element's text begins with. Nothing is
converted through a time zone, so the session's zone never moves a day.
Every parser returns null for text it does not accept, under ANSI mode too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day text: yyyy-M-d at the start, then the end, or 'T' or a space and anything.
DAY_PREFIX_PATTERN = r"(?s)^\d{4}-\d{1,2}-\d{1,2}([T ].*)?\z"
# A whole-text date: yyyy-M-d and nothing else.
STRICT_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"
# Capture times as the collector writes them.
ISO_MICROS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}\z"
SECONDS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(text: str | Column) -> Column:
    """The calendar day a day text names, or null.

    After trimming spaces the text must start with a real date written
    ``yyyy-M-d`` (one- or two-digit month and day), followed by the end or by
    'T' or a space and anything. A zone suffix is ignored, never applied.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(DAY_PREFIX_PATTERN), t.try_cast("date"))


def strict_date(text: str | Column) -> Column:
    """A date when the whole text is ``yyyy-M-d`` and a real date; spaces make it invalid."""
    t = _col(text)
    return F.when(t.rlike(STRICT_DATE_PATTERN), t.try_cast("date"))


def _valid_clock(t: Column) -> Column:
    hour = F.substring(t, 12, 2).cast("int")
    minute = F.substring(t, 15, 2).cast("int")
    second = F.substring(t, 18, 2).cast("int")
    return (hour < 24) & (minute < 60) & (second < 60) & F.substring(t, 1, 10).try_cast("date").isNotNull()


def iso_local_time(text: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` read as a zone-free timestamp, or null."""
    t = _col(text)
    ok = t.rlike(ISO_MICROS_PATTERN) & _valid_clock(t)
    return F.when(ok, t.try_cast("timestamp_ntz"))


def seconds_local_time(text: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as a zone-free timestamp, or null."""
    t = _col(text)
    ok = t.rlike(SECONDS_PATTERN) & _valid_clock(t)
    return F.when(ok, t.try_cast("timestamp_ntz"))


def capture_time(utcisonow: str | Column = "utcisonow", timestamp: str | Column = "timestamp") -> Column:
    """A snapshot's capture time: ``utcisonow`` when readable, else ``timestamp``."""
    return F.coalesce(iso_local_time(utcisonow), seconds_local_time(timestamp))


def capture_day(utcisonow: str | Column = "utcisonow", timestamp: str | Column = "timestamp") -> Column:
    """The date of :func:`capture_time`."""
    return F.to_date(capture_time(utcisonow, timestamp))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def element_timestamp(day: str | Column) -> Column:
    """Renders a day the way the collector writes element days: ``yyyy-MM-ddT00:00:00Z``."""
    return F.date_format(_col(day), "yyyy-MM-dd'T'00:00:00'Z'")
