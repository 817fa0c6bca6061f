"""Parsing and resolving the exports' time text, in wall-clock time.

Results are ``timestamp_ntz``: times with no zone.  The export formats are
read from their parts with ``try_make_timestamp_ntz``, and differences and
buckets are computed from date and clock parts, so no step goes through the
session time zone and every job gives the same answer in any session.  Text
that does not match its format exactly, or names an impossible time, gives
NULL (never an error under ANSI mode).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Observation log times, e.g. ``2019-Sep-17 17:43:26``.
OBSERVATION_TS_FORMAT = "yyyy-MMM-dd HH:mm:ss"
#: Shift report filing times, e.g. ``3/2/2020 9:30:00 PM``.
REPORT_TS_FORMAT = "d/M/yyyy h:mm:ss a"
#: Placeholder date that prefixes bare clock times in shift reports.
CLOCK_PLACEHOLDER_DATE = "30/12/1899"
#: Dates such as ``7/5/2020`` (day first, unpadded).
DAY_FIRST_DATE_FORMAT = "d/M/yyyy"

#: English month abbreviations, January to December, as matched by ``MMM`` (any case).
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_OBSERVATION_RE = r"^\d{4}-[A-Za-z]{3}-\d{2} \d{2}:\d{2}:\d{2}\z"
_REPORT_RE = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm]\z"
_DATE_RE = r"^\d{1,2}/\d{1,2}/\d{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(c: Column) -> Column:
    return c.cast("int")


def _hour_of_12(hour: Column, marker: Column) -> Column:
    """24-hour clock from a 1-12 hour and an AM/PM marker; NULL for hours outside 1-12."""
    pm = F.upper(marker) == "PM"
    return F.when((hour >= 1) & (hour <= 12), (hour % 12) + F.when(pm, 12).otherwise(0))


def parse_observation_time(c: Column | str) -> Column:
    """``yyyy-MMM-dd HH:mm:ss`` (month abbreviation in any case) as ``timestamp_ntz``.

    The format has fixed width, so once one pattern check passes the parts
    are read by position.  A full month name, a one-digit day, trailing text
    or an impossible date gives NULL.
    """
    t = _col(c)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                             F.lower(F.substring(t, 6, 3))).cast("int")
    made = F.try_make_timestamp_ntz(_int(F.substring(t, 1, 4)), month, _int(F.substring(t, 10, 2)),
                                    _int(F.substring(t, 13, 2)), _int(F.substring(t, 16, 2)),
                                    _int(F.substring(t, 19, 2)))
    return F.when(t.rlike(_OBSERVATION_RE) & (month > 0), made)


def parse_report_time(c: Column | str) -> Column:
    """``d/M/yyyy h:mm:ss a`` (AM/PM in any case) as ``timestamp_ntz``; anything else gives NULL."""
    t = _col(c)
    p = F.split(t, "[/ :]")
    hour = _hour_of_12(_int(F.get(p, 3)), F.get(p, 6))
    made = F.try_make_timestamp_ntz(_int(F.get(p, 2)), _int(F.get(p, 1)), _int(F.get(p, 0)),
                                    hour, _int(F.get(p, 4)), _int(F.get(p, 5)))
    return F.when(t.rlike(_REPORT_RE), made)


def parse_day_first_date(c: Column | str) -> Column:
    """``d/M/yyyy`` as ``date``; anything else, or an impossible date, gives NULL."""
    t = _col(c)
    p = F.split(t, "/")
    made = F.try_make_timestamp_ntz(_int(F.get(p, 2)), _int(F.get(p, 1)), _int(F.get(p, 0)),
                                    F.lit(0), F.lit(0), F.lit(0))
    return F.when(t.rlike(_DATE_RE), made.cast("date"))


def parse_timestamp(c: Column | str, fmt: str) -> Column:
    """Text to ``timestamp_ntz`` by any Spark datetime pattern; bad text gives NULL.

    This general form parses through the session time zone; the export
    formats have zone-free parsers above.
    """
    if fmt == OBSERVATION_TS_FORMAT:
        return parse_observation_time(c)
    if fmt == REPORT_TS_FORMAT:
        return parse_report_time(c)
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("timestamp_ntz")


def parse_date(c: Column | str, fmt: str) -> Column:
    """Text to ``date`` by a datetime pattern; bad text gives NULL."""
    if fmt == DAY_FIRST_DATE_FORMAT:
        return parse_day_first_date(c)
    return parse_timestamp(c, fmt).cast("date")


def parse_clock_seconds(c: Column | str, placeholder: str = CLOCK_PLACEHOLDER_DATE) -> Column:
    """Seconds since midnight from ``<placeholder> h:mm:ss a`` text.

    Text with any other date, or with an unreadable or impossible clock,
    gives NULL.
    """
    t = _col(c)
    pattern = "^" + re.escape(placeholder) + r" \d{1,2}:\d{2}:\d{2} [AaPp][Mm]\z"
    p = F.split(F.substring(t, len(placeholder) + 2, 12), "[: ]")
    hour = _hour_of_12(_int(F.get(p, 0)), F.get(p, 3))
    minute, second = _int(F.get(p, 1)), _int(F.get(p, 2))
    valid = t.rlike(pattern) & (minute <= 59) & (second <= 59)
    return F.when(valid, hour * 3600 + minute * 60 + second)


def midnight(day: Column) -> Column:
    """Midnight starting the day of a date or ``timestamp_ntz``."""
    return F.to_date(day).cast("timestamp_ntz")


def at_clock_time(day: Column, seconds: Column, day_offset: int = 0) -> Column:
    """Midnight of ``day`` plus ``seconds``, ``day_offset`` days on."""
    start = midnight(day)
    if day_offset:
        start = F.timestamp_add("DAY", F.lit(day_offset), start)
    return F.timestamp_add("SECOND", seconds, start)


def latest_at_or_before(anchor: Column, seconds: Column) -> Column:
    """The latest occurrence of clock time ``seconds`` at or before ``anchor``.

    The candidate is the clock time on the anchor's own day; when it lies
    strictly after the anchor, the day before is used.  Equality keeps the same
    day.  A NULL anchor or clock time gives NULL.
    """
    same_day = at_clock_time(anchor, seconds)
    return F.when(anchor < same_day, F.timestamp_add("DAY", F.lit(-1), same_day)).otherwise(same_day)


def clock_of(ts: Column) -> Column:
    """Whole seconds since midnight of a ``timestamp_ntz``."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a ``timestamp_ntz``, from its date and clock."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + clock_of(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both ``timestamp_ntz``), in wall-clock time."""
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * 86400 + clock_of(end) - clock_of(start)


def hour_start(ts: Column) -> Column:
    """A ``timestamp_ntz`` floored to its hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def quarter_order(c: Column | str) -> Column:
    """Sort key for ``YYYY Qn`` quarter names: year, then quarter (NULL lowest)."""
    c = _col(c)
    return F.struct(
        F.regexp_extract(c, r"^\s*(\d{4})", 1).try_cast("int").alias("year"),
        F.regexp_extract(c, r"[Qq]\s*(\d)", 1).try_cast("int").alias("quarter"),
        c.alias("text"),
    )
