"""Pieces shared by the jobs: default targets, filing times and resolved shift times."""

from __future__ import annotations

import re
import zlib

from pyspark.sql import Column, DataFrame, SparkSession

from kerbside.functions.times import (
    OBSERVATION_TS_FORMAT,
    REPORT_TS_FORMAT,
    latest_at_or_before,
    parse_clock_seconds,
    parse_timestamp,
)
from kerbside.sources.targets import Target
from kerbside.streaming.sinks import KeyedTable


def default_target(spark: SparkSession, source_dir: str) -> Target:
    """The session's output folder, one sub-folder per source data set."""
    name = source_dir.rstrip("/").rsplit("/", 1)[-1] or "source"
    return Target.default(spark).child(re.sub(r"[^A-Za-z0-9._-]", "_", name))


def current_table(spark: SparkSession, source_dir: str, name: str, key: str) -> KeyedTable:
    """The table in the session's output folder that deliveries in one source folder are merged into."""
    folder = f"{name}-{zlib.crc32(source_dir.rstrip('/').encode()):08x}"
    return KeyedTable(default_target(spark, source_dir).path(folder), [key])


def report_filed_at(c: str = "shift_report_date") -> Column:
    """The filing timestamp R of a shift report; NULL when the text is not ``d/M/yyyy h:mm:ss a``."""
    return parse_timestamp(c, REPORT_TS_FORMAT)


def with_shift_times(df: DataFrame) -> DataFrame:
    """Add the report date and the resolved start and end of each shift.

    ``shift_report_date_converted`` is the date of R.  Each clock time resolves
    independently to its latest occurrence at or before R, so a report filed
    mid-shift gets an end before its start.
    """
    r = report_filed_at()
    return df.withColumns({
        "shift_report_date_converted": r.cast("date"),
        "start_time_converted": latest_at_or_before(r, parse_clock_seconds("start_time")),
        "end_time_converted": latest_at_or_before(r, parse_clock_seconds("end_time")),
    })


def observation_time(c: str) -> Column:
    """An observation log time (``yyyy-MMM-dd HH:mm:ss``) as ``timestamp_ntz``."""
    return parse_timestamp(c, OBSERVATION_TS_FORMAT)

