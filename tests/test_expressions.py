import datetime as dt

import pytest
from pyspark.sql import functions as F

from kerbside.functions.text import numeric_text, split_levels
from kerbside.functions.times import OBSERVATION_TS_FORMAT, parse_timestamp
from kerbside.plans.common import with_shift_times


def test_split_levels_golden(spark):
    df = spark.createDataFrame([("a|b",), ("a",), ("a|b|c",), ("a|",), ("|b",), (None,)], "t string")
    p, s = split_levels("t")
    got = [tuple(r) for r in df.select(p, s).collect()]
    assert got == [("a", "b"), ("a", None), ("a", "b"), ("a", ""), ("", "b"), (None, None)]


def test_observation_times_parse_strictly(spark):
    rows = [("2019-Sep-17 17:43:26",), ("2019-sep-07 07:03:26",), ("2019-September-17 17:43:26",),
            ("2019-Sep-7 17:43:26",), ("2019-Sep-17 17:43:26 (edited)",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_timestamp("t", OBSERVATION_TS_FORMAT)).collect()]
    assert got == [dt.datetime(2019, 9, 17, 17, 43, 26), dt.datetime(2019, 9, 7, 7, 3, 26), None, None, None, None]


# Each row: report date, start clock, end clock, expected start, expected end.
SHIFT_CASES = [
    ("3/2/2020 9:30:00 PM", "6:00:00 PM", "9:00:00 PM", dt.datetime(2020, 2, 3, 18), dt.datetime(2020, 2, 3, 21)),
    ("4/2/2020 8:00:00 AM", "6:00:00 PM", "9:00:00 PM", dt.datetime(2020, 2, 3, 18), dt.datetime(2020, 2, 3, 21)),
    ("4/2/2020 1:30:00 AM", "10:00:00 PM", "1:00:00 AM", dt.datetime(2020, 2, 3, 22), dt.datetime(2020, 2, 4, 1)),
    ("3/2/2020 9:00:00 PM", "6:00:00 PM", "9:00:00 PM", dt.datetime(2020, 2, 3, 18), dt.datetime(2020, 2, 3, 21)),
    ("3/2/2020 8:00:00 PM", "6:00:00 PM", "9:00:00 PM", dt.datetime(2020, 2, 3, 18), dt.datetime(2020, 2, 2, 21)),
    ("1/3/2020 12:10:00 AM", "12:00:00 PM", "12:00:00 AM", dt.datetime(2020, 2, 29, 12), dt.datetime(2020, 3, 1, 0)),
    ("3/2/2020 9:30:00 PM", None, "9:00:00 PM", None, dt.datetime(2020, 2, 3, 21)),
    ("junk", "6:00:00 PM", "9:00:00 PM", None, None),
    ("3/2/2020 9:30:00 pm", "6pm", "late", None, None),
]


@pytest.mark.parametrize("report, start, end, want_start, want_end", SHIFT_CASES)
def test_shift_time_golden_cases(spark, report, start, end, want_start, want_end):
    clock = (lambda t: None if t is None or t in ("6pm", "late") else "30/12/1899 " + t)
    raw_start = "junk" if start is None else clock(start) if start not in ("6pm",) else "6pm"
    raw_end = "30/12/1899 late" if end == "late" else clock(end)
    df = spark.createDataFrame([(1, report, raw_start, raw_end)],
                               "shift_report_id long, shift_report_date string, start_time string, end_time string")
    row = with_shift_times(df).first()
    assert row["start_time_converted"] == want_start
    assert row["end_time_converted"] == want_end
    if want_start or want_end:
        assert row["shift_report_date_converted"] is not None


def test_resolved_times_lie_in_the_day_before_the_report(spark):
    hours = [f"{h % 12 or 12}:{m:02d}:00 {'AM' if h < 12 else 'PM'}" for h in range(24) for m in (0, 30)]
    rows = [(i, "15/6/2020 " + hours[(i * 7) % len(hours)], "30/12/1899 " + hours[i % len(hours)], None)
            for i in range(len(hours))]
    df = spark.createDataFrame(rows, "shift_report_id long, shift_report_date string, start_time string, end_time string")
    r = F.try_to_timestamp("shift_report_date", F.lit("d/M/yyyy h:mm:ss a")).cast("timestamp_ntz")
    out = with_shift_times(df).select(r.alias("r"), "start_time_converted").collect()
    for rep, start in out:
        assert rep - dt.timedelta(days=1) < start <= rep


def test_numeric_text(spark):
    vals = ["1", " 1", "1.0", "0.5", "0", "N/A", "yes", "", None, "-1", "1e2", "\t2 "]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(numeric_text("v")).collect()]
    assert got == [1.0, 1.0, 1.0, 0.5, 0.0, None, None, None, None, -1.0, 100.0, 2.0]


def test_jobs_ignore_the_session_time_zone(spark, sf0001):
    from kerbside.plans import loads, observations, shifts
    from compare import spark_rows

    jobs = [loads.shift_measures, observations.conversation_episodes, observations.observation_duration_check,
            shifts.shift_duration_summary, shifts.shift_filing_delay_summary]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [spark_rows(job(spark, sf0001)) for job in jobs]
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        local = [spark_rows(job(spark, sf0001)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local


def test_daylight_saving_gap_keeps_wall_clock(spark):
    from kerbside.functions.times import parse_observation_time, seconds_between
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        df = spark.createDataFrame([("2019-Oct-06 02:30:00", "2019-Oct-06 01:30:00")], "a string, b string")
        row = df.select(parse_observation_time("a").alias("a"), parse_observation_time("b").alias("b")).first()
        assert row.a == dt.datetime(2019, 10, 6, 2, 30)
        gap = df.select(seconds_between(parse_observation_time("b"), parse_observation_time("a"))).first()[0]
        assert gap == 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_times_ending_in_a_line_break_are_unreadable(spark):
    from kerbside.functions.times import parse_clock_seconds, parse_observation_time, parse_report_time
    row = spark.createDataFrame([("3/2/2020 9:30:00 PM\n", "30/12/1899 6:30:00 PM\n", "2019-Sep-17 17:43:26\n")], "a string, b string, c string")
    assert row.select(parse_report_time("a"), parse_clock_seconds("b"), parse_observation_time("c")).first() == (None, None, None)
