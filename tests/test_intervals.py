"""Interval merging and interval joins against brute-force Python versions."""

import datetime as dt
import random

import pytest

from kerbside.operators.intervals import interval_join, label_episodes, merge_intervals, peak_overlap

BASE = dt.datetime(2020, 1, 1, 22, 0, 0)


def random_intervals(seed, n, observers=("a", "b", None)):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = BASE + dt.timedelta(seconds=rng.randrange(0, 3 * 3600))
        length = rng.choice([0, 0, 5, 60, 400, 2000, 5000])
        rows.append((i, rng.choice(observers), start, start + dt.timedelta(seconds=length), rng.choice(["x", "y", None])))
    return rows


def brute_episodes(rows, gap):
    out = []
    key = lambda r: ("" if r[1] is None else "~" + r[1], r[2], r[3], r[0])
    current = None
    for r in sorted(rows, key=key):
        if current is None or current["observer"] != r[1] or r[2] > current["end"] + dt.timedelta(seconds=gap):
            if current:
                out.append(current)
            current = {"observer": r[1], "start": r[2], "end": r[3], "n": 1, "tasks": {r[4]} - {None}}
        else:
            current["end"] = max(current["end"], r[3])
            current["n"] += 1
            current["tasks"] |= {r[4]} - {None}
    if current:
        out.append(current)
    return sorted((e["observer"] or "", e["start"], e["end"], e["n"], len(e["tasks"])) for e in out)


@pytest.mark.parametrize("seed, gap, bucket", [(1, 0, 3600), (2, 0, 600), (3, 300, 60), (4, 30, 7200)])
def test_merge_matches_sequential_merge(spark, seed, gap, bucket):
    rows = random_intervals(seed, 150)
    df = spark.createDataFrame(rows, "id long, observer string, s timestamp_ntz, e timestamp_ntz, task string")
    got = merge_intervals(df, "observer", "s", "e", tiebreak=("id",), gap_seconds=gap,
                          count_distinct="task", bucket_seconds=bucket).collect()
    got = sorted((r.observer or "", r.episode_start, r.episode_end, r.n_observations, r.n_tasks) for r in got)
    assert got == brute_episodes(rows, gap)
    for r in merge_intervals(df, "observer", "s", "e", gap_seconds=gap, bucket_seconds=bucket).collect():
        assert r.elapsed_seconds == (r.episode_end - r.episode_start).total_seconds()


def test_previous_row_in_episode(spark):
    rows = random_intervals(7, 120)
    df = spark.createDataFrame(rows, "id long, observer string, s timestamp_ntz, e timestamp_ntz, task string")
    got = {r.id: (r.is_first, r.prev_task) for r in
           label_episodes(df, "observer", "s", "e", tiebreak=("id",), carry=("task",), bucket_seconds=900).collect()}
    key = lambda r: ("" if r[1] is None else "~" + r[1], r[2], r[3], r[0])
    prev, max_end = None, None
    for r in sorted(rows, key=key):
        first = prev is None or prev[1] != r[1] or r[2] > max_end
        assert got[r[0]][0] == first
        if not first:
            assert got[r[0]][1] == prev[4]
        max_end = r[3] if first else max(max_end, r[3])
        prev = r


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(11)
    points = [(i, rng.choice(["s1", "s2", None]), BASE + dt.timedelta(seconds=rng.randrange(0, 6 * 3600)))
              for i in range(200)]
    spans = []
    for j in range(30):
        start = BASE + dt.timedelta(seconds=rng.randrange(0, 6 * 3600))
        length = rng.choice([-600, 0, 1800, 3 * 3600, 7 * 3600])
        spans.append((100 + j, rng.choice(["s1", "s2", None]), start, start + dt.timedelta(seconds=length)))
    spans.append((999, "s1", BASE, None))
    p = spark.createDataFrame(points, "pid long, site string, at timestamp_ntz")
    s = spark.createDataFrame(spans, "sid long, ssite string, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r.pid, r.sid) for r in interval_join(p, s, [("site", "ssite")], "at", "s", "e").collect())
    want = sorted((pid, sid) for pid, site, at in points for sid, ssite, st, en in spans
                  if site is not None and site == ssite and en is not None and st <= at < en)
    assert got == want


@pytest.mark.parametrize("bucket", [600, 3600, 10**6])
def test_peak_overlap_matches_a_sequential_sweep(spark, bucket):
    """Long intervals cross many buckets; equal ends and starts don't overlap, and empty intervals never count."""
    rows = [(k % 3, *interval[2:4]) for k, interval in enumerate(random_intervals(5, 240))] + [(9, BASE, BASE)]
    df = spark.createDataFrame(rows, "shift long, s timestamp_ntz, e timestamp_ntz")
    want = {}
    for shift in range(3):
        own = [(s, e) for k, s, e in rows if k == shift]
        open_at = {at: sum(s <= at < e for s, e in own) for at, _ in own}
        peak = max(open_at.values())
        want[shift] = (peak, min(at for at, n in open_at.items() if n == peak))
    assert {r.shift: (r.peak, r.peak_start) for r in peak_overlap(df, "shift", "s", "e", bucket).collect()} == want
