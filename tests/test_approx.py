"""Approximate jobs stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from kerbside.plans import patients, shifts
from kerbside.sources.extracts import read_extract


def test_approx_profile_bounds(spark, sf001):
    exact = {r.column_name: r for r in patients.patient_column_profile(spark, sf001).collect()}
    approx = {r.column_name: r for r in patients.patient_column_profile_approx(spark, sf001).collect()}
    df = read_extract(spark, sf001, "patients")
    off = 0
    for name, e in exact.items():
        a = approx[name]
        assert (a.n_rows, a.non_null, a.nulls, a.min_value, a.max_value) == (e.n_rows, e.non_null, e.nulls, e.min_value, e.max_value)
        if e.mean is not None:
            assert math.isclose(a.mean, e.mean, rel_tol=1e-9)
        if e.stddev is not None:
            assert math.isclose(a.stddev, e.stddev, rel_tol=1e-9, abs_tol=1e-12)
        rel = abs(a.distinct_values - e.distinct_values) / max(e.distinct_values, 1)
        assert rel <= 0.15
        off += rel > 0.05
        if e.q1 is not None:
            values = sorted(float(r[0]) for r in df.where(F.col(name).isNotNull()).select(name).collect())
            n = len(values)
            for q, p in ((a.q1, 0.25), (a.median, 0.5), (a.q3, 0.75)):
                assert q in values
                lo, hi = values.index(q), n - 1 - values[::-1].index(q)
                target = p * (n - 1)
                assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert off <= 0.05 * len(exact)


def _check_quantiles(rows, values_of):
    for r in rows:
        values = values_of(r)
        n = len(values)
        assert r.n == n
        if n == 0:
            assert r.p50 is None
            continue
        for q, p in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert q in values
            lo, hi = values.index(q) + 1, n - values[::-1].index(q)
            rank = math.ceil(p * n)
            assert lo - 0.01 * n <= rank <= hi + 0.01 * n


def test_usage_quantiles(spark, sf001):
    df = read_extract(spark, sf001, "patients")
    rows = patients.patient_usage_quantiles_approx(spark, sf001).collect()
    data = {}
    for r in df.select("quartername", *patients.USAGE_ATTRIBUTES).collect():
        for c in patients.USAGE_ATTRIBUTES:
            if r[c] is not None:
                data.setdefault((r.quartername, c), []).append(float(r[c]))
    _check_quantiles(rows, lambda r: sorted(data.get((r.quartername, r.column_name), [])))


def test_shift_quantiles(spark, sf001):
    rows = shifts.shift_measure_quantiles_approx(spark, sf001).collect()
    data = {}
    cols = ["turned_away", "nursing_consult", "medical_consult", "patient_conversation"]
    for r in shifts.current_shifts_all(spark, sf001).select("site", *cols).collect():
        for c in cols:
            if r[c] is not None:
                data.setdefault((r.site, c), []).append(float(r[c]))
    _check_quantiles(rows, lambda r: sorted(data.get((r.site, r.column_name), [])))
