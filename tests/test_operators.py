import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from kerbside.operators.columns import (
    drop_sparse_columns,
    filter_nonzero,
    preview,
    reshape,
    select_columns,
    split_families,
)
from kerbside.operators.profiling import correlations, crosstab, histogram, profile, top_indicators, value_counts
from kerbside.operators.relational import attach_by_key, latest_by_key
from kerbside.plans.loads import indicator_rollup


def test_family_split_golden(spark):
    df = spark.createDataFrame([(1, 30, 1, 2, 3.0, "x", "Q1")],
                               "patientid int, age int, diag_a int, med_x int, meas_y double, medicare_no string, quartername string")
    out = {k: v.columns for k, v in split_families(df).items()}
    assert out["master"] == ["patientid", "quartername", "age", "medicare_no"]
    assert out["diag_"] == ["patientid", "quartername", "diag_a"]
    assert out["med_"] == ["patientid", "quartername", "med_x"]
    assert out["meas_"] == ["patientid", "quartername", "meas_y"]
    assert out["imm_"] == ["patientid", "quartername"]
    assert out["mbs_"] == ["patientid", "quartername"]


def test_family_split_covers_each_column_once(spark, sf0001):
    from kerbside.sources.extracts import read_extract
    df = read_extract(spark, sf0001, "patients")
    parts = split_families(df)
    keys = {"patientid", "patientlinkid", "quartername"}
    seen = [c for p in parts.values() for c in p.columns if c not in keys]
    assert sorted(seen) == sorted(c for c in df.columns if c not in keys)
    assert all(keys <= set(p.columns) for p in parts.values())


def test_rollup_golden(spark):
    rows = [(1, "a", 1, 10), (1, "a", 1, 12), (1, "a", 2, 11), (1, "a", 0, 99), (2, "a", None, 20),
            (2, "b", -1, 21), (None, "a", 1, 30), (None, "a", 1, 30)]
    df = spark.createDataFrame(rows, "patientlinkid long, diagnosis_indicator_name string, "
                                     "diagnosis_indicator_value int, patientid long")
    got = sorted(indicator_rollup(df, "diagnosis").collect(), key=str)
    assert [tuple(r) for r in got] == sorted([(1, "a", 1, 12), (1, "a", 2, 11), (2, "b", -1, 21), (None, "a", 1, 30)], key=str)


def test_text_rollup_keeps_raw_text(spark):
    rows = [(1, "x", "1", 5), (1, "x", " 1", 6), (1, "x", "1.0", 7), (1, "x", "N/A", 8), (1, "x", "0", 9),
            (1, "x", "", 10), (1, "x", None, 11), (1, "x", "0.5", 12)]
    df = spark.createDataFrame(rows, "patientlinkid long, immunisation_indicator_name string, "
                                     "immunisation_indicator_value string, patientid long")
    got = {r[2]: r[3] for r in indicator_rollup(df, "immunisation").collect()}
    assert got == {"1": 5, " 1": 6, "1.0": 7, "0.5": 12}


def test_select_and_reshape(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a b` int, c int, d int")
    assert select_columns(df, None).columns == df.columns
    assert select_columns(df, [""]).columns == df.columns
    assert select_columns(df, ["c", "a b"]).columns == ["c", "a b"]
    out = reshape(df, derive={"e": F.col("c") + 1}, rename={"c": "cc"}, drop=["d", "missing"])
    assert out.columns == ["a b", "cc", "e"]


def test_filter_nonzero_keeps_negatives(spark):
    df = spark.createDataFrame([(0,), (None,), (-1,), (3,)], "v int")
    assert sorted(r[0] for r in filter_nonzero(df, "v").collect()) == [-1, 3]


def test_drop_sparse_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, None, "y"), (3, 5, None)], "patientid int, rare int, common string")
    assert drop_sparse_columns(df).columns == ["patientid", "common"]


def test_latest_by_key_takes_greatest_and_skips_null_keys(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (1, 7, "c"), (2, None, "z"), (None, 9, "n")],
                               "k int, v int, s string")
    got = sorted(tuple(r) for r in latest_by_key(df, "k", [F.col("v").isNotNull(), F.col("v")]).collect())
    assert got == [(1, 7, "c"), (2, None, "z")]


def test_attach_by_key_multiplies_repeated_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "id int, x string")
    derived = df.select("id", F.upper("x").alias("y"))
    assert attach_by_key(df, derived, "id").count() == 4


def test_preview_orders(spark):
    df = spark.range(100).withColumn("k", (F.col("id") * 37) % 101)
    assert [r.k for r in preview(df, 3, ["k"]).collect()] == [0, 1, 2]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0, 5.0, None), (10.0, 5.0, None), (5.0, None, None), (None, 5.0, None)],
                               "a double, c double, e double")
    rows = {(r.column_name, r.bin): (r.lo, r.hi, r.n) for r in histogram(df, ["a", "c", "e"]).collect()}
    assert rows[("a", 10)] == (9.0, 10.0, 1)
    assert rows[("a", 6)] == (5.0, 6.0, 1)
    assert rows[("a", 1)] == (0.0, 1.0, 1)
    assert sum(v[2] for k, v in rows.items() if k[0] == "a") == 3
    assert rows[("c", 1)] == (5.0, 5.0, 3) and ("c", 2) not in rows
    assert not any(k[0] == "e" for k in rows)


def test_correlations_null_for_constant_and_short(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0, None), (2.0, 4.0, 1.0, 3.0), (3.0, 6.5, 1.0, None)],
                               "x double, y double, k double, s double")
    got = {(r.x, r.y): (r.n, r.r) for r in correlations(df, ["x", "y", "k", "s"]).collect()}
    assert got[("x", "y")][0] == 3 and got[("x", "y")][1] == pytest.approx(0.9986, abs=1e-3)
    assert got[("x", "k")] == (3, None)
    assert got[("x", "s")] == (1, None)
    assert len(got) == 6


def test_correlations_over_many_tasks(spark):
    """Large values that hardly vary, gaps, and a pair that is constant only where both are present."""
    draw = np.random.default_rng(3)
    x = 1e9 + draw.normal(size=3000)
    table = pd.DataFrame({"x": x, "y": x * 2 + draw.normal(size=3000), "z": draw.normal(size=3000), "k": np.where(draw.random(3000) < 0.5, 7.1, 8.3)})
    table.loc[table.k == 8.3, "z"] = None
    rows = [tuple(None if pd.isna(v) else float(v) for v in row) for row in table.itertuples(index=False)]
    df = spark.createDataFrame(rows, "x double, y double, z double, k double").repartition(7)
    for r in correlations(df, ["x", "y", "z", "k"]).collect():
        both = table[[r.x, r.y]].dropna()
        assert r.n == len(both)
        assert r.r is None if {r.x, r.y} == {"z", "k"} else r.r == pytest.approx(both.corr().iloc[0, 1], abs=1e-6)
    assert [(r.n, r.r) for r in correlations(df.limit(0), ["x", "y"]).collect()] == [(0, None)]


def test_crosstab_shares(spark):
    df = spark.createDataFrame([(1, 0, 1), (1, 1, None), (0, 0, 0), (None, 1, 1)], "a int, b int, c int")
    rows = crosstab(df, "a", ["b", "c"]).collect()
    for other in ("b", "c"):
        assert sum(r.n for r in rows if r.other == other) == 4
        for anchor in (0, 1, None):
            shares = [r.share for r in rows if r.other == other and r.anchor_value == anchor]
            assert sum(shares) == pytest.approx(1.0)


def test_value_counts_and_top_indicators(spark):
    df = spark.createDataFrame([("A", 1, 0), ("A ", 1, None), (None, 0, 1)], "s string, f1 int, f2 int")
    vc = {(r.column_name, r.value): r.n for r in value_counts(df, ["s"]).collect()}
    assert vc == {("s", "A"): 1, ("s", "A "): 1, ("s", None): 1}
    top = [(r.rank, r.indicator, r.n_positive) for r in top_indicators(df, ["f2", "f1"], k=2).orderBy("rank").collect()]
    assert top == [(1, "f1", 2), (2, "f2", 1)]


def test_profile_exact_and_approx_agree_on_counts(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (2, None), (None, "x")], "n int, s string")
    exact = {r.column_name: r for r in profile(df).collect()}
    approx = {r.column_name: r for r in profile(df, exact=False).collect()}
    assert (exact["n"].non_null, exact["n"].distinct_values, exact["n"].median) == (3, 2, 2.0)
    assert exact["n"].stddev == pytest.approx(0.57735, abs=1e-5)
    assert exact["s"].min_value is None and exact["s"].distinct_values == 2
    for c in ("n", "s"):
        assert (approx[c].n_rows, approx[c].non_null, approx[c].nulls) == (exact[c].n_rows, exact[c].non_null, exact[c].nulls)


def test_exact_quantiles_match_sorted_positions(spark):
    import random
    from kerbside.operators.profiling import exact_quantiles
    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 40)), rng.randint(1, 3)) for g in ("a", "b", None) for _ in range(rng.randint(1, 60))]
    rows.append(("c", None, 2))
    df = spark.createDataFrame(rows, "g string, v double, c long").repartition(5)
    probs = (0.0, 0.25, 0.5, 0.9, 1.0)
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in exact_quantiles(df, ["g"], "v", probs, count="c").collect()}
    assert set(got) == {"a", "b", None}
    for g in ("a", "b", None):
        values = sorted(v for k, v, c in rows if k == g and v is not None for _ in range(c))
        for p, q in zip(probs, got[g]):
            pos = p * (len(values) - 1)
            lo, hi = int(pos // 1), -int(-pos // 1)
            assert q == pytest.approx(values[lo] + (pos - lo) * (values[hi] - values[lo]))


def test_profile_reads_its_table_once(spark, scratch):
    path = f"{scratch}/profiled"
    spark.range(50).selectExpr("id", "if(id % 5 = 0, null, id % 7) AS v", "cast(id % 3 AS string) AS t").write.parquet(path)
    found = profile(spark.read.parquet(path))
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.column_name: (r.n_rows, r.non_null, r.distinct_values) for r in found.collect()} == {"id": (50, 50, 50), "v": (50, 40, 7), "t": (50, 50, 3)}
