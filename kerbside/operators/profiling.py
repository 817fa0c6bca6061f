"""Profiling operators: the tables behind distribution charts.

Wide tables are profiled in long form: each row is turned into one
``(column_name, value)`` row per profiled column inside the scan's pipeline,
and a grouped aggregation does the rest.  The number of jobs therefore does
not grow with the number of columns, the aggregation buffers stay narrow
enough for whole-stage code generation, and every aggregation has a map-side
partial step.  Only tables bounded by the column count (per-column minimum and
maximum, say) are ever broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import materialize

NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double"}

#: Quantile accuracy of the approximate jobs: rank error at most n / accuracy.
APPROX_ACCURACY = 10000
#: Relative standard deviation of approximate distinct counts.
APPROX_DISTINCT_RSD = 0.01


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _types(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def is_numeric(type_name: str) -> bool:
    return type_name in NUMERIC_TYPES or type_name.startswith("decimal")


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                numeric: bool = True, text: bool = False) -> DataFrame:
    """One row per input row and column: ``keep..., column_name, [num], [txt]``.

    ``num`` is the value as double (NULL for text columns) and ``txt`` the
    value as text.
    """
    types = _types(df)
    fields = []
    for c in columns:
        parts = [F.lit(c).alias("column_name")]
        if numeric:
            parts.append((_q(c).cast("double") if is_numeric(types[c]) else F.lit(None).cast("double")).alias("num"))
        if text:
            parts.append(_q(c).cast("string").alias("txt"))
        fields.append(F.struct(*parts))
    return df.select(*[_q(k) for k in keep], F.inline(F.array(*fields)))


def exact_quantiles(values: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    count: str | None = None) -> DataFrame:
    """Exact quantiles per group, linearly interpolated between the two nearest ranks.

    ``values`` holds ``keys``, a numeric ``value`` and optionally ``count``
    (the multiplicity of that row's value).  Returns ``keys`` and one column
    ``q0, q1, ...`` per probability; groups with no non-NULL value are left
    out.  For ``n`` values and probability ``p`` the quantile is at position
    ``p * (n - 1)`` of the sorted values.

    No group is gathered into one task: the rows are range-partitioned by
    (group, value), running counts are taken inside each partition, and each
    partition's offset within its group comes from a summary with one row
    per partition and group.  The summary also tells which partition holds a
    needed rank, so rows are picked by partition and group.  The partitioned
    rows are stored once: running counts and summary must see the same numbers.
    """
    gkey = F.to_json(F.struct(*[F.col(k) for k in keys])) if keys else F.lit("")
    c = F.col(count).cast("long") if count else F.lit(1).cast("long")
    v = values.where(F.col(value).isNotNull()).select(
        gkey.alias("_g"), F.col(value).cast("double").alias("_v"), c.alias("_c"))
    ranged = materialize(v.repartitionByRange("_g", "_v").withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn("_before", F.coalesce(F.sum("_c").over(
        Window.partitionBy("_pid", "_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    parts = ranged.groupBy("_pid", "_g").agg(F.sum("_c").alias("_pc"))
    offsets = parts.select("_pid", "_g", "_pc", F.coalesce(F.sum("_pc").over(
        Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    named = values.where(F.col(value).isNotNull()).select(gkey.alias("_g"), *[F.col(k) for k in keys], c.alias("_c"))
    totals = named.groupBy("_g").agg(F.sum("_c").alias("_n"), *[F.first(k).alias(k) for k in keys])
    targets = (totals.select("_g", "_n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "_p"))
               .withColumn("_pos", F.col("_p") * (F.col("_n") - 1))
               .select("_g", "_i", F.floor("_pos").cast("long").alias("_lo"), F.ceil("_pos").cast("long").alias("_hi"),
                       (F.col("_pos") - F.floor("_pos")).alias("_frac")))
    covers = lambda r: (F.col(r) >= F.col("_from")) & (F.col(r) < F.col("_to"))
    wanted = offsets.join(targets, "_g").where((F.col("_hi") >= F.col("_off")) & (F.col("_lo") < F.col("_off") + F.col("_pc")))
    placed = local.join(wanted, ["_pid", "_g"]).withColumn("_from", F.col("_off") + F.col("_before"))
    hits = placed.withColumn("_to", F.col("_from") + F.col("_c")).where(covers("_lo") | covers("_hi"))
    picked = hits.groupBy("_g", "_i").agg(
        F.max(F.when(covers("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(covers("_hi"), F.col("_v"))).alias("_vhi"),
        F.first("_frac").alias("_frac"))
    q = F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
    wide = picked.groupBy("_g").agg(*[F.max(F.when(F.col("_i") == i, q)).alias(f"q{i}") for i in range(len(probs))])
    if not keys:
        return wide.drop("_g")
    return wide.join(totals.select("_g", *keys), "_g").select(*keys, *[f"q{i}" for i in range(len(probs))])


def profile(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """One row per column: type, counts, distinct values and, for numbers, range, mean, spread and quartiles.

    Exact mode first collapses each column to its distinct values with their
    counts, then computes distinct counts and interpolated quartiles from
    those (:func:`exact_quantiles`, which never gathers a column into one
    task); the sample standard deviation is taken around the exact mean.  Approximate
    mode keeps counts, range, mean and standard deviation exact and estimates
    distinct counts (HyperLogLog++) and quartiles (Greenwald-Khanna) with
    bounded memory, for very large extracts.
    """
    columns = list(columns or df.columns)
    return profile_tables({"": df.select(*[_q(c) for c in columns])}, exact).drop("table_name")


def profile_tables(tables: Mapping[str, DataFrame], exact: bool = True) -> DataFrame:
    """:func:`profile` of several tables at once: ``table_name`` first, one row per table and column.

    The long forms of all tables are unioned before aggregating, so the
    number of jobs and stages does not grow with the number of tables.
    """
    types = {(t, f.name): f.dataType.simpleString() for t, df in tables.items() for f in df.schema.fields}
    type_rows = F.create_map(*[x for (t, c), typ in types.items() for x in (F.lit(t + "\u0000" + c), F.lit(typ))])
    numeric_keys = [F.lit(t + "\u0000" + c) for (t, c), typ in types.items() if is_numeric(typ)]
    numeric_cols = F.array(*(numeric_keys or [F.lit(None).cast("string")]))
    longf = None
    for t, df in tables.items():
        part = long_values(df, df.columns, numeric=True, text=True).select(F.lit(t).alias("table_name"), "*")
        longf = part if longf is None else longf.unionByName(part)
    keys = ["table_name", "column_name"]
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    if exact:
        # Every figure comes from the distinct values, so they are counted once and stored without their text.
        values = materialize(longf.groupBy(*keys, "txt").agg(F.count(F.lit(1)).alias("c"), F.max("num").alias("num"))
                             .select(*keys, F.col("txt").isNotNull().alias("given"), "c", "num"))
        stats = values.groupBy(*keys).agg(
            F.sum("c").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("given"), F.col("c"))), F.lit(0)).alias("non_null"),
            F.count_if("given").alias("distinct_values"),
            F.min("num").alias("min_value"),
            F.max("num").alias("max_value"),
            F.try_divide(F.sum(F.col("num") * F.col("c")), F.sum(F.when(F.col("num").isNotNull(), F.col("c")))).alias("mean"),
        )
        # One row per table and column: bounded by the schemas, so broadcast.
        spread = (values.join(F.broadcast(stats.select(*keys, "mean", "non_null")), keys)
                  .groupBy(*keys).agg(F.try_divide(
                      F.sum(F.col("c") * (F.col("num") - F.col("mean")) * (F.col("num") - F.col("mean"))),
                      F.max("non_null") - 1).alias("_var")))
        quartiles = exact_quantiles(values, keys, "num", (0.25, 0.5, 0.75), count="c")
        stats = (stats.join(spread, keys).join(quartiles, keys, "left")
                 .withColumn("stddev", F.when(F.col("_var").isNotNull(), F.sqrt(F.greatest(F.col("_var"), F.lit(0.0)))))
                 .withColumn("_q", F.array("q0", "q1", "q2")))
    else:
        stats = longf.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("txt").alias("non_null"),
            F.approx_count_distinct("txt", APPROX_DISTINCT_RSD).alias("distinct_values"),
            F.min("num").alias("min_value"),
            F.max("num").alias("max_value"),
            F.avg("num").alias("mean"),
            F.stddev_samp("num").alias("stddev"),
            F.percentile_approx("num", probs, APPROX_ACCURACY).alias("_q"),
        )
    key = F.concat(F.col("table_name"), F.lit("\u0000"), F.col("column_name"))
    numeric = F.array_contains(numeric_cols, key)

    def num(c: Column) -> Column:
        return F.when(numeric, c).cast("double")

    return stats.select(
        "table_name", "column_name",
        type_rows[key].alias("data_type"),
        F.col("n_rows").cast("long"), F.col("non_null").cast("long"),
        (F.col("n_rows") - F.col("non_null")).cast("long").alias("nulls"),
        F.col("distinct_values").cast("long"),
        num(F.col("min_value")).alias("min_value"), num(F.col("max_value")).alias("max_value"),
        num(F.col("mean")).alias("mean"), num(F.col("stddev")).alias("stddev"),
        num(F.get("_q", 0)).alias("q1"), num(F.get("_q", 1)).alias("median"), num(F.get("_q", 2)).alias("q3"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n, share)`` for every value of each column, NULL included.

    Values are compared as text exactly as stored; share is over all rows.
    """
    counts = (long_values(df, columns, numeric=False, text=True)
              .groupBy("column_name", F.col("txt").alias("value")).agg(F.count(F.lit(1)).alias("n")))
    # One total per column: a table bounded by the column count, so it is broadcast.
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_total"))
    return (counts.join(F.broadcast(totals), "column_name")
                  .select("column_name", "value", "n", (F.col("n") / F.col("_total")).alias("share")))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins per numeric column: ``(column_name, bin, lo, hi, n)``.

    With ``lo0``/``hi0`` the non-NULL minimum and maximum and
    ``w = (hi0 - lo0) / bins``, a value ``v`` falls in bin
    ``min(bins, floor((v - lo0) / w) + 1)``; the maximum goes in the last bin.
    Empty bins are listed with ``n = 0``, a constant column has one bin and a
    column with no values has none.  The per-column range table has one row
    per column and is broadcast.
    """
    longf = long_values(df, columns).where(F.col("num").isNotNull())
    ranges = longf.groupBy("column_name").agg(F.min("num").alias("lo0"), F.max("num").alias("hi0"))
    w = (F.col("hi0") - F.col("lo0")) / F.lit(bins)
    single = F.col("hi0") == F.col("lo0")
    bin_of = F.when(single, F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.floor((F.col("num") - F.col("lo0")) / w) + 1).cast("int")))
    counts = (longf.join(F.broadcast(ranges), "column_name")
                   .groupBy("column_name", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    grid = ranges.select("column_name", "lo0", "hi0",
                         F.explode(F.sequence(F.lit(1), F.when(single, F.lit(1)).otherwise(F.lit(bins)))).alias("bin"))
    b = F.col("bin")
    grid = grid.select(
        "column_name", b.cast("int").alias("bin"),
        F.when(single, F.col("lo0")).otherwise(F.col("lo0") + (b - 1) * w).alias("lo"),
        F.when(single | (b == bins), F.col("hi0")).otherwise(F.col("lo0") + b * w).alias("hi"))
    return (grid.join(counts, ["column_name", "bin"], "left")
                .select("column_name", "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def date_counts(df: DataFrame, column: str, unit: str = "month") -> DataFrame:
    """Rows per calendar period of a date column: ``(period, n)``; NULL dates form one row."""
    return df.groupBy(F.trunc(F.to_date(_q(column)), unit).alias("period")).agg(F.count(F.lit(1)).alias("n"))


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each two columns: moments of the first over rows where both are present, and of their product."""
    names, at, sums = ["i", "j", "n", "mean", "spread", "least", "most", "other", "product"], None, None
    for batch in batches:
        values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        there = np.array([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]).T
        if at is None:
            # Sums are taken around a value of each column's own size, so that large values lose no digits.
            at = np.array([column[own][0] if own.any() else 0.0 for column, own in zip(values.T, there.T)])
            sums, least, most = np.zeros((4, len(at), len(at))), np.full((len(at),) * 2, np.inf), np.full((len(at),) * 2, -np.inf)
        around, both = np.where(there, values - at, 0.0), there.astype(float)
        sums += both.T @ both, around.T @ both, (around * around).T @ both, around.T @ around
        for j, own in enumerate(there.T):
            least[:, j] = np.minimum(least[:, j], np.where(there[own], values[own], np.inf).min(axis=0, initial=np.inf))
            most[:, j] = np.maximum(most[:, j], np.where(there[own], values[own], -np.inf).max(axis=0, initial=-np.inf))
    if at is None:
        return
    n, total, squares, products = sums
    mean = np.divide(total, n, out=np.zeros_like(n), where=n > 0)
    i, j = np.indices(n.shape).reshape(2, -1)
    columns = (n, mean + at[:, None], squares - n * mean**2, least, most, mean.T + at, products - n * mean * mean.T)
    yield pa.record_batch([pa.array(i), pa.array(j), *(pa.array(c.ravel()) for c in columns)], names)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair ``x`` before ``y`` over rows where both are present.

    ``(x, y, n, r)``; ``r`` is NULL when fewer than two rows have both or
    either column is constant on them.  Each task takes the moments of all
    pairs from its rows as matrix products, in one pass, and hands on one row a
    pair.  The moments of all tasks then add up.
    """
    given = df.select(*(_q(c).cast("double").alias(f"c{k}") for k, c in enumerate(columns)))
    parts = given.mapInArrow(_pair_moments, "i long, j long, n double, mean double, spread double, least double, most double, other double, product double")
    # How far each task's means lie from those of all rows; there is one row a task and pair.
    n, pair = F.col("n"), Window.partitionBy("i", "j")
    off, other_off = (F.col(c) - F.sum(n * F.col(c)).over(pair) / F.sum(n).over(pair) for c in ("mean", "other"))
    sides = materialize(parts.where("n > 0").withColumns({"off": off, "other_off": other_off}).groupBy("i", "j").agg(
        F.sum("n").alias("n"), (F.min("least") < F.max("most")).alias("varies"),
        F.sum(F.col("spread") + n * F.col("off") ** 2).alias("spread"),
        F.sum(F.col("product") + n * F.col("off") * F.col("other_off")).alias("product")))
    x, y = sides.alias("x"), sides.alias("y")
    found = x.join(y, (F.col("x.i") == F.col("y.j")) & (F.col("x.j") == F.col("y.i"))).select(
        F.col("x.i").alias("i"), F.col("x.j").alias("j"), F.col("x.n").alias("n"),
        F.when(F.col("x.varies") & F.col("y.varies"), F.try_divide("x.product", F.sqrt(F.col("x.spread") * F.col("y.spread")))).alias("r"))
    pairs = [(i, j, a, b) for i, a in enumerate(columns) for j, b in enumerate(columns) if i < j]
    grid = df.sparkSession.createDataFrame(pairs, "i long, j long, x string, y string")
    return grid.join(found, ["i", "j"], "left").select("x", "y", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r")


def crosstab(df: DataFrame, anchor: str, others: Sequence[str]) -> DataFrame:
    """Joint counts of ``anchor`` against each of ``others``: ``(other, anchor_value, other_value, n, share)``.

    NULL is a level.  Share is within ``(other, anchor_value)``.
    """
    pairs = F.array(*[F.struct(F.lit(o).alias("other"), _q(o).alias("other_value")) for o in others])
    counts = (df.select(_q(anchor).alias("anchor_value"), F.inline(pairs))
                .groupBy("other", "anchor_value", "other_value").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy(F.col("other").alias("_o"), F.col("anchor_value").alias("_a")).agg(
        F.sum("n").alias("_total"))
    on = (F.col("other") == F.col("_o")) & F.col("anchor_value").eqNullSafe(F.col("_a"))
    return counts.join(totals, on).select("other", "anchor_value", "other_value", "n",
                                          (F.col("n") / F.col("_total")).alias("share"))


def set_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(indicator, n_positive, n_rows)``: rows where each column is non-NULL and not 0."""
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_if(_q(c).isNotNull() & (_q(c) != 0)).alias(f"c{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("indicator"), F.col(f"c{i}").alias("n_positive"))
                     for i, c in enumerate(columns)])
    return wide.select(F.inline(rows), "n_rows")


def top_indicators(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` columns most often set, ties by name: ``(rank, indicator, n_positive, share)``.

    Ranking runs over one row per column.
    """
    counts = set_counts(df, columns)
    rank = F.row_number().over(Window.orderBy(F.col("n_positive").desc(), F.col("indicator").asc()))
    return (counts.select(rank.alias("rank"), "indicator", "n_positive",
                          (F.col("n_positive") / F.col("n_rows")).alias("share"))
                  .where(F.col("rank") <= k))


def grouped_quantiles_approx(df: DataFrame, by: Sequence[str], columns: Sequence[str],
                             probs: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per group and column: exact non-NULL count and approximate quantiles ``p50, p90, p99``.

    Each quantile is a value of the column whose rank is within
    ``n / APPROX_ACCURACY`` of the exact one; the sketches merge map-side, so
    memory per group is bounded whatever the group's size.
    """
    longf = long_values(df, columns, keep=by)
    q = F.percentile_approx("num", F.array(*[F.lit(p) for p in probs]), APPROX_ACCURACY)
    stats = longf.groupBy(*by, "column_name").agg(F.count("num").alias("n"), q.alias("_q"))
    names = [f"p{round(p * 100):02d}" for p in probs]
    return stats.select(*by, "column_name", "n", *[F.get("_q", i).alias(nm) for i, nm in enumerate(names)])
