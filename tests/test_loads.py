"""Loads: reruns converge, failures are reported per table, CSV files load like Parquet, and releases switch at once."""

import os
import shutil
import uuid

import pytest

from pyspark.sql import functions as F
from kerbside.plans.loads import load_all
from kerbside.sources.csv import fields_span_lines, read_csv, write_csv
from kerbside.sources.extracts import read_raw
from kerbside.sources.targets import PublishError, Target, write_table


def test_rerun_converges_to_one_clean_run(spark, scratch, sf0001):
    target = Target.folder(f"{scratch}/warehouse-{uuid.uuid4().hex}")
    first = sorted(load_all(spark, sf0001, target))
    second = sorted(load_all(spark, sf0001, target))
    assert first == second and len(first) == 15
    for table, n_rows, _ in second:
        assert target.read(spark, table).count() == n_rows


def test_missing_extract_fails_only_its_tables(spark, scratch, sf0001):
    source = f"{scratch}/partial-{uuid.uuid4().hex}"
    os.makedirs(source)
    for name in os.listdir(sf0001):
        if name != "observations.parquet":
            shutil.copy(os.path.join(sf0001, name), source)
    target = Target.folder(f"{scratch}/warehouse-{uuid.uuid4().hex}")
    with pytest.raises(PublishError) as err:
        load_all(spark, source, target)
    assert set(err.value.failures) == {"TANDM_MASTER", "TANDM_TASK"}
    assert len(err.value.written) == 13


def test_csv_text_arrives_unchanged(spark, scratch):
    """Made-up text that a CSV reader may mistake for something else."""
    texts = ["007", "1.0", "30/12/1899", "12:30:00", " both ends ", "a \\ b\\", 'say "no", twice', "one\ntwo\r\nthree\rfour", "\u00e9 \u4e2d", "#1", "NULL", '"']
    rows = spark.createDataFrame([(k, text, text) for k, text in enumerate(texts)], "patientid long, medicare_no string, other string")
    write_csv(rows, f"{scratch}/texts/patients.csv")
    found = read_raw(spark, f"{scratch}/texts", "patients")
    assert found.dtypes == rows.dtypes and sorted(found.collect()) == sorted(rows.collect())


def test_files_without_line_breaks_in_fields_are_split(spark, scratch):
    rows = spark.range(20_000).select("id", F.concat(F.lit('a "quoted", text '), "id").alias("task"))
    write_csv(rows.coalesce(1), f"{scratch}/split.csv")
    assert not fields_span_lines(spark, f"{scratch}/split.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
        found = read_csv(spark, f"{scratch}/split.csv", types={"id": "bigint"})
        assert found.rdd.getNumPartitions() > 3 and found.exceptAll(rows).isEmpty() and found.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    write_csv(rows.limit(5).union(spark.createDataFrame([(9, "two\nlines")], rows.schema)), f"{scratch}/whole.csv")
    assert fields_span_lines(spark, f"{scratch}/whole.csv") and read_csv(spark, f"{scratch}/whole.csv").count() == 6
