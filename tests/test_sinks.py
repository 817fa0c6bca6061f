"""Sinks and sources: folder and JDBC tables, CSV round trips, partitioned exports."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from kerbside.plans.exports import csv_roundtrip, export_partitioned
from kerbside.sources.csv import read_csv, write_csv
from kerbside.sources.targets import PublishError, Target, publish, write_counted, write_table


def test_folder_overwrite_and_append(spark, scratch):
    target = Target.folder(f"{scratch}/folder-{uuid.uuid4().hex}")
    df = spark.range(5).withColumn("s", F.lit("x"))
    write_table(df, target, "T")
    write_table(df, target, "T")
    assert target.read(spark, "T").count() == 5
    write_table(df, target, "T", mode="append")
    assert target.read(spark, "T").count() == 10
    assert write_counted(df, target, "U") == ("U", 5, 2)


def test_jdbc_round_trip_on_embedded_derby(spark):
    # An in-memory Derby database inside this JVM; it opens no port.
    target = Target.jdbc(f"jdbc:derby:memory:kerbside{uuid.uuid4().hex[:8]};create=true",
                         {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    write_table(df, target, "PEOPLE")
    write_table(df, target, "PEOPLE")
    assert target.read(spark, "PEOPLE").count() == 2
    write_table(df, target, "PEOPLE", mode="append")
    assert target.read(spark, "PEOPLE").count() == 4


def test_publish_reports_every_failure_and_writes_the_rest(spark, scratch):
    target = Target.folder(f"{scratch}/publish-{uuid.uuid4().hex}")
    df = spark.range(3)
    outputs = {"GOOD": lambda d: d, "BAD": lambda d: d.select("missing_column"), "ALSO_GOOD": lambda d: d}
    with pytest.raises(PublishError) as err:
        publish(df, outputs, target)
    assert set(err.value.failures) == {"BAD"}
    assert sorted(t for t, _, _ in err.value.written) == ["ALSO_GOOD", "GOOD"]
    assert target.read(spark, "GOOD").count() == 3


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up free text for the test: commas, quotes, line breaks, spaces and non-ASCII.
    rows = [(1, "a, b", ' "quoted" ', "line1\nline2", "café ünï", "00:03:33.757", 2.5),
            (2, None, "", "  lead", "007", "0:3:33", None),
            (None, None, None, None, None, None, None)]
    schema = "id long, a string, b string, c string, d string, clock string, x double"
    df = spark.createDataFrame(rows, schema)
    back = csv_roundtrip(df, f"{scratch}/csv-{uuid.uuid4().hex}")
    assert back.schema == df.schema
    norm = lambda rs: sorted((tuple("" if v is None else v for v in r) for r in rs), key=str)
    assert norm(back.collect()) == norm(df.collect())


def test_read_csv_infers_and_protects_text(spark, scratch):
    path = f"{scratch}/csv-{uuid.uuid4().hex}"
    write_csv(spark.createDataFrame([(1, "00:01:02", "x")], "`Hour of Day` int, `Duration hhmmss` string, t string"), path)
    inferred = read_csv(spark, path)
    protected = read_csv(spark, path, keep_text=["Duration_hhmmss"])
    assert dict(protected.dtypes)["Duration hhmmss"] == "string"
    assert dict(inferred.dtypes)["Hour of Day"] == "int"


def test_partitioned_export_replaces_and_reads_back(spark, scratch):
    path = f"{scratch}/parts-{uuid.uuid4().hex}"
    df = spark.createDataFrame([(1, "2020 Q1"), (2, None), (3, "2020 Q1")], "id long, q string")
    export_partitioned(df, path, "q")
    back = export_partitioned(df.where("id > 1"), path, "q")
    assert sorted((r.id, r.q) for r in back.collect()) == [(2, None), (3, "2020 Q1")]
    assert not os.path.exists(os.path.join(path, "q=2020 Q1", "part-missing"))
