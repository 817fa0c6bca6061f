"""Plan shape: no shuffle where none is needed, pushed filters, no nested loops, no Python UDFs."""

from kerbside.plans import loads, observations, service
from kerbside.sources.extracts import read_extract


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_loads_do_not_shuffle(spark, sf0001):
    obs = read_extract(spark, sf0001, "observations")
    for df in (loads.clean_table(read_extract(spark, sf0001, "patient_diagnosis")),
               loads.patient_master_table(spark, sf0001), loads.patient_med_metrics(spark, sf0001),
               loads.shift_measures(spark, sf0001), loads.observation_master(obs), loads.observation_task(obs)):
        text = plan(df)
        assert "Exchange" not in text, text


def test_rollup_pushes_filter_and_prunes_columns(spark, sf0001):
    df = loads.indicator_rollup(read_extract(spark, sf0001, "patient_diagnosis"), "diagnosis")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(diagnosis_indicator_value), Not(EqualTo(diagnosis_indicator_value,0))]" in text
    assert "recorded_date" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "partial_max" in text


def test_interval_joins_avoid_nested_loops(spark, sf0001):
    for df in (service.shift_capture_coverage(spark, sf0001), service.depth_by_staffing(spark, sf0001)):
        text = plan(df)
        assert "NestedLoop" not in text and "CartesianProduct" not in text


def test_episode_windows_are_partitioned_by_bucket(spark, sf0001):
    text = plan(observations.conversation_episodes(spark, sf0001))
    assert "_bucket" in text and "Window" in text


def test_episode_plan_reads_the_materialized_input_not_the_log(spark, sf0001):
    df = observations.conversation_episodes(spark, sf0001)
    text = plan(df)
    assert "Scan parquet" not in text, "interval merging should read its checkpointed input"
    assert "LogicalRDD" in text or "Scan ExistingRDD" in text or "ExistingRDD" in text


def test_streaming_sink_writes_one_file_per_bucket(spark, scratch):
    import glob
    import uuid as _uuid
    from kerbside.streaming.sinks import KeyedTable
    table = KeyedTable(f"{scratch}/buckets-{_uuid.uuid4().hex}", ["id"], buckets=8)
    table.merge(spark.range(1000).repartition(16), 0)
    for folder in glob.glob(table.path + "/version=0/_bucket=*"):
        assert len(glob.glob(folder + "/*.parquet")) == 1
