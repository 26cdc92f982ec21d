import os
import time
from dataclasses import replace

from input_files import write_file
from dayfeed.operators.quality import duplicate_keys, feed_day_lineage
from dayfeed.operators.sketches import approx_distinct
from dayfeed.operators.tables import cached, is_empty, preview_rows, register_view, run_sql
from dayfeed.plans.batch import plan_days
from dayfeed.plans.pipeline import Job, load_source, run_job
from dayfeed.sources.delimited import file_headers
from dayfeed.specs import FeedSpec, Sink, Source

HEADER = b"id,name,fee,visited_on,desk\n"


def spec():
    return FeedSpec(
        feed_code="visit",
        format="csv",
        columns=("id", "name", "fee", "visited_on", "desk"),
        decimal_columns=("fee",),
        date_columns=("visited_on",),
        empty_schema="id string, name string, fee decimal(15,2), visited_on date, desk string",
    )


def test_configured_job_with_sql_views_and_sinks(spark, tmp):
    write_file(f"{tmp}/in/20240101/a.csv", HEADER + b"1,a,1,2000-01-01,x\n2,b,2,2000-01-01,x\n")
    job = Job(
        sources=(Source("visits", tmp + "/in/{action_date}", "csv"), Source("opt", tmp + "/none/{action_date}", "csv", schema="id string", required=False)),
        sinks=(Sink("out", tmp + "/out/{action_date}", "parquet"), Sink("out", tmp + "/file", "csv_file", file_name="u_{action_date}.csv")),
        sql="SELECT desk, count(*) AS n FROM visits LEFT JOIN opt USING (id) GROUP BY desk",
        params={"action_date": "20240101"},
    )
    run_job(spark, job)
    assert spark.read.parquet(f"{tmp}/out/20240101").collect() == [("x", 2)]
    assert os.path.exists(f"{tmp}/file/u_20240101.csv")


def test_table_operators(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    assert not is_empty(df) and is_empty(df.where("k > 5"))
    assert [r.k for r in preview_rows(df, 2, ["k"]).collect()] == [1, 2]
    register_view(df, "t_ops")
    assert run_sql(spark, "SELECT sum(k) FROM t_ops").first()[0] == 6
    with cached(df) as kept:
        assert kept.is_cached and kept.count() == 3
    assert not df.is_cached


def test_duplicates_and_distinct_with_a_hot_key(spark):
    rows = [("d1", "hot")] * 500 + [("d1", f"k{i}") for i in range(100)] + [("d2", None), ("d2", "k1"), ("d2", "k1")]
    df = spark.createDataFrame(rows, "action_date string, member_id string")
    dups = {(r.action_date, r.member_id): r.rows for r in duplicate_keys(df, "member_id").collect()}
    assert dups == {("d1", "hot"): 500, ("d2", "k1"): 2}
    approx = {r.action_date: r.approx_ids for r in approx_distinct(df, "member_id").collect()}
    assert approx == {"d1": 101, "d2": 1}


def test_hot_key_aggregations_combine_before_the_shuffle(spark):
    rows = spark.createDataFrame([("d1", "hot")] * 50 + [("d2", "k")], "action_date string, member_id string")
    for df in (duplicate_keys(rows, "member_id"), approx_distinct(rows, "member_id")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in plan and "Python" not in plan


def test_job_sql_keeps_other_braces(spark, tmp):
    write_file(f"{tmp}/in/20240101/a.csv", HEADER + b"1,a,1,2000-01-01,x\n")
    job = Job(
        sources=(Source("visits", tmp + "/in/{action_date}", "csv"),),
        sinks=(Sink("out", tmp + "/out/{action_date}", "parquet"),),
        sql="SELECT named_struct('d', '{action_date}') AS s, map('k', '{x}') AS m FROM visits",
        params={"action_date": "20240101"},
    )
    row = run_job(spark, job)["out"].first()
    assert row.s.d == "20240101" and row.m == {"k": "{x}"}


def test_partitioned_source_is_read_in_full(spark, tmp):
    spark.range(6).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(f"{tmp}/p")
    source = Source("p", f"{tmp}/p", format="parquet", required=False, schema="id bigint, part int")
    assert load_source(spark, source, {}).count() == 6


def most_tasks(spark, group):
    """Tasks of the largest stage that ran in a job group."""
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds]
    return max(info.numTasks for s in stages if (info := status.getStageInfo(s)) is not None)


def test_headers_of_few_files_start_few_tasks(spark, tmp):
    for name in ("a", "b"):
        write_file(f"{tmp}/{name}.csv", HEADER)
    spark.sparkContext.setJobGroup("few headers", "")
    try:
        assert len(file_headers(spark, [f"{tmp}/a.csv", f"{tmp}/b.csv"], ",")) == 2
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert most_tasks(spark, "few headers") <= spark.sparkContext.defaultParallelism


def test_lineage_takes_sizes_from_the_plans(spark, tmp):
    write_file(f"{tmp}/inbound/visit/20240101/a.csv", HEADER + b"1,a,1,2000-01-01,x\n")
    found = feed_day_lineage(spark, plan_days(spark, [spec()], tmp, [("visit", "20240101")]))
    assert "binaryFile" not in found._jdf.queryExecution().toString()
    assert [(r.file_bytes, r.rows) for r in found.collect()] == [(os.path.getsize(f"{tmp}/inbound/visit/20240101/a.csv"), 1)]
