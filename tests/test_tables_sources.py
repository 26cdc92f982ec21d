import uuid

from dayfeed.plans.pipeline import Job, run_job
from dayfeed.sources.tables import read_catalog_table, read_parquet
from dayfeed.specs import Sink, Source


def test_parquet_and_catalog_tables(spark, tmp):
    df = spark.createDataFrame([(1, "a", float("nan")), (1, "a", float("nan")), (2, None, 1.5)], "k bigint, v string, d double")
    df.write.parquet(f"{tmp}/p")
    back = read_parquet(spark, f"{tmp}/p")
    assert back.schema == df.schema and back.count() == 3
    name = f"t_{uuid.uuid4().hex[:8]}"
    df.write.option("path", f"{tmp}/t").saveAsTable(name)
    as_text = lambda rows: sorted((r.k, r.v, repr(r.d)) for r in rows)
    assert as_text(read_catalog_table(spark, name).collect()) == as_text(df.collect())


def test_job_with_a_table_source_and_a_transform(spark, tmp):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(1,), (2,), (3,)], "k bigint").write.option("path", f"{tmp}/t").saveAsTable(name)
    job = Job(
        sources=(Source("nums", name, "table", cache=True),),
        sinks=(Sink("evens", tmp + "/out/{action_date}", "csv", max_records_per_file=1),),
        transform=lambda inputs: inputs["nums"].where("k % 2 = 0"),
        params={"action_date": "20240101"},
    )
    out = run_job(spark, job)
    assert [r.k for r in out["evens"].collect()] == [2]
    assert spark.read.csv(f"{tmp}/out/20240101", header=True).collect()[0].k == "2"
