"""Member versions and published catalog tables, on small rows made up for the tests."""

import datetime as dt
import uuid

from input_files import write_file
from dayfeed.plans.batch import run_feed_days
from dayfeed.plans.catalog import publish_feeds, table_columns
from dayfeed.plans.history import member_versions
from dayfeed.specs import FeedSpec

MEMBER = "record_id long, member_id string, updated_at timestamp, name string, age decimal(15,2), birthday date, address_code string, points decimal(15,2), active boolean, score double"


def test_versions_start_where_a_record_changes(spark):
    def record(record_id, hours, name, score=None, member="m"):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)
        return (record_id, member, at, name, None, None, "x", None, None, score)

    nan = float("nan")
    rows = [
        record(9, 80, "b"),
        record(1, 0, "a", nan),
        record(1, 0, "a", nan),
        record(2, 1, "a", nan),
        record(3, 30, "a", nan),
        record(4, 31, "lost to a larger id"),
        record(5, 31, None, nan),
        record(6, 32, "", nan),
        record(7, 79, "", nan),
        record(8, 5, "b", 1.0, member="M"),
    ]
    found = member_versions(spark.createDataFrame(rows, MEMBER)).orderBy("member_id", "valid_from").collect()
    start = dt.datetime(2024, 1, 1)
    hours = [(r.member_id, r.name, *(t and (t - start) / dt.timedelta(hours=1) for t in (r.valid_from, r.valid_to))) for r in found]
    assert hours == [("M", "b", 5, None), ("m", "a", 0, 31), ("m", None, 31, 32), ("m", "", 32, 80), ("m", "b", 80, None)]
    assert member_versions(spark.createDataFrame([], MEMBER)).collect() == []


def test_published_days_are_replaced_and_withdrawn(spark, tmp):
    spec = FeedSpec(feed_code="visit", format="csv", columns=("id", "cost"), decimal_columns=("cost",), required=False, empty_schema="id string, cost decimal(15,2)")
    unseen = FeedSpec(feed_code="unseen", format="csv", columns=("id",), required=True, empty_schema="id string")
    database, curated = "feeds_" + uuid.uuid4().hex[:8], f"{tmp}/curated"
    write_file(f"{tmp}/inbound/visit/20240101/a.csv", b"id,cost\n1,2.5\n2,\n")
    write_file(f"{tmp}/inbound/visit/20240102/a.csv", b"id,cost\n3,1\n")

    def publish(days):
        outcomes = run_feed_days(spark, [spec, unseen], tmp, curated, [(c, d) for c in ("visit", "unseen") for d in days])
        return publish_feeds(spark, [spec, unseen], outcomes, curated, database)

    def rows():
        return sorted(tuple(r) for r in spark.sql(f"SELECT action_date, id FROM {database}.visit").collect())

    try:
        tables = publish(["20240101", "20240102", "20240103"])
        assert list(tables) == ["visit"]
        assert [tuple(r) for r in table_columns(spark, tables).collect()] == [
            ("visit", "id", "string", 3, 3),
            ("visit", "cost", "decimal(15,2)", 3, 2),
            ("visit", "action_date", "string", 3, 3),
        ]
        files = spark.sql(f"SELECT * FROM {database}.visit WHERE action_date = '20240102'").select("_metadata.file_path").distinct().collect()
        assert len(files) == 1 and "/20240102/" in files[0][0]
        write_file(f"{tmp}/inbound/visit/20240102/b.csv", b"id,cost\n4,1\n")
        publish(["20240102"])
        assert rows() == [("20240101", "1"), ("20240101", "2"), ("20240102", "3"), ("20240102", "4")]
        write_file(f"{tmp}/inbound/visit/20240102/c.csv", b"cost,id\n1,5\n")
        publish(["20240102"])
        assert rows() == [("20240101", "1"), ("20240101", "2")]
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
