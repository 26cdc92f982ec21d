import datetime as dt
from decimal import Decimal

from input_files import write_file
from dayfeed.operators import quality, sketches
from dayfeed.operators.inputs import feed_day_emptiness, input_presence
from dayfeed.plans.batch import plan_days
from dayfeed.specs import FeedSpec

HEADER = b"id,name,fee,visited_on,desk\n"


def spec(code="visit", required=False):
    return FeedSpec(
        feed_code=code,
        format="csv",
        columns=("id", "name", "fee", "visited_on", "desk"),
        decimal_columns=("fee",),
        date_columns=("visited_on",),
        required=required,
        empty_schema="id string, name string, fee decimal(15,2), visited_on date, desk string",
    )


def landing(tmp):
    # Made-up files for the test: junk numbers and dates, blank lines, a
    # header-only file and a day whose files disagree on their header.
    write_file(f"{tmp}/inbound/visit/20240101/a.csv", HEADER + b"1,a,1.5,2000-01-01,x\n2,b,n/a,2000-02-30,y\n\n3,c,,,z\n")
    write_file(f"{tmp}/inbound/visit/20240101/b.csv.gz", HEADER + b"4,d,1e3,2000-01-02.,w\n", compressed=True)
    write_file(f"{tmp}/inbound/visit/20240102/h.csv", HEADER)
    write_file(f"{tmp}/inbound/visit/20240103/a.csv", HEADER + b"5,e,1,2000-01-01,x\n")
    write_file(f"{tmp}/inbound/visit/20240103/b.csv", b"name,id,fee,visited_on,desk\nf,6,1,2000-01-01,x\n")
    write_file(f"{tmp}/inbound/visit/202401031/c.csv", HEADER + b"7,g,1,2000-01-01,x\n")
    return tmp


def test_parse_failures_and_reconciliation(spark, tmp):
    landing(tmp)
    s = spec()
    plans = plan_days(spark, [s], tmp, [("visit", d) for d in ("20240101", "20240102", "20240103")])
    assert [p.status for p in plans] == ["written", "written", "rejected"]
    failures = {(r.action_date, r.column_name): r.failures for r in quality.parse_failures(spark, plans).collect()}
    assert failures == {("20240101", "fee"): 1, ("20240101", "visited_on"): 1}
    deliveries = spark.createDataFrame(
        [(1, "a.csv", "20240101"), (2, "b.csv.gz", "20240101"), (3, "h.csv", "20240102"), (4, "a.csv", "20240109")],
        "delivery_id bigint, file_name string, action_date string",
    )
    rec = {r.delivery_id: (r.data_lines, r.ingested_rows) for r in quality.row_reconciliation(spark, plans, deliveries).collect()}
    assert rec == {1: (3, 3), 2: (1, 1), 3: (0, 0)}


def test_headers_drift_presence_and_emptiness(spark, tmp):
    landing(tmp)
    s = spec()
    deliveries = spark.createDataFrame([(9, "b.csv", "20240103")], "delivery_id bigint, file_name string, action_date string")
    mismatch = quality.header_mismatches(spark, [s], tmp, deliveries).collect()
    assert [(r.delivery_id, r.header) for r in mismatch] == [(9, ["name", "id", "fee", "visited_on", "desk"])]
    drift = {tuple(r.header): (r.first_action_date, r.last_action_date, r.files, r.configured) for r in quality.header_drift(spark, [s], tmp).collect()}
    assert drift[("id", "name", "fee", "visited_on", "desk")] == ("20240101", "20240103", 5, True)
    assert drift[("name", "id", "fee", "visited_on", "desk")] == ("20240103", "20240103", 1, False)
    days = ["20240101", "20240102", "20240104"]
    presence = {(r.feed_code, r.action_date): (r.status, r.rows) for r in input_presence(spark, [s, spec("req", True)], tmp, days).collect()}
    assert presence[("visit", "20240101")] == ("present", 4)
    assert presence[("visit", "20240102")] == ("present", 0)
    assert presence[("visit", "20240104")] == ("empty", 0)
    assert presence[("req", "20240101")] == ("error", None)
    empty = {r.action_date: r.is_empty for r in feed_day_emptiness(spark, [s], tmp, days).collect()}
    assert empty == {"20240101": False, "20240102": True, "20240104": True}


def test_layout_problems_from_tables(spark):
    feeds = spark.createDataFrame(
        [(1, "a", "fixed", ["x", "y"]), (2, "b", "fixed", ["x", "x"]), (3, "c", "csv", ["x"])],
        "feed_id bigint, feed_code string, format string, columns array<string>",
    )
    fields = spark.createDataFrame(
        [(1, 1, "x", 2), (1, 2, "y", 3), (1, 2, "y", 3), (2, 1, "x", 0), (2, 2, "x", 4)],
        "feed_id bigint, field_no int, field_name string, byte_width int",
    )
    got = sorted((r.feed_code, r.field_no, r.field_name, r.problem) for r in quality.layout_problems(feeds, fields).collect())
    assert got == [("b", 1, "x", "bad_width"), ("b", 1, "x", "duplicate_name"), ("b", 2, "x", "duplicate_name")]


def test_quantiles_are_within_rank_error(spark):
    values = [Decimal(i) / 4 for i in range(1, 1001)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "fee decimal(15,2)")
    [row] = sketches.approx_quantiles({"visit": df}, {"visit": ["fee"]}).collect()
    ranks = sorted(values)
    assert abs(ranks.index(row.p50) - 500) <= 10 and abs(ranks.index(row.p95) - 950) <= 10


def test_value_types_ignore_the_configured_ones(spark, tmp):
    landing(tmp)
    plans = plan_days(spark, [spec()], tmp, [("visit", d) for d in ("20240101", "20240102", "20240103")])
    found = {r.column_name: tuple(r)[2:] for r in quality.value_types(spark, plans).collect()}
    assert found == {
        "id": (4, 4, 0, 0, 0),
        "name": (4, 0, 0, 0, 0),
        "fee": (3, 2, 0, 0, 0),
        "visited_on": (3, 0, 2, 0, 0),
        "desk": (4, 0, 0, 0, 0),
    }
    assert quality.value_types(spark, []).collect() == []
