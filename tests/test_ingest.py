import datetime as dt
import os
from dataclasses import replace
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from input_files import write_file
from dayfeed.plans.batch import backfill, daily_run, run_feed_days
from dayfeed.plans.feeds import ingest_feed, written_rows
from dayfeed.plans.ingest import gathered_by_day, ingest_feed_day, plan_day, raw_rows, typed_day
from dayfeed.sources.dated import MissingInputError, read_dated_batch, read_optional
from dayfeed.sources.delimited import read_delimited, split_header
from dayfeed.specs import FeedSpec, Layout, LayoutField

VISIT_COLUMNS = ("id", "name", "fee", "visited_on", "desk")


def visit_spec(fmt="csv", delimiter=",", required=True):
    return FeedSpec(
        feed_code="visit",
        format=fmt,
        columns=VISIT_COLUMNS,
        delimiter=delimiter,
        decimal_columns=("fee",),
        date_columns=("visited_on",),
        required=required,
        empty_schema="id string, name string, fee decimal(15,2), visited_on date, desk string",
    )


# Made up for the test: ticket sales with a padded header, quoted and bare fields,
# padded values and trailing dots.
TICKETS = [
    ('"ticket" ', '"venue"', "price", '"shown_on"  '),
    ('"T-104"', '" Harbour Hall "', "18.5.", '"2023-05-17"'),
    ("T-105", '"Küche 3."', '" 7"  ', "2023-05-18."),
    ('"T-106"  ', "Zelt", '"none"', '" 2023-06-02 "'),
]
SOLD = [
    ("T-104", "Harbour Hall", Decimal("18.50"), dt.date(2023, 5, 17), "20230516"),
    ("T-105", "Küche 3", Decimal("7.00"), dt.date(2023, 5, 18), "20230516"),
    ("T-106", "Zelt", None, dt.date(2023, 6, 2), "20230516"),
]


def test_split_header_quote_rules():
    assert split_header('﻿"a"  ,"b""c" ,d ,', ",") == ["a", 'b"c', "d ", ""]
    assert split_header('"x" \t"y"', "\t") == ["x", "y"]


@pytest.mark.parametrize(
    "fmt, delimiter, name, compressed", [("csv", ",", "sales.csv", False), ("tsv", "\t", "sales.tsv", False), ("txt", ",", "sales.txt.gz", True)]
)
def test_ticket_feed_day(spark, tmp, fmt, delimiter, name, compressed):
    columns = ("ticket", "venue", "price", "shown_on")
    spec = replace(
        visit_spec(fmt, delimiter),
        feed_code="tickets",
        columns=columns,
        decimal_columns=("price",),
        date_columns=("shown_on",),
        empty_schema="ticket string, venue string, price decimal(15,2), shown_on date",
    )
    text = "\r\n".join(delimiter.join(row) for row in TICKETS)
    write_file(f"{tmp}/in/inbound/tickets/20230516/{name}", text.encode("utf-8"), compressed)
    out = ingest_feed_day(spark, spec, f"{tmp}/in", f"{tmp}/out", "20230516")
    assert (out.status, out.rows) == ("written", 3)
    got = spark.read.parquet(out.path)
    assert got.columns == [*columns, "action_date"]
    assert sorted(got.collect()) == SOLD
    assert all(f.endswith(".gz.parquet") for f in os.listdir(out.path) if f.startswith("part-"))


def test_refused_day_keeps_no_rows_of_an_earlier_run(spark, tmp):
    spec = visit_spec()
    write_file(f"{tmp}/inbound/visit/20240102/a.csv", b"id,name,fee,visited_on,desk\n8,Bo,2,2000-01-02,y\n")
    written = ingest_feed_day(spark, spec, tmp, f"{tmp}/out", "20240102")
    assert written.rows == 1
    write_file(f"{tmp}/inbound/visit/20240102/late.csv", b"name,id,fee,visited_on,desk\nAi,7,1,2000-01-01,x\n")
    assert ingest_feed_day(spark, spec, tmp, f"{tmp}/out", "20240102").status == "rejected"
    assert spark.read.parquet(written.path).count() == 0


def test_columns_match_by_header_name_and_mismatched_days_are_rejected(spark, tmp):
    spec = visit_spec()
    swapped = 'name,id,fee,visited_on,desk\nAi,7,1,2000-01-01,x\n'
    normal = 'id,name,fee,visited_on,desk\n8,Bo,2,2000-01-02,y\n'
    write_file(f"{tmp}/inbound/visit/20240101/a.csv", swapped.encode())
    write_file(f"{tmp}/inbound/visit/20240102/a.csv", swapped.encode())
    write_file(f"{tmp}/inbound/visit/20240102/b.csv", normal.encode())
    alone = ingest_feed_day(spark, spec, tmp, f"{tmp}/out", "20240101")
    assert alone.status == "written"
    assert spark.read.parquet(alone.path).select("id", "name").collect() == [("7", "Ai")]
    mixed = ingest_feed_day(spark, spec, tmp, f"{tmp}/out", "20240102")
    assert (mixed.status, mixed.path) == ("rejected", None)
    assert not os.path.exists(f"{tmp}/out/curated/visit/20240102")


def test_look_alike_folder_is_not_read(spark, tmp):
    spec = visit_spec()
    write_file(f"{tmp}/inbound/visit/20231020/a.csv", b"id,name,fee,visited_on,desk\n1,a,1,2000-01-01,x\n")
    write_file(f"{tmp}/inbound/visit/202310201/a.csv", b"id,name,fee,visited_on,desk\n2,b,1,2000-01-01,x\n")
    assert [r.id for r in read_dated_batch(spark, spec, tmp, "20231020").collect()] == ["1"]
    assert [r.id for r in written_rows(spark, spec, ingest_feed(spark, spec, tmp, f"{tmp}/out")).collect()] == ["1"]


def test_missing_inputs(spark, tmp):
    os.makedirs(f"{tmp}/inbound/visit/20240105")
    write_file(f"{tmp}/inbound/visit/20240105/_SUCCESS", b"")
    required, optional = visit_spec(required=True), visit_spec(required=False)
    with pytest.raises(MissingInputError, match="inbound/visit/20240105"):
        read_optional(spark, required, tmp, "20240105")
    status, empty = read_optional(spark, optional, tmp, "20240105")
    assert status == "empty" and empty.count() == 0
    assert empty.schema.simpleString() == "struct<id:string,name:string,fee:decimal(15,2),visited_on:date,desk:string>"
    assert ingest_feed_day(spark, required, tmp, f"{tmp}/out", "20240105").status == "missing"
    empty_day = ingest_feed_day(spark, optional, tmp, f"{tmp}/out", "20240105")
    assert empty_day.status == "empty" and spark.read.parquet(empty_day.path).count() == 0


def test_odd_lines_blank_short_long_and_bom(spark, tmp):
    body = "﻿id,name,fee,visited_on,desk\n\n1,a\n2,b,3,2000-01-01,x,extra\n\n"
    write_file(f"{tmp}/inbound/visit/20240101/a.csv", body.encode())
    plan = plan_day(spark, visit_spec(), tmp, "20240101")
    rows = sorted(typed_day(spark, plan).collect())
    assert rows == [("1", "a", None, None, None, "20240101"), ("2", "b", Decimal("3.00"), dt.date(2000, 1, 1), "x", "20240101")]


def test_multi_path_keeps_duplicates(spark, tmp):
    line = b"id,name\n1,a\n"
    write_file(f"{tmp}/d1/a.csv", line)
    write_file(f"{tmp}/d2/a.csv", line)
    assert read_delimited(spark, [f"{tmp}/d1", f"{tmp}/d2"]).count() == 2


def test_header_check_refuses_reordered_files(spark, tmp):
    write_file(f"{tmp}/d/a.csv", b"a,b\n1,2\n")
    write_file(f"{tmp}/d/b.csv", b"b,a\n3,4\n")
    with pytest.raises(Exception):
        read_delimited(spark, f"{tmp}/d", schema="a string, b string", check_header=True).collect()


def test_daily_run_isolates_failures_and_backfill_resume(spark, tmp):
    spec = visit_spec(required=True)
    optional = FeedSpec(**{**visit_spec(required=False).__dict__, "feed_code": "extra"})
    write_file(f"{tmp}/inbound/visit/20240101/a.csv", b"id,name,fee,visited_on,desk\n1,a,1,2000-01-01,x\n2,b,1,2000-01-01,x\n")
    day = {o.feed_code: (o.status, o.rows) for o in daily_run(spark, [spec, optional], tmp, f"{tmp}/out", "20240102")}
    assert day == {"visit": ("missing", 0), "extra": ("empty", 0)}
    dates = ["20240101", "20240102"]
    first = backfill(spark, [spec, optional], tmp, f"{tmp}/out", dates)
    # Simulate a stop: one folder loses its commit marker, as if its write was cut short.
    os.remove(f"{tmp}/out/curated/visit/20240101/_SUCCESS")
    again = run_feed_days(spark, [spec, optional], tmp, f"{tmp}/out", [(s.feed_code, d) for s in (spec, optional) for d in dates], resume=True)
    assert [(o.status, o.rows) for o in again] == [(o.status, o.rows) for o in first]
    assert os.path.exists(f"{tmp}/out/curated/visit/20240101/_SUCCESS")
    assert spark.read.parquet(f"{tmp}/out/curated/visit/20240101").count() == 2
    assert sorted(os.listdir(f"{tmp}/out")) == ["curated"]
    assert spark.read.parquet(f"{tmp}/out/curated/extra/20240101").columns == list(VISIT_COLUMNS) + ["action_date"]


def test_ingest_plan_has_no_shuffle_and_no_python(spark, tmp):
    write_file(f"{tmp}/inbound/visit/20240101/a.csv", b"id,name,fee,visited_on,desk\n1,a,1,2000-01-01,x\n")
    plan = plan_day(spark, visit_spec(), tmp, "20240101")
    physical = typed_day(spark, plan)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in physical and "Python" not in physical


def test_gzip_days_are_written_without_a_shuffle(spark, tmp):
    body = HEADER_LINE + b"".join(b"%d,n,1,2000-01-01,x\n" % i for i in range(200))
    write_file(f"{tmp}/inbound/visit/20240101/a.csv.gz", body, compressed=True)
    plan = plan_day(spark, visit_spec(), tmp, "20240101")
    assert "Exchange" not in typed_day(spark, plan)._jdf.queryExecution().executedPlan().toString()
    assert typed_day(spark, plan).count() == 200


def test_column_that_all_headers_lack_is_null(spark, tmp):
    write_file(f"{tmp}/inbound/visit/20240101/a file+1.csv", b"id,name,fee,visited_on\n1,a,1,2000-01-01\n")
    out = ingest_feed_day(spark, visit_spec(), tmp, f"{tmp}/out", "20240101")
    assert out.status == "written"
    assert spark.read.parquet(out.path).select("id", "desk").collect() == [("1", None)]


HEADER_LINE = b"id,name,fee,visited_on,desk\n"



NAMES = st.lists(st.text(alphabet='ab,"\t 名', min_size=0, max_size=6), min_size=1, max_size=5)


@settings(max_examples=200, deadline=None)
@given(NAMES, st.lists(st.integers(0, 3), min_size=5, max_size=5), st.sampled_from([",", "\t"]))
def test_split_header_reads_back_quoted_names(names, pads, delimiter):
    line = delimiter.join('"' + n.replace('"', '""') + '"' + " " * p for n, p in zip(names, pads))
    assert split_header(line, delimiter) == names


def test_multi_line_values_on_request(spark, tmp):
    body = b'id,name,fee,visited_on,desk\n1,"two\nlines",1,2000-01-01,x\n'
    write_file(f"{tmp}/inbound/visit/20240101/a.csv", body)
    plain = plan_day(spark, visit_spec(), tmp, "20240101")
    assert typed_day(spark, plain).count() == 2
    multi = plan_day(spark, FeedSpec(**{**visit_spec().__dict__, "multi_line": True}), tmp, "20240101")
    assert [r.name for r in typed_day(spark, multi).collect()] == ["two\nlines"]


ROW = st.lists(st.text(alphabet='ab ,"\t.名', min_size=0, max_size=5), min_size=3, max_size=3)


@settings(max_examples=10, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=20), st.integers(0, 2))
def test_quoted_rows_read_back_exactly(spark, tmp_path_factory, rows, pad):
    folder = tmp_path_factory.mktemp("csv")
    line = lambda values: ",".join('"' + v.replace('"', '""') + '"' + " " * pad for v in values)
    (folder / "a.csv").write_bytes(("\r\n".join([line(["a", "b", "c"])] + [line(r) for r in rows])).encode("utf-8"))
    got = [tuple(r) for r in read_delimited(spark, str(folder)).collect()]
    assert got == [tuple(v if v != "" else None for v in r) for r in rows]


def test_declared_schema_keeps_rows_with_unparsable_numbers(spark, tmp):
    write_file(f"{tmp}/s/a.tsv", b"a\tn\nx\t12\ny\t12.5\nz\tabc\nv\t+7\nu\t99999999999\nt\t\n")
    got = read_delimited(spark, f"{tmp}/s", "\t", schema="a string, n int", check_header=True).collect()
    assert [tuple(r) for r in got] == [("x", 12), ("y", None), ("z", None), ("v", 7), ("u", None), ("t", None)]


def test_line_of_tabs_is_a_record(spark, tmp):
    write_file(f"{tmp}/s/a.tsv", b"a\tb\n1\t2\n\t\n\n \t x\n \t \n")
    got = [tuple(r) for r in read_delimited(spark, f"{tmp}/s", "\t", with_file=True).drop("_file").collect()]
    assert sorted(got, key=str) == sorted([("1", "2"), (None, None), (" ", " x"), (" ", " ")], key=str)


def test_files_with_reordered_columns_are_refused(spark, tmp):
    write_file(f"{tmp}/s/a.csv", b"x,y\n1,a\n")
    write_file(f"{tmp}/s/b.csv", b"y,x\nb,2\n")
    with pytest.raises(Exception, match="header"):
        read_delimited(spark, f"{tmp}/s").collect()


def test_shift_jis_feed_with_japanese_header(spark, tmp):
    spec = replace(
        visit_spec(),
        columns=("商品", "価格"),
        decimal_columns=("価格",),
        date_columns=(),
        empty_schema="`商品` string, `価格` decimal(15,2)",
        charset="shift-jis",
    )
    write_file(f"{tmp}/in/inbound/visit/20230516/a.csv", "価格,商品\n12.5,表ソ茶\n".encode("shift-jis"))
    outcomes = ingest_feed(spark, spec, f"{tmp}/in", f"{tmp}/out", dates=["20230516"])
    assert [tuple(r) for r in written_rows(spark, spec, outcomes).collect()] == [("表ソ茶", Decimal("12.50"), "20230516")]


def test_resume_reads_files_that_arrived_after_a_day_was_finished(spark, tmp):
    spec = visit_spec(required=False)
    day = [("visit", "20230516")]

    def resumed():
        [outcome] = run_feed_days(spark, [spec], f"{tmp}/in", f"{tmp}/out", day, resume=True)
        return outcome.status, outcome.rows

    assert resumed() == ("empty", 0)
    first = write_file(f"{tmp}/in/inbound/visit/20230516/a.csv", b"id,name\n1,a\n")
    assert resumed() == ("written", 1)
    marker = f"{tmp}/out/curated/visit/20230516/_SUCCESS"
    finished = os.stat(marker).st_mtime_ns
    assert resumed() == ("written", 1) and os.stat(marker).st_mtime_ns == finished
    write_file(first, b"id,name\n1,a\n2,b\n")
    assert resumed() == ("written", 2)


@pytest.mark.parametrize("fixed", [False, True])
def test_resume_reads_a_corrected_file_of_equal_size(spark, tmp, fixed):
    spec = replace(visit_spec(), columns=("id", "fee"), date_columns=(), keep_dot=())
    before, after = b"id,fee\na,10\n", b"id,fee\na,99\n"
    if fixed:
        layout = Layout((LayoutField("id", 1), LayoutField("fee", 2)))
        spec, before, after = replace(spec, format="fixed", charset="shift-jis", layout=layout), b"a10\n", b"a99\n"

    def fees(settings):
        outcomes = run_feed_days(spark, [settings], f"{tmp}/in", f"{tmp}/out", [("visit", "20230516")], resume=True)
        return [str(r.fee) for r in written_rows(spark, settings, outcomes).collect()]

    path = write_file(f"{tmp}/in/inbound/visit/20230516/a.csv", before)
    assert fees(spec) == ["10.00"]
    write_file(path, after)
    changed = os.stat(path).st_mtime_ns + 5_000_000
    os.utime(path, ns=(changed, changed))
    assert fees(spec) == ["99.00"]
    assert fees(replace(spec, decimal_columns=())) == ["99"]


def test_a_new_day_of_many_files_is_written_as_one(spark, tmp):
    days = ["20240101", "20240102"]
    for i in range(80):
        write_file(f"{tmp}/inbound/visit/{days[i % 2]}/{i:02}.csv", HEADER_LINE + b"%d,n,1,2000-01-01,x\n" % i)
    outcomes = run_feed_days(spark, [visit_spec()], tmp, f"{tmp}/out", [("visit", d) for d in days])
    assert [o.rows for o in outcomes] == [40, 40]
    assert [len([f for f in os.listdir(o.path) if f.endswith(".parquet")]) for o in outcomes] == [1, 1]


def test_rows_of_a_large_compressed_file_are_shared_by_tasks(spark, tmp):
    body = HEADER_LINE + b"".join(b"%d,n,1,2000-01-01,x\n" % i for i in range(200))
    write_file(f"{tmp}/inbound/visit/20240101/a.csv.gz", body, compressed=True)
    plan = plan_day(spark, visit_spec(), tmp, "20240101")
    rows = gathered_by_day(raw_rows(spark, plan.spec, list(plan.files), plan.header), [plan], bytes_per_task=50)
    shares = [n for n in rows.rdd.mapPartitions(lambda x: [sum(1 for _ in x)]).collect() if n]
    assert sum(shares) == 200 and len(shares) > 1


def test_days_are_shared_by_several_tasks_for_each_core(spark, tmp):
    days = [f"202401{d:02}" for d in range(1, 32)]
    for day in days:
        write_file(f"{tmp}/inbound/visit/{day}/a.csv", HEADER_LINE + b"1,n,1,2000-01-01,x\n")
    plans = [plan_day(spark, visit_spec(), tmp, day) for day in days]
    rows = gathered_by_day(raw_rows(spark, visit_spec(), [f for p in plans for f in p.files], plans[0].header), plans)
    assert sorted(r.action_date for r in rows.collect()) == days
    assert rows.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism * 2
