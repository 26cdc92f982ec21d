"""Lines set aside by ingestion.  All rows are made up for the tests."""

import os

import pytest

from input_files import write_file
from dayfeed.plans.ingest import ingest_feed_day
from dayfeed.plans.quarantine import ingest_with_quarantine, quarantined_lines
from dayfeed.specs import FeedSpec

GOOD = ['7,1.5,2024-01-02,a', '"8","2.",2024-01-03,"x, ""y"""  ', ',,,', '9,1e3, 2024-01-04 ,']
BAD = {
    "1": ["short_row"],
    "1,2": ["short_row"],
    "1,2,2024-01-01,x,": ["long_row"],
    "1,2,2024-01-01,x,y,z": ["long_row"],
    "1,two,2024-02-30,x": ["bad_amount", "bad_day"],
    ' "1",n/a,"2024-01-01"  ,x': ["bad_amount"],
    '1,2,"2024-01-01,x': ["bad_day", "short_row"],
    "1,1,,x,n/a\x01,ソ": ["long_row"],
}


def feed(fmt="csv"):
    return FeedSpec(
        feed_code="sales",
        format=fmt,
        columns=("id", "amount", "day", "note"),
        delimiter="\t" if fmt == "tsv" else ",",
        decimal_columns=("amount",),
        date_columns=("day",),
        empty_schema="id string, amount decimal(15,2), day date, note string",
    )


@pytest.mark.parametrize("fmt", ["csv", "tsv"])
def test_each_line_is_ingested_or_set_aside(spark, tmp, fmt):
    tabbed = (lambda x: x.replace(",", "\t")) if fmt == "tsv" else (lambda x: x)
    lines = [*GOOD, *BAD, "1,2", ""]
    header = "﻿id,amount,day,note"
    for day, ending in (("20240101", "\n"), ("20240102", "\r\n")):
        write_file(f"{tmp}/in/inbound/sales/{day}/a b+c.csv", ending.join(tabbed(x) for x in [header, *lines]).encode())
    write_file(f"{tmp}/in/inbound/sales/20240103/ok.csv.gz", f"{tabbed(header)}\n{tabbed(GOOD[0])}\n".encode(), compressed=True)
    days = [("sales", f"2024010{i}") for i in range(1, 5)]
    run = lambda: ingest_with_quarantine(spark, [feed(fmt)], f"{tmp}/in", f"{tmp}/out", f"{tmp}/aside", days)
    for _ in range(2):
        outcomes = run()
        assert [(o.status, o.rows, o.quarantined) for o in outcomes] == [("written", 4, 9), ("written", 4, 9), ("written", 1, 0), ("empty", 0, 0)]
        found = quarantined_lines(spark, outcomes).collect()
        expected = sorted((d, "a b+c.csv", tabbed(x), BAD[x]) for d in ("20240101", "20240102") for x in [*BAD, "1,2"])
        assert sorted((r.action_date, r.file_name, r.line, r.problems) for r in found) == expected
        assert {r.feed_code for r in found} == {"sales"}
    write_file(f"{tmp}/usual/inbound/sales/20240101/a.csv", "\n".join(tabbed(x) for x in [header, *GOOD]).encode())
    usual = ingest_feed_day(spark, feed(fmt), f"{tmp}/usual", f"{tmp}/usual", "20240101")
    kept = spark.read.parquet(outcomes[0].path)
    assert kept.schema == spark.read.parquet(usual.path).schema
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.read.parquet(usual.path).collect()))
    assert sorted(os.listdir(f"{tmp}/aside/curated/sales")) == ["20240101", "20240102"]


def test_corrected_days_leave_no_old_lines(spark, tmp):
    path = write_file(f"{tmp}/in/inbound/sales/20240101/a.csv", b"id,amount,day,note\n1,2\n")
    run = lambda: ingest_with_quarantine(spark, [feed()], f"{tmp}/in", f"{tmp}/out", f"{tmp}/aside", [("sales", "20240101")])
    assert quarantined_lines(spark, run()).count() == 1
    write_file(path, b"id,amount,day,note\n1,2,,\n")
    outcomes = run()
    assert (outcomes[0].rows, quarantined_lines(spark, outcomes).count()) == (1, 0)
    assert spark.read.parquet(f"{tmp}/aside/curated/sales/20240101").count() == 0
