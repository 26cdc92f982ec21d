"""Dated exports: partner drops and their reruns.  All rows are made up for the tests."""

import datetime as dt
import gzip
import os
from decimal import Decimal

from dayfeed.plans.export import export_partner_drop

SCHEMA = "record_id bigint, name string, age decimal(15,2), birthday date, updated_at timestamp, active boolean, score double, action_date string"
NAMES = ['says "hi"', "two\nlines", " \t padded \n", "", None, "ソ表 茶", "café 😀!", "a\tb", "1,5"]
AS_READ = ['says "hi"', "two\nlines", "padded", None, None, "ソ表 茶", "caf? ?!", "a\tb", "1,5"]


def rows(spark, names, day):
    moment = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    data = [(i, n, Decimal("33.1"), dt.date(1990, 2, 3), moment, True, 0.1 + i, day) for i, n in enumerate(names)]
    return spark.createDataFrame(data, SCHEMA)


def test_partner_drop_files_and_values(spark, tmp):
    both = rows(spark, NAMES, "20240101").unionAll(rows(spark, ["x"] * 7, "20240102"))
    back = export_partner_drop(spark, both, tmp, "member", max_records_per_file=4)
    found = sorted((int(r.record_id), r.name) for r in back.where("action_date = '20240101'").collect())
    assert found == list(enumerate(AS_READ))
    one = back.where("action_date = '20240102' and record_id = '3'").first()
    assert (one.age, one.birthday, one.active, float(one.score)) == ("33.10", "1990-02-03", "true", 3.1)
    assert dt.datetime.fromisoformat(one.updated_at).microsecond == 678000
    for day, total in (("20240101", len(NAMES)), ("20240102", 7)):
        files = sorted(x for x in os.listdir(f"{tmp}/member/{day}") if x[0] not in "._")
        assert files == [f"member_{day}_{i:03d}.tsv.gz" for i in range(1, len(files) + 1)] and len(files) > 1
        texts = [gzip.open(f"{tmp}/member/{day}/{x}").read() for x in files]
        assert all(x.startswith(b'"record_id"\t"name"\t') and x.count(b'"1990-02-03"') <= 4 for x in texts)
        assert sum(x.count(b'"1990-02-03"') for x in texts) == total
    assert sorted(os.listdir(f"{tmp}/member")) == ["20240101", "20240102"]


def test_a_rerun_replaces_the_days_it_has(spark, tmp):
    export_partner_drop(spark, rows(spark, NAMES, "20240101").unionAll(rows(spark, ["x"], "20240102")), tmp, "member", max_records_per_file=2)
    back = export_partner_drop(spark, rows(spark, ["new"], "20240101"), tmp, "member")
    assert [r.name for r in back.collect()] == ["new"]
    assert [x for x in os.listdir(f"{tmp}/member/20240101") if x[0] not in "._"] == ["member_20240101_001.tsv.gz"]
    assert os.path.exists(f"{tmp}/member/20240102/member_20240102_001.tsv.gz")
    assert export_partner_drop(spark, rows(spark, [], "20240101"), tmp, "other").columns == [*SCHEMA.replace(",2", "").replace(",", "").split()[0::2]]
