import datetime as dt
import os
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from input_files import write_file
from dayfeed.functions.charset import encode_fixed_width, split_fixed_width, transcode
from dayfeed.plans.ingest import ingest_feed_day
from dayfeed.session import legacy_charsets
from dayfeed.sources.fixed import read_fixed_records
from dayfeed.specs import FeedSpec, Layout, LayoutField, SpecError

VISIT_LAYOUT = Layout(tuple(LayoutField(n, w, i + 1) for i, (n, w) in enumerate([("parcel", 5), ("holder", 8), ("weight", 6), ("sent_on", 10), ("zone", 2)])))


def visit_spec(strict_layout=VISIT_LAYOUT, charset="shift-jis"):
    return FeedSpec(
        feed_code="visit_fixed",
        format="fixed",
        columns=("parcel", "holder", "weight", "sent_on", "zone"),
        delimiter=None,
        charset=charset,
        has_header=False,
        decimal_columns=("weight",),
        date_columns=("sent_on",),
        required=True,
        empty_schema="parcel string, holder string, weight decimal(15,2), sent_on date, zone string",
        layout=strict_layout,
    )


# Made-up Shift-JIS records: double-byte names, half-width kana, a second byte
# of 0x5C, a comma inside a field, junk number and date.
RECORDS = [
    "0001 山田太郎41.25 1982-03-047 ",
    "2    ｿﾆｱ        28.1995-12-31 3",
    "0003 表ソ    n/a   2001-02-301 ",
    "0004 Ito,Ken   19.52004-07-089 ",
]
EXPECTED = [
    ("0001", "山田太郎", Decimal("41.25"), dt.date(1982, 3, 4), "7", "20240101"),
    ("0003", "表ソ", None, None, "1", "20240101"),
    ("0004", "Ito,Ken", Decimal("19.50"), dt.date(2004, 7, 8), "9", "20240101"),
    ("2", "ｿﾆｱ", Decimal("28.00"), dt.date(1995, 12, 31), "3", "20240101"),
]


def test_fixed_width_feed_day(spark, tmp):
    data = b"\r\n".join(r.encode("shift_jis") for r in RECORDS) + b"\r\n\r\n"
    write_file(f"{tmp}/inbound/visit_fixed/20240101/u.dat.gz", data, compressed=True)
    out = ingest_feed_day(spark, visit_spec(), tmp, f"{tmp}/out", "20240101")
    assert (out.status, out.rows) == ("written", 4)
    got = spark.read.parquet(out.path)
    assert got.columns == ["parcel", "holder", "weight", "sent_on", "zone", "action_date"]
    assert sorted(got.collect()) == EXPECTED


def test_raw_records_keep_exact_bytes(spark, tmp):
    raw = ["表ソ".encode("shift_jis") + b"\x5c,", b"\x87\x40\x87\x41", b""]
    write_file(f"{tmp}/r/a.dat", b"\n".join(raw))
    got = [bytes(r.value) for r in read_fixed_records(spark, f"{tmp}/r").collect()]
    assert got == raw[:2]


def test_carriage_return_inside_a_record_stays(spark, tmp):
    write_file(f"{tmp}/r/a.dat", b"ab\rcd\r\n\r\nef\r\r\ngh")
    assert [bytes(r.value) for r in read_fixed_records(spark, f"{tmp}/r").collect()] == [b"ab\rcd", b"ef\r", b"gh"]


def test_cut_character_becomes_replacement_and_strict_mode_fails(spark, tmp):
    layout = Layout((LayoutField("a", 3, 1), LayoutField("b", 3, 2)))
    spec = FeedSpec(**{**visit_spec().__dict__, "columns": ("a", "b"), "decimal_columns": (), "date_columns": (), "layout": layout, "empty_schema": "a string, b string"})
    write_file(f"{tmp}/inbound/visit_fixed/20240102/a.dat", "山田太".encode("shift_jis") + b"\n")
    lenient = ingest_feed_day(spark, spec, tmp, f"{tmp}/out", "20240102")
    row = spark.read.parquet(lenient.path).first()
    assert row.a == "山�" and row.b == "c太"
    strict = ingest_feed_day(spark, spec, tmp, f"{tmp}/strict", "20240102", strict=True)
    assert (strict.status, strict.rows, strict.path) == ("failed", 0, None)
    assert not os.path.exists(f"{tmp}/strict/curated/visit_fixed/20240102")
    usual = ingest_feed_day(spark, spec, tmp, f"{tmp}/both", "20240102")
    assert usual.rows and ingest_feed_day(spark, spec, tmp, f"{tmp}/both", "20240102", strict=True).status == "failed"
    assert spark.read.parquet(usual.path).count() == 0


def test_windows_31j_only_characters(spark):
    df = spark.createDataFrame([(bytearray("①Ⅱ".encode("cp932")),)], "record binary")
    row = transcode(spark, df, "record", "windows-31j").first()
    assert (row.text, row.roundtrip) == ("①Ⅱ", True)


def test_layout_problems_and_rejection(spark, tmp):
    bad = Layout((LayoutField("qty", 0, 1), LayoutField("qty", 7, 2)))
    assert bad.problems(("qty", "qty2")) == [(1, "qty", "bad_width"), (1, "qty", "duplicate_name"), (2, "qty", "duplicate_name"), (None, None, "columns_mismatch")]
    with pytest.raises(SpecError):
        bad.validate()
    spec = FeedSpec(**{**visit_spec().__dict__, "layout": bad})
    assert ingest_feed_day(spark, spec, tmp, f"{tmp}/out", "20240101").status == "rejected"


VALUE = st.text(alphabet="ABCxyz019 ｱｲｳ山田表ソ", min_size=0, max_size=4)


@settings(max_examples=10, deadline=None)
@given(st.lists(VALUE, min_size=1, max_size=4))
def test_encode_then_split_round_trip(spark, values):
    widths = {f"f{i}": max(1, len(v.encode("shift_jis"))) + 1 for i, v in enumerate(values)}
    df = spark.createDataFrame([tuple(values)], ", ".join(f"f{i} string" for i in range(len(values))))
    with legacy_charsets(spark):
        rec = df.select(encode_fixed_width({k: F.col(k) for k in widths}, widths, "shift-jis").alias("value"))
    layout = Layout(tuple(LayoutField(k, w, i + 1) for i, (k, w) in enumerate(widths.items())))
    row = split_fixed_width(spark, rec, layout, "shift-jis").first()
    assert [row[k].rstrip(" ") for k in widths] == [v.rstrip(" ") for v in values]


def test_raw_record_on_request(spark, tmp):
    data = b"\n".join(r.encode("shift_jis") for r in RECORDS)
    write_file(f"{tmp}/inbound/visit_fixed/20240101/u.dat", data)
    spec = FeedSpec(**{**visit_spec().__dict__, "keep_record": True})
    out = ingest_feed_day(spark, spec, tmp, f"{tmp}/out", "20240101")
    got = spark.read.parquet(out.path)
    assert got.columns == ["parcel", "holder", "weight", "sent_on", "zone", "record", "action_date"]
    assert sorted(bytes(r.record) for r in got.collect()) == sorted(r.encode("shift_jis") for r in RECORDS)
    plain = ingest_feed_day(spark, visit_spec(), tmp, f"{tmp}/plain", "20240101")
    assert "record" not in spark.read.parquet(plain.path).columns


@pytest.mark.parametrize("charset, text", [("windows-1252", "Café 5 €"), ("gbk", "蓝茶杯誠"), ("big5", "成功茶杯"), ("euc-kr", "파란 찻잔")])
def test_records_of_other_legacy_charsets(spark, tmp, charset, text):
    write_file(f"{tmp}/a.dat", text.encode(charset) + b"\n")
    with legacy_charsets(spark, lenient=True):
        rows = read_fixed_records(spark, f"{tmp}/a.dat", charset).select(F.decode("value", charset).alias("text"))
    assert rows.collect()[0].text == text


def test_charsets_without_single_byte_line_ends_are_refused(spark, tmp):
    write_file(f"{tmp}/a.dat", b"x\n")
    with pytest.raises(ValueError):
        read_fixed_records(spark, f"{tmp}/a.dat", "utf-16")
