import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dayfeed.functions.cleanse import cleanse_table, cleansed_text, parse_date, parse_decimal, strip_trailing_dot, trim_columns
from dayfeed.specs import CleanseRules, SpecError


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_trim_then_one_dot(spark):
    values = [" a. ", "a..", "a .", ".", None, "", "a.\n", "\ta\t", "　a　", "Inc."]
    got = [r[0] for r in one_col(spark, values).select(cleansed_text(F.col("v"))).collect()]
    assert got == ["a", "a.", "a ", "", None, "", "a\n", "\ta\t", "　a　", "Inc"]


def test_dot_rule_is_applied_once(spark):
    got = one_col(spark, ["a.."]).select(strip_trailing_dot(strip_trailing_dot(F.col("v")))).first()[0]
    assert got == "a"


def test_only_values_with_a_dot_near_their_end_are_searched(spark):
    values = one_col(spark, ["a.", "a.\r\n", "a.\u2028", ".", "..", "é.", "1.25", "a.b.", "a.\n\n", "ab", "", None])
    found = values.select("v", strip_trailing_dot(F.col("v")).alias("kept"), F.regexp_replace("v", r"\.$", "").alias("searched"))
    assert all(r.kept == r.searched for r in found.collect())
    plan = values.select(strip_trailing_dot(F.col("v")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("CASE WHEN Contains(") < plan.index("regexp_replace(")


def test_keep_dot_only_trims(spark):
    assert one_col(spark, [" North Branch Inc. "]).select(cleansed_text(F.col("v"), keep_dot=True)).first()[0] == "North Branch Inc."


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1.005", Decimal("1.01")),
        ("-1.005", Decimal("-1.01")),
        ("1e3", Decimal("1000.00")),
        ("+007.5", Decimal("7.50")),
        ("\t33\t", Decimal("33.00")),
        ("１２", Decimal("12.00")),
        ("9999999999999.994", Decimal("9999999999999.99")),
        ("1,000", None),
        ("12-", None),
        ("NaN", None),
        ("", None),
        ("99999999999999.99", None),
        ("n/a", None),
        ("0E38", Decimal("0.00")),
        (" -0.0e99 ", Decimal("0.00")),
    ],
)
def test_decimal_parsing(spark, text, expected):
    assert one_col(spark, [text]).select(parse_decimal(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize(
    "text, pattern, expected",
    [
        ("2021-02-03", "yyyy-MM-dd", dt.date(2021, 2, 3)),
        ("2021-02-30", "yyyy-MM-dd", None),
        ("2021-2-3", "yyyy-MM-dd", None),
        ("2021-02-03x", "yyyy-MM-dd", None),
        (" 2021-02-03", "yyyy-MM-dd", None),
        ("20240115", "yyyyMMdd", dt.date(2024, 1, 15)),
        ("2024011", "yyyyMMdd", None),
        ("２０２４0115", "yyyyMMdd", None),
        ("2024/01/15", "yyyy/MM/dd", dt.date(2024, 1, 15)),
        ("", "yyyyMMdd", None),
        ("0000-01-01", "yyyy-MM-dd", None),
        ("00010101", "yyyyMMdd", dt.date(1, 1, 1)),
    ],
)
def test_strict_dates(spark, text, pattern, expected):
    assert one_col(spark, [text]).select(parse_date(F.col("v"), pattern)).first()[0] == expected


def test_cleanse_table_keeps_rows_names_order_and_types(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame(
        [(" 1. ", " 33.1 ", "1990-01-01.", 5), (None, "x", "bad", None), ("a.b", "", "", 7)],
        "`id.x` string, age string, birthday string, n int",
    )
    out = cleanse_table(df, CleanseRules(decimal_columns=("age",), date_columns=("birthday",)))
    assert out.columns == ["id.x", "age", "birthday", "n"]
    assert out.schema["n"].dataType.simpleString() == "int"
    assert out.collect() == [
        ("1", Decimal("33.10"), dt.date(1990, 1, 1), 5),
        (None, None, None, None),
        ("a.b", None, None, 7),
    ]


def test_cleanse_table_rejects_unknown_and_double_listed(spark):
    df = spark.createDataFrame([("1",)], "a string")
    with pytest.raises(SpecError):
        cleanse_table(df, CleanseRules(decimal_columns=("b",)))
    with pytest.raises(SpecError):
        cleanse_table(df, CleanseRules(decimal_columns=("a",), date_columns=("a",)))


def test_trim_columns_only_text(spark):
    df = spark.createDataFrame([(" a ", 1.5, " b\n")], "s string, d double, t string")
    assert trim_columns(df).collect()[0] == ("a", 1.5, "b\n")


def test_cleanse_plan_is_one_projection_without_python(spark):
    df = spark.createDataFrame([("1",)], "a string")
    plan = cleanse_table(df, CleanseRules(decimal_columns=("a",)))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


NUMBER_TEXT = st.text(alphabet="0123456789+-.eE ,\t１", min_size=0, max_size=12)


def _reference_decimal(text):
    import re
    from decimal import ROUND_HALF_UP, Decimal as D, InvalidOperation

    t = text.strip("".join(chr(c) for c in range(33)))
    if not re.match(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$", t):
        return None
    try:
        d = D(t).quantize(D("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) <= D("9999999999999.99") else None


@settings(max_examples=40, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=40, max_size=80))
def test_decimal_parsing_matches_a_plain_restatement(spark, texts):
    got = [r[0] for r in one_col(spark, texts).select(parse_decimal(F.col("v"))).collect()]
    assert got == [_reference_decimal(t) for t in texts]


DATE_TEXT = st.one_of(
    st.text(alphabet="0123456789-/ ", min_size=6, max_size=11),
    st.sampled_from(["0000-01-01", "00000229", "0000-02-29"]),
    st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: d.strftime("%Y-%m-%d").rjust(10, "0")),
)


def _reference_date(text, pattern):
    import re

    rx, fmt = {"yyyy-MM-dd": (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), "yyyyMMdd": (r"[0-9]{8}", "%Y%m%d")}[pattern]
    if not re.fullmatch(rx, text):
        return None
    try:
        return dt.datetime.strptime(text, fmt).date()
    except ValueError:
        return None


@settings(max_examples=20, deadline=None)
@given(st.lists(DATE_TEXT, min_size=40, max_size=80), st.sampled_from(["yyyy-MM-dd", "yyyyMMdd"]))
def test_date_parsing_matches_a_plain_restatement(spark, texts, pattern):
    got = [r[0] for r in one_col(spark, texts).select(parse_date(F.col("v"), pattern)).collect()]
    assert got == [_reference_date(t, pattern) for t in texts]


def test_parsing_is_the_same_with_ansi_off(spark):
    texts = ["1.005", "1,000", "NaN", "", "1e3", "2021-02-30", "2021-02-03", "x", "99999999999999.99"]
    def run():
        df = one_col(spark, texts)
        return df.select(parse_decimal(F.col("v")), parse_date(F.col("v"), "yyyy-MM-dd")).collect()
    before = run()
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert run() == before
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_text_unlike_a_date_is_not_parsed(spark):
    texts = spark.createDataFrame([("2024-01-05",), ("n/a",), ("",), ("20240105",)], "v string")
    dates = texts.select(parse_date(F.col("v"), "yyyy-MM-dd").cast("string"))
    assert [r[0] for r in dates.collect()] == ["2024-01-05", None, None, None]
    assert "RLIKE" in dates._jdf.queryExecution().optimizedPlan().toString()
