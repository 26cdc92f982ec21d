import datetime as dt

import pytest

from dayfeed.session import fresh_dir, work_dir
from dayfeed.specs import FeedSpec, SpecError, business_date, business_dates, is_business_date


def test_formats_are_exact_names():
    with pytest.raises(SpecError):
        FeedSpec(feed_code="x", format="csv$", columns=("a",))
    with pytest.raises(SpecError):
        FeedSpec(feed_code="x", format="tsv", columns=("a",), delimiter=None)
    assert FeedSpec(feed_code="x", format="fixed", columns=("a",), delimiter=None).is_fixed


def test_business_dates_are_calendar_dates():
    assert is_business_date("20240229") and not is_business_date("20230229")
    assert not is_business_date("202401151") and not is_business_date("2024011")
    assert business_date(dt.date(2024, 1, 15)) == "20240115"
    assert len(business_date()) == 8
    assert business_dates("20240130", "20240202") == ["20240130", "20240131", "20240201", "20240202"]
    with pytest.raises(SpecError):
        business_date("2024-01-15")


def test_templates_fill_the_date():
    s = FeedSpec(feed_code="member", format="csv", columns=("a",))
    assert s.input_dir("root/", "20240115") == "root/inbound/member/20240115"
    assert s.output_dir("out", "20240115") == "out/curated/member/20240115"


def test_work_folder_comes_from_the_session(spark):
    base = work_dir(spark)
    assert base == work_dir(spark)
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)
