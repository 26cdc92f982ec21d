import gzip
import os

import pytest

from dayfeed.plans.export import export_check_csv
from dayfeed.sinks import SinkError, read_csv_dir, write_csv_dir, write_csv_file, write_parquet


def parts(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def test_parquet_cap_codec_and_overwrite(spark, tmp):
    df = spark.range(25).coalesce(1)
    write_parquet(df, f"{tmp}/p", max_records_per_file=10)
    first = parts(f"{tmp}/p")
    assert len(first) == 3 and all(".gz." in f for f in first)
    write_parquet(spark.range(5).coalesce(1), f"{tmp}/p")
    assert not set(parts(f"{tmp}/p")) & set(first)
    assert spark.read.parquet(f"{tmp}/p").count() == 5


def test_refuses_target_holding_its_source(spark, tmp):
    spark.range(3).write.parquet(f"{tmp}/src")
    df = spark.read.parquet(f"{tmp}/src")
    with pytest.raises(SinkError):
        write_parquet(df, f"{tmp}/src")
    with pytest.raises(SinkError):
        write_parquet(df, tmp)
    assert spark.read.parquet(f"{tmp}/src").count() == 3


def test_csv_dir_cap_header_quotes_and_gzip(spark, tmp):
    # Made-up rows for the test: padding, quotes, an empty string and a NULL.
    rows = [(i, f' a"{i} ', "" if i % 2 else None) for i in range(25)]
    df = spark.createDataFrame(rows, "n int, s string, e string").coalesce(1)
    write_csv_dir(df, f"{tmp}/c", compression="gzip", max_records_per_file=10)
    files = parts(f"{tmp}/c")
    assert len(files) == 3 and all(f.endswith(".csv.gz") for f in files)
    for f in files:
        lines = gzip.open(f"{tmp}/c/{f}", "rt", encoding="utf-8").read().splitlines()
        assert lines[0] == '"n","s","e"'
    first = gzip.open(f"{tmp}/c/{files[0]}", "rt", encoding="utf-8").read().splitlines()[1]
    assert first == '"0","a""0",""'
    back = read_csv_dir(spark, f"{tmp}/c")
    assert back.count() == 25 and back.where("e IS NOT NULL").count() == 0


def test_csv_file_exact_name_no_leftovers_and_empty(spark, tmp):
    path = write_csv_file(spark.createDataFrame([(1, "x")], "a int, b string"), f"{tmp}/f", "out.csv")
    assert os.listdir(f"{tmp}/f") == ["out.csv"] or sorted(os.listdir(f"{tmp}/f")) == [".out.csv.crc", "out.csv"]
    assert open(path.replace("file:", "")).read() == '"a","b"\n"1","x"\n'
    write_csv_file(spark.createDataFrame([], "a int, b string"), f"{tmp}/f", "out.csv")
    assert open(f"{tmp}/f/out.csv").read() == '"a","b"\n'
    assert not [f for f in os.listdir(f"{tmp}/f") if f.startswith("_tmp")]


def test_check_export_first_row(spark, tmp):
    import datetime as dt
    from decimal import Decimal

    # Made up for the test.
    df = spark.createDataFrame([("T-7", "Küche, 3", Decimal("18.50"), dt.date(2023, 5, 17))], "ticket string, venue string, price decimal(15,2), shown_on date")
    back = export_check_csv(spark, df, f"{tmp}/x")
    [f] = [p for p in parts(f"{tmp}/x") if os.path.getsize(f"{tmp}/x/{p}") > 0][-1:]
    text = open(f"{tmp}/x/{f}", encoding="utf-8").read()
    assert '"T-7","Küche, 3","18.50","2023-05-17"' in text
    assert back.collect()[0] == ("T-7", "Küche, 3", "18.50", "2023-05-17")


def test_day_exports_are_moved_in_then_replaced(spark, tmp):
    from dayfeed.plans.export import export_days_for_check
    from dayfeed.plans.ingest import DayOutcome

    outcomes = []
    for day, n in (("20240101", 3), ("20240102", 0), ("20240103", 2)):
        path = f"{tmp}/cur/{day}"
        spark.createDataFrame([(f"{day}-{i}", day) for i in range(n)], "k string, action_date string").coalesce(1).write.parquet(path)
        outcomes.append(DayOutcome("f", day, "written", n, path))
    first = sorted(tuple(r) for r in export_days_for_check(spark, outcomes, f"{tmp}/chk").collect())
    assert first == [("20240101-0", "20240101"), ("20240101-1", "20240101"), ("20240101-2", "20240101"), ("20240103-0", "20240103"), ("20240103-1", "20240103")]
    assert sorted(os.listdir(f"{tmp}/chk")) == ["f"] and sorted(os.listdir(f"{tmp}/chk/f")) == ["20240101", "20240102", "20240103"]
    assert open(f"{tmp}/chk/f/20240102/" + parts(f"{tmp}/chk/f/20240102")[0]).read() == '"k"\n'
    again = sorted(tuple(r) for r in export_days_for_check(spark, outcomes, f"{tmp}/chk").collect())
    assert again == first


@pytest.mark.parametrize("name", ["my table", "50%25 off", "会員"])
def test_source_folder_with_a_special_name_is_never_overwritten(spark, tmp, name):
    path = f"{tmp}/{name}"
    spark.range(3).write.parquet(path)
    for sink in (write_parquet, write_csv_dir):
        with pytest.raises(SinkError):
            sink(spark.read.parquet(path), path)
    assert spark.read.parquet(path).count() == 3


def test_csv_dir_with_other_delimiter_and_charset(spark, tmp):
    df = spark.createDataFrame([("茶é", 1)], "name string, n int").coalesce(1)
    write_csv_dir(df, f"{tmp}/c", options={"sep": "\t", "encoding": "shift-jis"})
    text = b"".join(open(f"{tmp}/c/{f}", "rb").read() for f in parts(f"{tmp}/c"))
    assert text.decode("shift-jis") == '"name"\t"n"\n"茶?"\t"1"\n'
