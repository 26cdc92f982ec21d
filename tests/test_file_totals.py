"""Files with header and trailer records.  All records are made up for the tests."""

import datetime as dt
from decimal import Decimal

from input_files import write_file
from dayfeed.plans.totals import ingest_files_with_totals
from dayfeed.specs import FeedSpec, Layout, LayoutField

SPEC = FeedSpec(
    feed_code="sums",
    format="fixed",
    columns=("id", "name", "price"),
    charset="shift-jis",
    has_header=False,
    decimal_columns=("price",),
    empty_schema="id string, name string, price decimal(15,2)",
    layout=Layout((LayoutField("id", 3, 1), LayoutField("name", 4, 2), LayoutField("price", 6, 3))),
)


def test_only_files_that_match_their_trailer_are_taken(spark, tmp):
    data = ["D1  ソ  1.50  ", "D2  ab. n/a   ", "D2  ab. -0.25 ", "D"]
    trailer = lambda rows, total: f"T{rows:<20}{total:<30}"
    files = {
        "good": ["H20240105", *data, trailer(4, "1.25")],
        "gz.gz": ["H00000000", data[0], data[0], trailer(2, 3)],
        "no_rows": ["H20240106", trailer(0, "0.00")],
        "count": ["H20240105", *data, trailer(5, "1.25")],
        "sum": ["H20240105", *data, trailer(4, "1.26")],
        "cut_off": ["H20240105", *data],
        "two": ["H20240105", *data, trailer(4, "1.25"), trailer(4, "1.25")],
        "junk": ["H20240105", *data, "Tx"],
    }
    for name, records in files.items():
        write_file(f"{tmp}/in/{name}", "\r\n".join(records).encode("shift-jis"), compressed=name.endswith(".gz"))
    for _ in range(2):
        rejected = ingest_files_with_totals(spark, SPEC, f"{tmp}/in", "price", f"{tmp}/out", f"{tmp}/report")
        found = {r._file.rsplit("/", 1)[-1]: (r.actual_rows, r.actual_sum, r.stated_rows, r.stated_sum) for r in rejected.collect()}
        d = Decimal
        assert found == {
            "count": (4, d("1.25"), 5, d("1.25")),
            "sum": (4, d("1.25"), 4, d("1.26")),
            "cut_off": (4, d("1.25"), None, None),
            "two": (4, d("1.25"), 4, d("1.25")),
            "junk": (4, d("1.25"), None, None),
        }
        day = dt.date(2024, 1, 5)
        rows = [(day, "1", "ソ", d("1.50")), (day, "2", "ab", None), (day, "2", "ab", d("-0.25")), (day, "", "", None)]
        rows += [(None, "1", "ソ", d("1.50"))] * 2
        assert sorted(map(tuple, spark.read.parquet(f"{tmp}/out").collect()), key=str) == sorted(rows, key=str)
