"""Recovered days, changed rows, unusual volumes and period totals.  All rows are made up for the tests."""

import datetime as dt
import os
import random
import statistics
from collections import Counter
from decimal import Decimal

from input_files import write_file
from dayfeed.operators.changes import changed_rows, totals_around, unusual_days
from dayfeed.plans.batch import run_feed_days
from dayfeed.plans.recovery import recover_days
from dayfeed.specs import FeedSpec

SHOPS = FeedSpec(
    feed_code="shops",
    format="csv",
    columns=("id", "amount", "day"),
    delimiter=",",
    decimal_columns=("amount",),
    date_columns=("day",),
    empty_schema="id string, amount decimal(15,2), day date",
)


def test_each_file_is_read_under_its_own_header(spark, tmp):
    drop = lambda day, name, text: write_file(f"{tmp}/in/inbound/shops/{day}/{name}", text.encode())
    drop("20240101", "a.csv", "id,amount,day\n1,1.5,2024-01-01\n1,1.5,2024-01-01\n")
    drop("20240101", "b.csv", "day,ID,id,id,note,NOTE\n2024-01-02,x, 2. ,3,n,m\n,,,,,\n")
    drop("20240101", "empty.csv", "")
    drop("20240102", "a.csv", "id,amount,day\n5,5,2024-01-05\n")
    days = [("shops", "20240101"), ("shops", "20240102"), ("shops", "20240103")]
    ingest = lambda: [o.status for o in run_feed_days(spark, [SHOPS], f"{tmp}/in", f"{tmp}/out", days)]
    assert ingest()[:2] == ["rejected", "written"]
    [found] = recover_days(spark, [SHOPS], f"{tmp}/in", f"{tmp}/out", days)
    assert (found.action_date, found.status, found.rows) == ("20240101", "written", 4)

    def rows():
        return Counter(tuple(r)[:3] for r in spark.read.parquet(f"{tmp}/out/curated/shops/20240101").collect())

    first = ("1", Decimal("1.50"), dt.date(2024, 1, 1))
    assert rows() == Counter([first, first, ("2", None, dt.date(2024, 1, 2)), (None, None, None)])
    # Another run keeps the recovered rows until a file changes.
    assert ingest()[0] == "rejected" and rows().total() == 4
    drop("20240101", "c.csv", "id,day\n9,\n")
    assert ingest()[0] == "rejected" and rows().total() == 0
    assert recover_days(spark, [SHOPS], f"{tmp}/in", f"{tmp}/out", days)[0].rows == 5
    assert sorted(os.listdir(f"{tmp}/out/curated/shops"))[:2] == ["20240101", "20240102"]


def test_changed_rows_equal_a_count_of_both_sides(spark):
    draw = random.Random(1)
    make = lambda: [(draw.choice(["a", "A", "", " a", None]), draw.choice([1, 2, None])) for _ in range(60)]
    old, new = make(), make()
    frame = lambda rows: spark.createDataFrame(rows, "name string, n int")
    found = {(r.name, r.n): (r.old_rows, r.new_rows) for r in changed_rows(frame(old).select("n", "name"), frame(new)).collect()}
    before, after = Counter(old), Counter(new)
    assert found == {k: (before[k], after[k]) for k in before | after if before[k] != after[k]}
    assert changed_rows(frame(old), frame(old[::-1])).collect() == []


def test_unusual_days_equal_a_plain_median(spark):
    draw = random.Random(2)
    days = {f: [(f"202401{d:02d}", draw.choice([0, 5, 10, 10, 11, 20, 21, 40])) for d in range(1, 31) if draw.random() < 0.8] for f in "abc"}
    days["few"] = [("20240101", 1), ("20240102", 1), ("20240103", 99)]
    found = {tuple(r) for r in unusual_days(spark.createDataFrame([(f, *x) for f in days for x in days[f]], "feed_code string, action_date string, rows long")).collect()}
    expected = set()
    for feed, rows in days.items():
        for i, (day, n) in enumerate(rows):
            usual = statistics.median([x for _, x in rows[max(0, i - 7) : i]]) if i >= 3 else None
            if usual is not None and (n < usual / 2 or n > usual * 2):
                expected.add((feed, day, n, float(usual)))
    assert found == expected and expected


def test_period_totals_equal_plain_sums(spark):
    draw = random.Random(3)
    day = lambda: draw.choice([None, *[dt.date(2024, 1, 1) + dt.timedelta(draw.randrange(60)) for _ in range(9)]])
    facts = [(day(), draw.choice([None, Decimal(draw.randrange(-500, 500)) / 100])) for _ in range(300)]
    periods = [(draw.choice("ab"), day(), day()) for _ in range(60)] + [("far", dt.date(1990, 1, 1), dt.date(1990, 1, 1))]
    periods += periods[:5]
    found = totals_around(
        spark.createDataFrame(periods, "name string, first date, last date"), "first", "last",
        spark.createDataFrame(facts, "day date, amount decimal(15,2)"), "day", "amount",
    )
    assert [t for _, t in found.dtypes[3:]] == ["decimal(25,2)"] * 2
    between = lambda a, b: sum((v for d, v in facts if d and v is not None and a <= d <= b), Decimal("0.00"))
    expected = []
    for name, first, last in set(periods):
        if first and last and first <= last:
            one = dt.timedelta(1)
            expected.append((name, first, last, between(first - (last - first) - one, first - one), between(first, last)))
    assert Counter(map(tuple, found.collect())) == Counter(expected)
