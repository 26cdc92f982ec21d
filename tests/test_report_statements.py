"""Reports over the tables folder against the SQL statements kept beside them."""

import collections
import datetime as dt
import math
import os

import duckdb
import pytest

from dayfeed.plans import history, reports, snapshot

PAIRS = [
    (reports.feed_delivery_calendar, reports.FEED_DELIVERY_CALENDAR_SQL),
    (reports.missing_required_inputs, reports.MISSING_REQUIRED_INPUTS_SQL),
    (reports.pending_feed_runs, reports.PENDING_FEED_RUNS_SQL),
    (reports.validate_layouts, reports.VALIDATE_LAYOUTS_SQL),
    (reports.strip_line_dots, reports.STRIP_LINE_DOTS_SQL),
    (reports.latest_run_status, reports.LATEST_RUN_STATUS_SQL),
    (reports.late_deliveries, reports.LATE_DELIVERIES_SQL),
    (snapshot.scan_snapshot, snapshot.SCAN_SNAPSHOT_SQL),
    (snapshot.trimmed_snapshot, snapshot.TRIMMED_SNAPSHOT_SQL),
    (snapshot.first_snapshot_rows, snapshot.FIRST_SNAPSHOT_ROWS_SQL),
    (snapshot.snapshot_counts_cached, snapshot.SNAPSHOT_COUNTS_SQL),
    (history.build_member_history, history.MEMBER_HISTORY_SQL),
    (snapshot.write_snapshot_parquet, snapshot.SCAN_SNAPSHOT_SQL),
]


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _bag(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for name in os.listdir(tables):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{tables}/{name}'")
    return con


@pytest.mark.parametrize("report, statement", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_report_matches_its_statement(spark, tables, duck, report, statement):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = _bag(report(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == _bag(duck.sql(statement).fetchall())
