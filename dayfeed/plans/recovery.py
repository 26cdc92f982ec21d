"""Recover feed-days that ingestion rejects because their files have different headers.

A sender may reorder, add or leave out columns between two files of one day.  Each
file is then read under its own header, and columns are matched by name.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dayfeed.plans.batch import DEFAULT_WORKERS, plan_days
from dayfeed.plans.ingest import DIFFERENT_HEADERS, WRITTEN, DayOutcome, DayPlan, typed_day
from dayfeed.sinks import write_parquet
from dayfeed.sources.delimited import file_headers
from dayfeed.sources.files import NO_MARKER, mark_complete
from dayfeed.specs import FeedSpec

Headers = dict[str, tuple[str, ...] | None]


def rows_by_own_header(spark: SparkSession, plan: DayPlan, headers: Headers) -> DataFrame:
    """The cleansed, typed rows of a day, one scan for each distinct header of its files.

    Of a repeated name the first column counts; columns that are not configured are
    left out, and those that a file lacks are NULL.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in plan.files:
        if headers[file] is not None:  # a file without any line has no rows
            by_header.setdefault(headers[file], []).append(file)
    parts = [typed_day(spark, replace(plan, files=tuple(files), header=header)) for header, files in by_header.items()]
    return functools.reduce(DataFrame.unionAll, parts)


def recover_days(
    spark: SparkSession,
    specs: list[FeedSpec],
    landing_root: str,
    curated_root: str,
    feed_days: list[tuple[str, str]],
    max_workers: int = DEFAULT_WORKERS,
) -> list[DayOutcome]:
    """Write those of the given feed-days whose files have different headers; leave all others as they are.

    Each goes to the folder that ingestion would have used.  Later ingestion runs still
    report the day as rejected, but keep its rows while its files and the feed's
    settings stay the same.
    """
    plans = [p for p in plan_days(spark, specs, landing_root, feed_days) if p.error == DIFFERENT_HEADERS]
    by_file = {f: p.spec for p in plans for f in p.files}
    headers = file_headers(spark, list(by_file), {f: s.delimiter for f, s in by_file.items()}, {f: s.charset for f, s in by_file.items()})

    def recover(plan: DayPlan) -> DayOutcome:
        out, counted = plan.spec.output_dir(curated_root, plan.action_date), Observation()
        rows = rows_by_own_header(spark, plan, headers).observe(counted, F.count(F.lit(1)).alias("rows"))
        write_parquet(rows, out, options=NO_MARKER)
        mark_complete(spark, out, plan.made_from)
        return DayOutcome(plan.spec.feed_code, plan.action_date, WRITTEN, int(counted.get["rows"]), out)

    with ThreadPoolExecutor(max_workers=max(1, max_workers)) as pool:
        return list(pool.map(recover, plans))
