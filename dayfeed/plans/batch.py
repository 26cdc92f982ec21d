"""Many feed-days at once: the daily run, backfills, resumed and targeted reruns.

Every feed-day is independent: its own input folder, its own output folder,
its own status.  A failing feed-day stops no other.  The work is arranged so
that the fixed costs are paid once for the whole batch:

* each feed's root is listed once, then only the day folders that exist;
* the headers of all delimited files of all feed-days are read by one
  parallel Spark job that opens only the first line of each file;
* the write jobs of independent feed-days are submitted concurrently from a
  small thread pool, so many small days share the cluster instead of running
  one after another, while a large day still spreads over all executors.

Feed-days whose output folder does not exist yet (the usual case for a
backfill) are written together: all new days of a feed that share a header
are read by one scan and written by one job, gathered and partitioned by day into a
private staging folder, and each day's folder is then moved to its place.
Empty days copy one schema-only file written once per feed.  A day whose
folder already exists is replaced by its own overwrite job instead, so this
never deletes anything.

Completion of a feed-day is recorded by its folder's ``_SUCCESS`` marker,
which is written only when every file of the folder is in place and notes the
input files, their sizes and times of change, and the feed's settings.  A resumed batch skips the feed-days complete
from the files that are there now, adds files that came later to the days that are
complete but for them, and redoes all others,
replacing any partly written folder, so it ends with the same rows as one
uninterrupted run.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfeed.plans.ingest import (
    EMPTY,
    WRITTEN,
    DayOutcome,
    DayPlan,
    arrived_since,
    cleansed,
    empty_day,
    extend_day,
    gathered_by_day,
    ingest_day,
    plan_day,
    raw_rows,
    with_action_date,
)
from dayfeed.sinks import write_parquet
from dayfeed.sources.delimited import file_headers
from dayfeed.sources.files import (
    FileState,
    completed_from,
    copy_file,
    data_file_states,
    exists,
    list_data_files,
    list_folders,
    mark_complete,
    move_new,
    qualify,
    remove_own,
)
from dayfeed.specs import FeedSpec, business_date

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = "feed_code string, action_date string, status string, rows bigint"

#: One row of the run log.
RUN_SCHEMA = (
    "run_id bigint, job_name string, feed_id bigint, action_date string, "
    "started_at timestamp, ended_at timestamp, status string, error_message string"
)

#: Concurrent feed-day jobs.  Each job is itself parallel; the pool only keeps
#: executors busy when days are small.
DEFAULT_WORKERS = 8

#: Concurrent folder listings against the file system.
LISTING_THREADS = 16


def day_folders(spark: SparkSession, spec: FeedSpec, landing_root: str, dates: list[str]) -> dict[str, dict[str, FileState]]:
    """Data files, with their states, of each of ``dates`` that has a folder, listing the feed root once."""
    probe = spec.input_dir(landing_root, "{action_date}")
    if probe.endswith("/{action_date}"):
        present = set(list_folders(spark, probe[: -len("/{action_date}")]))
        wanted = [d for d in dates if d in present]
    else:
        wanted = dates
    # Folder listings are independent metadata calls; issue them concurrently.
    with ThreadPoolExecutor(max_workers=LISTING_THREADS) as pool:
        listed = pool.map(lambda d: (d, data_file_states(spark, spec.input_dir(landing_root, d))), wanted)
        return {d: files for d, files in listed if files}


def plan_days(
    spark: SparkSession,
    specs: list[FeedSpec],
    landing_root: str,
    feed_days: list[tuple[str, str]],
) -> list[DayPlan]:
    """Plans for the given ``(feed_code, action_date)`` pairs, headers read in one job."""
    by_code = {s.feed_code: s for s in specs}
    wanted: dict[str, list[str]] = {}
    for code, day in feed_days:
        wanted.setdefault(code, []).append(day)
    files_of: dict[tuple[str, str], dict[str, FileState]] = {}
    delimiter_of: dict[str, str] = {}
    charset_of: dict[str, str] = {}
    for code, days in wanted.items():
        spec = by_code[code]
        for d, files in day_folders(spark, spec, landing_root, days).items():
            files_of[(code, d)] = files
            if not spec.is_fixed and spec.has_header and not spec.layout_problems():
                delimiter_of.update({f: spec.delimiter for f in files})
                charset_of.update({f: spec.charset for f in files})
    headers = file_headers(spark, sorted(delimiter_of), delimiter_of, charset_of)
    return [
        plan_day(spark, by_code[code], landing_root, day, files=files_of.get((code, day), {}), headers=headers)
        for code, day in feed_days
    ]


def _folder_rows(spark: SparkSession, plans: list[DayPlan], curated_root: str) -> dict[tuple[str, str], int]:
    """Rows of already complete output folders, counted in one job.

    Only ``action_date`` is read, so Parquet answers from footers and
    dictionary pages rather than from the data.
    """
    if not plans:
        return {}
    folder_of = {qualify(spark, p.spec.output_dir(curated_root, p.action_date)).rstrip("/"): p for p in plans}
    counts = (
        spark.read.parquet(*folder_of)
        .select(F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]+$", 1).alias("folder"))
        .groupBy("folder")
        .count()
        .collect()
    )
    found = {unquote(r.folder): int(r["count"]) for r in counts}
    return {(p.spec.feed_code, p.action_date): found.get(f, 0) for f, p in folder_of.items()}


_DAY_PART = "_day"


def _batchable(spark: SparkSession, plan: DayPlan, curated_root: str) -> bool:
    spec = plan.spec
    return (
        plan.status in (WRITTEN, EMPTY)
        and spec.input_path.endswith("/{action_date}")
        and not exists(spark, plan.spec.output_dir(curated_root, plan.action_date))
    )


def _staging(staging_root: str, feed_code: str) -> str:
    return f"{staging_root}/{feed_code}-{uuid.uuid4().hex}"


def _write_days_together(
    spark: SparkSession, group: list[DayPlan], curated_root: str, staging_root: str, max_records_per_file: int | None
) -> list[DayOutcome]:
    """Write new feed-days of one feed and header with one scan and one job.

    Rows are written partitioned by day into a private staging folder; each
    day's folder is then moved to its own output path and marked complete.
    A day that produced no row is left to its own job.
    """
    spec, header = group[0].spec, group[0].header
    files = [f for p in group for f in p.files]
    staging = _staging(staging_root, spec.feed_code)
    try:
        raw = raw_rows(spark, spec, files, header)
        # Where a cap decides on the number of files, the reading tasks share in writing them.
        dated = with_action_date(raw) if max_records_per_file else gathered_by_day(raw, group)
        rows = cleansed(dated, spec, keep=["action_date"]).withColumn(_DAY_PART, F.col("action_date"))
        writer = rows.write.mode("errorifexists").partitionBy(_DAY_PART).option("compression", "gzip")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
        writer.parquet(staging)
        counts = {
            r.action_date: int(r["count"])
            for r in spark.read.parquet(staging).groupBy("action_date").count().collect()
        }
        out = []
        for plan in group:
            target = spec.output_dir(curated_root, plan.action_date)
            if plan.action_date not in counts:
                out.append(ingest_day(spark, plan, curated_root, max_records_per_file=max_records_per_file))
                continue
            move_new(spark, f"{staging}/{_DAY_PART}={plan.action_date}", target)
            mark_complete(spark, target, plan.made_from)
            out.append(DayOutcome(spec.feed_code, plan.action_date, WRITTEN, counts[plan.action_date], target))
        return out
    finally:
        remove_own(spark, staging)


def _write_empty_days(spark: SparkSession, group: list[DayPlan], curated_root: str, staging_root: str) -> list[DayOutcome]:
    """Give new empty feed-days of one feed a copy of one schema-only Parquet file."""
    spec = group[0].spec
    staging = _staging(staging_root, spec.feed_code)
    try:
        write_parquet(empty_day(spark, spec, group[0].action_date), staging)
        [template] = list_data_files(spark, staging)
        name = template.rsplit("/", 1)[-1]
        out = []
        for plan in group:
            target = spec.output_dir(curated_root, plan.action_date)
            copy_file(spark, template, f"{target}/{name}")
            mark_complete(spark, target, plan.made_from)
            out.append(DayOutcome(spec.feed_code, plan.action_date, EMPTY, 0, target))
        return out
    finally:
        remove_own(spark, staging)


def _write_new_days(
    spark: SparkSession, plans: list[DayPlan], curated_root: str, max_records_per_file: int | None, max_workers: int
) -> tuple[list[DayOutcome], list[DayPlan]]:
    """Write new feed-days group by group; return outcomes and the plans left undone."""
    groups: dict[tuple, list[DayPlan]] = {}
    for p in plans:
        key = (p.spec.feed_code, p.status, p.header)
        groups.setdefault(key, []).append(p)

    staging_root = f"{curated_root.rstrip('/')}/_staging-{uuid.uuid4().hex}"

    def run(group: list[DayPlan]):
        try:
            if group[0].status == EMPTY:
                return _write_empty_days(spark, group, curated_root, staging_root), []
            return _write_days_together(spark, group, curated_root, staging_root, max_records_per_file), []
        except Exception:  # leave the group to per-day jobs, which report their own errors
            log.exception("writing %s days together failed; writing them one by one", group[0].spec.feed_code)
            return [], group

    outcomes: list[DayOutcome] = []
    left: list[DayPlan] = []
    ordered = sorted(groups.values(), key=lambda g: -sum(len(p.files) for p in g))
    try:
        with ThreadPoolExecutor(max_workers=max(1, max_workers)) as pool:
            for done, undone in pool.map(run, ordered):
                outcomes += done
                left += undone
    finally:
        remove_own(spark, staging_root)
    return outcomes, left


def run_plans(
    spark: SparkSession,
    plans: list[DayPlan],
    curated_root: str,
    *,
    strict: bool = False,
    resume: bool = False,
    max_records_per_file: int | None = None,
    max_workers: int = DEFAULT_WORKERS,
    together: bool = True,
) -> list[DayOutcome]:
    """Carry out day plans; with ``resume`` skip completed feed-days and read only the late files of others.

    New feed-days are written together per feed (``together``); the others
    each run their own job, concurrently.  Strict decoding always runs per day,
    so a failing day stops at its first malformed field.
    """
    done: list[DayPlan] = []
    todo: list[DayPlan] = []
    for p in plans:
        kept = resume and p.status in (WRITTEN, EMPTY)
        complete = kept and completed_from(spark, p.spec.output_dir(curated_root, p.action_date)) == p.made_from
        (done if complete else todo).append(p)
    kept = _folder_rows(spark, done, curated_root)
    outcomes = {
        (p.spec.feed_code, p.action_date): DayOutcome(
            p.spec.feed_code,
            p.action_date,
            p.status,
            kept[(p.spec.feed_code, p.action_date)],
            p.spec.output_dir(curated_root, p.action_date),
        )
        for p in done
    }

    def run(plan: DayPlan) -> DayOutcome:
        try:
            arrived = arrived_since(spark, plan, curated_root) if resume and not strict else None
            if arrived is not None:
                return extend_day(spark, plan, arrived, curated_root, max_records_per_file)
            return ingest_day(spark, plan, curated_root, strict=strict, max_records_per_file=max_records_per_file)
        except Exception as exc:  # one failing feed-day must not stop the others
            log.exception("feed-day %s %s failed", plan.spec.feed_code, plan.action_date)
            return DayOutcome(plan.spec.feed_code, plan.action_date, "failed", 0, None, str(exc))

    if together and not strict:
        fresh = [p for p in todo if _batchable(spark, p, curated_root)]
        written, _ = _write_new_days(spark, fresh, curated_root, max_records_per_file, max_workers) if fresh else ([], [])
        for o in written:
            outcomes[(o.feed_code, o.action_date)] = o
        handled = {(o.feed_code, o.action_date) for o in written}
        todo = [p for p in todo if (p.spec.feed_code, p.action_date) not in handled]

    # Large days first, so the longest jobs start early.
    ordered = sorted(todo, key=lambda p: -len(p.files))
    with ThreadPoolExecutor(max_workers=max(1, max_workers)) as pool:
        for outcome in pool.map(run, ordered):
            outcomes[(outcome.feed_code, outcome.action_date)] = outcome
    result = [outcomes[(p.spec.feed_code, p.action_date)] for p in plans]
    for o in result:
        if o.error:
            log.warning("feed %s, business date %s: %s (%s)", o.feed_code, o.action_date, o.status, o.error)
    return result


def run_feed_days(
    spark: SparkSession,
    specs: list[FeedSpec],
    landing_root: str,
    curated_root: str,
    feed_days: list[tuple[str, str]],
    **kwargs,
) -> list[DayOutcome]:
    """Ingest the given ``(feed_code, action_date)`` pairs; see :func:`run_plans`."""
    plans = plan_days(spark, specs, landing_root, feed_days)
    return run_plans(spark, plans, curated_root, **kwargs)


def daily_run(
    spark: SparkSession,
    specs: list[FeedSpec],
    landing_root: str,
    curated_root: str,
    action_date: str | None = None,
    **kwargs,
) -> list[DayOutcome]:
    """Run every feed's ingestion for one business date (default today in Tokyo)."""
    day = business_date(action_date)
    return run_feed_days(spark, specs, landing_root, curated_root, [(s.feed_code, day) for s in specs], **kwargs)


def backfill(
    spark: SparkSession,
    specs: list[FeedSpec],
    landing_root: str,
    curated_root: str,
    dates: list[str],
    **kwargs,
) -> list[DayOutcome]:
    """Run every feed's ingestion for every date: one folder per written or empty feed-day."""
    pairs = [(s.feed_code, d) for s in specs for d in dates]
    return run_feed_days(spark, specs, landing_root, curated_root, pairs, **kwargs)


def outcomes_frame(spark: SparkSession, outcomes: list[DayOutcome]) -> DataFrame:
    """Outcomes as a table ``(feed_code, action_date, status, rows)``."""
    return spark.createDataFrame([(o.feed_code, o.action_date, o.status, int(o.rows)) for o in outcomes], OUTCOME_SCHEMA)


def record_runs(
    spark: SparkSession, outcomes: list[DayOutcome], specs: list[FeedSpec], started_at: datetime, log_path: str
) -> None:
    """Append one run per outcome to the Parquet run log at ``log_path``.

    Written and empty feed-days count as succeeded, so a rerun day is no
    longer pending (:func:`dayfeed.operators.runs.pending_feed_runs`).
    """
    spec_of = {s.feed_code: s for s in specs}
    ended_at = datetime.now(timezone.utc)
    runs = [
        (
            uuid.uuid4().int >> 65,
            "ingest_fixed_width" if spec_of[o.feed_code].is_fixed else "ingest_delimited",
            spec_of[o.feed_code].feed_id,
            o.action_date,
            started_at,
            ended_at,
            "SUCCEEDED" if o.status in (WRITTEN, EMPTY) else "FAILED",
            o.error,
        )
        for o in outcomes
    ]
    spark.createDataFrame(runs, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def read_outputs(spark: SparkSession, outcomes: list[DayOutcome], schema: str | None = None) -> DataFrame:
    """Read back the folders of written and empty feed-days as one table."""
    folders = [o.path for o in outcomes if o.path and o.status in (WRITTEN, EMPTY)]
    if not folders:
        if schema is None:
            raise ValueError("no output folders and no schema to build an empty table")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*folders)
