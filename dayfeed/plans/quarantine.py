"""Ingest delimited feeds while setting aside the lines that would load damaged.

Each line is split once.  Lines with fewer or more fields than their header, or with a
value that its column's type cannot take, go to a quarantine folder as they are,
with the reasons, so that they can be sent back; the others are ingested as usual.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfeed.functions.cleanse import cleanse_expr, cleansed_text, failed_parse, q
from dayfeed.plans.batch import DEFAULT_WORKERS, plan_days
from dayfeed.plans.days import replace_days
from dayfeed.plans.ingest import WRITTEN, DayPlan, gathered_by_day, ingest_day
from dayfeed.session import fresh_dir
from dayfeed.sinks import write_parquet
from dayfeed.sources.delimited import csv_options, read_lines
from dayfeed.sources.files import NO_MARKER, remove_own
from dayfeed.specs import FeedSpec

#: Marks the end of a line when its fields are counted; no text may hold this character.
_END = "\ufdd0"

SET_ASIDE = "file_name string, line string, problems array<string>"


@dataclass(frozen=True)
class QuarantineOutcome:
    """What ingestion did for one feed-day: rows written and lines set aside, each with their folder."""

    feed_code: str
    action_date: str
    status: str
    rows: int = 0
    quarantined: int = 0
    path: str | None = None
    quarantine_path: str | None = None
    error: str | None = None


def checked_lines(spark: SparkSession, group: list[DayPlan]) -> DataFrame:
    """Every data line of days that share a feed and header: its typed columns, ``_file``, ``action_date``, and its ascending ``problems``.

    ``short_row`` and ``long_row`` tell that the line has fewer or more fields than
    the header, ``bad_<column>`` that a value is neither empty nor of its column's type.
    ``line`` is the text of a line with problems, else null.
    """
    spec, header = group[0].spec, group[0].header
    names = [f"c{i}" for i in range(len(header))]
    options = {k: v for k, v in csv_options(spec.delimiter).items() if k != "header"}
    ddl = ", ".join(f"{n} string" for n in names)
    fields = F.from_csv("line", f"{ddl}, uneven string", {**options, "columnNameOfCorruptRecord": "uneven"})
    # If the header's columns still hold what stands after the line's end, the line is short.
    longer = F.from_csv(F.concat("line", F.lit(spec.delimiter + _END)), ddl, options)
    short = F.exists(F.array(*[longer[n] for n in names]), lambda x: x.endswith(_END))
    lines = gathered_by_day(read_lines(spark, [f for p in group for f in p.files], spec.delimiter, charset=spec.charset), group)
    lines = lines.select("line", "_file", "action_date", fields.alias("fields"))

    found = {c: F.col(f"fields.c{header.index(c)}") if c in header else F.lit(None).cast("string") for c in spec.columns}
    typed = {c: cleanse_expr(c, spec.rules, value) for c, value in found.items()}
    checks = [F.when(F.col("fields.uneven").isNotNull(), F.when(short, "short_row").otherwise("long_row"))]
    for c in (*spec.decimal_columns, *spec.date_columns):
        text = cleansed_text(found[c], keep_dot=c in spec.keep_dot)
        checks.append(F.when(failed_parse(text, typed[c]), f"bad_{c}"))
    checked = lines.select(*typed.values(), "_file", "action_date", "line", F.array_sort(F.array_compact(F.array(*checks))).alias("problems"))
    return checked.withColumn("line", F.when(F.size("problems") > 0, F.col("line")))


def _split_days(
    spark: SparkSession, group: list[DayPlan], curated_root: str, quarantine_root: str, max_workers: int
) -> list[QuarantineOutcome]:
    """Ingest days of one feed and header: split their lines once into a private table, then write both outputs from it."""
    spec = group[0].spec
    staging = fresh_dir(spark, f"checked-{spec.feed_code}")
    days = {p.action_date: p for p in group}
    try:
        whole = checked_lines(spark, group).select(F.struct(*[q(c) for c in spec.columns]).alias("row"), "_file", "line", "problems", "action_date")
        whole.withColumn("kept", F.size("problems") == 0).write.partitionBy("kept", "action_date").parquet(staging)
        schema = whole.schema.add("kept", "boolean")
        split = spark.read.schema(schema).parquet(staging)
        counts = {(r.kept, r.action_date): r["count"] for r in split.groupBy("kept", "action_date").count().collect()}

        def write(rows: DataFrame, folder: str, by_day: str | None) -> None:
            write_parquet(rows, folder, options=NO_MARKER, partition_by=by_day)

        good = {d: spec.output_dir(curated_root, d) for d in days}
        bad = {d: spec.output_dir(quarantine_root, d) for d in days}
        kept = split.where("kept").select("row.*", "action_date", F.col("action_date").alias("_day"))
        replace_days(kept, "_day", good, write, max_workers=max_workers)
        file_name = F.url_decode(F.replace(F.regexp_extract("_file", "([^/]+)$", 1), F.lit("+"), F.lit("%2B")))
        aside = split.where("not kept").select(file_name.alias("file_name"), "line", "problems", "action_date")
        written = replace_days(aside, "action_date", bad, write, empty_too=False, max_workers=max_workers)
        return [
            QuarantineOutcome(
                spec.feed_code, d, WRITTEN, counts.get((True, d), 0), counts.get((False, d), 0), good[d], bad[d] if d in written else None
            )
            for d in days
        ]
    finally:
        remove_own(spark, staging)


def ingest_with_quarantine(
    spark: SparkSession,
    specs: list[FeedSpec],
    landing_root: str,
    curated_root: str,
    quarantine_root: str,
    feed_days: list[tuple[str, str]],
    max_workers: int = DEFAULT_WORKERS,
) -> list[QuarantineOutcome]:
    """Ingest the given days of delimited feeds; set damaged lines aside below ``quarantine_root``.

    Both outputs of a feed-day are replaced by a rerun, and together they hold each
    data line once.  A day without damaged lines has no quarantine folder, or an empty table
    if an earlier run left one.  Missing, empty and rejected days are handled as by usual ingestion.
    """
    fixed = [s.feed_code for s in specs if s.is_fixed]
    if fixed:
        raise ValueError(f"only delimited feeds have lines to set aside: {fixed}")
    plans = plan_days(spark, specs, landing_root, feed_days)
    groups: dict[tuple, list[DayPlan]] = {}
    outcomes = {}
    for p in plans:
        if p.ready and p.header is not None:
            groups.setdefault((p.spec.feed_code, p.header), []).append(p)
            continue
        done = ingest_day(spark, p, curated_root)
        outcomes[done.feed_code, done.action_date] = QuarantineOutcome(
            done.feed_code, done.action_date, done.status, done.rows, path=done.path, error=done.error
        )
    with ThreadPoolExecutor(max_workers=max(1, max_workers)) as pool:
        for part in pool.map(lambda g: _split_days(spark, g, curated_root, quarantine_root, max_workers), groups.values()):
            outcomes.update({(o.feed_code, o.action_date): o for o in part})
    return [outcomes[p.spec.feed_code, p.action_date] for p in plans]


def quarantined_lines(spark: SparkSession, outcomes: list[QuarantineOutcome]) -> DataFrame:
    """All lines that a run set aside: ``feed_code``, ``action_date``, ``file_name``, ``line`` and ``problems``."""
    folders = [o.quarantine_path for o in outcomes if o.quarantine_path]
    if not folders:
        return spark.createDataFrame([], f"feed_code string, action_date string, {SET_ASIDE}")
    rows = spark.read.schema(SET_ASIDE).parquet(*folders)
    return rows.select(
        F.regexp_extract("_metadata.file_path", r"/([^/]+)/[^/]+/[^/]+$", 1).alias("feed_code"),
        F.regexp_extract("_metadata.file_path", r"/([^/]+)/[^/]+$", 1).alias("action_date"),
        "file_name",
        "line",
        "problems",
    )
