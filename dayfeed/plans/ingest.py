"""Ingestion of one feed-day: a day's files into cleansed, typed, gzip Parquet.

For business date ``D`` a feed's files are the data files of its exact dated
folder.  The plan for a day is decided before anything is written:

``rejected``
    a fixed-width feed whose layout is invalid (a width below one byte, a
    repeated name, names differing from the configured columns), or a
    delimited day whose files disagree on their header;
``missing``
    no files and the feed is required -- an error naming the folder;
``empty``
    no files and the feed is optional -- an empty table of the feed's typed
    schema is written;
``written``
    the day's rows are read, cleansed, typed and written.

Delimited columns are matched by header name, so a file whose columns come in
another order is still read correctly.  The output folder of a day holds the
feed's columns in configured order plus ``action_date`` and is replaced whole
on every run.

The write is a single stage -- scan, one projection, Parquet writer -- with no
shuffle and no Python in the row path; rows are counted by an observed metric
of the same pass.  A gzip file cannot be split: one task reads and writes it.

A day that is refused gives no rows: what an earlier run wrote for it is
replaced by an empty table, unless its rows were recovered from the very files that
are there now (:mod:`dayfeed.plans.recovery`).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dayfeed.functions.charset import field_slices
from dayfeed.functions.cleanse import cleanse_expr, cleansed_text, q
from dayfeed.session import legacy_charsets
from dayfeed.sinks import write_parquet
from dayfeed.sources.delimited import file_headers, read_delimited, text_schema
from dayfeed.sources.files import NO_MARKER, FileState, completed_from, data_file_states, exists, mark_complete, remove_own
from dayfeed.sources.fixed import read_fixed_records
from dayfeed.specs import FeedSpec

WRITTEN, EMPTY, MISSING, REJECTED, FAILED = "written", "empty", "missing", "rejected", "failed"

#: Why a day is rejected whose files disagree on their header.
DIFFERENT_HEADERS = "files of the day have different headers"

#: Column holding a fixed-width record's raw bytes, when kept.
RECORD = "record"

#: Bytes of delivered files whose rows one task cleanses and writes, about.
BYTES_PER_TASK = 16 << 20

#: Tasks for each core that share the days of a feed, at most, unless the files are large.
TASKS_PER_CORE = 4


@dataclass(frozen=True)
class DayPlan:
    """What ingestion will do for one feed-day, decided before writing."""

    spec: FeedSpec
    action_date: str
    status: str
    files: tuple[str, ...] = ()
    header: tuple[str, ...] | None = None
    error: str | None = None
    states: tuple[FileState, ...] = ()

    @property
    def ready(self) -> bool:
        return self.status == WRITTEN

    @property
    def file_notes(self) -> list[str]:
        """Size, time of change and name of each file."""
        return [f"{state.size} {state.modified} {file.rsplit('/', 1)[-1]}" for file, state in zip(self.files, self.states)]

    @property
    def made_from(self) -> str:
        """Status, the feed's settings, and files with their sizes and times: a finished folder is up to date while these stay the same."""
        settings = hashlib.sha256(repr(self.spec).encode()).hexdigest()
        return "\n".join([self.status, settings, *self.file_notes])


@dataclass(frozen=True)
class DayOutcome:
    """What ingestion did for one feed-day."""

    feed_code: str
    action_date: str
    status: str
    rows: int
    path: str | None = None
    error: str | None = None


def plan_day(
    spark: SparkSession,
    spec: FeedSpec,
    landing_root: str,
    action_date: str,
    files: dict[str, FileState] | None = None,
    headers: dict[str, tuple[str, ...] | None] | None = None,
) -> DayPlan:
    """Decide a feed-day's status from its layout, its files (with their states) and their headers."""
    problems = spec.layout_problems()
    if problems:
        return DayPlan(spec, action_date, REJECTED, error=f"invalid layout: {problems}")
    if files is None:
        files = data_file_states(spark, spec.input_dir(landing_root, action_date))
    if not files:
        if spec.required:
            return DayPlan(spec, action_date, MISSING, error=f"required input is missing: {spec.input_rel(action_date)}")
        return DayPlan(spec, action_date, EMPTY)
    if spec.is_fixed or not spec.has_header:
        return DayPlan(spec, action_date, WRITTEN, tuple(files), states=tuple(files.values()))
    if headers is None:
        headers = file_headers(spark, list(files), spec.delimiter, spec.charset)
    distinct = {headers.get(f) for f in files} - {None}
    if len(distinct) > 1:
        return DayPlan(spec, action_date, REJECTED, tuple(files), error=DIFFERENT_HEADERS, states=tuple(files.values()))
    header = distinct.pop() if distinct else None
    if header is not None:
        repeated = [c for c in spec.columns if header.count(c) > 1]
        if repeated:
            return DayPlan(spec, action_date, REJECTED, tuple(files), header, error=f"header repeats {repeated}")
    return DayPlan(spec, action_date, WRITTEN, tuple(files), header, states=tuple(files.values()))


def _header_schema(header: tuple[str, ...], columns: tuple[str, ...]) -> StructType:
    """A text column for each name of a header; all but the first of each configured column are only numbered.

    So names that a table cannot have side by side, such as repeated ones, do no harm.
    """
    used = [c if c in columns and c not in header[:i] else f"unused column {i}" for i, c in enumerate(header)]
    return text_schema(used)


def raw_delimited(spark: SparkSession, spec: FeedSpec, files: list[str], header: tuple[str, ...] | None) -> DataFrame:
    """The configured columns of delimited files, as text, matched by header name.

    A column that the header lacks is NULL.  Adds ``_file``, the URI of each row's file.
    """
    if header is None:
        # Only empty files: no header, no rows.
        return spark.createDataFrame([], text_schema(list(spec.columns) + ["_file"]))
    df = read_delimited(
        spark,
        files,
        spec.delimiter,
        schema=_header_schema(header, spec.columns),
        multi_line=spec.multi_line,
        charset=spec.charset,
        check_header=False,  # the files were grouped by their header
        with_file=True,
    )
    return df.select(*[q(c) if c in header else F.lit(None).cast("string").alias(c) for c in spec.columns], "_file")


def raw_fixed(spark: SparkSession, spec: FeedSpec, files: list[str], lenient: bool = True) -> DataFrame:
    """Fixed-width records cut by the layout and decoded, as text; adds ``_file``.

    With ``spec.keep_record`` the raw bytes are kept as ``record``.
    """
    records = read_fixed_records(spark, files, spec.charset, with_file=True)
    raw = [F.col("value").alias(RECORD)] if spec.keep_record else []
    with legacy_charsets(spark, lenient=lenient):
        return records.select(
            *[F.decode(s, spec.charset).alias(n) for n, s in field_slices(spec.layout, "value").items()], *raw, "_file"
        )


def raw_rows(
    spark: SparkSession, spec: FeedSpec, files: list[str], header: tuple[str, ...] | None = None, lenient: bool = True
) -> DataFrame:
    """Uncleansed text columns of a feed's files, plus ``_file``.

    Unless ``lenient``, a malformed byte in a fixed-width field fails the job that reads it.
    """
    if spec.is_fixed:
        return raw_fixed(spark, spec, files, lenient)
    return raw_delimited(spark, spec, files, header)


def with_action_date(df: DataFrame) -> DataFrame:
    """Add ``action_date``, the name of the folder each row's file sits in."""
    return df.withColumn("action_date", F.substring_index(F.substring_index("_file", "/", -2), "/", 1))


def gathered_by_day(df: DataFrame, plans: list[DayPlan], bytes_per_task: int = BYTES_PER_TASK) -> DataFrame:
    """Bring the uncleansed rows of each day together in one task, or in several if the day is large; adds ``action_date``.

    A reading task takes many small files of any days, or one compressed file however
    large.  Without this, each would write a file for every day it meets, and
    cleanse all rows of a large file alone.  There are several tasks for each core, as long
    as there are days for them, so that no core waits long for the last one.
    """
    tasks = {p.action_date: 1 + sum(s.size for s in p.states) // bytes_per_task for p in plans}
    of_day = F.create_map(*[F.lit(x) for pair in tasks.items() for x in pair])[F.col("action_date")]
    dealt = with_action_date(df).withColumn("_task", F.monotonically_increasing_id() % of_day)
    size = sum(s.size for p in plans for s in p.states)
    most = max(df.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE, size // bytes_per_task)
    return dealt.repartition(min(sum(tasks.values()), most), "action_date", "_task").drop("_task")


def cleansed(df: DataFrame, spec: FeedSpec, keep: list[str] | None = None) -> DataFrame:
    """Cleanse and type a feed's text columns in configured order, plus ``keep`` columns.

    A kept raw ``record`` column (see ``FeedSpec.keep_record``) follows the
    typed columns.
    """
    rules = spec.rules
    rules.check(list(spec.columns))
    extra = [RECORD] if spec.is_fixed and spec.keep_record else []
    return df.select(*[cleanse_expr(c, rules) for c in spec.columns], *[q(k) for k in extra + list(keep or [])])


def typed_day(spark: SparkSession, plan: DayPlan, lenient: bool = True) -> DataFrame:
    """The cleansed, typed rows of a ready feed-day, with ``action_date``."""
    raw = raw_rows(spark, plan.spec, list(plan.files), plan.header, lenient)
    return cleansed(raw, plan.spec).withColumn("action_date", F.lit(plan.action_date))


def empty_day(spark: SparkSession, spec: FeedSpec, action_date: str) -> DataFrame:
    """An empty table of the feed's typed schema, with ``action_date``.

    Built on an RDD without partitions, so writing it is a single small task
    that leaves one schema-only file.
    """
    empty = spark.createDataFrame(spark.sparkContext.emptyRDD(), spec.empty_schema)
    if spec.is_fixed and spec.keep_record:
        empty = empty.withColumn(RECORD, F.lit(None).cast("binary"))
    return empty.withColumn("action_date", F.lit(action_date))


def _withdraw(spark: SparkSession, spec: FeedSpec, action_date: str, out: str) -> None:
    """Replace what an earlier run wrote for a day that is now refused by an empty table."""
    if exists(spark, out):
        write_parquet(empty_day(spark, spec, action_date), out)


def ingest_day(
    spark: SparkSession,
    plan: DayPlan,
    curated_root: str,
    *,
    strict: bool = False,
    max_records_per_file: int | None = None,
) -> DayOutcome:
    """Carry out a day plan: write its folder (or nothing) and report the outcome.

    With ``strict``, a malformed field of a fixed-width day fails the write job,
    which then leaves nothing: the day is read once either way.
    """
    spec, day = plan.spec, plan.action_date
    out = spec.output_dir(curated_root, day)
    if plan.status in (MISSING, REJECTED):
        if plan.status == REJECTED and not (plan.states and completed_from(spark, out) == plan.made_from):
            _withdraw(spark, spec, day, out)
        return DayOutcome(spec.feed_code, day, plan.status, 0, None, plan.error)
    if plan.status == EMPTY:
        write_parquet(empty_day(spark, spec, day), out, max_records_per_file=max_records_per_file, options=NO_MARKER)
        mark_complete(spark, out, plan.made_from)
        return DayOutcome(spec.feed_code, day, EMPTY, 0, out)
    obs = Observation()
    df = typed_day(spark, plan, lenient=not strict).observe(obs, F.count(F.lit(1)).alias("rows"))
    replaced = exists(spark, out)
    try:
        write_parquet(df, out, max_records_per_file=max_records_per_file, options=NO_MARKER)
    except Exception as error:
        if "MALFORMED_CHARACTER_CODING" not in str(error):
            raise
        if replaced:
            write_parquet(empty_day(spark, spec, day), out)
        else:
            remove_own(spark, out)
        return DayOutcome(spec.feed_code, day, FAILED, 0, None, "malformed bytes in a field")
    mark_complete(spark, out, plan.made_from)
    return DayOutcome(spec.feed_code, day, WRITTEN, int(obs.get["rows"]), out)


def arrived_since(spark: SparkSession, plan: DayPlan, curated_root: str) -> DayPlan | None:
    """The plan of only those files that came after a day's folder was finished.

    None if there are none, or if a file the folder was made from has changed or gone,
    or the feed's settings have: then the day must be read whole.
    """
    noted = (completed_from(spark, plan.spec.output_dir(curated_root, plan.action_date)) or "").split("\n")
    before = set(noted[2:])
    same = plan.status == WRITTEN and noted[:2] == plan.made_from.split("\n")[:2]
    if not (same and before and before < set(plan.file_notes)):
        return None
    new = [i for i, note in enumerate(plan.file_notes) if note not in before]
    return replace(plan, files=tuple(plan.files[i] for i in new), states=tuple(plan.states[i] for i in new))


def extend_day(
    spark: SparkSession, plan: DayPlan, arrived: DayPlan, curated_root: str, max_records_per_file: int | None = None
) -> DayOutcome:
    """Add the rows of files that ``arrived`` late to the finished folder of a day.

    While rows are added the folder counts as unfinished, so after a stop the next run
    reads the whole day again and neither loses nor doubles a row.
    """
    out = plan.spec.output_dir(curated_root, plan.action_date)
    mark_complete(spark, out, "unfinished: adding files")
    write_parquet(typed_day(spark, arrived), out, mode="append", max_records_per_file=max_records_per_file, options=NO_MARKER)
    mark_complete(spark, out, plan.made_from)
    return DayOutcome(plan.spec.feed_code, plan.action_date, WRITTEN, spark.read.parquet(out).count(), out)


def ingest_feed_day(
    spark: SparkSession,
    spec: FeedSpec,
    landing_root: str,
    curated_root: str,
    action_date: str,
    *,
    strict: bool = False,
    max_records_per_file: int | None = None,
) -> DayOutcome:
    """Plan and ingest one feed-day; see the module description for statuses."""
    plan = plan_day(spark, spec, landing_root, action_date)
    return ingest_day(spark, plan, curated_root, strict=strict, max_records_per_file=max_records_per_file)


def text_and_typed(spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """For every typed column: its cleansed text and its typed value, side by side.

    Columns are ``<name>__text`` and ``<name>``; ``_file`` is kept.
    """
    rules = spec.rules
    typed = list(spec.decimal_columns) + list(spec.date_columns)
    cols = []
    for c in typed:
        cols.append(cleansed_text(q(c), keep_dot=c in rules.keep_dot).alias(c + "__text"))
        cols.append(cleanse_expr(c, rules))
    return raw.select(*cols, "_file")
