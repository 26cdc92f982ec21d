"""Exports of curated tables: quoted CSV for checking by eye, and dated drops for partners.

The check export applies no transform: Parquet in, CSV out, one stage, no shuffle.
Every file has a header, every field is quoted, at most 500,000 rows per file,
no compression.  Reading a folder back gives every value as text.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfeed.functions.cleanse import q
from dayfeed.plans.days import replace_days
from dayfeed.plans.ingest import WRITTEN, DayOutcome
from dayfeed.sinks import DEFAULT_MAX_RECORDS, read_csv_dir, write_csv_dir
from dayfeed.sources.delimited import read_delimited, text_schema
from dayfeed.sources.files import NO_MARKER, list_data_files, move_new
from dayfeed.sources.tables import read_parquet


def export_check_csv(
    spark: SparkSession,
    source: str | DataFrame,
    target: str,
    *,
    compression: str | None = None,
    max_records_per_file: int = DEFAULT_MAX_RECORDS,
) -> DataFrame:
    """Replace ``target`` with a quoted CSV copy of ``source``; return it read back as text."""
    df = read_parquet(spark, source) if isinstance(source, str) else source
    write_csv_dir(df, target, compression=compression, max_records_per_file=max_records_per_file)
    return read_csv_dir(spark, target)


def export_days_for_check(spark: SparkSession, outcomes: list[DayOutcome], check_root: str, max_workers: int = 8) -> DataFrame:
    """Export every written feed-day folder to ``check_root/<feed_code>/<action_date>``, replacing older exports.

    Returns all exports read back as text, with ``action_date`` from the folder.
    """
    folders: dict[str, dict[str, str]] = {}
    sources: dict[str, list[str]] = {}
    for o in outcomes:
        if o.status == WRITTEN and o.path:
            folders.setdefault(o.feed_code, {})[o.action_date] = f"{check_root.rstrip('/')}/{o.feed_code}/{o.action_date}"
            sources.setdefault(o.feed_code, []).append(o.path)
    if not folders:
        return spark.createDataFrame([], "action_date string")

    def write(rows: DataFrame, folder: str, by_day: str | None) -> None:
        write_csv_dir(rows, folder, partition_by=by_day, options=NO_MARKER)

    def export_feed(feed_code: str) -> None:
        replace_days(read_parquet(spark, sources[feed_code]), "action_date", folders[feed_code], write, max_workers=max_workers)

    with ThreadPoolExecutor(max_workers=max(1, max_workers)) as pool:
        list(pool.map(export_feed, folders))
    back = read_csv_dir(spark, sorted(x for days in folders.values() for x in days.values()))
    return back.withColumn("action_date", F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1))


def export_partner_drop(
    spark: SparkSession,
    rows: DataFrame,
    target: str,
    feed_code: str,
    *,
    day: str = "action_date",
    charset: str = "shift-jis",
    max_records_per_file: int = DEFAULT_MAX_RECORDS,
) -> DataFrame:
    """Hand rows to a partner as dated, gzip, tab-separated files named like inbound drops.

    The rows of business date D go to ``target/<feed_code>/D`` as
    ``<feed_code>_D_001.tsv.gz``, ``..._002.tsv.gz`` and so on, each with a header and at
    most ``max_records_per_file`` rows, written in parallel.  Fields are quoted as in the check
    export; a character that ``charset`` lacks becomes ``?``.  A rerun replaces the
    dated folders of its rows.  Returns all files read back as text, with
    ``action_date``.
    """
    days = [r[0] for r in rows.select(q(day)).where(q(day).isNotNull()).distinct().collect()]
    folders = {d: f"{target.rstrip('/')}/{feed_code}/{d}" for d in days}
    options = {"sep": "\t", "encoding": charset, **NO_MARKER}

    def write(part: DataFrame, folder: str, by_day: str | None) -> None:
        # Tasks get whole days where these are small and parts of a day where it is large.
        dealt = part.hint("rebalance", *([by_day] if by_day else []))
        write_csv_dir(dealt, folder, compression="gzip", max_records_per_file=max_records_per_file, partition_by=by_day, options=options)

    def number_files(d: str) -> None:
        for i, path in enumerate(list_data_files(spark, folders[d]), 1):
            move_new(spark, path, f"{folders[d]}/{feed_code}_{d}_{i:03d}.tsv.gz")

    replace_days(rows, day, folders, write)
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(number_files, days))
    columns = [c for c in rows.columns if c != day]
    if not days:
        return spark.createDataFrame([], text_schema([*columns, day]))
    back = read_delimited(
        spark, sorted(folders.values()), "\t", schema=text_schema(columns), charset=charset, multi_line=True, check_header=False, with_file=True
    )
    return back.withColumn(day, F.regexp_extract("_file", r"/([^/]+)/[^/]+$", 1)).drop("_file")
