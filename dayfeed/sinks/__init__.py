"""Outputs: Parquet folders, CSV folders and single named CSV files.

Folder sinks replace the folder's content (Spark's overwrite mode) and commit
through Spark's output committer: task outputs become visible only when the
job commits, a retried task never leaves a duplicate, and ``_SUCCESS`` marks a
finished folder.  ``max_records_per_file`` caps the rows of every file;
``compression`` is explicit on both folder sinks.

A sink that equals or lies inside one of the DataFrame's own input folders is
refused before anything is deleted, since overwriting the data being read
would destroy it.

The CSV sinks write UTF-8 with a header line in every file, every field quoted
and quotes doubled.  Values lose characters at or below U+0020 at both ends
(the CSV writer's default), NULL and ``''`` both become ``""``, decimals keep
their scale, dates print ``yyyy-MM-dd`` and timestamps ISO-8601 with offset,
to milliseconds.
"""

from __future__ import annotations

import uuid
from contextlib import nullcontext
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from dayfeed.session import legacy_charsets, local_path
from dayfeed.sources.files import list_data_files, qualify, remove_own, replace_file

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}

#: Rows per CSV file unless a caller says otherwise.
DEFAULT_MAX_RECORDS = 500_000


class SinkError(ValueError):
    """A sink that would damage its own input, or could not be completed."""


def _same_form(uri: str) -> str:
    # Spark reports local files as file:///x, Hadoop qualifies them as file:/x.
    local = local_path(uri) if uri.startswith("file:") else None
    return "file:" + local if local is not None else uri.rstrip("/")


def _scanned_paths(df: DataFrame) -> list[str] | None:
    """The paths that the DataFrame's file scans were given; None if it reads anything else that may hold files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    paths: list[str] = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        kind = leaf.getClass().getSimpleName()
        if kind == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths += [_same_form(x) for x in leaf.relation().location().rootPaths().mkString("\n").split("\n") if x]
        elif kind not in ("LocalRelation", "LogicalRDD", "OneRowRelation", "Range"):
            return None
    return paths


def check_not_source(spark: SparkSession, df: DataFrame, target: str) -> None:
    """Refuse ``target`` when it equals or contains a file the DataFrame reads.

    Comparing the folders or files that its scans were given settles most cases;
    only a target inside such a folder needs the list of all files.
    """
    dest = _same_form(qualify(spark, target)).rstrip("/")
    read = _scanned_paths(df)
    if read is None or any(dest.startswith(x + "/") for x in read):
        read = [_same_form(unquote(x)) for x in df.inputFiles()]
    for f in read:
        if f == dest or f.startswith(dest + "/"):
            raise SinkError(f"refusing to overwrite {target}: it holds input {f} of the data being written")


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    compression: str = "gzip",
    max_records_per_file: int | None = None,
    mode: str = "overwrite",
    partition_by: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Replace ``path`` with Parquet files (gzip unless told otherwise); ``options`` go to Spark's writer.

    With ``partition_by`` the rows go to one sub-folder per value of that column.
    """
    check_not_source(df.sparkSession, df, path)
    writer = df.write.mode(mode).option("compression", compression).options(**(options or {}))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def _charset_support(spark: SparkSession, options: dict[str, str] | None):
    # Changed session settings keep other writes waiting, so only where a charset is asked for.
    return legacy_charsets(spark) if "encoding" in (options or {}) else nullcontext()


def write_csv_dir(
    df: DataFrame,
    path: str,
    *,
    compression: str | None = None,
    max_records_per_file: int = DEFAULT_MAX_RECORDS,
    mode: str = "overwrite",
    partition_by: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Replace ``path`` with quoted CSV files of at most ``max_records_per_file`` rows.

    With ``partition_by`` the rows go to one sub-folder per value of that
    column (``<column>=<value>``), the column itself left out of the files.
    ``options`` of Spark's CSV writer, such as ``sep`` and ``encoding``, replace
    the defaults; characters that the encoding lacks become ``?``.
    """
    check_not_source(df.sparkSession, df, path)
    writer = (
        df.write.mode(mode)
        .options(**CSV_WRITE_OPTIONS)
        .option("compression", compression or "none")
        .option("maxRecordsPerFile", int(max_records_per_file))
        .options(**(options or {}))
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with _charset_support(df.sparkSession, options):
        writer.csv(path)


def write_csv_file(df: DataFrame, folder: str, file_name: str, options: dict[str, str] | None = None) -> str:
    """Write ``df`` as exactly one quoted CSV file ``folder/file_name``.

    The rows are gathered into one writing task (the upstream plan stays
    parallel), written to a private temporary folder, and the single part file
    is renamed onto the target, replacing an older file of that name.  The
    temporary folder is removed.  An empty table gives a header-only file.
    One file means one writer, so this suits extracts; use
    :func:`write_csv_dir` for large tables.
    """
    spark = df.sparkSession
    target = f"{folder.rstrip('/')}/{file_name}"
    check_not_source(spark, df, folder)
    tmp = f"{folder.rstrip('/')}/_tmp-{uuid.uuid4().hex}"
    try:
        settings = CSV_WRITE_OPTIONS | {"compression": "none"} | (options or {})
        with _charset_support(spark, options):
            df.repartition(1).write.mode("errorifexists").options(**settings).csv(tmp)
        parts = list_data_files(spark, tmp)
        if len(parts) != 1:
            raise SinkError(f"expected one part file in {tmp}, found {len(parts)}")
        replace_file(spark, parts[0], target)
    finally:
        remove_own(spark, tmp)
    return target


def read_csv_dir(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by the CSV sinks back as all-text columns.

    Quoted line breaks stay inside values; empty fields read as NULL.
    """
    return (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )
