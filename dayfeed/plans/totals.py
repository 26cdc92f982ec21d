"""Ingest fixed-width files that state their own totals, taking a file only if they are right.

Such a file has a header record (``H`` and the file's date), data records (``D`` and the
fields of the feed's layout) and last a trailer (``T``, the number of data records and the
sum of one of their columns).  A file cut off on its way, or with records lost, doubled or
changed, does not match its trailer and is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfeed.functions.charset import field_slices
from dayfeed.functions.cleanse import cleanse_expr, parse_date, parse_decimal, q
from dayfeed.session import legacy_charsets
from dayfeed.sinks import write_parquet
from dayfeed.sources.fixed import read_fixed_records
from dayfeed.specs import FeedSpec

#: Bytes of the date in a header, and of the count and the sum in a trailer.
DATE_WIDTH, COUNT_WIDTH, SUM_WIDTH = 8, 20, 30


def _is(mark: str) -> Column:
    return F.col("_mark") == F.lit(mark.encode())


def _marked_records(spark: SparkSession, spec: FeedSpec, paths: str | list[str]) -> DataFrame:
    """All records with ``_file``, ``_mark`` (first byte) and ``_body`` (the others); the feed's columns, typed, as if each held data."""
    records = read_fixed_records(spark, paths, spec.charset, with_file=True)
    parts = records.select("_file", F.expr("substring(value, 1, 1)").alias("_mark"), F.expr("substring(value, 2)").alias("_body"))
    with legacy_charsets(spark, lenient=True):
        fields = {name: F.decode(piece, spec.charset) for name, piece in field_slices(spec.layout, "_body").items()}
        return parts.select("*", *[cleanse_expr(c, spec.rules, fields[c]) for c in spec.columns])


def file_totals(spark: SparkSession, spec: FeedSpec, paths: str | list[str], amount: str) -> DataFrame:
    """One row per file: its date, its actual and stated numbers of rows and sums of ``amount``, and whether it is ``accepted``.

    Values of ``amount`` that are blank or no number add nothing.  A file without a
    trailer, or with several, is not accepted.  The header's date is NULL if it is no
    date, such as ``00000000``.
    """

    def text(start: int, width: int) -> Column:
        return F.trim(F.decode(F.substring("_body", start, width), "iso-8859-1"))

    sum_type = "decimal(25,2)"
    totals = _marked_records(spark, spec, paths).groupBy("_file").agg(
        F.max(F.when(_is("H"), parse_date(text(1, DATE_WIDTH), "yyyyMMdd"))).alias("file_date"),
        F.count_if(_is("D")).alias("actual_rows"),
        F.coalesce(F.sum(F.when(_is("D"), q(amount))), F.lit(0)).cast(sum_type).alias("actual_sum"),
        F.count_if(_is("T")).alias("trailers"),
        F.max(F.when(_is("T"), text(1, COUNT_WIDTH).try_cast("bigint"))).alias("stated_rows"),
        F.max(F.when(_is("T"), parse_decimal(text(1 + COUNT_WIDTH, SUM_WIDTH), sum_type))).alias("stated_sum"),
    )
    right = F.expr("trailers = 1 and stated_rows = actual_rows and stated_sum = actual_sum")
    return totals.withColumn("accepted", F.coalesce(right, F.lit(False)))


def ingest_files_with_totals(
    spark: SparkSession, spec: FeedSpec, paths: str | list[str], amount: str, output: str, report: str, date_name: str = "file_date"
) -> DataFrame:
    """Write the typed rows of all accepted files to ``output``; return the rejected files with their totals.

    Rows get their file's date as ``date_name``, the first column.  :func:`file_totals` of all
    files are written to ``report`` first: a trailer is the last record, so whether a row
    counts is known only once its whole file was read.
    """
    spec.layout.validate(spec.columns)
    write_parquet(file_totals(spark, spec, paths, amount), report)
    totals = spark.read.parquet(report)
    accepted = totals.where("accepted").select("_file", F.col("file_date").alias("_date"))
    rows = _marked_records(spark, spec, paths).where(_is("D")).join(accepted, "_file")
    write_parquet(rows.select(F.col("_date").alias(date_name), *[q(c) for c in spec.columns]), output)
    return totals.where("not accepted")
