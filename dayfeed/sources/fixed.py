"""Headerless fixed-width files read as raw byte records.

Spark's text reader is told to split lines on line-feed bytes alone (one CR
before it is dropped, any other byte 0x0D stays) without validating the bytes as UTF-8, so casting each line to
``binary`` returns the record's exact bytes in any ASCII-compatible charset,
gzip included.  Empty lines give no record.  Files stay splittable, so a large
file is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfeed.functions.charset import check_line_safe
from dayfeed.session import listing_many


def record_bytes() -> Column:
    """The bytes of a line of text read with LF as separator, without the CR of a CR LF ending."""
    value = F.col("value").cast("binary")
    return F.when(F.expr("substring(cast(value AS binary), -1, 1) = X'0D'"), F.expr("substring(cast(value AS binary), 1, octet_length(value) - 1)")).otherwise(value)


def read_fixed_records(
    spark: SparkSession, paths: str | list[str], charset: str = "shift-jis", with_file: bool = False
) -> DataFrame:
    """One ``value: binary`` row per non-empty record of the given files.

    Bytes are never decoded or altered.  ``with_file`` adds ``_file``, the URI
    of the file each record came from.
    """
    check_line_safe(spark, charset)
    with listing_many(spark):
        df = spark.read.text(paths if isinstance(paths, list) else [paths], lineSep="\n")
    cols = [record_bytes().alias("value")]
    if with_file:
        cols.append(F.col("_metadata.file_path").alias("_file"))
    return df.select(*cols).where(F.length("value") > 0)
