"""Dated batches: one business day's folder of a feed.

A feed's files for business date ``D`` sit in exactly one folder, given by the
feed's path template (``inbound/<feed>/{action_date}``).  Only that folder is
listed -- never the feed root and never a prefix -- so a look-alike folder such
as ``202401151`` is not read for ``20240115``.  A folder without data files
counts as absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayfeed.sources.delimited import read_delimited
from dayfeed.sources.files import list_data_files
from dayfeed.sources.fixed import read_fixed_records
from dayfeed.specs import FeedSpec, business_date


class MissingInputError(FileNotFoundError):
    """A required dated input has no files."""

    def __init__(self, path: str):
        super().__init__(f"required input is missing: {path}")
        self.path = path


def day_files(spark: SparkSession, spec: FeedSpec, landing_root: str, action_date: str) -> list[str]:
    """Data files of one feed-day, from its exact folder."""
    return list_data_files(spark, spec.input_dir(landing_root, action_date))


def read_files(spark: SparkSession, spec: FeedSpec, files: list[str], with_file: bool = False, check_header: bool = True) -> DataFrame:
    """Raw rows of the given files of a feed: all-text columns, or byte records.

    Without ``check_header`` files of different headers are merged by position,
    which suits counting rows.
    """
    if spec.is_fixed:
        return read_fixed_records(spark, files, spec.charset, with_file=with_file)
    return read_delimited(
        spark,
        files,
        spec.delimiter,
        header=spec.has_header,
        charset=spec.charset,
        check_header=check_header and spec.has_header,
        with_file=with_file,
    )


def read_dated_batch(
    spark: SparkSession, spec: FeedSpec, landing_root: str, action_date: str | None = None
) -> DataFrame:
    """Raw rows of one business day (default: today in the business zone).

    An absent day raises :class:`MissingInputError` naming its folder.
    """
    day = business_date(action_date)
    files = day_files(spark, spec, landing_root, day)
    if not files:
        raise MissingInputError(spec.input_rel(day))
    return read_files(spark, spec, files)


def read_optional(
    spark: SparkSession, spec: FeedSpec, landing_root: str, action_date: str
) -> tuple[str, DataFrame | None]:
    """Read a dated input that may be absent.

    Returns ``("present", raw rows)`` when the folder has files,
    ``("empty", empty table of the feed's typed schema)`` for an absent
    optional input, and raises :class:`MissingInputError` for an absent
    required one.
    """
    files = day_files(spark, spec, landing_root, action_date)
    if files:
        return "present", read_files(spark, spec, files)
    if spec.required:
        raise MissingInputError(spec.input_rel(action_date))
    return "empty", spark.createDataFrame([], spec.empty_schema)
