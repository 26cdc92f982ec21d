"""Reports on dated inputs: presence per feed-day, and emptiness without counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from dayfeed.plans.batch import day_folders
from dayfeed.sources.dated import MissingInputError, read_files, read_optional
from dayfeed.sources.delimited import by_file, has_data_row
from dayfeed.specs import FeedSpec


def input_presence(spark: SparkSession, specs: list[FeedSpec], landing_root: str, dates: list[str]) -> DataFrame:
    """Per feed and date: ``present`` with its data rows, ``empty`` (optional, absent) or ``error``.

    An absent required input is an error naming its folder; its ``rows`` is
    NULL.  Rows of present days are counted by one scan per feed, grouped by
    the folder each file sits in.
    """
    schema = "feed_code string, action_date string, status string, rows bigint"
    absent = []
    present = []
    counted = None
    for spec in specs:
        found = day_folders(spark, spec, landing_root, dates)
        for d in dates:
            if d in found:
                present.append((spec.feed_code, d))
                continue
            try:
                status, _ = read_optional(spark, spec, landing_root, d)
                absent.append((spec.feed_code, d, status, 0))
            except MissingInputError:
                absent.append((spec.feed_code, d, "error", None))
        if found:
            files = [f for day in found.values() for f in day]
            part = (
                read_files(spark, spec, files, with_file=True, check_header=False)
                .groupBy(F.regexp_extract("_file", r"/([^/]+)/[^/]+$", 1).alias("action_date"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("feed_code", F.lit(spec.feed_code))
            )
            counted = part if counted is None else counted.unionByName(part)
    out = spark.createDataFrame(absent, schema)
    if present:
        days = spark.createDataFrame(present, "feed_code string, action_date string")
        # A present day whose files hold no data row has no count: zero rows.
        measured = days.join(counted, ["feed_code", "action_date"], "left").select(
            "feed_code", "action_date", F.lit("present").alias("status"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
        )
        out = out.unionByName(measured)
    return out


def feed_day_emptiness(spark: SparkSession, specs: list[FeedSpec], landing_root: str, dates: list[str]) -> DataFrame:
    """Per feed and date: whether the day's input has no data row.

    A day without files is empty.  One job opens all files and reads each
    only up to its first data row.
    """
    days = [(s.feed_code, d) for s in specs for d in dates]
    files = [
        (s.feed_code, d, f, s.delimiter, s.has_header)
        for s in specs
        for d, found in day_folders(spark, s, landing_root, dates).items()
        for f in found
    ]
    listed = spark.createDataFrame(files, "feed_code string, action_date string, path string, delimiter string, header boolean")
    filled = by_file(listed, "filled", BooleanType(), has_data_row, "delimiter", "header").where("filled")
    filled = filled.select("feed_code", "action_date", "filled").distinct()
    return (
        spark.createDataFrame(days, "feed_code string, action_date string")
        .join(filled, ["feed_code", "action_date"], "left")
        .select("feed_code", "action_date", F.col("filled").isNull().alias("is_empty"))
    )
