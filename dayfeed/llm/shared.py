"""What several operators need: written intermediate tables, running totals, long texts in runs."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayfeed.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it as a table read from there.

    Later steps read the files, so they neither compute ``df`` again nor depend
    on the executors that computed it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A hash of a document's id and text: only repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose :func:`row_key` is in the only column of ``keys``."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key().alias("key"))
    return rows.join(keys.toDF("key"), "key", "left_anti").select("row.*")


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII whitespace); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_interval(key: Column) -> Column:
    """A 64-bit hash as a double from 0 to 1 that keeps the order of the signed values."""
    return key / F.lit(2.0**64) + F.lit(0.5)


def running_total(rows: DataFrame, group: str, key: str, value: str, name: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the group's rows that come before in order of ``key``.

    ``key`` is a 64-bit hash.  Its span is cut into as many ranges as the square
    root of the row count, so a range holds about as many rows as there are
    ranges, and one group may hold most rows without filling a single task.
    Totals per range give each range its start; a sort within the range gives
    the rest.  ``rows`` is read more than once: pass a written table.
    """
    ranges = max(1, math.isqrt(rows.count()))
    ranged = rows.withColumn("_range", F.least(F.floor(unit_interval(F.col(key)) * ranges), F.lit(ranges - 1)))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(group, "_range")
        .agg(F.sum(value).alias("_total"))
        .select(group, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_range").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(starts, [group, "_range"])
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_range", "_start")
    )


def sample_of_each(rows: DataFrame, group: str, count: int) -> DataFrame:
    """At most ``count`` rows of each group: those with the least hash of ``doc_id``.

    The size of a group tells how small these hashes are, so a group of any size sends
    little more than ``count`` rows to one task.  The sizes go to every task: callers
    make sure that the groups are few.
    """
    sizes = rows.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_rows"))
    # Six standard deviations more than wanted, so that enough rows are left.
    share = (count + 6 * math.sqrt(count) + 40) / F.col("_rows")
    few = rows.join(F.broadcast(sizes), F.col(group) == F.col("_group")).where(unit_interval(F.xxhash64("doc_id")) <= share)
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.xxhash64("doc_id"), "doc_id"))
    return few.withColumn("_place", place).where(F.col("_place") <= count).select(rows.columns)


def word_runs(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of about ``size`` bytes, so that a very long text needs little memory."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end].split()
        start = end
