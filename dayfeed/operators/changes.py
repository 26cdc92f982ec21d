"""Compare tables and days: rows lost or gained, unusual volumes, totals over periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayfeed.functions.cleanse import q


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that occurs more often in one of two tables, with ``old_rows`` and ``new_rows``.

    Whole rows count: NULL equals NULL, and text compares exactly.  Columns are matched
    by name, in the order of ``new``.  Both tables are counted by one aggregation, whose
    partial counts keep a row that is repeated very often out of any single task.
    """
    columns = [q(c) for c in new.columns]
    sides = old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionAll(
        new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    counted = sides.groupBy(*columns).agg(F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"))
    return counted.where("old_rows <> new_rows")


def unusual_days(days: DataFrame, factor: float = 2.0, least: int = 3, latest: int = 7) -> DataFrame:
    """Feed-days with more than ``factor`` times their feed's usual rows, or less than that part of them.

    ``days`` has one row per ``feed_code`` and ``action_date`` with its ``rows``.  Usual is the
    median of the feed's ``latest`` earlier days, unusual ones included; a day with fewer than
    ``least`` earlier days is not judged.
    """
    earlier = Window.partitionBy("feed_code").orderBy("action_date").rowsBetween(-latest, -1)
    sizes, count = F.col("_earlier"), F.size("_earlier")
    upper = F.floor(count / 2).cast("int")
    lower = F.floor((count - 1) / 2).cast("int")
    usual = (F.get(sizes, lower) + F.get(sizes, upper)) / F.lit(2.0)
    return (
        days.select("feed_code", "action_date", F.col("rows").cast("bigint").alias("rows"))
        .withColumn("_earlier", F.array_sort(F.collect_list("rows").over(earlier)))
        .where(count >= least)
        .select("feed_code", "action_date", "rows", usual.alias("usual_rows"))
        .where((F.col("rows") * factor < F.col("usual_rows")) | (F.col("rows") > F.col("usual_rows") * factor))
    )


def totals_around(periods: DataFrame, start: str, end: str, facts: DataFrame, day: str, value: str) -> DataFrame:
    """For each distinct row of ``periods`` the sum of ``value`` ``before`` and ``during`` it.

    A period has all days from ``start`` to ``end``; before it lie equally many days.
    Periods may overlap.  Those without a start or end, or that end before they start,
    are left out, as are facts without a day or value; a period without facts has 0.

    Facts are first summed by day.  A running total over the days then gives each
    period as a difference of two totals, so no fact is joined to a period.  The running
    total passes one task, with one row for each calendar day that occurs.
    """
    first, last = q(start), q(end)
    kept = periods.where(first <= last).distinct()
    length = F.datediff(last, first) + 1
    # A total up to each day: what it adds to the sum during the period and to the one before.
    edges = F.array(
        F.struct(last.alias("day"), F.lit(1).alias("during"), F.lit(0).alias("before")),
        F.struct(F.date_sub(first, 1).alias("day"), F.lit(-1).alias("during"), F.lit(1).alias("before")),
        F.struct(F.date_sub(first, length + 1).alias("day"), F.lit(0).alias("during"), F.lit(-1).alias("before")),
    )
    edged = kept.select(F.struct(*[q(c) for c in periods.columns]).alias("period"), F.explode(edges).alias("edge")).select("period", "edge.*")
    by_day = facts.where(q(day).isNotNull()).groupBy(q(day).alias("day")).agg(F.sum(q(value)).alias("total"))
    empty = edged.select("day", F.lit(None).cast(by_day.schema["total"].dataType).alias("total")).distinct()
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = by_day.unionAll(empty).groupBy("day").agg(F.max("total").alias("total"))
    running = days.select("day", F.coalesce(F.sum("total").over(so_far), F.lit(0)).alias("so_far"))

    def part(sign: str):
        total = F.sum(F.when(F.col(sign) == 1, F.col("so_far")).when(F.col(sign) == -1, -F.col("so_far")).otherwise(0))
        return total.cast(by_day.schema["total"].dataType).alias(sign)

    return edged.join(running, "day").groupBy("period").agg(part("before"), part("during")).select("period.*", "before", "during")
