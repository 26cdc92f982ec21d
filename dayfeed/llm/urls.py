"""Judge urls by rules for hosts and paths with a sorted sweep over intervals.

Written with its host reversed (``net.example.www/en/``), a rule is a prefix, and
all keys that begin with it lie in one interval.  A rule also holds for
subdomains, so a url gets one key for each part of its host that a rule may name.
Intervals of prefixes nest or lie apart; the sweep passes keys and interval ends in
order and knows the innermost rule still open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayfeed.llm.shared import saved

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The lower-case host: after the first ``://``, up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """The path: from the host to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _breaks(rules: DataFrame) -> DataFrame:
    """Where the innermost open rule changes: ``key``, and the rule from there on (null for none).

    A rule opens at its prefix and closes behind all keys that begin with it,
    where the rule around it, its longest proper prefix, is on top again.  The byte
    FF sorts after all UTF-8 text.
    """
    prefixes = rules.select(
        F.col("prefix").alias("inner"), F.explode(F.sequence(F.lit(1), F.octet_length("prefix"))).alias("size")
    ).select("inner", F.expr("substring(inner, 1, size)").alias("prefix"))
    outer = (
        prefixes.where("prefix <> inner")
        .join(rules, "prefix")
        .groupBy("inner")
        .agg(F.max_by("rule", F.octet_length("prefix")).alias("outer"))
    )
    opens = rules.select(F.col("prefix").alias("key"), F.struct("rule").alias("open"))
    closes = rules.join(outer, rules["prefix"] == outer["inner"], "left").select(
        F.concat("prefix", F.unhex(F.lit("FF"))).alias("key"), F.struct(F.col("outer").alias("rule")).alias("open")
    )
    return opens.union(closes)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Find the longest rule that fits each url.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule fits its host and all
    subdomains if the url's path starts with the rule's path.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (host and path; null if none fits) and ``verdict``
    (``otherwise`` without a rule).  Null urls and urls without ``://`` have an empty
    host and path and fit no rule.  Of rules given twice, the lesser verdict in
    alphabetical order holds.  Every row is returned.
    """
    named = rules.select(
        F.concat(F.array_join(_reversed(F.col("host")), "."), "path").cast("binary").alias("prefix"),
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.size(F.split("host", r"\.")).alias("parts"),
    )
    deepest = named.agg(F.coalesce(F.max("parts"), F.lit(0))).first()[0]
    distinct = named.groupBy("prefix", "rule").agg(F.min("verdict").alias("verdict"))

    judged = saved(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), "urls")
    parts = _reversed(F.col("host"))
    depths = F.explode(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(1, deepest)))))
    keys = (
        judged.where("host <> '' or path <> ''")
        .select("host", "path")
        .distinct()
        .select("host", "path", parts.alias("parts"), depths.alias("depth"))
        .select(F.concat(F.array_join(F.slice("parts", 1, F.col("depth")), "."), "path").cast("binary").alias("key"), "host", "path")
    )
    none = F.lit(None)
    events = _breaks(distinct).select("key", none.cast("string").alias("host"), none.cast("string").alias("path"), "open")
    events = events.union(keys.select("key", "host", "path", none.cast("struct<rule:string>").alias("open")))
    # Spark deals the keys out in sorted ranges; each range starts with the rule that the ranges before left open.
    # Host and path let a key that very many urls share spread over several ranges.
    ranges = events.repartitionByRange("key", F.col("host").isNotNull(), "host", "path")
    swept = saved(ranges.withColumn("range", F.spark_partition_id()), "sweep")
    left_open = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        swept.groupBy("range")
        .agg(F.max_by("open", F.when(F.col("open").isNotNull(), F.col("key"))).alias("last"))
        .select("range", F.last("last", ignorenulls=True).over(left_open).alias("start"))
    )
    so_far = Window.partitionBy("range").orderBy("key", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    fits = (
        swept.withColumn("open", F.last("open", ignorenulls=True).over(so_far))
        .where("host is not null")
        .join(starts, "range")
        .withColumn("rule", F.coalesce("open", "start")["rule"])
        .where("rule is not null")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule")).alias("best"))
        .select("host", "path", "best.rule")
    )
    # Urls without a host and path fit no rule and need no join.  The verdicts are written first, so that Spark knows
    # their size and can split the pages of a url that very many share.
    verdicts = saved(fits.join(distinct.select("rule", "verdict"), "rule"), "verdicts")
    named_urls = (F.col("host") != "") | (F.col("path") != "")
    found = judged.where(named_urls).join(verdicts, ["host", "path"], "left")
    unnamed = judged.where(~named_urls).withColumns({"rule": none.cast("string"), "verdict": none.cast("string")})
    return found.select(unnamed.columns).unionAll(unnamed).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")
    )
