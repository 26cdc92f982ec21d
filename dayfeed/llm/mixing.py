"""Mix sources to target weights: each source gives its exact share of words, in passes over random order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayfeed.llm.shared import WORD, running_total, saved, word_count


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, max_passes: float) -> DataFrame:
    """One row per source: ``source``, its ``place`` in order, ``source_size`` and ``target`` words.

    Sources in code-point order (null last) take ``weights`` in turn and share
    ``share`` times all words.  A source gives at most ``max_passes`` times its
    own words; what it cannot give goes to the others by weight.  In order of
    words per weight, the sources before some point give all they can, and the
    level at that point sets the rest.  Windows here see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", "place")
    everything = Window.partitionBy()
    place = F.row_number().over(by_name) - 1
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", place)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("place") % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * float(max_passes))
        .withColumn("fill", F.col("cap") / F.col("weight"))
    )
    full = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * float(share) - full) / open_weight
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything))
        .select(
            "source",
            "place",
            "source_size",
            F.least("cap", F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _passes(docs: DataFrame, weights: tuple[float, ...], share: float, max_passes: float, seed: int) -> DataFrame:
    """All documents with their source's target, its whole ``passes``, and the words the ``last_pass`` takes."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _key(seed).alias("key"))
    sized = saved(sized, "mix-sizes")
    sources = source_targets(sized, weights, share, max_passes).withColumnRenamed("source", "name")
    rows = saved(sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name"), "mix-rows")
    ordered = running_total(rows, "place", "key", "size", "before", ("doc_id", "size"))
    wanted = F.round("target").cast("long")
    passes = F.coalesce(F.floor(wanted / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = wanted - F.col("passes") * F.col("source_size")
    last_pass = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return ordered.withColumn("passes", passes).withColumn("last_pass", last_pass)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_passes: float = 2,
    seed: int = 1,
) -> DataFrame:
    """Decide how many words of each document a mix of all sources takes.

    Returns ``doc_id``, ``size`` (words; 0 for a null or empty text), ``source``,
    ``source_size``, ``target`` (words wanted of the source) and ``taken``.
    A source is read in order of a random key as often as its target allows;
    the last pass stops at the exact word, so ``taken`` sums to the target
    rounded to a whole number.  Documents before the cut are taken whole, one
    document per source may be taken in part, and none exceeds ``max_passes``
    times its size.  The key hashes id and text, so reruns agree; repeated rows
    have equal keys and count one by one.  A null source is a source of its own.
    """
    rows = _passes(docs, weights, share, max_passes, seed)
    taken = (F.col("passes") * F.col("size") + F.col("last_pass")).cast("long")
    return rows.select("doc_id", "size", "source", "source_size", "target", taken.alias("taken"))


def mixed_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_passes: float = 2,
    seed: int = 1,
) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix of :func:`mix_sources` takes it.

    A document that the last pass takes in part is there if at least half of it is
    taken.  Documents without words are left out.  The random order makes the cut of
    a source one key, so texts stay where they are and only the cuts move.
    """
    rows = _passes(docs, weights, share, max_passes, seed)
    in_last = (F.col("size") > 0) & (F.col("last_pass") * 2 >= F.col("size"))
    cuts = rows.groupBy("source").agg(F.max("passes").alias("passes"), F.max(F.when(in_last, F.col("key"))).alias("cut"))
    cuts = saved(cuts.withColumnRenamed("source", "name"), "mix-cuts")
    times = F.col("passes") + F.coalesce(F.col("key") <= F.col("cut"), F.lit(False)).cast("long")
    return (
        docs.where(F.col("text").rlike(WORD))
        .select(F.struct(*docs.columns).alias("row"), "source", _key(seed).alias("key"))
        .join(cuts, F.col("source").eqNullSafe(F.col("name")))
        .select("row", times.alias("times"))
        .where("times > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("times"))))
        .select("row.*")
    )
