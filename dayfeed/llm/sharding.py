"""Place rows in shards by descending a weighted tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayfeed.llm.shared import running_total, saved, unit_interval

#: Regions of racks of shard weights.  Shards are numbered from 0 in this order.
Tree = list[list[list[float]]]


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> Tree:
    """A tree of ``shards`` equal shards, ``per_rack`` to a rack and ``racks`` racks to a region."""
    full = [[1.0] * min(per_rack, shards - i) for i in range(0, shards, per_rack)]
    return [full[i : i + racks] for i in range(0, len(full), racks)]


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own, so that only this shard receives rows."""
    return [*tree, [[weight]]]


def _draw(key: Column, children: Column, *parents: Column) -> Column:
    """The child that wins the weighted draw: the least exponential variate at its weight's rate.

    A child's variate depends on the key and the child's place in the tree
    alone.  When a weight grows, that child's variate shrinks and the others
    stay, so keys move into that child or not at all.
    """

    def variate(weight: Column, child: Column) -> Column:
        u = unit_interval(F.xxhash64(key, F.size(F.array(*parents)) if parents else F.lit(0), *parents, child))
        chance = F.greatest(u, F.lit(2.0**-64))
        order = F.when(weight > 0, -F.log(chance) / weight).otherwise(float("inf"))
        return F.struct(order.alias("order"), child.alias("child"))

    return F.array_min(F.transform(children, variate))["child"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of ``key``; rows with a null key share one shard."""

    def numbers(values: list[float]) -> Column:
        return F.array(*[F.lit(float(x)) for x in values])

    first, number = [], 0
    for region in tree:
        first.append([])
        for rack in region:
            first[-1].append(number)
            number += len(rack)
    regions = numbers([sum(map(sum, region)) for region in tree])
    racks = F.array(*[numbers([sum(rack) for rack in region]) for region in tree])
    shards = F.array(*[F.array(*[numbers(rack) for rack in region]) for region in tree])
    starts = F.array(*[F.array(*map(F.lit, region)) for region in first])
    region = _draw(key, regions)
    rack = _draw(key, racks[region], region)
    return (starts[region][rack] + _draw(key, shards[region][rack], region, rack)).cast("int")


def place_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Give each document a shard and a slot in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; 1 for null),
    ``text_crc32`` (0 for null), ``shard``, ``slot`` (0, 1, 2 ... without gaps in
    each shard, in order of a hash) and ``grown_shard``, the shard under the tree
    ``grown`` or null.  Only ``doc_id`` and the tree decide the shard, so repeated
    rows go together, each with a slot of its own.
    """
    key = F.col("doc_id")
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.xxhash64("doc_id", "text").alias("key"),
        F.lit(1).alias("one"),
    )
    return running_total(saved(placed, "shards"), "shard", "key", "one", "slot", ("doc_id", "size")).drop("key", "one")
