"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

A fingerprint has 64 bits; documents whose fingerprints differ in at most a few
bits are linked, and linked documents form groups.

The index has an upper and a lower part.  Upper nodes are masked bit patterns
that all fingerprints below share, and Spark deals the fingerprints out by them.
The bits are cut into one block more than the distance allowed, so two linked
fingerprints agree in at least one block and meet under that block's node.  A
node with too many fingerprints for one task is cut again by blocks of its free
bits; pairs still meet, by the same argument.  Within a task the fingerprints
are sorted by Gray rank, which puts similar ones side by side, and factored
into a tree of shared patterns; pairs of groups whose shared bits already differ
too much are dropped whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfeed.llm.components import smallest_reachable
from dayfeed.llm.shared import saved, word_runs

BITS = 64
FANOUT = 16
#: Fingerprints under one upper node that a task compares; larger nodes are cut again.
NODE_SIZE = 4096


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text: each bit is the majority of that bit over the hashes of its word shingles.

    A-Z count as lower case.  A text of fewer words than a shingle is one
    shingle; a text without words (or null) has fingerprint 0.
    """
    ones, total, tail = np.zeros(BITS, np.int64), 0, []
    for run in word_runs((text or b"").lower()):
        words = tail + run
        windows = zip(*(words[i:] for i in range(shingle)), strict=False)
        hashes = [xxhash.xxh64_intdigest(b" ".join(w), 42) for w in windows]
        tail = words[-(shingle - 1) :] if shingle > 1 else []
        if hashes:
            bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS)
            ones += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
    if not total and tail:
        ones += np.unpackbits(np.array([xxhash.xxh64_intdigest(b" ".join(tail), 42)], ">u8").view(np.uint8))
        total = 1
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed number) of every document."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(convert, "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_pairs(codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``distance`` bits, among codes that are sorted so that similar ones are near.

    Each node of the tree covers ``FANOUT`` nodes below and keeps the bits they
    share.  The search goes down from pairs of top nodes and drops a pair once
    its shared bits differ in more than ``distance`` places.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > FANOUT:
        pattern, mask = levels[-1]
        starts = np.arange(0, len(pattern), FANOUT)
        ones = np.bitwise_and.reduceat(pattern & mask, starts)
        zeros = np.bitwise_and.reduceat(~pattern & mask, starts)
        levels.append((ones, ones | zeros))
    top = np.arange(len(levels[-1][0]))
    pending = [(len(levels) - 1, *(x.ravel() for x in np.meshgrid(top, top, indexing="ij")))]
    steps = np.arange(FANOUT)
    while pending:
        depth, left, right = pending.pop()
        pattern, mask = levels[depth]
        differ = np.bitwise_count((pattern[left] ^ pattern[right]) & mask[left] & mask[right])
        near = (differ <= distance) & ((left < right) if depth == 0 else (left <= right))
        left, right = left[near], right[near]
        if depth == 0:
            yield left, right
            continue
        below = len(levels[depth - 1][0])
        for at in range(0, len(left), 4096):
            a = (left[at : at + 4096, None, None] * FANOUT + steps[:, None]) + 0 * steps
            b = (right[at : at + 4096, None, None] * FANOUT + steps) + 0 * steps[:, None]
            inside = (a < below) & (b < below) & (a <= b)
            pending.append((depth - 1, a[inside], b[inside]))


def ties(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For each code linked to another one, a code of its group that stands for the group."""
    group = np.arange(len(codes))
    for left, right in linked_pairs(codes, distance):
        while True:
            a, b = group[left], group[right]
            if (a == b).all():
                break
            least = np.minimum(a, b)
            np.minimum.at(group, a, least)
            np.minimum.at(group, b, least)
            while (group != group[group]).any():
                group = group[group]
    moved = np.flatnonzero(group != np.arange(len(codes)))
    return codes[moved], codes[group[moved]]


def _blocks(free: int, count: int) -> list[int]:
    """Cut the set bits of ``free`` into ``count`` masks of nearly equal numbers of bits."""
    bits = [i for i in range(BITS) if free >> i & 1]
    return [sum(1 << i for i in bits[k * len(bits) // count : (k + 1) * len(bits) // count]) for k in range(count)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def links(codes: DataFrame, distance: int) -> DataFrame:
    """Links ``a``-``b`` that join all distinct values of ``fingerprint`` within ``distance`` bits, directly or in steps."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: np.ndarray) -> pa.RecordBatch:
            a, b = ties(rows, distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        mask, shared, rows = (np.empty(0, np.int64) for _ in range(3))
        for batch in batches:
            new = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            mask, shared, rows = (np.concatenate(x) for x in zip((mask, shared, rows), new, strict=True))
            changes = np.flatnonzero((np.diff(mask) != 0) | (np.diff(shared) != 0))
            if len(changes) and len(rows) >= NODE_SIZE:  # the last node may go on in the next batch
                cut = changes[-1] + 1
                yield found(rows[:cut].view(np.uint64))
                mask, shared, rows = mask[cut:], shared[cut:], rows[cut:]
        if len(rows):
            yield found(rows.view(np.uint64))

    parts = distance + 1
    masks, out = _blocks((1 << BITS) - 1, parts), None
    nodes = codes.select(F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"), "fingerprint")
    while True:
        nodes = nodes.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = nodes.groupBy("mask", "shared").count().where("count > 1")
        nodes = saved(nodes.join(sizes, ["mask", "shared"]), "index")
        rank = F.col("fingerprint")
        for shift in (1, 2, 4, 8, 16, 32):
            rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        small = (
            nodes.where(F.col("count") <= NODE_SIZE)
            .repartition("mask", "shared")
            .sortWithinPartitions("mask", "shared", rank)
            .select("mask", "shared", "fingerprint")
            .mapInArrow(search, "a long, b long")
        )
        out = small if out is None else out.union(small)
        large = nodes.where(F.col("count") > NODE_SIZE)
        if large.isEmpty():
            return out
        # A few hundred masks at most: as many as there are ways to fix blocks until few bits are free.
        crowded = {r["mask"] for r in large.select("mask").distinct().collect()}
        finer = {m: [m | b for b in _blocks(~m & ((1 << BITS) - 1), parts)] for m in masks if _signed(m) in crowded}
        masks = sorted({m for below in finer.values() for m in below})
        below = F.create_map(*[x for m, ms in finer.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(b)) for b in ms]))])
        nodes = large.select(F.explode(below[F.col("mask")]).alias("mask"), "fingerprint").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` of the group.  Every row is returned, repeated rows too;
    texts without words share fingerprint 0 and are linked like any others.  A
    null ``doc_id`` counts as the largest.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    codes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "codes")
    roots = saved(smallest_reachable(links(codes, distance)), "roots")
    rooted = codes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
