"""Exact search: the rows with the highest inner product for each query row.

Vectors are treated as sparse rows of terms (component numbers) and weights.
Queries and candidates are dealt into blocks by a hash, and each pair of blocks
is scored on its own: term by term, the postings of the candidates scatter their
weights into a dense array of scores for a slice of the block's queries.  The best
of each block are merged at the end.  Every row is sent once for each block of the
other side, so blocks are large, and weights travel in the narrowest whole numbers that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of queries and of a block of candidates.
QUERIES, CANDIDATES = 16384, 8192

#: Queries of a block whose scores are held at once.
SLICE = 256


def _terms(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, term and weight of every non-zero component."""
    lists = column.combine_chunks()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    weights = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(lists)))])[:-1]
    terms = np.arange(len(weights)) - starts[rows]
    used = weights != 0
    return rows[used], terms[used], weights[used]


def block_scores(queries: pa.ChunkedArray, candidates: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """For each query in turn its inner products with all candidates, accumulated term at a time."""
    c_row, c_term, c_weight = _terms(candidates)
    by_term = np.argsort(c_term, kind="stable")
    c_row, c_term, c_weight = c_row[by_term], c_term[by_term], c_weight[by_term]
    terms, starts = np.unique(c_term, return_index=True)
    ends = np.append(starts[1:], len(c_term))
    postings = {t: (c_row[a:b], c_weight[a:b]) for t, a, b in zip(terms.tolist(), starts.tolist(), ends.tolist(), strict=True)}
    for first in range(0, len(queries), SLICE):
        asked = queries.slice(first, SLICE)
        scores = np.zeros((len(asked), len(candidates)), np.int64)
        for row, term, weight in zip(*(x.tolist() for x in _terms(asked)), strict=True):
            if term in postings:
                places, weights = postings[term]
                if len(places) == len(candidates):
                    scores[row] += weight * weights
                else:
                    scores[row, places] += weight * weights
        yield from scores


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        level = level[np.argsort(ids[level], kind="stable")[: k - len(above)]]
        return np.concatenate([above, level])
    return np.arange(len(scores))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row of ``vectors`` that ``is_query`` marks, its ``k`` best other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; each component counts as
    ``floor(scale * x)``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``.  Ties go to the smaller ``vec_id``.  Vectors that are null, or hold a
    null or non-finite component, and rows without an id take no part.  A shorter
    vector counts as filled up with zeros.  Rows that share a query's id are not
    its matches, and a repeated query is answered once, by its least vector; a
    repeated candidate is listed as often as it is there.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long"), whole.alias("vector"), is_query.alias("asked"))
    largest = F.max(F.array_max(F.transform("vector", F.abs)))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("asked").alias("asked"), largest.alias("largest")).first()
    width = next(name for name, bits in (("short", 15), ("int", 31), ("long", 64)) if (counts["largest"] or 0) < 2**bits)
    rows = rows.withColumn("vector", F.col("vector").cast(f"array<{width}>"))
    ask_blocks, blocks = -(-counts["asked"] // QUERIES) or 1, -(-counts["rows"] // CANDIDATES) or 1

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(own_blocks)).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return side.select("vec_id", "vector", block.alias(own), others.alias(other))

    queries = rows.where("asked").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    left = dealt(queries, "ask_block", ask_blocks, "block", blocks).groupBy("ask_block", "block")
    right = dealt(rows, "block", blocks, "ask_block", ask_blocks).groupBy("ask_block", "block")

    def match(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, asked = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        out: list[list[np.ndarray]] = [[], [], []]
        if len(ids) and len(asked):
            for query, scores in zip(asked, block_scores(queries["vector"], candidates["vector"]), strict=True):
                others = np.flatnonzero(ids != query) if (ids == query).any() else slice(None)
                own_ids, own_scores = ids[others], scores[others]
                best = best_rows(own_scores, own_ids, k)
                for column, values in zip(out, (np.full(len(best), query), own_ids[best], own_scores[best]), strict=True):
                    column.append(values)
        columns = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in out]
        return pa.Table.from_arrays(columns, ["query_id", "vec_id", "score"])

    found = left.cogroup(right).applyInArrow(match, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
