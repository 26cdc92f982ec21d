"""Pack tokenized documents into training sequences of a fixed length, by best-fit decreasing.

Documents longer than a sequence are cut into full ones first.  Then the longest
piece goes first, and each piece to the open sequence that it fills best, which a segment tree
indexed by remaining capacity finds.  Pieces of one length are alike, so the packing
is worked out from the number of pieces of each length: a table that does not
grow with the documents.  Tasks then look up the place of each piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfeed.llm.shared import running_total, saved

#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A place where no token reaches across, for cutting very long texts.
_SEAM = regex.compile(r"(?<=[A-Za-z])(?= [A-Za-z])")
_RUN = 1 << 20
_PIECES = "start long, length long, ids binary, doc_tokens long"


def token_pieces(docs: DataFrame, vocabulary: str, length: int = 1024, end: int = 0) -> DataFrame:
    """Tokenize each text and cut it into pieces of at most ``length`` tokens.

    ``vocabulary`` is a file of byte-level tokens in order of rank, each in base 64
    with its id, which only the driver reads.  A document is its tokens and then the
    id ``end``; a null text counts as empty.  All its pieces but the last are full.  Returns
    ``doc_id``, ``start`` (tokens before the piece), ``length``, ``ids`` (unsigned
    32-bit numbers, lowest byte first) and ``doc_tokens``.  Names of special tokens
    in a text are ordinary text.  Repeated rows give repeated pieces.
    """
    with open(vocabulary, "rb") as file:
        ranked = file.read()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranked.splitlines())}
        encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            for rows in np.array_split(np.arange(len(batch)), batch.nbytes // (32 * _RUN) + 1):
                pieces = [x for row in rows.tolist() for x in _cut(row, _ids(batch.column(1)[row].as_py() or "", encoding, end), length)]
                if pieces:
                    at, *columns = zip(*pieces, strict=True)
                    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64())
                    arrays = [batch.column(0).take(pa.array(at)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
                    yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(convert, f"doc_id {kind}, {_PIECES}")


def _ids(text: str, encoding: tiktoken.Encoding, end: int) -> np.ndarray:
    parts, start = [], 0
    while len(text) - start > _RUN and (seam := _SEAM.search(text, start + _RUN)):
        parts.append(encoding.encode_to_numpy(text[start : seam.start()], disallowed_special=()))
        start = seam.start()
    return np.concatenate([*parts, encoding.encode_to_numpy(text[start:], disallowed_special=()), [end]]).astype("<u4")


def _cut(row: int, ids: np.ndarray, length: int) -> Iterator[tuple[int, int, int, bytes, int]]:
    for start in range(0, len(ids), length):
        piece = ids[start : start + length]
        yield row, start, len(piece), piece.tobytes(), len(ids)


class OpenSequences:
    """Open sequences by remaining capacity: a segment tree over the capacities, with ranges of sequences at its leaves."""

    def __init__(self, capacity: int) -> None:
        self.width = 1 << capacity.bit_length()
        self.some = [False] * (2 * self.width)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(self.width)]

    def _mark(self, capacity: int) -> None:
        node = self.width + capacity
        self.some[node] = bool(self.ranges[capacity])
        while node > 1:
            node //= 2
            self.some[node] = self.some[2 * node] or self.some[2 * node + 1]

    def put(self, capacity: int, first: int, count: int) -> None:
        """Open sequences ``first`` to ``first + count - 1`` have this much room."""
        if count > 0:
            self.ranges[capacity].append((first, count))
            self._mark(capacity)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return the sequences of the least capacity that holds ``length``: capacity, first and count."""
        node = self.width + length
        while not self.some[node]:
            while node & 1:  # nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node + (not self.some[2 * node])
        capacity = node - self.width
        found = self.ranges[capacity].pop()
        self._mark(capacity)
        return capacity, *found


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length, as if packed one after another.

    In each row, pieces from number ``rank`` on go ``each`` by ``each`` into the
    sequences from ``first`` on, the first of them at ``offset``.
    """
    opened, places, total = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room, first, count = opened.take_tightest(length) or (capacity, total, -(-left // (capacity // length)))
            if first == total:
                total += count
            each = room // length
            whole = min(count, left // each)
            rest = left - whole * each if whole < count else 0
            places.append((length, rank, each, first, capacity - room))
            opened.put(room - each * length, first, whole)
            opened.put(room - rest * length, first + whole, min(1, count - whole))
            opened.put(room, first + whole + 1, count - whole - 1)
            rank, left = rank + whole * each + rest, left - whole * each - rest
    return pd.DataFrame(places, columns=["length", "rank", "each", "first", "offset"], dtype=np.int64)


def packed(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens; the pieces of a sequence leave no gap.

    ``pieces`` has ``doc_id``, ``start`` and ``length``, and keeps its other columns,
    but for those named like the new ones.  Pieces of other lengths are an error.
    """
    kept = [x for x in pieces.columns if x not in ("sequence_id", "offset")]
    key = F.xxhash64("doc_id", "start", *(x for x in kept if x not in ("doc_id", "start")))
    pieces = saved(pieces.select(F.struct(*kept).alias("piece"), "length", key.alias("key"), F.lit(1).alias("one")), "pieces")
    fitting = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy(fitting.alias("length")).count().collect()}
    if None in counts:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    places = best_fit_decreasing(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # Places are by falling length and rising rank.
        found = np.zeros(len(length), np.int64)
        for own, rows in rank.groupby(length.to_numpy()):
            low, high = np.searchsorted(-places["length"], [-own, 1 - own])
            found[rows.index] = low + np.searchsorted(places["rank"][low:high], rows, "right") - 1
        at = places.take(found).reset_index(drop=True)
        nth = rank.reset_index(drop=True) - at["rank"]
        return pd.DataFrame({"sequence_id": at["first"] + nth // at["each"], "offset": at["offset"] + nth % at["each"] * length.reset_index(drop=True)})

    ranked = running_total(pieces, "length", "key", "one", "rank")
    return ranked.withColumn("place", place("length", "rank")).select("piece.*", "place.*")
