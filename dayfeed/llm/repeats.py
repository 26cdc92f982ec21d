"""Find and collapse stretches of text that repeat with a period, such as looping output.

A run is a stretch of words that equals itself moved by its period, is at least
twice as long as that, and cannot be extended.  At each dyadic scale the text is cut
into blocks.  The sum of squared differences between a block and each place of the
windows after it, computed exactly by a number-theoretic transform, is zero where the
block occurs again.  Each such distance is extended to both sides, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfeed.llm.transform import LONGEST, PRIME, correlation

#: Bytes of text whose words are compared at once; a longer text is taken by itself.
GROUP = 1 << 22
#: Numbers in one group of transforms.
_CHUNK = 1 << 18
_OUT = "text string, n_words long, runs array<struct<start: long, length: long, period: long>>"


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """All runs of at least ``least`` words in each text, and the text without their repetitions.

    Returns ``doc_id``, ``text`` (words joined by one space; of each run only the first
    period stays), ``n_words`` (before) and ``runs``: ``start`` (words from 0),
    ``length`` and smallest ``period``, by start and period.  A null or empty text
    has no words and no runs, and gives an empty text.  Every row is returned;
    repeated rows get equal results.  Texts are compared whole, whatever their length.
    """
    if least < 5:
        raise ValueError("runs of fewer than 5 words cannot be told from chance")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            groups = np.flatnonzero(np.diff(np.cumsum(sizes) // GROUP, prepend=-1))
            for start, end in zip(groups, [*groups[1:], len(batch)], strict=True):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part.column(0), *_of_texts(part.column(1), least)], ["doc_id", "text", "n_words", "runs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(convert, f"doc_id {kind}, {_OUT}")


def _of_texts(texts: pa.Array, least: int) -> list[pa.Array]:
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    full = pc.not_equal(pc.binary_length(split.flatten()), 0)
    words = split.flatten().filter(full)
    text_of_word = pc.list_parent_indices(split).filter(full).to_numpy()
    counts = np.bincount(text_of_word, minlength=len(texts))
    # One sequence of all texts, each ended by a number of its own, which no run can hold.
    coded = words.dictionary_encode()
    numbers = np.full(len(words) + len(texts), len(coded.dictionary))
    places = np.arange(len(words)) + text_of_word
    numbers[np.cumsum(counts) + np.arange(len(texts))] += np.arange(len(texts))
    numbers[places] = coded.indices.to_numpy()

    runs = find_runs(numbers, least)
    kept = np.ones(len(numbers), bool)
    for start, length, period in runs.tolist():
        kept[start + period : start + length] = False
    kept = kept[places]
    ends = np.concatenate([[0], np.cumsum(np.bincount(text_of_word[kept], minlength=len(texts)))])
    collapsed = pc.binary_join(pa.ListArray.from_arrays(ends.astype(np.int32), words.filter(pa.array(kept))), " ")

    begins = np.cumsum(counts) - counts + np.arange(len(texts))
    text_of_run = np.searchsorted(begins, runs[:, 0], "right") - 1
    columns = [pa.array(x) for x in (runs[:, 0] - begins[text_of_run], runs[:, 1], runs[:, 2])]
    ends = np.concatenate([[0], np.cumsum(np.bincount(text_of_run, minlength=len(texts)))]).astype(np.int32)
    listed = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return [collapsed, pa.array(counts.astype(np.int64)), listed]


def find_runs(numbers: np.ndarray, least: int) -> np.ndarray:
    """Rows of start, length and period of every run of a sequence, by start and period.

    Blocks of ``2**k`` numbers find the periods from ``2**(k+1) - 1`` to ``2**(k+2) - 2``:
    a run of such a period holds a whole block and its next occurrence.
    """
    found: dict[tuple[int, int], int] = {}
    # Of the last run found at each place: start, end and period.
    known = np.zeros((3, len(numbers)), np.int64)
    known[2] = 1
    gaps = _distance_to_next(numbers)
    size, nearest = 2, 1
    while nearest <= len(numbers) // 2:
        # The largest blocks, as long as transforms allow, find all longer periods too.
        farthest = 4 * size - 2 if size < LONGEST // 4 else max(nearest, len(numbers) // 2)
        for at, stop, distance in _occurrences(numbers, gaps, size, nearest, farthest):
            while at < stop:
                start, end, period = known[:, at].tolist()
                if not (start <= at and at + distance + size <= end and distance % period == 0):
                    start, end = _extended(numbers, at, distance, size)
                    if end - start >= max(least, 2 * distance) and (start, end) not in found:
                        found[start, end] = distance
                        known[:, start:end] = [[start], [end], [distance]]
                # What is left of these blocks, should one have differed after all.
                at += size * max(1, (end - distance - at) // size)
        nearest = farthest + 1
        size *= 2
    return np.array(sorted((s, e - s, p) for (s, e), p in found.items()), np.int64).reshape(-1, 3)


def _distance_to_next(numbers: np.ndarray) -> np.ndarray:
    """How far after each place its number comes again; the sequence's length if it does not."""
    order = np.argsort(numbers, kind="stable")
    same = numbers[order[1:]] == numbers[order[:-1]]
    gaps = np.full(len(numbers), len(numbers), np.int64)
    gaps[order[:-1][same]] = np.diff(order)[same]
    return gaps


def _occurrences(numbers: np.ndarray, gaps: np.ndarray, size: int, nearest: int, farthest: int) -> Iterator[tuple[int, int, int]]:
    """Where blocks occur again at distances from ``nearest`` to ``farthest``, by distance.

    Gives start and end of each row of neighbouring blocks that share a distance, and the distance.
    """
    blocks = len(numbers) // size
    # A block of which some number does not come again in time cannot occur there.
    starts = np.flatnonzero((gaps[: blocks * size] <= farthest).reshape(blocks, size).all(axis=1)) * size
    # The largest sum of squared differences stays below the prime, so zero means equal.
    if not len(starts):
        return
    codes = np.append(numbers, np.zeros(farthest + size, numbers.dtype)) % int((PRIME / size) ** 0.5)
    at, distances = [], []
    # Windows beyond the longest transform are searched in parts.
    for low in range(nearest, farthest + 1, 2 * size):
        high = min(low + 2 * size - 1, farthest)
        for some in np.array_split(starts, max(1, len(starts) * 4 * size // _CHUNK)):
            own = codes[some[:, None] + np.arange(size)].astype(np.float64)
            window = codes[some[:, None] + np.arange(low, high + size)].astype(np.float64)
            squares = np.cumsum(np.pad(window**2, ((0, 0), (1, 0))), axis=1)
            squares = squares[:, size:] - squares[:, :-size] + (own**2).sum(axis=1)[:, None]
            block, lag = np.nonzero((squares - 2 * correlation(own, window)) % PRIME == 0)
            at.append(some[block])
            distances.append(lag + low)
    at, distances = np.concatenate(at), np.concatenate(distances)
    inside = at + distances + size <= len(numbers)
    at, distances = at[inside], distances[inside]
    order = np.lexsort((at, distances))
    at, distances = at[order], distances[order]
    breaks = (at[1:] - at[:-1] != size) | (distances[1:] != distances[:-1])
    first, last = np.append(True, breaks)[: len(at)], np.append(breaks, True)[: len(at)]
    yield from zip(at[first].tolist(), (at[last] + size).tolist(), distances[first].tolist(), strict=True)


def _codes(numbers: np.ndarray, size: int) -> np.ndarray:
    """Numbers so small that the squared differences of a block add up to less than the prime: zero means equal codes."""
    return numbers % int((PRIME / size) ** 0.5)


def _extended(numbers: np.ndarray, at: int, distance: int, size: int) -> tuple[int, int]:
    """The longest stretch around a block that keeps the distance as its period; empty if the block does not."""
    if (numbers[at : at + size] != numbers[at + distance : at + distance + size]).any():
        return at, at
    left = _equal(numbers[:at][::-1], numbers[: at + distance][::-1])
    right = _equal(numbers[at + size :], numbers[at + distance + size :])
    return at - left, at + size + right + distance


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many numbers two sequences share from their start."""
    done, step, most = 0, 64, min(len(a), len(b))
    while done < most:
        end = min(done + step, most)
        differ = a[done:end] != b[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, step = end, 2 * step
    return most
