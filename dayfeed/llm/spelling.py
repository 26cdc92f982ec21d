"""Group words that are spelling variants of each other, found with k-d trees over letter counts.

One edit changes a word's letter counts by two at most: one letter less, one more,
or both.  So the words near a given one lie in few boxes of a k-d tree.  Words of
each length have a tree of their own.  Its boxes are shared out to tasks, and every word is sent to
the boxes that one edit can reach; there a finer tree finds the candidates, whose
letters are then compared in order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfeed.llm.shared import saved

LETTERS = "A-Za-zÀ-ÿ"
_RUN = re.compile(f"[{LETTERS}]+")
#: Letters are counted in so many places: a to z, and the rest shared out to the others.
_PLACES = 32
#: Words that decide the boxes; a bound on what the driver holds.
SAMPLE = 50_000
#: Words in a box that one task searches, and in a box of its finer tree.
BOX, FINE = 16_000, 128
_PAIRS = "word string, near string, near_n long"


def word_counts(docs: DataFrame) -> DataFrame:
    """Every ``word`` (a run of letters, A to Z in lower case) of all texts and how often it occurs, ``n``."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0):
                counts.update(_RUN.findall((text.as_py() or b"").lower().decode(errors="replace")))
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(convert, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, factor: int = 2) -> DataFrame:
    """Each word of the texts with the commoner word that it probably misspells.

    Words are near if one inserted, deleted or replaced letter turns one into the
    other.  Returns ``word``, its count ``n``, the number ``n_near`` of words near it,
    and of these the commonest (ties: the smallest) as ``form`` with its count
    ``form_n``, if it is at least ``factor`` times as common as the word; else null.
    ``root`` is where the forms lead in the end, the word itself if it has none.
    Words below ``least_length`` letters or ``least_count`` occurrences do not count.
    Null and empty texts have no words.
    """
    if factor < 2:
        raise ValueError("forms must be at least twice as common")
    words = saved(word_counts(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    near = (
        near_words(words)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"))
        .withColumn("form_n", -F.col("best.rarity"))
    )
    is_form = F.col("form_n") >= factor * F.col("n")
    formed = saved(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = saved(_roots(formed.where("form is not null").select("word", F.col("form").alias("root"))), "roots")
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``root`` to the last word; each step doubles the way covered, and counts double along it, so few are needed."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "steps")
        forms = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return forms


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and the count ``near_n`` of the latter for all words one edit apart, in both directions.

    ``words`` holds distinct words and their counts ``n``, and is read more than once.
    """
    total = words.count()
    some = words.where(F.pmod(F.xxhash64("word"), F.lit(-(-total // SAMPLE) or 1)) == 0).select("word").toPandas()["word"]
    trees = {}
    for length, own in some.groupby(some.str.len()):
        trees[int(length)] = Tree(letter_counts(_codes(sorted(own), int(length))), max(1, BOX * len(some) // max(1, total)))

    def share_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(x) for x in batch.column(0).to_pylist()], np.int64)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                part = batch.take(pa.array(rows))
                counts = letter_counts(_codes(part.column(0).to_pylist(), length))
                for other, up, down in ((length, 0, 0), (length, 1, 1), (length + 1, 1, 0)):
                    tree = trees.get(other) or Tree(np.zeros((0, _PLACES), np.int32), 1)
                    for box, at in tree.reach(counts, up, down):
                        own = np.full(len(at), up == 0)
                        columns = [pa.array(np.full(len(at), other)), pa.array(np.full(len(at), box)), pa.array(own)]
                        yield pa.RecordBatch.from_arrays([*columns, *part.take(pa.array(at)).columns], ["length", "box", "own", "word", "n"])

    def compare(group: pa.Table) -> pa.Table:
        length, own = group.column("length")[0].as_py(), group.column("own").to_numpy()
        names, n = np.array(group.column("word").to_pylist(), object), group.column("n").to_numpy()
        members, visitors = np.flatnonzero(own), np.flatnonzero(~own)
        found = [np.zeros((2, 0), np.int64)]
        if len(members) and len(visitors):
            codes = _codes(names.tolist(), length)
            same = codes[:, -1] != 0
            for some, near in ((visitors[same[visitors]], _one_replaced), (visitors[~same[visitors]], _one_inserted)):
                for a, b in candidates(codes, some, members, replaced=near is _one_replaced):
                    right = near(codes[a], codes[b])
                    found.append(np.stack([a[right], b[right]]))
                    if near is _one_inserted:
                        found.append(np.stack([b[right], a[right]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table([pa.array(names[a], pa.string()), pa.array(names[b], pa.string()), pa.array(n[b], pa.int64())], names=["word", "near", "near_n"])

    shared = words.select("word", "n").mapInArrow(share_out, "length long, box long, own boolean, word string, n long")
    return shared.groupBy("length", "box").applyInArrow(compare, _PAIRS)


def _codes(words: list[str], length: int) -> np.ndarray:
    """A row of code points for each word, with zeros after shorter words."""
    return np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each row has each letter."""
    places = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % (_PLACES - 26))
    flat = (np.arange(len(codes))[:, None] * _PLACES + places)[codes != 0]
    return np.bincount(flat, minlength=len(codes) * _PLACES).reshape(-1, _PLACES).astype(np.int32)


class Tree:
    """A k-d tree that cuts letter counts into boxes of about ``size`` rows; ``boxes`` holds the rows of each."""

    def __init__(self, counts: np.ndarray, size: int) -> None:
        self.boxes: list[np.ndarray] = []
        self.root = self._cut(counts, np.arange(len(counts)), size)

    def _cut(self, counts: np.ndarray, rows: np.ndarray, size: int) -> tuple | int:
        own = counts[rows]
        if len(rows) > size:
            middle = np.sort(own, axis=0)[(len(rows) - 1) // 2]
            # The median itself may go to either side.
            below, upto = (own < middle).sum(axis=0), (own <= middle).sum(axis=0)
            even = np.maximum(np.minimum(below, len(rows) - below), np.minimum(upto, len(rows) - upto))
            place = int(even.argmax())
            if even[place]:
                most = int(middle[place]) - int(min(upto[place], len(rows) - upto[place]) < even[place])
                low = own[:, place] <= most
                return place, most, self._cut(counts, rows[low], size), self._cut(counts, rows[~low], size)
        self.boxes.append(rows)
        return len(self.boxes) - 1

    def reach(self, counts: np.ndarray, up: int, down: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each box with the rows of ``counts`` that come to it by adding ``up`` and removing ``down`` letters at most."""
        every, none = np.arange(len(counts)), np.zeros(len(counts), np.int32)
        # Of the box so far: the least and the most of each letter.
        todo = [(self.root, every, none, none, np.zeros(_PLACES, np.int64), np.full(_PLACES, 1 << 40))]
        while todo:
            node, rows, more, less, least, most = todo.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            place, cut, low, high = node
            own = counts[rows, place]
            lower, higher = most.copy(), least.copy()
            lower[place], higher[place] = cut, cut + 1
            fewer = less + np.maximum(0, own - cut) - np.maximum(0, own - most[place])
            further = more + np.maximum(0, cut + 1 - own) - np.maximum(0, least[place] - own)
            for child, keep, a, b, box in ((low, fewer <= down, more, fewer, (least, lower)), (high, further <= up, further, less, (higher, most))):
                todo.append((child, rows[keep], a[keep], b[keep], *box))


def candidates(codes: np.ndarray, visitors: np.ndarray, members: np.ndarray, replaced: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a visitor and a member whose letter counts one edit may explain."""
    counts = letter_counts(codes)
    # Which letters a word has an odd number of: one edit changes as many of these bits as counts.
    odd = (counts % 2).astype(np.uint64) @ (np.uint64(1) << np.arange(_PLACES, dtype=np.uint64))
    tree = Tree(counts[members], FINE)
    for box, at in tree.reach(counts[visitors], 1, int(replaced)):
        here, there = visitors[at], members[tree.boxes[box]]
        for some in np.array_split(here, len(here) * len(there) // 2_000_000 + 1):
            a, b = np.nonzero(np.bitwise_count(odd[some][:, None] ^ odd[there]) <= 1 + replaced)
            yield some[a], there[b]


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=1) == 1


def _one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether ``a``, which ends in a zero, is ``b`` without one of its letters."""
    before = np.logical_and.accumulate(a[:, :-1] == b[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((a[:, :-1] == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= a.shape[1] - 1
