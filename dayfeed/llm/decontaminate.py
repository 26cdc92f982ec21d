"""Find benchmark items in documents, also when their numbers, names and units were changed.

Numbers, quantities with a unit, and names become typed placeholders, so an item
and its re-parameterised copy have the same template.  Documents and items are
joined by hashes of template windows; items that have none, as they are short or
mostly numbers, by the hash of all their words.  A copy changes each value in one way all
through; a match in which one value of the item became several is refused.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayfeed.llm.shared import saved

#: Words in a template window; at least half of them must be plain words.
WINDOW = 8
#: Units that make a number a quantity.
UNITS = "km|m|cm|mm|miles?|feet|ft|inch(?:es)?|kg|g|mg|tons?|pounds?|lbs?|l|ml|litres?|liters?|hours?|minutes?|seconds?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?"
#: A word, and before it the sentence end that explains a capital letter.
_TOKEN = re.compile(rb"(?:[.!?:\n]\s*)?(?:\d+(?:[.,]\d+)*(?:\s?(?:%s)\b)?|[A-Za-z\x80-\xff]+)" % UNITS.encode())
_BREAK = re.compile(rb"(?<=[\w,])\s")
_FILTER_BITS = 22
_RUN = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.array([pow(_BASE, i + 1, 1 << 64) for i in range(WINDOW)], np.uint64)
#: The kind of a word that opens a sentence with a capital: a name or a plain word.
_OPENING = 4
_SCHEMA = "id long, position long, window long, opening boolean, slots array<long>, length long"


def _value(word: bytes) -> int:
    """The hash of a word in lower case, accented letters too."""
    return xxhash.xxh64_intdigest(word.decode(errors="replace").lower())


class _Templates(dict):
    """The hash of each token's word with its kind in the lowest three bits: odd for placeholders, 0 for plain words."""

    def __missing__(self, token: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        word = token.lstrip(b".!?:\n\r\t ")
        if word[:1].isdigit():
            kind = 1 if word[-1:].isdigit() else 3
        elif word[:1].isupper() and word[1:2].islower():
            kind = 5 if len(word) == len(token) else _OPENING
        else:
            kind = 0
        self[token] = code = _value(word) & ~7 | kind
        return code


def windows(text: bytes, templates: dict[bytes, int], wanted: np.ndarray | None) -> Iterator[tuple[int, int, bool, list[int]]]:
    """Position, hash, ``opening`` and slot values of a text's template windows, all or those that ``wanted`` may hold.

    The slot value of a placeholder is the hash of what it stands for; plain words have 0.
    A window with words that open a sentence comes twice: with these as plain
    words, and, marked ``opening``, as names.
    """
    text, start, at, tail = b"\n" + text, 0, 0, []
    while start < len(text):
        cut = _BREAK.search(text, start + _RUN)
        end = cut.start() if cut else len(text)
        tokens = tail + _TOKEN.findall(text, start, end)
        start = end
        tail = tokens[1 - WINDOW :]
        if len(tokens) < WINDOW:
            continue
        codes = np.array([templates[x] for x in tokens], np.uint64)
        kinds = codes & np.uint64(7)
        placeholders, opens = (kinds & np.uint64(1)).astype(bool), kinds == _OPENING
        for opening in (False, True):
            slots = placeholders | opens if opening else placeholders
            hashes = _window_hashes(np.where(slots, kinds | np.uint64(1), codes & ~np.uint64(7)))
            found = np.ones(len(hashes), bool) if wanted is None else wanted[hashes >> np.uint64(64 - _FILTER_BITS)]
            for i in np.flatnonzero(found).tolist():
                here = slice(i, i + WINDOW)
                if opening and (not opens[here].any() or slots[here].all()) or placeholders[here].sum() * 2 > WINDOW:
                    continue
                yield at + i, int(hashes[i].view(np.int64)), opening, np.where(slots[here], codes[here] >> np.uint64(3), np.uint64(0)).tolist()
        at += len(tokens) - len(tail)


def sequences(text: bytes, templates: dict[bytes, int], lengths: list[int], wanted: np.ndarray | None) -> Iterator[tuple[int, int, int]]:
    """Position, hash and length of a text's word sequences of the given lengths, each at its first place."""
    text, start, at, tail, seen = b"\n" + text, 0, 0, [], set()
    while lengths and start < len(text):
        cut = _BREAK.search(text, start + _RUN)
        end = cut.start() if cut else len(text)
        codes = np.array(tail + [templates[x] for x in _TOKEN.findall(text, start, end)], np.uint64)
        start = end
        powers, inverse = (np.cumprod(np.full(len(codes), x, np.uint64)) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes >> np.uint64(3)) * powers)])
        for length in lengths:
            if length > len(codes):
                continue
            hashes = _spread((sums[length:] - sums[:-length]) * inverse[: len(codes) - length + 1] + np.uint64(length))
            found = np.arange(len(hashes)) if wanted is None else np.flatnonzero(wanted[hashes >> np.uint64(64 - _FILTER_BITS)])
            for i in found.tolist():
                value = int(hashes[i].view(np.int64))
                if value not in seen:
                    seen.add(value)
                    yield at + i, value, length
        tail = codes[max(0, len(codes) - max(lengths) + 1) :].tolist()
        at += len(codes) - len(tail)


def _window_hashes(codes: np.ndarray) -> np.ndarray:
    count = len(codes) - WINDOW + 1
    mixed = np.zeros(count, np.uint64)
    for i, power in enumerate(_POWERS):
        mixed += (codes[i : i + count] + np.uint64(i)) * power
    return _spread(mixed)


def _spread(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _of_text(text: bytes, templates: dict[bytes, int], wanted: np.ndarray | None, lengths: list[int]) -> Iterator[tuple]:
    some = False
    for found in windows(text, templates, wanted):
        some = True
        yield *found, 0
    if wanted is None and not some:
        lengths = [n] if (n := len(_TOKEN.findall(b"\n" + text))) else []
    for position, value, length in sequences(text, templates, lengths, wanted):
        yield position, value, False, [], length


def template_windows(texts: DataFrame, wanted: np.ndarray | None = None, lengths: tuple[int, ...] = ()) -> DataFrame:
    """``id``, ``position``, ``window``, ``opening``, ``slots`` and ``length`` for the rows ``id``, ``text``.

    Without ``wanted``, a text that has no window gives the sequence of all its
    words, and its ``length``.  With it, texts also give their sequences of ``lengths``.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = _Templates()
        for batch in batches:
            rows = [
                (key.as_py(), *found)
                for key, text in zip(batch.column(0), batch.column(1), strict=True)
                for found in _of_text(text.as_py() or b"", templates, wanted, list(lengths))
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.int64())
            names = ["id", "position", "window", "opening", "slots", "length"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return texts.select(F.col("id").cast("long"), F.col("text").cast("binary")).mapInArrow(convert, _SCHEMA)


def _telling(items: DataFrame) -> DataFrame:
    """Of each item, the windows at the places that it shares with the fewest other items.

    A prompt that many items have in common tells none of them.  Both readings of a place
    stay or go together.
    """
    shared = items.groupBy("window").agg(F.count_distinct("id").alias("items"))
    place, item = Window.partitionBy("id", "position"), Window.partitionBy("id")
    common = items.join(shared, "window").withColumn("items", F.max("items").over(place)).withColumn("fewest", F.min("items").over(item))
    return common.where(F.col("items") == F.col("fewest")).select(items.columns)


def contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.3) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    An item is told by its windows that fewest items share, so a document with only
    their common prompt holds none of them.  Returns ``doc_id``, ``item_id``,
    ``share`` (of these windows that the document has in place), ``first_word`` (where the item would start) and
    ``changed`` (whether a number, name or quantity differs).  A match needs the
    share ``least_share``.  Items of fewer than eight words, or of mostly numbers
    and names, match only as a whole and word for word.  Texts without words match nothing.  Rows that
    repeat a ``doc_id`` or an ``item_id`` count as one document or item.

    Workers drop windows that no item has by a bit table of fixed size, made from
    the items' hashes; Spark joins the rest.
    """
    items = template_windows(benchmark.select(F.col("item_id").alias("id"), "text")).distinct()
    items = saved(_telling(saved(items, "benchmark-windows")), "telling-windows")
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    bits = items.select(F.shiftrightunsigned("window", 64 - _FILTER_BITS).cast("int").alias("bit"), "length").distinct().toPandas()
    wanted[bits["bit"].to_numpy(np.int64)] = True
    lengths = tuple(sorted(set(bits["length"].tolist()) - {0}))
    found = template_windows(docs.select(F.col("doc_id").alias("id"), "text"), wanted, lengths)
    of_items = items.select(F.col("id").alias("item_id"), F.col("position").alias("place"), "window", F.col("opening").alias("opens"), F.col("slots").alias("values"))
    pairs = F.filter(F.arrays_zip("values", "slots"), lambda x: x["values"] != 0)
    # Two readings of each match: words that open a sentence are plain words only, or may be names too.
    readings = F.when(F.col("opening") | F.col("opens"), F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True)))
    matches = (
        found.join(of_items, "window")
        .withColumn("names", F.explode(readings))
        .groupBy(F.col("id").alias("doc_id"), "item_id", "names", (F.col("position") - F.col("place")).alias("first_word"))
        .agg(F.count_distinct("place").alias("matched"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    )
    sizes = items.groupBy(F.col("id").alias("item_id")).agg(F.count_distinct("position").alias("windows"))
    # Two values of an item may become the same one by chance.
    one_way = F.size("pairs") == F.size(F.array_distinct("pairs.values"))
    best = F.max(F.struct("share", (-F.col("first_word")).alias("before"), "changed"))
    return (
        matches.where(one_way)
        .join(sizes, "item_id")
        .withColumn("share", F.col("matched") / F.col("windows"))
        .where(F.col("share") >= least_share)
        .withColumn("changed", F.exists("pairs", lambda x: x["values"] != x["slots"]))
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.share", (-F.col("best.before")).alias("first_word"), "best.changed")
    )
