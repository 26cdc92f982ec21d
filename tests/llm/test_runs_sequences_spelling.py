"""Periodic runs, packing and spelling variants against plain restatements, on small rows made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from dayfeed.llm import repeats, spelling
from dayfeed.llm.packing import best_fit_decreasing, packed, token_pieces
from dayfeed.llm.repeats import find_runs, periodic_runs
from dayfeed.llm.spelling import spelling_variants
from dayfeed.llm.transform import PRIME, correlation

SCHEMA = "doc_id long, text string, start long, length long, n long, word string, runs string"


def table(spark, rows):
    return spark.createDataFrame([(i, text, 1, 2, 3, "w", "r") for i, text in rows], SCHEMA)


def plain_runs(x, least):
    found = {}
    for period in range(1, len(x) // 2 + 1):
        i = 0
        while i + period < len(x):
            j = i
            while j + period < len(x) and x[j] == x[j + period]:
                j += 1
            if j > i and j + period - i >= max(least, 2 * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def looping(draw):
    x = [draw.randrange(draw.choice([1, 2, 3, 5, 40])) for _ in range(draw.randint(0, 150))]
    for _ in range(draw.randint(0, 3) if len(x) > 4 else 0):
        start = draw.randrange(len(x))
        period = draw.randint(1, max(1, (len(x) - start) // 2))
        for i in range(start + period, min(len(x), start + period * draw.randint(2, 6) + draw.randint(0, period))):
            x[i] = x[i - period]
    return x


@pytest.mark.parametrize("size", [2, 8, 64, 256, 8192])
def test_correlation_is_exact(size):
    draw = np.random.default_rng(size)
    blocks, windows = (draw.integers(0, int((PRIME / size) ** 0.5), (2, n)) for n in (size, 3 * size - 1))
    sums = [[int(b @ w[i : i + size]) % PRIME for i in range(2 * size)] for b, w in zip(blocks, windows, strict=True)]
    assert (correlation(blocks.astype(float), windows.astype(float)) % PRIME == sums).all()


@pytest.mark.parametrize("collisions", [False, True])
def test_runs_equal_a_plain_search(monkeypatch, collisions):
    if collisions:
        monkeypatch.setattr(repeats, "_codes", lambda numbers, size: numbers % 2)
    draw = random.Random(collisions)
    for _ in range(600):
        x, least = looping(draw), draw.choice([5, 12])
        assert [tuple(r) for r in find_runs(np.array(x, np.int64), least).tolist()] == plain_runs(x, least)


def test_runs_of_long_sequences_are_found_beyond_the_longest_transform(monkeypatch):
    monkeypatch.setattr(repeats, "LONGEST", 64)
    once = np.random.default_rng(3).integers(0, 1000, 700)
    assert find_runs(np.concatenate([once, once, once[:50]]), 12).tolist() == [[0, 1450, 700]]


def test_texts_lose_their_repetitions(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", 2000)
    draw = random.Random(5)
    texts = [" ".join(f"w{i}" for i in looping(draw)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(0, texts[0]), (None, " a\x0b" * 20), (100, None), (101, ""), (102, " \n "), (103, "no no\x1c no " * 9), (104, "x " * 200_000)]
    found = periodic_runs(table(spark, rows)).collect()
    assert len(found) == len(rows)
    whole = dict(rows)
    for r in found:
        words = (whole[r.doc_id] or "").encode().split()
        runs = plain_runs(words, 12) if len(words) < 1000 else [(0, 200_000, 1)]
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        assert r.text == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert periodic_runs(table(spark, [])).collect() == []


def plain_best_fit(lengths, capacity):
    """Room left in each sequence, packing one piece after another."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(room) if r >= length]
        if fits:
            room[min(fits, key=lambda i: room[i])] -= length
        else:
            room.append(capacity - length)
    return sorted(room)


def test_packing_equals_plain_best_fit_decreasing(spark):
    draw = random.Random(6)
    for capacity in (1, 7, 64, 100):
        lengths = [min(capacity, draw.choice([1, 2, capacity, draw.randint(1, capacity)])) for _ in range(300)]
        pieces = spark.createDataFrame([(i // 3, i, n, 5) for i, n in enumerate(lengths)], "doc_id long, start long, length long, offset long")
        rows = packed(pieces, capacity).collect()
        assert sorted(r.length for r in rows) == sorted(lengths)
        sequences = {}
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == sequences.get(r.sequence_id, 0)
            sequences[r.sequence_id] = r.offset + r.length
        assert sorted(capacity - x for x in sequences.values()) == plain_best_fit(lengths, capacity)
        assert set(sequences) == set(range(len(sequences)))
    with pytest.raises(ValueError):
        packed(spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"), 8)


def test_the_packing_plan_does_not_grow_with_the_pieces():
    small = best_fit_decreasing({n: 1 + n % 7 for n in range(1, 1025)}, 1024)
    large = best_fit_decreasing({n: (1 + n % 7) * 10**9 for n in range(1, 1025)}, 1024)
    assert len(large) < 4 * len(small) < 40_000


def test_pieces_hold_every_token_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    draw = random.Random(7)
    rows = [(i, "".join(draw.choices(["the ", "word", "\n", "  ", "é", "漢", "😀", "12", "'s", "\t", "-", "A"], k=k))) for i, k in enumerate((0, 1, 40, 900, 3000))]
    rows += [(10, None), (10, None), (None, "one"), (11, "many words " * 150_000), (12, " " * 3000 + "x")]
    pieces = token_pieces(table(spark, rows), f"{folder}/byte_bpe_50k.tiktoken", length=64)
    texts = {}
    for r in sorted(pieces.collect(), key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and (r.length == 64 or r.start + r.length == r.doc_tokens)
        texts.setdefault(r.doc_id, []).extend(ids)
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for key, text in rows:
        assert texts[key] == (plain.encode(text or "", add_special_tokens=False).ids + [0]) * (2 if key == 10 else 1)
    assert packed(pieces.limit(0)).collect() == []


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("box", [16_000, 20])
def test_spelling_variants_equal_a_plain_search(spark, monkeypatch, box):
    monkeypatch.setattr(spelling, "BOX", box)
    monkeypatch.setattr(spelling, "FINE", 5)
    draw = random.Random(8)
    words = {"".join(draw.choices("abcdeéÉx", k=draw.randint(4, 7))) for _ in range(120)} | {"aaaaa", "aaaaaaaaa" * 40, "aaaaaaaaa" * 40 + "b"}
    for _ in range(3):
        for word in sorted(words)[::2]:
            at = draw.randrange(len(word))
            words.add(word[:at] + draw.choice(["", "a", "e" + word[at], "y"]) + word[at + 1 :])
    counts = {w: draw.choice([1, 2, 3, 4, 6, 8, 16, 33]) for w in sorted(words)}
    text = [w.upper() if draw.random() < 0.2 and w.isascii() else w for w, n in counts.items() for _ in range(n)]
    draw.shuffle(text)
    rows = [(i, " 1".join(text[i::7])) for i in range(7)] + [(8, None), (8, ""), (None, "%")]
    kept = {w: n for w, n in Counter(text and [x.encode().lower().decode() for x in text]).items() if n >= 3 and len(w) >= 5}
    near = {w: [(-kept[x], x) for x in kept if one_edit(w, x)] for w in kept}
    form = {w: min(x)[1] for w, x in near.items() if x and -min(x)[0] >= 2 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = {r.word: tuple(r)[1:] for r in spelling_variants(table(spark, rows)).select("word", "n", "n_near", "form", "form_n", "root").collect()}
    assert found == {w: (n, len(near[w]), form.get(w), kept.get(form.get(w)), root(w)) for w, n in kept.items()}
    assert any(root(root(w)) != form.get(w, w) for w in kept)
    assert spelling_variants(table(spark, [(1, None)])).collect() == []
