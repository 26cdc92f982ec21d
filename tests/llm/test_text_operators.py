"""Operators on documents against plain restatements, on small rows made up for the tests."""

import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from dayfeed.llm import language, quality
from dayfeed.llm.decontaminate import contaminated
from dayfeed.llm.licenses import scan_licenses
from dayfeed.llm.lines import drop_recurring_lines
from dayfeed.llm.mixing import mix_sources, mixed_documents
from dayfeed.llm.queries import document_language, document_quality
from dayfeed.llm.sharding import even_tree, place_documents, with_new_region
from dayfeed.llm.simhash import near_duplicates

# Extra columns carry names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size long, key string, label string, score double"


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, 1, "k", "l", 0.0) for i, text, source in rows], SCHEMA)


def prose(seed, words=40):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(words))


ODD = [
    (1, None, "a"),
    (2, "", None),
    (3, " \n\t ", "b"),
    (4, "word", "b"),
    (5, prose(5), None),
    (5, prose(5), None),
    (None, prose(6), "a"),
    (7, prose(7, 60_000), "a"),
    (8, "Ünïcode \U0001f600 ÇA", "c"),
]

OPERATORS = {
    "groups": near_duplicates,
    "mix": mix_sources,
    "mixed": mixed_documents,
    "shards": lambda d: place_documents(d, even_tree(8)),
    "lines": drop_recurring_lines,
    "licenses": scan_licenses,
    "benchmark": lambda d: contaminated(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(0)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = table(spark, ODD)
    found = OPERATORS[name](docs).collect()
    if name not in ("benchmark", "mixed"):
        assert len(found) == len(ODD)
    assert OPERATORS[name](docs.limit(0)).collect() == []


def plain_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_brute_force(spark):
    base = [prose(i, 60).split() for i in range(30)]
    rows = []
    for i in range(300):
        words = list(base[i % 30])
        if i % 3:
            words[i % 60] = "changed"
        rows.append((i, " ".join(words), "s"))
    rows += [(1000, None, "s"), (1001, "", "s"), (1002, "Two words", "s")]
    prints = {i: plain_fingerprint(text, 3) for i, text, _ in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
            if least < group[a]:
                group[a], changed = least, True
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(table(spark, rows)).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_crowded_index_nodes_are_cut_again(spark, monkeypatch):
    from dayfeed.llm import simhash

    monkeypatch.setattr(simhash, "NODE_SIZE", 64)
    draw = random.Random(3)
    codes = {draw.getrandbits(9) | 1 << 40 for _ in range(200)} | {draw.getrandbits(63) for _ in range(200)}
    links = [(r.a, r.b) for r in simhash.links(spark.createDataFrame([(c,) for c in codes], "fingerprint long"), 2).collect()]
    assert all(a in codes and b in codes for a, b in links)

    def components(pairs):
        root = {c: c for c in codes}

        def find(c):
            while root[c] != c:
                c = root[c]
            return c

        for a, b in pairs:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        return {c: find(c) for c in codes}

    ordered = sorted(codes)
    wanted = [(a, b) for a in ordered for b in ordered if a < b and (a ^ b).bit_count() <= 2]
    assert components(links) == components(wanted)


def test_mix_meets_each_target_to_the_word(spark):
    draw = random.Random(1)
    rows = [(i, prose(i, draw.randint(0, 30)), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(400)]
    docs = table(spark, rows)
    mix = mix_sources(docs).collect()
    sizes, taken, target = {}, {}, {}
    for r in mix:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    # Plain restatement: give by weight, stop full sources, share the rest again.
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    wanted, rest, full = {}, 1.5 * sum(sizes.values()), set()
    while True:
        open_ = [s for s in sizes if s not in full]
        level = (rest - sum(2 * sizes[s] for s in full)) / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    wanted = {s: 2 * sizes[s] if s in full else level * weights[s] for s in sizes}
    for s in sizes:
        assert target[s] == pytest.approx(wanted[s])
        assert abs(taken[s] - wanted[s]) <= 0.5
    assert sorted(map(str, mix)) == sorted(map(str, mix_sources(docs).collect()))
    copies = {r.doc_id: r["count"] for r in mixed_documents(docs).groupBy("doc_id").count().collect()}
    assert copies == {r.doc_id: n for r in mix if r.size and (n := r.taken // r.size + (2 * (r.taken % r.size) >= r.size))}


def test_new_shard_takes_rows_only_into_itself(spark):
    docs = table(spark, [(i, "x" * (i % 5), "s") for i in range(2000)])
    tree = even_tree(8)
    placed = place_documents(docs, tree, with_new_region(tree)).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in placed)
    assert 100 < sum(r.grown_shard == 8 for r in placed) < 350
    for shard in range(8):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots))) and 150 < len(slots) < 350


def test_weights_set_the_shares_of_shards(spark):
    placed = place_documents(table(spark, [(i, "", "s") for i in range(3000)]), [[[3.0, 1.0]], [[0.0, 2.0]]]).groupBy("shard").count()
    counts = {r.shard: r["count"] for r in placed.collect()}
    assert set(counts) == {0, 1, 3}
    assert counts[0] == pytest.approx(1500, rel=0.1) and counts[3] == pytest.approx(1000, rel=0.1)


def test_changed_questions_are_found_if_their_values_fit(spark):
    item = "At noon Anna buys 12 apples and Boris buys 30 pears, then Anna gives 12 apples to her brother who walks 5 km home"
    changed = item.replace("Anna", "Clara").replace("12", "17").replace("5 km", "9 miles")
    accents = "Élan vital où l'été évoque une forêt près du château, là où naît la rivière"
    mixed_up = item.replace("then Anna", "then Clara").replace("gives 12", "gives 99")
    rows = [
        (1, f"{prose(1)}. {item}. {prose(2)}", "s"),
        (2, f"{prose(3)}. {changed}. {prose(4)}", "s"),
        (3, f"{prose(3)}. {mixed_up}. {prose(4)}", "s"),
        (4, prose(5, 300), "s"),
        (5, " ".join(map(str, range(500))), "s"),
        (6, f"x {accents.upper()}!! y", "s"),
    ]
    benchmark = spark.createDataFrame([(9, item), (11, accents), (10, "too short"), (None, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in contaminated(table(spark, rows), benchmark).collect()}
    assert found == {(1, 9): False, (2, 9): True, (6, 11): False}


def test_recurring_lines_stay_in_the_first_document_only(spark):
    notice = "Read the terms of use at page {} before you go on with this"
    rows = [(i, f"{prose(i, 12)}\n{notice.format(i * 7)}\n\n{prose(100 + i, 9)}", "s") for i in range(6)]
    rows += [(50 + i, prose(77, 20), "s") for i in range(5)]
    found = {r.doc_id: r for r in drop_recurring_lines(table(spark, rows)).collect()}
    texts = {i: text for i, text, _ in rows}
    for i in range(1, 6):
        assert found[i].text == texts[i].replace(notice.format(i * 7) + "\n", "") and found[i].n_dropped == 1
    for i in (0, 50, 51, 54):
        assert found[i].text == texts[i] and found[i].n_dropped == 0


def matched(spark, item, *texts):
    """Which of the texts hold the item."""
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    return sorted(r.doc_id for r in contaminated(table(spark, [(i, x, "s") for i, x in enumerate(texts)]), benchmark).collect())


def test_names_that_open_sentences_may_change(spark):
    item = "Tom has 12 apples. Tom eats 3 apples. Tom buys 7 more. How many apples does Tom have now"
    assert matched(spark, item, item.replace("Tom", "Anna"), item.lower().replace("tom", "Tom"), prose(1)) == [0, 1]


def test_a_common_prompt_is_no_item(spark):
    prompt = "Read the following question with care and choose the one right answer from the list that stands below it. "
    questions = ["Which river flows through the old town of the former capital", "Who wrote the song that sailors of the north sang at night"]
    benchmark = spark.createDataFrame([(i, prompt + q) for i, q in enumerate(questions)], "item_id long, text string")
    texts = [prompt + "What do farmers in the hills feed to their goats in winter", prompt + questions[1], f"{prose(1)}. {questions[0]} {prose(2)}"]
    found = contaminated(table(spark, [(i, x, "s") for i, x in enumerate(texts)]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 0)}


def plain_templates(text, words=8):
    """Windows of a text in lower case without names, numbers as one sign."""
    tokens = [re.sub("[0-9]+", "#", x) for x in re.findall("[a-z]+|[0-9]+", text)]
    return {i: tuple(tokens[i : i + words]) for i in range(len(tokens) - words + 1) if tokens[i : i + words].count("#") * 2 <= words}


def test_matches_equal_a_plain_window_search(spark):
    draw = random.Random(11)
    prompt = prose(500, 20)
    items = [(prompt + " " if i % 2 else "") + prose(600 + i, 12) + f" {i} " + prose(700 + i, 10) for i in range(12)]
    texts = []
    for i in range(150):
        words = draw.choice([*items, prompt]).split()
        start = draw.randrange(len(words))
        part = " ".join(words[start : start + draw.randint(5, 50)])
        texts.append(f"{prose(i, 15)} {part} {prose(i + 200, 15)}")
    places = [plain_templates(x) for x in items]
    held = {}
    for own in places:
        for window in set(own.values()):
            held[window] = held.get(window, 0) + 1
    expected = set()
    for item, own in enumerate(places):
        fewest = min(held[x] for x in own.values())
        telling = {i: x for i, x in own.items() if held[x] == fewest}
        for doc, text in enumerate(texts):
            offsets = [at - i for at, x in plain_templates(text).items() for i, y in telling.items() if x == y]
            if offsets and max(map(offsets.count, offsets)) >= 0.3 * len(telling):
                expected.add((doc, item))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contaminated(table(spark, [(i, x, "s") for i, x in enumerate(texts)]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert len(expected) > 40


def test_two_values_of_an_item_may_become_equal(spark):
    item = "a farmer sells 12 apples and 30 pears at the market and then goes home by bus"
    assert matched(spark, item, item.replace("12", "20").replace("30", "20")) == [0]


def test_items_without_windows_match_word_for_word(spark):
    for item in ("What is the capital of France?", "Sort 5, 3, 9, 1, 7, 2, 8, 4"):
        changed = item.replace("France", "Spain").replace("9", "6")
        assert matched(spark, item, f"{prose(1)}. {item} {prose(2)}", f"{prose(1)}. {changed} {prose(2)}", item.upper()) == [0, 2]


def test_a_line_of_two_different_texts_recurs(spark):
    shared = prose(1, 12)
    rows = [(1, f"{prose(2)}\n{shared}", "s"), (2, f"{shared}\n{prose(3)}", "s"), (3, f"{shared}\n{prose(3)}", "s")]
    # Rows of one text, which is there twice, are no recurring lines.
    rows += [(i, "\n".join(f"Row {n} of the long table has the value {n} in it" for n in range(4)), "s") for i in (4, 5)]
    found = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(table(spark, rows)).collect()}
    assert found == {i: (prose(3), 1) if i in (2, 3) else (text, 0) for i, text, _ in rows}


def test_common_values_stay_variable_in_large_leaves(spark):
    line = "Page {} of {} of the annual report of the company"
    rows = [(i, f"{prose(i, 12)}\n{line.format(i % 20, 300 + i // 20)}", "s") for i in range(400)]
    found = {r.doc_id: r.text for r in drop_recurring_lines(table(spark, rows)).collect()}
    assert found == {i: prose(i, 12) if i else text for i, text, _ in rows}


def left_of(spark, *lines):
    """What stays of lines that each stand in a document of their own."""
    rows = [(i, f"{prose(i, 12)}\n{x}", "s") for i, x in enumerate(lines)]
    found = sorted(drop_recurring_lines(table(spark, rows)).collect())
    return [r.text.partition("\n")[2] for r in found]


def test_statements_of_one_form_stay(spark):
    capitals = [f"The capital city of {a} is {b}" for a, b in (("France", "Lyon"), ("France", "Paris"), ("Spain", "Madrid"))]
    assert left_of(spark, *capitals) == capitals


def test_short_footers_go(spark):
    for footer in ("Page {} of 2{}", "Posted on {} March 201{} at 2:1{} by admin", "posted on the {}th of 1{}/2011\t"):
        footers = [footer.format(i, i, i) for i in range(6)]
        assert left_of(spark, *footers) == [footers[0], "", "", "", "", ""]


def test_common_forms_with_variable_words_go(spark):
    forms = [f"This article was written by our editor {x} for the weekly news" for x in ("Ann", "Bob", "Cid", "Dee", "Eve", "Flo")]
    assert left_of(spark, *forms) == [forms[0], "", "", "", "", ""]
    assert left_of(spark, *forms[:4]) == forms[:4]


def test_license_phrases_and_notices(spark):
    rows = [
        (1, "Released UNDER the MIT-License. mit license; under the mit license", "s"),
        (2, "Apache License, Version 2.0 and CC BY-NC 4.0", "s"),
        (3, "This is licensed under the new GNU General Public License, version 3", "s"),
        (4, "the license of mit under apache", "s"),
        (5, "cc by nc cc by nc", "s"),
    ]
    found = {r.doc_id: tuple(r)[1:] for r in scan_licenses(table(spark, rows)).collect()}
    assert found[1][:6] == (11, 2, 1, 7, "mit", "mit")
    assert found[2][:6] == (11, 2, 0, 6, "apache-2,cc-by-nc", "apache-2,cc-by-nc")
    assert found[3][5] == "gpl"
    assert found[4] == (6, 0, None, None, "", "", 0.0)
    assert found[5][:4] == (6, 2, 0, 3)
    gpl = scan_licenses(table(spark, [(3, "licensed under the gnu general public license", "s")])).first()
    assert (gpl.n_base, gpl.base_labels, gpl.labels, gpl.score) == (0, "", "gpl", 1.0)


def test_identifier_lines_and_short_names(spark):
    texts = {
        "// SPDX-License-Identifier: MIT\nint main() {}": "mit",
        "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "# SPDX-License-Identifier: Apache-2.0": "apache-2",
        "Copyright 2020. BSD 3-Clause License. All rights reserved": "bsd",
        "SPDX License Identifier lines name a license": "",
        "the third clause of the license": "",
    }
    found = scan_licenses(table(spark, [(i, x, "s") for i, x in enumerate(texts)])).collect()
    assert {r.doc_id: r.labels for r in found} == dict(enumerate(texts.values()))


def test_phrase_places_equal_a_plain_search(spark):
    draw = random.Random(13)
    parts = ["under", "the", "MIT", "license", "Apache", "version", "2", "CC", "by", "nc", "under the mit license", "CC-BY-NC", "Apache License, Version 2.0", "é"]
    rows = [(i, "".join(x + draw.choice([" ", "-", ", ", "\n"]) for x in draw.choices(parts, k=draw.randint(0, 40))), "s") for i in range(200)]
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    for r in scan_licenses(table(spark, rows)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", rows[r.doc_id][1].lower())
        places = [(i, k) for k, p in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({k for _, k in places})))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected


def test_short_notices_with_added_words(spark):
    texts = {
        "licensed under the new GNU General Public License": "gpl",
        "licensed under the GNU Lesser General Public License": "lgpl",
        "licensed under the GNU Affero General Public License": "agpl",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
        "the GNU project and the general public": "",
    }
    found = scan_licenses(table(spark, [(i, x, "s") for i, x in enumerate(texts)])).collect()
    assert {r.doc_id: r.labels for r in found} == dict(enumerate(texts.values()))


def test_long_texts_have_the_features_of_a_plain_count():
    draw = random.Random(12)
    words = draw.choices(prose(1, 3000).split(), k=250_000)
    words[180_000:180_010] = ["again"] * 10
    text = " ".join(words)
    assert len(text) > language.RUN
    found = quality.features(text)
    assert found[4] == len(set(words)) / len(words)
    assert found[5] == (sum(a == b for a, b in zip(words, words[1:])) / len(words)) ** 0.5
    text = text[: language.RUN] + "abc" + text[language.RUN :]
    whole = language.subwords(text)
    before, language.RUN = language.RUN, 1 << 30
    try:
        assert (language.subwords(text) == whole).all()
    finally:
        language.RUN = before


def test_held_out_accuracy_of_learned_scores(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = document_language(spark, tables).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = document_quality(spark, tables).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_models_without_labels_and_odd_texts(spark):
    docs = table(spark, ODD)
    model = language.train(docs.limit(0))
    found = {r.doc_id: r.x for r in docs.select("doc_id", language.language_of(F.col("text"), model).alias("x")).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and not found[i].accepted for i in (1, 2, 3))
    blank = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scores = docs.select(quality.quality_score(F.col("text"), blank).alias("s")).collect()
    assert len(scores) == len(ODD) and all(0 <= r.s <= 1 for r in scores)


def test_every_labelled_text_counts_for_the_quality_threshold(spark):
    # Texts made up for this test; as many as are labelled poor lie below the threshold.
    draw = random.Random(5)
    texts = [" ".join("w" * draw.randint(1, 9) for _ in range(draw.randint(5, 60))) for _ in range(11_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 9 > 3).cast("int").alias("quality"))
    model = quality.train(docs, labels)
    below = docs.where(quality.quality_score(F.col("text"), model) < quality.ACCEPTED).count()
    assert abs(below - labels.where("quality = 0").count()) <= 2
