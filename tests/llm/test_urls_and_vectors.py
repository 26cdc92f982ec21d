"""Url rules and vector search against plain restatements, on small rows made up for the tests."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from dayfeed.llm.components import smallest_reachable
from dayfeed.llm.search import top_matches
from dayfeed.llm.shared import running_total
from dayfeed.llm.urls import judge_urls

RULES = "host string, path string, verdict string"


def plain_verdict(url, rules):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_nested_rules_equal_a_plain_search(spark, partitions):
    rules = [("b.c", "/", "block"), ("b.c", "/x", "allow"), ("b.c", "/x/y", "block"), ("a.b.c", "/", "allow"), ("c", "/x/yy", "allow"), ("d", "/", "block")]
    draw = random.Random(2)
    urls = [None, "", "no scheme", "http://", "HTTP://A.B.C", "http://b.c?x", "http://b.c/x#/y", "http://ab.c/", "http://b.c:80/", "http://é.b.c/x/y\n://z"]
    urls += [f"http://{draw.choice(['b.c', 'a.b.c', 'z.a.b.c', 'c', 'bb.c', 'd', 'd.c'])}{draw.choice(['', '/', '/x', '/xx', '/x/y', '/x/yy', '/X', '/w'])}" for _ in range(200)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()}
        unruled = judge_urls(pages, spark.createDataFrame([], RULES), otherwise="block").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert len(unruled) == len(urls) and {(r.rule, r.verdict) for r in unruled} == {(None, "block")}
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, RULES)).collect() == []


def test_best_matches_equal_brute_force(spark, monkeypatch):
    from dayfeed.llm import search

    monkeypatch.setattr(search, "QUERIES", 3)
    monkeypatch.setattr(search, "CANDIDATES", 20)
    draw = random.Random(4)
    rows = [(i, [draw.choice([0.0, 0.0, draw.uniform(-1, 1)]) for _ in range(6)]) for i in range(100)]
    rows += [(100 + i, rows[0][1]) for i in range(8)]
    odd = [(200, None), (210, [1.0, None]), (220, [math.nan]), (230, [math.inf]), (None, [1.0])]
    short = [(240, [0.5]), (250, [])]
    vectors = spark.createDataFrame(rows + odd + short, "vec_id long, embedding array<float>")
    found = top_matches(vectors, F.col("vec_id") % 10 == 0).collect()

    import numpy as np

    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows + short}
    for query in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert len(found) == 5 * sum(i % 10 == 0 for i in whole)
    assert top_matches(vectors.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_long_chains_and_hubs_reach_their_smallest_node(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    hub = [(500, 500 + i) for i in range(1, 200)]
    found = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(chain + hub + [(900, 900)], "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 500 for i in range(501, 700)}
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).collect() == []


def test_running_total_of_one_large_group(spark):
    rows = spark.range(3000).select(F.lit("g").alias("group"), F.xxhash64("id").alias("key"), (F.col("id") % 7).alias("value"))
    found = sorted((r.key, r.value, r.before) for r in running_total(rows, "group", "key", "value", "before").collect())
    total = 0
    for _, value, before in found:
        assert before == total
        total += value
