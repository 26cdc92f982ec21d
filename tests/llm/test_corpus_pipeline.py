"""All stages of the corpus pipeline on small rows made up for the test, odd ones among them."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

#: Names that the stages use themselves.
CLASHING = ["key", "row", "copy", "_source", "_cut", "size", "window", "fingerprint", "name", "times"]
COMMON = {"en": "the of and to in is that for was with", "fr": "le la les des est une dans que pour avec"}


def prose(seed, lang, words=60):
    draw = random.Random(seed)
    own = ["".join(draw.choices("abcdefghijklm", k=6)) for _ in range(words)]
    return " ".join(x for word in own for x in (draw.choice(COMMON[lang].split()), word))


def write_tables(spark, folder, rows, items):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({x: F.lit(1) for x in CLASHING}).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_stages_keep_the_right_rows(spark, tmp):
    rows = [(i, prose(i, lang), lang, "a", 1) for i in range(60) for lang in ["en" if i % 2 else "fr"]]
    item = prose(900, "en", 20)
    copy, leak, clean = prose(901, "en"), f"{prose(902, 'en')} {item} {prose(903, 'en')}", prose(904, "en")
    rows += [(100, copy, "en", "a", 1), (101, copy, "en", None, 1), (101, copy, "en", None, 1)]
    rows += [(102, clean, "en", "a", 1)] * 3  # loaded three times
    rows += [(None, copy, "en", "a", 1), (None, leak, "en", "a", 1), (None, prose(905, "en"), "en", "a", 1)]
    rows += [(103, leak + " end", None, "a", 1), (103, prose(906, "fr"), "fr", "a", 1)]
    rows += [(104, None, "en", "a", 1), (105, "", "en", "a", 1), (106, "12 34 !", None, None, 1)]
    docs = write_tables(spark, tmp, rows, [(1, item), (None, None)])
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tmp).write.parquet(f"{tmp}/{name}")
        docs = spark.read.parquet(f"{tmp}/{name}")
        if name != "in_shards":
            assert docs.columns == columns
            kept[name] = sorted((r.doc_id or -1, r.text) for r in docs.select("doc_id", "text").collect())
    texts = [(i or -1, text) for i, text, *_ in rows]
    known = kept["known_language"]
    assert known == sorted(x for x in texts if x[1] and x[1] != "12 34 !")
    single = kept["one_of_each_group"]
    assert len({text for _, text in single}) == len(single)
    assert sorted(text for _, text in single) == sorted({text for _, text in known} - ({leak, leak + " end"} - {x for _, x in single}))
    assert kept["free_of_benchmarks"] == [x for x in single if item not in x[1]]
    assert {(-1, prose(905, "en")), (103, prose(906, "fr")), (102, clean)} <= set(kept["free_of_benchmarks"])
    assert set(kept["mixed_sources"]) <= set(kept["free_of_benchmarks"])
    assert docs.count() == len(kept["mixed_sources"]) > 60
    assert corpus_pipeline.run(spark, tmp).count() == docs.count()


def test_an_empty_corpus_passes_all_stages(spark, tmp):
    write_tables(spark, tmp, [], [])
    assert corpus_pipeline.run(spark, tmp).collect() == []
