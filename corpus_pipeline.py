"""Prepare a training corpus from raw documents, one written table per stage.

The stages drop texts of no known language, keep one document of each group of
near copies, drop documents that hold benchmark items, mix the sources to their
weights and place the result in shards.

Rows are told apart by id and text together: one that repeats an id, or has none, is
judged by its own text.  Empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfeed.llm import language
from dayfeed.llm.decontaminate import contaminated
from dayfeed.llm.mixing import mixed_documents
from dayfeed.llm.shared import row_key, saved, without
from dayfeed.llm.sharding import even_tree, place_documents
from dayfeed.llm.simhash import near_duplicates

SHARDS = 8


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents whose language is identified; ``lang`` stays as it was.

    Null texts and texts without a letter go.  Repeated rows are judged alike.
    """
    model = language.train(docs)
    return docs.where(language.language_of(F.col("text"), model)["accepted"]).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of it if its rows repeat."""
    groups = saved(near_duplicates(docs.select(row_key().alias("doc_id"), "text"), shingle=3, distance=2), "groups")
    copies = groups.where("doc_id <> component_id").select("doc_id")
    repeated = saved(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    kept = without(docs, copies)
    if repeated.isEmpty():
        return kept
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key().alias("doc_id")).join(repeated, "doc_id", "left_semi")
    return without(kept, repeated).unionAll(rows.groupBy("doc_id").agg(F.first("row").alias("row")).select("row.*"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that hold no benchmark item; rows without a text hold none."""
    found = contaminated(docs.select(row_key().alias("doc_id"), "text"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return without(docs, saved(found.select("doc_id").distinct(), "contaminated"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of all words; a null source is one too."""
    return mixed_documents(docs, weights=(5, 2, 1), share=1.5, max_passes=2)


def in_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Shard and slot of each document of the corpus; documents without an id share a shard."""
    return place_documents(docs, even_tree(SHARDS)).select("doc_id", "size", "text_crc32", "shard", "slot")


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("free_of_benchmarks", free_of_benchmarks),
    ("mixed_sources", mixed_sources),
    ("in_shards", in_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage reads what the one before wrote."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name)
    return docs
