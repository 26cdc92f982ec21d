"""Each operator applied to the tables of a folder; every function takes ``(spark, tables)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfeed.llm import language, quality
from dayfeed.llm.decontaminate import contaminated
from dayfeed.llm.licenses import scan_licenses
from dayfeed.llm.lines import drop_recurring_lines
from dayfeed.llm.mixing import mix_sources
from dayfeed.llm.packing import packed, token_pieces
from dayfeed.llm.search import top_matches
from dayfeed.llm.sharding import even_tree, place_documents, with_new_region
from dayfeed.llm.simhash import near_duplicates
from dayfeed.llm.urls import judge_urls

SHARDS = 8
#: Rules for page urls: host, path, verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that training leaves out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs, held = _table(spark, tables, "documents"), held_out(4, 2)
    model = quality.train(docs, _table(spark, tables, "labels").where(~held))
    scored = docs.select("doc_id", held.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPTED).cast("int"))


def document_language(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from four fifths of the documents."""
    docs, held = _table(spark, tables, "documents"), held_out(5, 0)
    model = language.train(docs.where(~held))
    return docs.select("doc_id", held.alias("held_out"), language.language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents by fingerprint."""
    return near_duplicates(_table(spark, tables, "documents"), shingle=3, distance=2)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of each document."""
    return mix_sources(_table(spark, tables, "documents"), weights=(5, 2, 1), share=1.5, max_passes=2)


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other values."""
    return contaminated(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more were added.

    ``law`` says what decides the shard: ``key``, the document's id.
    """
    tree = even_tree(SHARDS)
    placed = place_documents(_table(spark, tables, "documents"), tree, grown=with_new_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return top_matches(_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def documents_without_recurring_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines whose template recurs across them."""
    return drop_recurring_lines(_table(spark, tables, "documents"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and labels of every document."""
    return scan_licenses(_table(spark, tables, "documents"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's url is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables, "pages"), rules)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024; the tokens themselves as a checksum."""
    pieces = token_pieces(_table(spark, tables, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    summed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packed(summed).select(*summed.columns, "sequence_id", "offset")
