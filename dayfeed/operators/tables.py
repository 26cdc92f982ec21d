"""Table-level operators: views for SQL, reuse of an input, emptiness, previews."""

from __future__ import annotations

import contextlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel


def register_view(df: DataFrame, name: str | None) -> DataFrame:
    """Expose ``df`` to ``spark.sql`` under ``name`` (skipped when unnamed)."""
    if name:
        df.createOrReplaceTempView(name)
    return df


def run_sql(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL over the registered views."""
    return spark.sql(sql)


@contextlib.contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` for reuse inside the block, then release it.

    The first action fills the cache from storage; later ones read the cache.
    Memory-and-disk, so a table larger than the executors' memory spills
    instead of being recomputed.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


def is_empty(df: DataFrame) -> bool:
    """Whether ``df`` has no rows; stops at the first row instead of counting."""
    return df.isEmpty()


def preview_rows(df: DataFrame, n: int = 20, order_by: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in the given order (a top-n sort, not a full sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
