"""Self-describing inputs: Parquet folders, catalog tables and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """A Parquet folder (or several) with the types stored in it.

    Filters and column selections applied later reach the scan, so a caller
    that needs two columns reads two columns.
    """
    return spark.read.parquet(*(paths if isinstance(paths, list) else [paths]))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A whole table of the session's catalog, by ``db.table`` name."""
    return spark.table(name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int = 4,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A whole database table over JDBC, read by ``num_partitions`` parallel queries.

    The bounds of ``partition_column`` are asked from the database first, so
    the stride covers the whole key range.  Spark's partition predicates are
    open at both ends, so no row is lost or repeated at a partition edge.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
        properties=props,
    ).collect()[0]
    if bounds.lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds.lo),
        upperBound=int(bounds.hi) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
