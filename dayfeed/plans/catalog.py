"""Publish curated feeds as catalog tables, one per feed, partitioned by business date.

A table's partitions are the feed's curated folders themselves, so publishing
moves no data, a query for some days reads only their files, and a day that is
ingested again replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfeed.functions.cleanse import q
from dayfeed.plans.ingest import EMPTY, WRITTEN, DayOutcome
from dayfeed.specs import FeedSpec


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_feeds(spark: SparkSession, specs: list[FeedSpec], outcomes: list[DayOutcome], curated_root: str, database: str) -> dict[str, str]:
    """Bring the tables of ``database`` in line with ingestion outcomes; returns each feed's table name.

    Days that were written or empty are added or replaced, refused and missing days
    are taken out, and days without an outcome stay.  A feed without any written or
    empty day gets no table.  The tables are external: dropping one keeps its files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    tables = {}
    for spec in specs:
        days = {o.action_date: o for o in outcomes if o.feed_code == spec.feed_code}
        held = {day: o.path for day, o in days.items() if o.status in (WRITTEN, EMPTY)}
        name = f"`{database}`.`{spec.feed_code}`"
        if held:
            root = _text(f"{curated_root.rstrip('/')}/{spec.feed_code}")
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({spec.empty_schema}, action_date string) "
                f"USING parquet PARTITIONED BY (action_date) LOCATION {root}"
            )
            tables[spec.feed_code] = name
        elif not spark.catalog.tableExists(name):
            continue
        if days:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(f"PARTITION (action_date = {_text(d)})" for d in days))
        if held:
            added = " ".join(f"PARTITION (action_date = {_text(d)}) LOCATION {_text(path)}" for d, path in held.items())
            spark.sql(f"ALTER TABLE {name} ADD {added}")
        spark.catalog.refreshTable(name)
    return tables


def table_columns(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Per feed and column of its table: the type, all rows, and the rows where it is not null."""
    found = None
    for feed_code, name in tables.items():
        table = spark.table(name)
        counts = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count(F.lit(1)).alias("rows"),
                F.count(q(f.name)).alias("filled"),
            )
            for f in table.schema.fields
        ]
        part = table.agg(F.array(*counts).alias("counts")).select(F.lit(feed_code).alias("feed_code"), F.inline("counts"))
        found = part if found is None else found.unionAll(part)
    if found is None:
        return spark.createDataFrame([], "feed_code string, column_name string, data_type string, rows bigint, filled bigint")
    return found
