"""Member history: what each member's record was at any moment, from daily snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfeed.plans.snapshot import scan_snapshot
from dayfeed.session import fresh_dir
from dayfeed.sinks import write_parquet
from dayfeed.sources.tables import read_parquet

#: Columns whose change starts a new version, in output order.
STATE = ("name", "age", "birthday", "address_code", "points", "active", "score")


def _with_neighbour(rows: DataFrame, value: Column, name: str, later: bool) -> DataFrame:
    """Add ``name``: ``value`` of the member's row just before (or after) in order of ``updated_at``; null if none.

    The rows of one day are sorted together, and only one value per day meets the
    other days, so a member of very many rows is spread over tasks.
    """
    days = rows.withColumns({"_day": F.floor(F.unix_seconds("updated_at") / 86400), "_value": value})
    near, end = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    ends = days.groupBy("member_id", "_day").agg(end("_value", "updated_at").alias("_end"))
    by_day = Window.partitionBy("member_id").orderBy("_day")
    ends = ends.select("member_id", "_day", near("_end").over(by_day).alias("_beyond"))
    within = Window.partitionBy("member_id", "_day").orderBy("updated_at")
    return (
        days.withColumn(name, near("_value").over(within))
        .join(ends, ["member_id", "_day"])
        .withColumn(name, F.coalesce(name, "_beyond"))
        .drop("_day", "_value", "_beyond")
    )


def member_versions(rows: DataFrame) -> DataFrame:
    """One row per member and version, valid from ``valid_from`` up to ``valid_to`` (null for the latest).

    Of a member's records of one moment the largest ``record_id`` counts.  A record
    starts a version if it differs from the one before; nulls are equal, NaNs too.
    """
    state = F.struct(*STATE)
    records = rows.groupBy("member_id", "updated_at").agg(F.max_by(state, "record_id").alias("state"))
    changed = _with_neighbour(records, F.col("state"), "before", later=False).where(
        F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before"))
    )
    versions = _with_neighbour(changed.drop("before"), F.col("updated_at"), "valid_to", later=True)
    return versions.select("member_id", "state.*", F.col("updated_at").alias("valid_from"), "valid_to")


def build_member_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the history of all members in the snapshot as Parquet and read it back."""
    target = target or fresh_dir(spark, "member-history")
    write_parquet(member_versions(scan_snapshot(spark, tables_dir)), target)
    return read_parquet(spark, target)


# DuckDB SQL stating the history, over the snapshot as a view of the same name.
MEMBER_HISTORY_SQL = """
WITH records AS (
    SELECT * FROM member_snapshot
    QUALIFY row_number() OVER (PARTITION BY member_id, updated_at ORDER BY record_id DESC) = 1
), versions AS (
    SELECT * FROM records
    WINDOW w AS (PARTITION BY member_id ORDER BY updated_at)
    QUALIFY row_number() OVER w = 1
        OR name IS DISTINCT FROM lag(name) OVER w OR age IS DISTINCT FROM lag(age) OVER w
        OR birthday IS DISTINCT FROM lag(birthday) OVER w OR address_code IS DISTINCT FROM lag(address_code) OVER w
        OR points IS DISTINCT FROM lag(points) OVER w OR active IS DISTINCT FROM lag(active) OVER w
        OR score IS DISTINCT FROM lag(score) OVER w
)
SELECT member_id, name, age, birthday, address_code, points, active, score, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY member_id ORDER BY updated_at) AS valid_to
FROM versions
"""
