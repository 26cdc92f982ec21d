"""Jobs over a typed snapshot table: scan, trim, preview, reuse, write and export.

The snapshot is a curated Parquet table (``member_snapshot``).  Outputs go to
a fresh folder under the session's shared work folder unless a target is
given; each function returns its result read back, lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfeed.functions.cleanse import trim_columns
from dayfeed.operators.tables import cached, preview_rows
from dayfeed.plans.export import export_check_csv, export_partner_drop
from dayfeed.plans.feeds import read_table
from dayfeed.session import fresh_dir
from dayfeed.sinks import read_csv_dir, write_csv_dir, write_csv_file, write_parquet
from dayfeed.sources.tables import read_parquet

SNAPSHOT = "member_snapshot"


def scan_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot with the types stored in it."""
    return read_parquet(spark, f"{tables_dir.rstrip('/')}/{SNAPSHOT}.parquet")


def trimmed_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column trimmed of U+0020; other columns unchanged."""
    return trim_columns(scan_snapshot(spark, tables_dir))


def first_snapshot_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest ``record_id``, ascending."""
    return preview_rows(scan_snapshot(spark, tables_dir), n, ["record_id"])


def snapshot_counts_cached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two results from one cached read of the ids: all rows, and distinct record ids."""
    with cached(scan_snapshot(spark, tables_dir).select("record_id")) as snap:
        total = snap.count()
        distinct = snap.select(F.count_distinct("record_id")).first()[0]
    return spark.createDataFrame([(int(total), int(distinct))], "total_rows bigint, distinct_record_ids bigint")


def write_snapshot_parquet(spark: SparkSession, tables_dir: str, target: str | None = None, max_records_per_file: int = 100_000) -> DataFrame:
    """Replace a folder with the snapshot as gzip Parquet (capped rows per file); read it back."""
    target = target or fresh_dir(spark, "snapshot-parquet")
    write_parquet(scan_snapshot(spark, tables_dir), target, compression="gzip", max_records_per_file=max_records_per_file)
    return read_parquet(spark, target)


def write_snapshot_csv(spark: SparkSession, tables_dir: str, target: str | None = None, max_records_per_file: int = 100_000) -> DataFrame:
    """Replace a folder with the snapshot as quoted gzip CSV (capped rows per file); read it back."""
    target = target or fresh_dir(spark, "snapshot-csv")
    write_csv_dir(scan_snapshot(spark, tables_dir), target, compression="gzip", max_records_per_file=max_records_per_file)
    return read_csv_dir(spark, target)


def export_snapshot_for_check(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The check export of the snapshot: uncompressed quoted CSV, read back as text."""
    return export_check_csv(spark, scan_snapshot(spark, tables_dir), target or fresh_dir(spark, "snapshot-check"))


def hand_snapshot_to_partner(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every day's snapshot rows as numbered, gzip, tab-separated Shift-JIS files; read them back."""
    target = target or fresh_dir(spark, "partner")
    return export_partner_drop(spark, scan_snapshot(spark, tables_dir), f"{target}/outbound", "member")


def write_deliveries_file(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The deliveries table as exactly one quoted CSV file ``deliveries.csv``; read it back."""
    folder = folder or fresh_dir(spark, "deliveries-file")
    path = write_csv_file(read_table(spark, tables_dir, "deliveries"), folder, "deliveries.csv")
    return read_csv_dir(spark, path)


# DuckDB SQL stating what the jobs above return, over the tables as views of
# the same names; the test suite compares each job with its statement.

SCAN_SNAPSHOT_SQL = "SELECT * FROM member_snapshot"

TRIMMED_SNAPSHOT_SQL = """
SELECT record_id, trim(member_id, ' ') AS member_id, trim(name, ' ') AS name, age, birthday,
       trim(address_code, ' ') AS address_code, points, updated_at, active, score,
       trim(action_date, ' ') AS action_date
FROM member_snapshot
"""

FIRST_SNAPSHOT_ROWS_SQL = "SELECT * FROM member_snapshot ORDER BY record_id LIMIT 20"

SNAPSHOT_COUNTS_SQL = "SELECT count(*) AS total_rows, count(DISTINCT record_id) AS distinct_record_ids FROM member_snapshot"
