"""Reports and checks over a folder of control and content tables.

Each function takes the session and the folder holding the tables
(``<name>.parquet``) and returns a lazy DataFrame.  Business dates default to
the first quarter of 2024, the span these feeds are reconciled over; pass
others as needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfeed.functions.charset import field_slices, transcode
from dayfeed.functions.cleanse import strip_trailing_dot as strip_dot
from dayfeed.operators import quality, runs
from dayfeed.plans.feeds import load_feed_specs, read_table
from dayfeed.session import legacy_charsets
from dayfeed.specs import BUSINESS_ZONE

FIRST_DAY, LAST_DAY = "20240101", "20240331"
FIXED_FEEDS = ("member_legacy", "product")


def feed_delivery_calendar(spark: SparkSession, tables_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Per feed and business date: files delivered, first and last arrival."""
    return runs.delivery_calendar(read_table(spark, tables_dir, "feed_specs"), read_table(spark, tables_dir, "deliveries"), first, last)


def missing_required_inputs(spark: SparkSession, tables_dir: str, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """Required feed-days without an input folder, each of which fails its ingestion."""
    return runs.missing_required_inputs(
        read_table(spark, tables_dir, "feed_specs"), read_table(spark, tables_dir, "deliveries"), first, last
    )


def pending_feed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed-days never ingested successfully, or given a file after their last success."""
    return runs.pending_feed_runs(read_table(spark, tables_dir, "deliveries"), read_table(spark, tables_dir, "job_runs"))


def latest_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest run and its status per job, feed and date (batch form of the streaming report)."""
    return runs.latest_runs(read_table(spark, tables_dir, "job_runs"))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that arrived one or more business days after their date."""
    return runs.late_deliveries(
        read_table(spark, tables_dir, "feed_specs"),
        read_table(spark, tables_dir, "deliveries"),
        BUSINESS_ZONE,
        spark.conf.get("spark.sql.session.timeZone"),
    )


def validate_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem of every fixed-width layout; a feed listed here must not be ingested."""
    return quality.layout_problems(read_table(spark, tables_dir, "feed_specs"), read_table(spark, tables_dir, "layout_fields"))


def _records_of(spark: SparkSession, tables_dir: str, feed_id: int) -> DataFrame:
    deliveries = read_table(spark, tables_dir, "deliveries").where(F.col("feed_id") == feed_id).select("delivery_id")
    # A semi join: AQE broadcasts the delivery ids only when their measured size allows.
    return read_table(spark, tables_dir, "fixed_records").join(deliveries, "delivery_id", "left_semi")


def fixed_width_bad_bytes(spark: SparkSession, tables_dir: str, feeds: tuple[str, ...] = FIXED_FEEDS) -> DataFrame:
    """Fields of fixed-width records whose bytes do not decode cleanly in their feed's charset."""
    specs = load_feed_specs(spark, tables_dir)
    out = None
    for code in feeds:
        spec = specs[code]
        part = quality.malformed_fields(
            spark, _records_of(spark, tables_dir, spec.feed_id), spec.layout, spec.charset, "record", keep=["delivery_id", "line_no"]
        )
        out = part if out is None else out.unionByName(part)
    # Copies of a record give identical rows; only the (small) findings are de-duplicated.
    return out.dropDuplicates()


def transcode_records(spark: SparkSession, tables_dir: str, feeds: tuple[str, ...] = FIXED_FEEDS) -> DataFrame:
    """Every fixed-width record decoded in its feed's charset, and whether encoding it back restores the bytes."""
    specs = load_feed_specs(spark, tables_dir)
    out = None
    for code in feeds:
        spec = specs[code]
        part = transcode(spark, _records_of(spark, tables_dir, spec.feed_id), "record", spec.charset, keep=["delivery_id", "line_no"])
        out = part if out is None else out.unionByName(part)
    return out


def split_product_records(spark: SparkSession, tables_dir: str, feed: str = "product") -> DataFrame:
    """Non-empty records of a fixed-width feed cut into its layout's fields and decoded, untrimmed."""
    spec = load_feed_specs(spark, tables_dir)[feed]
    spec.layout.validate()
    records = _records_of(spark, tables_dir, spec.feed_id).where(F.length("record") > 0)
    with legacy_charsets(spark, lenient=True):
        return records.select(
            "delivery_id", "line_no", *[F.decode(s, spec.charset).alias(n) for n, s in field_slices(spec.layout, "record").items()]
        )


def strip_line_dots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line with one final full stop removed."""
    lines = read_table(spark, tables_dir, "feed_lines")
    return lines.select("delivery_id", "line_no", strip_dot(F.col("line")).alias("line"))


# DuckDB SQL stating what the reports above return, over the tables as views
# of the same names; the test suite compares each report with its statement.

FEED_DELIVERY_CALENDAR_SQL = """
WITH days AS (
  SELECT strftime(d, '%Y%m%d') AS action_date
  FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)
), per_day AS (
  SELECT feed_id, action_date, count(*) AS files,
         min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
  FROM deliveries GROUP BY feed_id, action_date
)
SELECT f.feed_code, d.action_date, coalesce(p.files, 0) AS files, p.first_delivered_at, p.last_delivered_at
FROM feed_specs f, days d
LEFT JOIN per_day p ON p.feed_id = f.feed_id AND p.action_date = d.action_date
"""

MISSING_REQUIRED_INPUTS_SQL = """
WITH days AS (
  SELECT strftime(d, '%Y%m%d') AS action_date
  FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)
)
SELECT f.feed_code, d.action_date, 'inbound/' || f.feed_code || '/' || d.action_date AS path
FROM feed_specs f, days d
WHERE f.required
  AND NOT EXISTS (SELECT 1 FROM deliveries x WHERE x.feed_id = f.feed_id AND x.action_date = d.action_date)
"""

PENDING_FEED_RUNS_SQL = """
WITH feed_days AS (
  SELECT feed_id, action_date, max(delivered_at) AS latest_delivery_at
  FROM deliveries
  WHERE regexp_full_match(action_date, '[0-9]{8}') AND try_strptime(action_date, '%Y%m%d') IS NOT NULL
  GROUP BY feed_id, action_date
), ok AS (
  SELECT feed_id, action_date, max(started_at) AS last_success_at
  FROM job_runs
  WHERE job_name IN ('ingest_delimited', 'ingest_fixed_width') AND upper(trim(status)) = 'SUCCEEDED'
  GROUP BY feed_id, action_date
)
SELECT f.feed_id, f.action_date,
       CASE WHEN o.last_success_at IS NULL THEN 'never_succeeded' ELSE 'late_file' END AS reason,
       o.last_success_at, f.latest_delivery_at
FROM feed_days f LEFT JOIN ok o USING (feed_id, action_date)
WHERE o.last_success_at IS NULL OR f.latest_delivery_at > o.last_success_at
"""

VALIDATE_LAYOUTS_SQL = """
WITH fixed AS (SELECT feed_id, feed_code, columns FROM feed_specs WHERE format = 'fixed'),
fields AS (SELECT DISTINCT l.feed_id, l.field_no, l.field_name, l.byte_width, f.feed_code
           FROM layout_fields l JOIN fixed f USING (feed_id)),
names AS (SELECT feed_id, list(field_name ORDER BY field_no) AS names FROM fields GROUP BY feed_id)
SELECT feed_code, field_no, field_name, 'bad_width' AS problem FROM fields WHERE byte_width < 1
UNION ALL
SELECT feed_code, field_no, field_name, 'duplicate_name' FROM fields a
WHERE (SELECT count(*) FROM fields b WHERE b.feed_id = a.feed_id AND b.field_name = a.field_name) > 1
UNION ALL
SELECT f.feed_code, NULL, NULL, 'columns_mismatch' FROM fixed f LEFT JOIN names n USING (feed_id)
WHERE n.names IS NULL OR n.names <> f.columns
"""

STRIP_LINE_DOTS_SQL = """
SELECT delivery_id, line_no, regexp_replace(line, '\\.$', '') AS line FROM feed_lines
"""

LATEST_RUN_STATUS_SQL = """
SELECT job_name, feed_id, action_date, run_id, upper(trim(status)) AS status, started_at, ended_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY job_name, feed_id, action_date ORDER BY started_at DESC, run_id DESC) AS rn
  FROM job_runs
)
WHERE rn = 1
"""

LATE_DELIVERIES_SQL = """
SELECT d.delivery_id, f.feed_code, d.action_date, d.delivered_at,
       datediff('day', strptime(d.action_date, '%Y%m%d')::DATE, (d.delivered_at AT TIME ZONE 'Asia/Tokyo')::DATE) AS days_late
FROM deliveries d JOIN feed_specs f USING (feed_id)
WHERE regexp_full_match(d.action_date, '[0-9]{8}') AND try_strptime(d.action_date, '%Y%m%d') IS NOT NULL
  AND datediff('day', strptime(d.action_date, '%Y%m%d')::DATE, (d.delivered_at AT TIME ZONE 'Asia/Tokyo')::DATE) > 0
"""
