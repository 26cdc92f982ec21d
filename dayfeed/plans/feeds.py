"""Whole feeds: configuration from tables, date discovery, ingestion of every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayfeed.plans.batch import read_outputs, run_feed_days
from dayfeed.plans.ingest import WRITTEN, DayOutcome
from dayfeed.sources.files import list_folders
from dayfeed.specs import FeedSpec, feed_specs_from_tables, is_business_date


def load_feed_specs(spark: SparkSession, tables_dir: str) -> dict[str, FeedSpec]:
    """Feed specs from the ``feed_specs`` and ``layout_fields`` tables of a folder."""
    base = tables_dir.rstrip("/")
    return feed_specs_from_tables(
        spark.read.parquet(f"{base}/feed_specs.parquet"), spark.read.parquet(f"{base}/layout_fields.parquet")
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<name>.parquet`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed_dates(spark: SparkSession, spec: FeedSpec, landing_root: str) -> list[str]:
    """Business dates that have a folder under the feed's root.

    Folders whose name is not an exact ``yyyyMMdd`` calendar date (such as
    the 9-digit ``202401151``) are not business days and are skipped.
    """
    probe = spec.input_dir(landing_root, "{action_date}")
    parent = probe[: -len("/{action_date}")]
    return [d for d in list_folders(spark, parent) if is_business_date(d)]


def ingest_feed(
    spark: SparkSession, spec: FeedSpec, landing_root: str, curated_root: str, dates: list[str] | None = None, **kwargs
) -> list[DayOutcome]:
    """Ingest every business date of one feed that has files (or the given dates)."""
    days = feed_dates(spark, spec, landing_root) if dates is None else dates
    return run_feed_days(spark, [spec], landing_root, curated_root, [(spec.feed_code, d) for d in days], **kwargs)


def written_rows(spark: SparkSession, spec: FeedSpec, outcomes: list[DayOutcome]) -> DataFrame:
    """The rows of every written day of a feed, read back from its folders."""
    schema = spec.empty_schema + ", action_date string"
    return read_outputs(spark, [o for o in outcomes if o.status == WRITTEN], schema).select(*spec.columns, "action_date")
