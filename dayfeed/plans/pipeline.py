"""Configured jobs: named, dated sources -> a transform or SQL -> named sinks.

A job is described by plain values (:class:`~dayfeed.specs.Source`,
:class:`~dayfeed.specs.Sink`) instead of a class to subclass.  Path templates
are filled from ``params`` (``action_date`` defaults to today in the business
zone).  Each source is read lazily, optionally registered as a view and kept
in cache; the transform is any function of the named inputs, or SQL over the
views; each result goes to its sink.  Cached inputs are released after the
last sink.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from dayfeed.sinks import write_csv_dir, write_csv_file, write_parquet
from dayfeed.sources.dated import MissingInputError
from dayfeed.sources.delimited import FORMAT_DELIMITERS, read_delimited
from dayfeed.sources.files import holds_data
from dayfeed.sources.fixed import read_fixed_records
from dayfeed.sources.tables import read_catalog_table, read_parquet
from dayfeed.specs import Sink, Source, SpecError, business_date

Transform = Callable[[dict[str, DataFrame]], "DataFrame | dict[str, DataFrame]"]


@dataclass(frozen=True)
class Job:
    """Sources, one transform (a function or SQL) and sinks."""

    sources: tuple[Source, ...]
    sinks: tuple[Sink, ...]
    transform: Transform | None = None
    sql: str | None = None
    params: dict = field(default_factory=dict)


def _fill(template: str, params: dict) -> str:
    try:
        return template.format(**params)
    except KeyError as exc:
        raise SpecError(f"path template {template!r} needs parameter {exc}") from exc


def _fill_sql(sql: str, params: dict) -> str:
    # Only named placeholders are filled, so braces elsewhere in SQL stay as they are.
    for key, value in params.items():
        sql = sql.replace("{" + key + "}", str(value))
    return sql


def load_source(spark: SparkSession, source: Source, params: dict) -> DataFrame:
    """Read one source; an absent optional input is an empty table of its schema."""
    path = _fill(source.path, params)
    fmt = source.format
    if fmt == "table":
        return read_catalog_table(spark, path)
    if not holds_data(spark, path):
        if source.required:
            raise MissingInputError(path)
        if not source.schema:
            raise SpecError(f"optional source {source.name!r} needs a schema for when it is absent")
        return spark.createDataFrame(spark.sparkContext.emptyRDD(), source.schema)
    if fmt in FORMAT_DELIMITERS:
        opts = dict(source.options)
        delimiter = opts.pop("sep", FORMAT_DELIMITERS[fmt])
        charset = opts.pop("encoding", "utf-8")
        return read_delimited(spark, path, delimiter, schema=source.schema, charset=charset, options=opts)
    if fmt == "fixed":
        return read_fixed_records(spark, path, source.options.get("charset", "shift-jis"))
    if fmt == "parquet":
        return read_parquet(spark, path)
    raise SpecError(f"unknown source format {fmt!r}")


def write_sink(df: DataFrame, sink: Sink, params: dict) -> str:
    """Write one result to its sink; return where it went."""
    path = _fill(sink.path, params)
    if sink.format == "parquet":
        write_parquet(
            df,
            path,
            compression=sink.compression or "gzip",
            max_records_per_file=sink.max_records_per_file,
            options=sink.options,
        )
    elif sink.format == "csv":
        kwargs = {"max_records_per_file": sink.max_records_per_file} if sink.max_records_per_file else {}
        write_csv_dir(df, path, compression=sink.compression, options=sink.options, **kwargs)
    elif sink.format == "csv_file":
        if not sink.file_name:
            raise SpecError(f"sink {sink.name!r} writes one file and needs file_name")
        return write_csv_file(df, path, _fill(sink.file_name, params), sink.options)
    else:
        raise SpecError(f"unknown sink format {sink.format!r}")
    return path


def run_job(spark: SparkSession, job: Job) -> dict[str, DataFrame]:
    """Run a configured job; return each sink's result as a lazy DataFrame.

    The result of a single-output transform goes to every sink; a transform
    returning a dict sends each entry to the sink of the same name.
    """
    if (job.transform is None) == (job.sql is None):
        raise SpecError("a job needs exactly one of transform and sql")
    params = dict(job.params)
    params["action_date"] = business_date(params.get("action_date"))
    inputs: dict[str, DataFrame] = {}
    cached: list[DataFrame] = []
    try:
        for source in job.sources:
            df = load_source(spark, source, params)
            if source.cache:
                df = df.persist()
                cached.append(df)
            if source.view:
                df.createOrReplaceTempView(source.name)
            inputs[source.name] = df
        result = spark.sql(_fill_sql(job.sql, params)) if job.sql is not None else job.transform(inputs)
        outputs = result if isinstance(result, dict) else {s.name: result for s in job.sinks}
        for sink in job.sinks:
            write_sink(outputs[sink.name], sink, params)
        return outputs
    finally:
        for df in cached:
            df.unpersist()
