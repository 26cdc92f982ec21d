"""Inputs: delimited and fixed-width files, dated batches, Parquet, catalog and JDBC tables."""

from dayfeed.sources.dated import MissingInputError, day_files, read_dated_batch, read_files, read_optional
from dayfeed.sources.delimited import FORMAT_DELIMITERS, file_headers, read_delimited, split_header, text_schema
from dayfeed.sources.fixed import read_fixed_records
from dayfeed.sources.tables import read_catalog_table, read_jdbc_table, read_parquet

__all__ = [
    "FORMAT_DELIMITERS",
    "MissingInputError",
    "day_files",
    "file_headers",
    "read_catalog_table",
    "read_dated_batch",
    "read_delimited",
    "read_files",
    "read_fixed_records",
    "read_jdbc_table",
    "read_optional",
    "read_parquet",
    "split_header",
    "text_schema",
]
